"""Tests for quality filtering rules. All low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from routecast.llm.quality import MEASURES, evaluate_quality, plan_cascade
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_docs_df,
    has_native_plan,
    generate_random_text,
)


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *"a b ab é😀 # <|>".split(),
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        " ",
        "\x0b",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(400)))) for n in range(300)
    ]
    docs += [
        (-1, "spam " * 100_000),
        (-2, generate_random_text(rng, 200_000)),
        *EDGE_CASE_DOCS,
    ]
    quality_df = evaluate_quality(make_docs_df(spark, docs), sample_rows=20)
    assert has_native_plan(quality_df)
    assert collect_multiset(
        quality_df.filter("NOT (base_failed AND kept)"),
        "doc_id",
        *MEASURES,
        "base_failed",
    ) == (
        Counter(
            (doc_id, *brute_force.compute_quality_metrics(text).values())
            for doc_id, text in docs
        )
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_random_text(random.Random(2), 80).split()
    texts_by_reason = {
        None: " ".join(words),
        "base": " ".join(words[:49]),
        "symbols": " | ".join(words),
        "word_length": " ".join(word * 3 for word in words),
        "duplicate_lines": "\n".join(random.Random(3).choices(words[:20], k=80)),
        "shouting": " ".join(words).upper(),
        "numbers": " ".join(map(str, range(100, 180))),
        "bullets": "\n".join(f"- {word}" for word in words),
        "teasers": "\n".join(f"{word}..." for word in words),
        "garbled": "� ".join(words),
        "placeholder": " ".join(["Lorem ipsum dolor", *words]),
    }
    quality_df = evaluate_quality(
        make_docs_df(spark, list(enumerate(texts_by_reason.values())))
    )
    expected = (
        (doc_id, reason, reason is None)
        for doc_id, reason in enumerate(texts_by_reason)
    )
    assert collect_multiset(quality_df, "doc_id", "rejected_by", "kept") == Counter(
        expected
    )


def test_rules_are_ordered_by_marginal_rejection_rate_per_cost(spark):
    rng = random.Random(4)
    docs_df = make_docs_df(
        spark, [(n, generate_random_text(rng, 50 + n)) for n in range(100)]
    )
    rules = {
        "slow": lambda text, metrics: (F.sha2(F.repeat(text, 5000), 512) > "")
        & (metrics.n_words < 130),
        "useless": lambda _, metrics: F.when(metrics.n_words < 0, True),
        "redundant": lambda text, metrics: (F.crc32(F.repeat(text, 5000)) >= 0)
        & (metrics.n_words < 55),
        "cheap": lambda _, metrics: metrics.n_words < 100,
    }
    cheap_rule, slow_rule, *other_rules = plan_cascade(docs_df, rules)
    assert (cheap_rule.name, cheap_rule.rejected_share) == ("cheap", 0.5)
    assert (slow_rule.name, slow_rule.rejected_share) == ("slow", 0.6)
    assert slow_rule.nanoseconds > cheap_rule.nanoseconds and not any(
        rule.rejected_share for rule in other_rules
    )
    reason_counts = collect_multiset(evaluate_quality(docs_df, rules), "rejected_by")
    assert reason_counts == {("cheap",): 50, ("slow",): 30, (None,): 20}


def test_rule_evaluation_short_circuits_after_rejection(spark):
    rules = {"failing": lambda text, _: F.raise_error(text).isNull()}
    assert collect_multiset(
        evaluate_quality(make_docs_df(spark, EDGE_CASE_DOCS), rules), "kept"
    ) == {(False,): len(EDGE_CASE_DOCS)}
