"""Tests that the containment search finds every match an all-pairs comparison finds."""

import random
from collections import Counter

import pytest

from routecast.llm.decontamination import drop_contaminated, find_contamination
from tests.builders import setting
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    apply_random_edits,
    make_docs_df,
    has_native_plan,
    generate_random_text,
)

ITEM_COLUMNS = ("item_id", "text")


@pytest.mark.parametrize("percent, threshold", [(80, "10m"), (50, "-1")])
def test_contamination_matches_brute_force(spark, percent, threshold):
    rng = random.Random(1)
    items = list(
        enumerate(
            generate_random_text(rng, n) for n in (3, 5, 6, 9, 12, 14, 20, 37, 68, 300)
        )
    )
    items += [
        (n, f"which of the following is true {generate_random_text(rng, n)}")
        for n in range(10, 16)
    ]
    docs = [(n, text) for n, (_, text) in enumerate(items, -20)]
    for index in range(300):
        leaked_text = apply_random_edits(
            rng, rng.choice(items)[1] + " end", rng.randrange(3)
        )
        leaked_text = rng.choice(
            [leaked_text, leaked_text.upper(), leaked_text.replace(" ", ",\n")]
        )
        docs.append(
            (
                index,
                f"{generate_random_text(rng, rng.randrange(80))} {leaked_text} {leaked_text[:60]}",
            )
        )
    docs += [
        (
            -1,
            " ".join([generate_random_text(rng, 50_000), *(text for _, text in items)]),
        ),
        *EDGE_CASE_DOCS,
    ]
    docs += [docs[9], (None, items[8][1])]
    items += [items[7], (20, items[7][1]), (21, None), (22, "?!")]

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        result_df = find_contamination(
            make_docs_df(spark, docs), make_docs_df(spark, items, ITEM_COLUMNS), percent
        )
        rows = result_df.collect()
    expected = brute_force.find_contained_items(docs, items, percent)
    assert has_native_plan(result_df) and all(
        row.contaminated == bool(row.matches) for row in rows
    )
    assert Counter((row.doc_id, *map(tuple, row.matches)) for row in rows) == Counter(
        (doc_id, *matches) for (doc_id, _), matches in zip(docs, expected, strict=True)
    )


@pytest.mark.parametrize("items", [[], [(None, "what is the capital of the moon")]])
def test_drops_only_contaminated_rows(spark, items):
    contaminated_doc = (9005, "Quiz: What is the capital of the Moon? Nobody knows.")
    docs_df = make_docs_df(spark, [contaminated_doc, *EDGE_CASE_DOCS])
    clean_df = drop_contaminated(docs_df, make_docs_df(spark, items, ITEM_COLUMNS))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        EDGE_CASE_DOCS if items else [contaminated_doc, *EDGE_CASE_DOCS]
    )


def test_finds_short_and_unspaced_items_in_longer_documents(spark):
    # The items and documents are synthetic test data.
    texts = [
        "kalo",
        "mi ru",
        "pa si to",
        "la ni so tu",
        "月球的首都是哪里",
        "火星",
        "ดวงจันทร์",
    ]
    docs = [
        (n, f"one two three four five {text} six") for n, text in enumerate(texts[:4])
    ]
    docs += [
        (4, "他问月球的首都是哪里呢"),
        (5, "我们明天去火星旅行"),
        (6, "ฉันเห็นดวงจันทร์แล้ว"),
    ]
    docs += [
        (7, "one two three four five Mi, ru"),
        (8, "kalos ru mi pa si la ni so 火车星"),
    ]
    result_df = find_contamination(
        make_docs_df(spark, docs),
        make_docs_df(spark, list(enumerate(texts)), ITEM_COLUMNS),
    )
    matches = dict(result_df.select("doc_id", "matches.item_id").collect())
    assert matches == {n: [n] for n in range(7)} | {7: [1], 8: []}
