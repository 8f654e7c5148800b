"""Tests for deduplicating repeated runs of lines."""

import random
from collections import Counter
from dataclasses import astuple

import pytest

from routecast.llm.line_dedup import RunThreshold, dedupe_lines, drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_docs_df,
    has_native_plan,
    generate_random_text,
)


@pytest.mark.parametrize(
    "min_run", [RunThreshold(), RunThreshold(1, 1), RunThreshold(5, 70)]
)
def test_winnowing_matches_brute_force(spark, min_run):
    rng = random.Random(1)
    common_lines = [
        generate_random_text(rng, length) for length in (1, 2, 5, 24, 26, 49, 50, 80)
    ] + ["", " \r"]
    texts = []
    for _ in range(150):
        lines = [
            rng.choice(
                [
                    *common_lines,
                    generate_random_text(rng, 3),
                    generate_random_text(rng, 60),
                ]
            )
            + rng.choice(["", " "])
            for _ in range(rng.randrange(10))
        ]
        source_lines = rng.choice(texts or [""]).split("\n")
        copied_lines = source_lines[rng.randrange(4) : rng.randrange(12)]
        texts.append("\n".join(lines[:3] + copied_lines + lines[3:]))
    texts += [
        "again\n" * 5_000,
        "\n".join(generate_random_text(rng, 2) for _ in range(5_000)),
    ]
    texts.append(texts[-1])

    result_df = dedupe_lines(
        make_docs_df(spark, list(enumerate(texts))).repartition(3), min_run
    )
    expected = brute_force.remove_repeated_runs(texts, min_run.lines, min_run.words)
    assert has_native_plan(result_df)
    assert collect_multiset(result_df) == Counter(
        (doc_id, *row) for doc_id, row in enumerate(expected)
    )


@pytest.mark.parametrize(
    "min_run", [RunThreshold(), RunThreshold(2, 9), RunThreshold(within_lines=False)]
)
def test_sentence_dedup_matches_brute_force(spark, min_run):
    rng, texts = random.Random(2), []
    separators = [". ", ". ", "? ", "!  ", " ", ".\t", ".\n", ". \r\n\n "]
    for _ in range(150):
        lengths = rng.choices([1, 2, 5, 12, 25, 50], k=rng.randrange(15))
        base_text = "".join(
            generate_random_text(rng, n).capitalize() + rng.choice(separators)
            for n in lengths
        )
        source_text = rng.choice([*texts, base_text])
        offset = rng.randrange(len(base_text) + 1)
        texts.append(
            base_text[:offset]
            + source_text[rng.randrange(200) : rng.randrange(1500)]
            + base_text[offset:]
        )
    texts += ["Again. " * 3_000, "É " * 3_000]

    result_df = dedupe_lines(
        make_docs_df(spark, list(enumerate(texts))).repartition(3), min_run
    )
    expected = brute_force.remove_repeated_runs(texts, *astuple(min_run))
    assert collect_multiset(result_df) == Counter(
        (doc_id, *row) for doc_id, row in enumerate(expected)
    )


def test_removes_inline_duplicate_passage_unless_below_threshold(spark):
    rng = random.Random(3)
    passage = " ".join(
        f"{generate_random_text(rng, 10).capitalize()}." for _ in range(5)
    )
    original = f"Intro. {passage}"
    partial_copy = f"as in {passage[passage.index('. ') + 2 :]} and so on"
    docs_df = make_docs_df(
        spark, [(1, original), (2, f"title\nmy own {passage} words"), (3, partial_copy)]
    )
    assert collect_multiset(dedupe_lines(docs_df)) == Counter(
        [
            (1, original, 0, 0),
            (2, "title\nmy own words", 0, len(passage) + 1),
            (3, partial_copy, 0, 0),
        ]
    )


def test_removes_fifty_word_duplicates_regardless_of_sentence_and_line_breaks(spark):
    words = generate_random_text(random.Random(4), 120).split()
    words[29::30] = [f"{word}." for word in words[29::30]]
    original = " ".join(words)
    partial_copy = f"my own {' '.join(words[15:64])} words"
    passages = [
        separator.join(words[start : start + 50])
        for start in range(0, 71, 7)
        for separator in " \n"
    ]
    duplicates = [
        (n, f"own{n} {passage} end{n}") for n, passage in enumerate(passages, 3)
    ]
    expected = [
        (
            (n, f"own{n} end{n}", 0, len(passage) + 1)
            if " " in passage
            else (n, f"own{n} \nend{n}", 48, len(passage))
        )
        for n, passage in enumerate(passages, 3)
    ]
    result_df = dedupe_lines(
        make_docs_df(spark, [(1, original), (2, partial_copy), *duplicates])
    )
    assert collect_multiset(result_df) == Counter(
        [(1, original, 0, 0), (2, partial_copy, 0, 0), *expected]
    )


def test_edge_case_rows_are_unchanged(spark):
    assert collect_multiset(
        dedupe_lines(make_docs_df(spark, EDGE_CASE_DOCS))
    ) == Counter((*row, 0, 0) for row in EDGE_CASE_DOCS)


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    run = "one\ntwo\nthree"
    rows = [
        (1, run),
        (1, run),
        (2, run),
        (3, f"own\n{run}"),
        (None, f"{run}\nlast"),
        (4, None),
    ]
    docs_df = make_docs_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduped_df = drop_repeated_lines(docs_df, length_column="n_chars")
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text", "n_chars") == Counter(
        [(1, run, -1), (1, run, -1), (3, "own", 3), (None, "last", 4), (4, None, -1)]
    )
