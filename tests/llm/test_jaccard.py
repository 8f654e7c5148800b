"""Tests that the Jaccard similarity join matches an all-pairs comparison."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from routecast.llm.hashing import word_hashes
from routecast.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.builders import setting
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    apply_random_edits,
    make_docs_df,
    generate_random_text,
)


def generate_near_duplicate_docs():
    """Generate dense and sparse clusters, an edit chain, a shared passage and borderline pairs."""
    rng = random.Random(1)
    texts = []
    for n_words, n_copies, max_edits in [
        (300, 60, 2),
        (200, 60, 8),
        (40, 30, 2),
        (9, 8, 1),
    ]:
        original = generate_random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    texts.append(generate_random_text(rng, 150))
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = generate_random_text(rng, 60)
    texts += [
        f"{passage} {generate_random_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    for n_shingles in (5, 10, 100):
        words = generate_random_text(rng, n_shingles + 4).split()
        texts += [
            " ".join(words[start:]) for start in (0, n_shingles // 5, n_shingles // 2)
        ]
    texts += [generate_random_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    texts += [
        long_text := generate_random_text(rng, 60_000),
        apply_random_edits(rng, long_text, 50),
        "A b",
        "a\tB",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[7]),
        (7, generate_random_text(rng, 300)),
        *EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize(
    "percent, width, members_per_block, threshold",
    [(80, 5, 8, "-1"), (55, 2, 512, "10m")],
)
def test_clusters_and_neighbour_counts_match_brute_force(
    spark, percent, width, members_per_block, threshold
):
    docs = generate_near_duplicate_docs()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        clusters_df = cluster_near_duplicates(
            make_docs_df(spark, docs), percent, width, True, members_per_block
        )
        assert collect_multiset(clusters_df) == Counter(
            brute_force.find_near_duplicate_clusters(docs, percent, width)
        )


def test_keeps_one_row_per_cluster(spark):
    docs = generate_near_duplicate_docs()
    docs_df = make_docs_df(spark, docs)
    deduped_df = drop_near_duplicates(docs_df)
    clusters = brute_force.find_near_duplicate_clusters(docs)
    expected = {
        doc
        for doc, (*_, cluster_id, _) in zip(docs, clusters, strict=True)
        if doc[0] == cluster_id
    }
    assert deduped_df.dtypes == docs_df.dtypes and collect_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter(expected)


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaaaaaaaAb\x00é \n", k=length)) for length in range(900)
    ]
    pairs = {
        (word.replace("A", "a"), word_hash)
        for text, hashes in zip(texts, word_hashes(pa.array(texts)), strict=True)
        for word, word_hash in zip(
            brute_force.words(text), hashes.tolist(), strict=True
        )
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
