"""Tests that length buckets are optimal and batches contain every token exactly once."""

import itertools
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from routecast.llm.packing import (
    BatchShape,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)
from routecast.llm.tokens import Tokenizer
from tests.builders import setting
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_docs_df,
    generate_random_text,
)

BATCH_SHAPE = BatchShape(max_length=64, n_buckets=4, token_budget=300)
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=9
)


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_boundaries_minimise_padding(histogram, n_buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    candidates = itertools.combinations_with_replacement(histogram, n_buckets - 1)
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert total_padded_length(boundaries) == min(
        total_padded_length((*lower, max(histogram))) for lower in candidates
    )


def test_packing_round_trips_every_document(spark):
    rng, tokenizer = random.Random(1), Tokenizer()
    fragments = [*"word 's 12 é 😀 — 。 !? <|endoftext|>".split(), *"    \n\t  　\x85"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(90)))) for n in range(400)
    ]
    rows += [(-1, generate_random_text(rng, 20_000)), *EDGE_CASE_DOCS]
    docs_df = make_docs_df(spark, rows)
    plan_df = plan_batches(docs_df, tokenizer, BATCH_SHAPE)
    batches = {
        row.batch_id: row
        for row in fill_batches(docs_df, plan_df, tokenizer, -1).collect()
    }
    assert sorted(batches) == list(range(len(batches)))

    encode = tokenizer.encoding().encode_ordinary
    sequences = plan_df.collect()
    expected = Counter(
        (doc_id, start, *token_ids[start : start + BATCH_SHAPE.max_length])
        for doc_id, token_ids in ((doc_id, encode(text or "")) for doc_id, text in rows)
        for start in range(0, max(len(token_ids), 1), BATCH_SHAPE.max_length)
    )
    unpacked = Counter()
    batch_sizes_by_bucket = defaultdict(Counter)
    for row in sequences:
        tokens = batches[row.batch_id].tokens[row.slot] if row.n_tokens else []
        unpacked[row.doc_id, row.first_token, *tokens[: row.n_tokens]] += 1
        if row.n_tokens:
            assert tokens[row.n_tokens :] == [-1] * (row.padded_length - row.n_tokens)
            batch_sizes_by_bucket[row.padded_length][row.batch_id] += 1
    assert unpacked == expected and len(batch_sizes_by_bucket) == BATCH_SHAPE.n_buckets
    for length, batch_sizes in batch_sizes_by_bucket.items():
        *full_sizes, last_size = (
            batch_sizes[batch_id] for batch_id in sorted(batch_sizes)
        )
        assert (
            set(full_sizes) == {BATCH_SHAPE.token_budget // length}
            and last_size * length <= BATCH_SHAPE.token_budget
        )

    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert collect_multiset(
            plan_batches(docs_df.repartition(2), tokenizer, BATCH_SHAPE)
        ) == Counter(sequences)
