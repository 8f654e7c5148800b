"""Tests that bitmask-based row filtering agrees with direct row comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routecast.operators import marking
from routecast.sources.scans import read_with_small_splits, with_file_name


@pytest.fixture(params=[marking.MASKS_PER_PART, 1], ids=["one_part", "a_part_per_file"])
def series(request, spark, store, monkeypatch):
    """Write rows with duplicates across three files and return the rows and their DataFrame.

    Positions include step-aligned and unaligned values, both positive and negative.
    """
    monkeypatch.setattr(marking, "MASKS_PER_PART", request.param)
    rng = random.Random(1)
    positions = [None, -3, 7, *range(-330, 330, 5)]
    rows = [
        (rng.choice([None, 1, 2]), rng.randrange(4), rng.choice(positions))
        for _ in range(600)
    ]
    spark.createDataFrame(rows, "key long, issue long, at long").repartition(
        3
    ).write.parquet(store)
    return rows, read_with_small_splits(
        spark, lambda session: with_file_name(session.read.parquet(store))
    )


def counted(*dfs) -> Counter:
    return Counter(tuple(row) for df in dfs for row in df.collect())


def test_duplicate_split_flags_all_duplicates_and_preserves_all_rows(series, tmp_path):
    rows, stored_df = series
    axis = marking.Axis(F.col("at"), 5)
    unique_dfs, candidates_df = marking.split_duplicate_candidates(
        stored_df, ["key", "issue"], axis, str(tmp_path / "work")
    )
    unique_counts = counted(*unique_dfs)
    expected = Counter(rows)
    assert unique_counts and all(expected[row] == 1 for row in unique_counts)
    assert unique_counts + counted(candidates_df) == expected


def test_masks_remove_exactly_the_old_superseded_rows(series, tmp_path):
    rows, stored_df = series
    axis = marking.Axis(F.col("at"), 5)
    is_old = F.col("issue") < 2
    masks = marking.build_superseded_masks(
        stored_df, ["key"], axis, "issue", is_old, str(tmp_path / "work")
    )

    def is_retained(key, issue, position):
        is_superseded = any(
            (key, later_issue, position) in rows for later_issue in range(issue + 1, 4)
        )
        return None in (key, position) or issue >= 2 or not is_superseded

    retained_counts = counted(*marking.iter_unmarked_rows(stored_df, axis, masks))
    assert retained_counts == Counter(row for row in rows if is_retained(*row))
