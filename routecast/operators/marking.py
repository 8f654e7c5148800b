"""Detection of duplicate and superseded rows in stored series without shuffling the rows.

Each series is encoded as a bitmap of 64-bit words with one bit per position, and only the words
are shuffled. The resulting bitmasks are broadcast and joined back to one chunk of files at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small
from routecast.sources.scans import FILE_NAME_COLUMN, read_with_small_splits

MASKS_PER_PART = 500_000

_BITS_PER_WORD = 64
_BYTES_PER_MASK = 64


class Axis(NamedTuple):
    """An integer ``position`` within a series and the typical ``step`` between positions.

    Results are exact for any position. One that is not aligned to the step just uses its own word.
    """

    position: Column
    step: int = 1

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``_word`` and ``_bit``, which together encode the position in the bitmap."""
        offset = F.pmod(self.position, F.lit(self.step * _BITS_PER_WORD))
        bit_index = F.coalesce(F.floor(offset / self.step), F.lit(0))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
        )
        return df.withColumns(
            {"_word": self.position - bit_index * self.step, "_bit": bit}
        )


def split_duplicate_candidates(
    df: DataFrame, series_keys: Sequence[str], axis: Axis, scratch_dir: str
) -> tuple[list[DataFrame], DataFrame]:
    """Split rows into those that are unique by series and position, and possible duplicates.

    Args:
        df: a file scan that includes ``FILE_NAME_COLUMN``.
        series_keys: the columns that identify a series. Nulls compare as equal.
        axis: the position of each row within its series.
        scratch_dir: an unused directory on shared storage.

    Returns:
        The unique rows, in chunks, and the duplicate candidates. Every input row appears in
        exactly one of them.
    """
    # Hash collisions between words only add a few false positives to the duplicate candidates.
    indexed_df = axis.locate(df).withColumn("_word", F.xxhash64(*series_keys, "_word"))
    bitmaps = indexed_df.groupBy(FILE_NAME_COLUMN, "_word").agg(
        F.count("*").alias("_n"),
        F.bit_or("_bit").alias("_any"),
        F.bit_xor("_bit").alias("_odd"),
    )
    word_window = Window.partitionBy("_word")
    occupied_bits = F.bit_or("_any").over(word_window)
    even_count_bits = occupied_bits.bitwiseXOR(F.bit_xor("_odd").over(word_window))
    # The counts match only if no position occurs more than twice; otherwise mark the whole word.
    counts_match = F.sum("_n").over(word_window) == F.bit_count(
        occupied_bits
    ) + F.bit_count(even_count_bits)
    mask = F.when(counts_match, even_count_bits).otherwise(occupied_bits).alias("_mask")
    masks = _write_masks(bitmaps.select(FILE_NAME_COLUMN, "_word", mask), scratch_dir)

    schema = df.drop(FILE_NAME_COLUMN).schema
    unique_chunks = []
    for chunk in _iter_marked_chunks(indexed_df, masks):
        duplicate_candidates = chunk.filter("_is_marked").select(*schema.names)
        duplicate_candidates.write.mode("append").parquet(f"{scratch_dir}/repeats")
        unique_chunks.append(chunk.filter("NOT _is_marked").select(*schema.names))
    return unique_chunks, read_with_small_splits(
        df.sparkSession,
        lambda spark: spark.read.schema(schema).parquet(f"{scratch_dir}/repeats"),
    )


def build_superseded_masks(
    df: DataFrame,
    series_keys: Sequence[str],
    axis: Axis,
    version: str,
    version_filter: Column,
    scratch_dir: str,
) -> DataFrame:
    """Build bitmasks of rows whose series and position also occur in a strictly later ``version``.

    Only versions matching ``version_filter`` are marked. See ``split_duplicate_candidates`` for
    the other arguments. The result includes the series and version columns and is the input to
    ``iter_unmarked_rows``.
    """
    word_keys = [*series_keys, "_word"]
    bitmaps = (
        axis.locate(df)
        .groupBy(FILE_NAME_COLUMN, *word_keys, version)
        .agg(F.bit_or("_bit").alias("_any"))
    )
    newest_first = Window.partitionBy(*word_keys).orderBy(F.desc(version))
    newer_bits = F.bit_or("_any").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    masks = (
        bitmaps.repartition(*word_keys)
        .groupBy(*word_keys, version)
        .agg(
            F.bit_or("_any").alias("_any"),
            F.collect_list(FILE_NAME_COLUMN).alias(FILE_NAME_COLUMN),
        )
        .withColumn("_mask", F.col("_any").bitwiseAND(newer_bits))
        .filter(version_filter)
        .select(
            F.explode(FILE_NAME_COLUMN).alias(FILE_NAME_COLUMN),
            *word_keys,
            version,
            "_mask",
        )
    )
    return _write_masks(masks, scratch_dir)


def iter_unmarked_rows(
    df: DataFrame, axis: Axis, masks: DataFrame
) -> Iterator[DataFrame]:
    """Yield chunks of rows that ``build_superseded_masks`` did not mark or that have a null key."""
    for chunk in _iter_marked_chunks(axis.locate(df), masks):
        yield chunk.filter("NOT _is_marked").select(*df.drop(FILE_NAME_COLUMN).columns)


def _write_masks(masks: DataFrame, scratch_dir: str) -> DataFrame:
    """Write and reload the non-zero masks, sorted by file name so each chunk reads only its own."""
    masks.filter("_mask <> 0").sort(FILE_NAME_COLUMN).write.parquet(
        f"{scratch_dir}/masks"
    )
    return masks.sparkSession.read.schema(masks.schema).parquet(f"{scratch_dir}/masks")


def _iter_marked_chunks(indexed_df: DataFrame, masks: DataFrame) -> Iterator[DataFrame]:
    """Yield all rows with an ``_is_marked`` flag, in file name ranges whose masks fit a broadcast.

    A single file whose masks exceed the broadcast limit falls back to a shuffle join.
    """
    boundaries, n_masks = [], 0
    # Collects only one name and count per file to the driver.
    for file_name, count in sorted(masks.groupBy(FILE_NAME_COLUMN).count().collect()):
        if n_masks and n_masks + count > MASKS_PER_PART:
            boundaries.append(file_name)
            n_masks = 0
        n_masks += count

    join_keys = masks.drop(FILE_NAME_COLUMN, "_mask").columns
    for start, end in pairwise(["", *boundaries, None]):
        in_chunk = F.col(FILE_NAME_COLUMN) >= start
        if end is not None:
            in_chunk &= F.col(FILE_NAME_COLUMN) < end
        chunk_masks = masks.filter(in_chunk).drop(FILE_NAME_COLUMN).distinct()
        lookup = broadcast_if_small(chunk_masks, MASKS_PER_PART * _BYTES_PER_MASK)
        joined = indexed_df.filter(in_chunk).join(lookup, join_keys, "left")
        yield joined.withColumn("_is_marked", F.expr("coalesce(_mask & _bit, 0) <> 0"))
