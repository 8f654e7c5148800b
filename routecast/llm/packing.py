"""Length-bucketed training batches with minimal padding for a given number of buckets."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, prepare_lookup_table
from routecast.llm.frames import KEY, document_id, with_document_key
from routecast.llm.tokens import Tokenizer
from routecast.operators.joins import splittable_join

# Buckets are numbered in shards of at most roughly this many sequences, with many shards per task.
ROWS_PER_SHARD = 100_000
_SHARDS_PER_PARTITION = 16

# Salting spreads the sequences of a heavily duplicated row across this many tasks.
_COPY_SALTS = 256


@dataclass(frozen=True)
class BatchShape:
    """Maximum sequence length, number of buckets, and token budget per batch including padding."""

    max_length: int = 2_048
    n_buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.n_buckets < 1:
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit a batch"
            )


DEFAULT_SHAPE = BatchShape()


def plan_batches(
    docs: DataFrame, tokenizer: Tokenizer, shape: BatchShape = DEFAULT_SHAPE
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Documents are split into sequences of ``shape.max_length`` and a remainder, without truncation.
    The columns are ``doc_id``, ``text_hash``, the sequence's ``first_token`` and ``n_tokens``, its
    ``bucket`` and ``padded_length``, and its ``batch_id`` and ``slot``. Every batch in a bucket is
    full except the last. Sequences are assigned in hash order, which mixes sources and is
    independent of the partitioning. Only lengths are shuffled, never texts.

    A null or empty text produces one row with zero tokens and a null bucket and batch. Duplicate
    rows and rows without an id are packed like any other. Other columns are ignored, and empty
    input produces no rows.
    """
    total = F.col("total")
    token_count = tokenizer.count(F.col("text"))
    lengths_df = with_document_key(docs).select(
        "row.doc_id", "text_hash", token_count.alias("total")
    )
    start_offsets = F.sequence(
        F.lit(0), F.greatest(total - 1, F.lit(0)), F.lit(shape.max_length)
    )
    sequences_df = (
        checkpoint(lengths_df)
        .withColumn("first_token", F.explode(start_offsets))
        .withColumn(
            "n_tokens", F.least(total - F.col("first_token"), F.lit(shape.max_length))
        )
        .drop("total")
    )
    non_empty_df = sequences_df.filter("n_tokens > 0")
    # Safe to collect: the histogram has at most max_length rows, regardless of corpus size.
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    batched_df = _assign_batches(non_empty_df, histogram or {1: 0}, shape)
    return batched_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build each ``batch_id`` in a plan, with padded ``tokens`` and ``lengths`` in slot order."""
    salt = F.pmod("batch_id", F.lit(_COPY_SALTS))
    by_document = plan.filter("n_tokens > 0").groupBy(document_id(), "text_hash", salt)
    chunks_df = by_document.agg(F.collect_list(F.struct(*plan.columns)).alias("pieces"))
    texts_df = with_document_key(docs).select(*KEY, "text").dropDuplicates(KEY)
    encoded_df = texts_df.select(*KEY, tokenizer.ids(F.col("text")).alias("ids"))

    def build_padded_sequence(chunk: Column) -> Column:
        length = chunk.n_tokens.cast("int")
        padding = F.array_repeat(F.lit(pad_id), chunk.padded_length - length)
        tokens = F.concat(
            F.slice("ids", chunk.first_token.cast("int") + 1, length), padding
        )
        sequence = F.struct(chunk.slot, length.alias("length"), tokens.alias("tokens"))
        return F.struct(chunk.batch_id.alias("batch_id"), sequence.alias("sequence"))

    return (
        splittable_join(chunks_df, encoded_df, KEY)
        .select(F.inline(F.transform("pieces", build_padded_sequence)))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("sequence")).alias("batch"))
        .selectExpr("batch_id", "batch.tokens AS tokens", "batch.length AS lengths")
    )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending bucket lengths that minimise padding for a length histogram.

    Uses dynamic programming: ``cost[j]`` is the minimum token count, including padding, for the
    ``j`` shortest lengths. Each pass allows one more bucket and tries every lower bound for it.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.concatenate([[0], lengths * cumulative_counts[1:]])
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        best_split = np.zeros(len(cost), np.intp)
        previous_cost = cost.copy()
        for end in range(1, len(cost)):
            split_costs = previous_cost[:end] + lengths[end - 1] * (
                cumulative_counts[end] - cumulative_counts[:end]
            )
            best_split[end] = split_costs.argmin()
            cost[end] = split_costs[best_split[end]]
        backpointers.append(best_split)

    ends = [len(lengths)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _assign_batches(
    sequences_df: DataFrame, histogram: Mapping[int, int], shape: BatchShape
) -> DataFrame:
    """Assign batches and slots, sharding by hash range so that no task processes a whole bucket."""
    boundaries = optimal_boundaries(histogram, shape.n_buckets)
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    n_partitions = int(
        sequences_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_size = np.clip(
        bucket_sizes.sum() / (n_partitions * _SHARDS_PER_PARTITION), 1, ROWS_PER_SHARD
    )
    n_shards = F.lit([math.ceil(size / shard_size) for size in bucket_sizes])

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda length: length < F.col("n_tokens"))
    )
    sort_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "text_hash", "first_token"), 32
    )
    sharded_df = sequences_df.withColumns(
        {"bucket": bucket, "draw": sort_hash}
    ).withColumn("shard", F.shiftright(F.col("draw") * n_shards[F.col("bucket")], 32))
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard"))
    counts_df = sharded_df.groupBy("bucket", "shard").count()
    offsets_df = counts_df.select(
        "bucket", "shard", (running_total - F.col("count")).alias("offset")
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "draw", *sequences_df.columns
    )
    return (
        sharded_df.withColumn("place", F.row_number().over(shard_window) - 1)
        .join(prepare_lookup_table(offsets_df), ["bucket", "shard"])
        .withColumn("padded_length", F.lit(boundaries)[F.col("bucket")])
        .withColumn("per_batch", F.expr(f"{shape.token_budget} div padded_length"))
        .withColumn(
            "first_batch",
            F.lit(_first_batch_ids(boundaries, bucket_sizes, shape))[F.col("bucket")],
        )
        .selectExpr(
            *sequences_df.columns,
            "bucket",
            "padded_length",
            "first_batch + (offset + place) div per_batch AS batch_id",
            "int((offset + place) % per_batch) AS slot",
        )
    )


def _first_batch_ids(
    boundaries: list[int], bucket_sizes: np.ndarray, shape: BatchShape
) -> list[int]:
    """Return the id of each bucket's first batch, keeping ids contiguous across buckets."""
    n_batches = np.ceil(
        bucket_sizes / (shape.token_budget // np.array(boundaries))
    ).astype(np.int64)
    return (np.cumsum(n_batches) - n_batches).tolist()
