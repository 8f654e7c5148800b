"""Document keys, and helpers that join results back to documents without needlessly shuffling text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint

# Composite key that identifies a document even if its id is null or shared with a different text.
KEY = ["id", "text_hash"]

# Replaces null ids, so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Broadcasting up to this size is cheaper than shuffling the corpus text.
MAX_BROADCAST_BYTES = 32 * 2**20


def document_id() -> Column:
    """Return the ``id`` column of ``KEY``, with nulls replaced by the sentinel."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
        "id"
    )


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Return ``KEY``, ``text`` and ``row``, a struct of the input columns that avoids name collisions."""
    text = F.col("text").cast("string")
    return docs_df.select(
        document_id(),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table of fixed-width rows before joining it with document text.

    The rows are counted, and broadcast up to ``MAX_BROADCAST_BYTES``; larger tables use a sort-merge join.
    """
    return broadcast_if_small(checkpoint(df), MAX_BROADCAST_BYTES)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``KEY`` is not in ``excluded_df``."""
    return (
        with_document_key(docs_df)
        .join(prepare_lookup(excluded_df.select(KEY)), KEY, "left_anti")
        .select("row.*")
    )
