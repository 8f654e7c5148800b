"""Turn raw documents into training batches: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the output of the previous stage, and the input directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
Documents that are null or have no words pass every stage, rows without an id get no special
handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from routecast.cluster import new_scratch_path
from routecast.llm.decontamination import drop_contaminated
from routecast.llm.jaccard import drop_near_duplicates
from routecast.llm.line_dedup import drop_repeated_lines
from routecast.llm.packing import plan_batches
from routecast.llm.queries import REJECT_CATEGORIES, read_table, build_toxicity_model
from routecast.llm.tokens import Tokenizer
from routecast.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on their labels, if there are any."""
    return drop_toxic(
        docs,
        build_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        REJECT_CATEGORIES,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, drop documents left without words, and recompute ``n_chars``."""
    return drop_repeated_lines(docs, length_column="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents' tokens to batches, with one row per sequence."""
    return plan_batches(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
