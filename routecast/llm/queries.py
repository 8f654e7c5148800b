"""Queries that run each corpus operator on a full table from an input folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import new_scratch_path
from routecast.llm.decontamination import find_contamination
from routecast.llm.expressions import count_where
from routecast.llm.html_text import extract_main_text
from routecast.llm.jaccard import cluster_near_duplicates
from routecast.llm.language import identify_languages, train_language_model
from routecast.llm.line_dedup import dedupe_lines
from routecast.llm.packing import plan_batches
from routecast.llm.personal_data import find_personal_data
from routecast.llm.personal_data_rules import DETECTORS
from routecast.llm.quality import evaluate_quality
from routecast.llm.secret_scan import BASE_RULES, RULES, BlobLedger
from routecast.llm.tokens import Tokenizer
from routecast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

# The ``build_toxicity_model`` categories that cause a document to be rejected.
REJECT_CATEGORIES = ["toxic"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``certain``."""
    pii_df = find_personal_data(read_table(spark, folder, "documents"))
    kinds = [detector.kind for detector in DETECTORS if detector.certain]
    certain_spans = F.filter("spans", lambda span: span.certain)
    return pii_df.select("doc_id", *_span_digest(F.col("spans"), certain_spans, kinds))


def length_bucketed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a bucket, batch and slot to every sequence of every document."""
    return plan_batches(read_table(spark, folder, "documents"), Tokenizer())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_spans(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches.

    Pass the ``ledger`` path from a previous run to scan only new texts.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scanned_df = BlobLedger(spark, ledger or new_scratch_path(spark)).scan(docs)
    kinds = F.lit([rule.kind for rule in RULES])
    base_kinds = [rule.kind for rule in BASE_RULES]

    def to_sortable_span(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, F.array_position(kinds, span.kind), end, kind)

    spans = F.sort_array(F.transform("secrets", to_sortable_span))
    base_spans = F.filter(spans, lambda span: span.kind.isin(base_kinds))
    return scanned_df.select("doc_id", *_span_digest(spans, base_spans, base_kinds))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and comma-separated ids."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        "containment",
        F.size("matches").cast("bigint").alias("n_items"),
        F.concat_ws(",", F.col("matches.item_id").cast("array<string>")).alias("items"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its ``rejected`` flag."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_toxicity(docs, build_toxicity_model(docs, labels), REJECT_CATEGORIES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality measures and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).drop("rejected_by")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of lines that appeared earlier in the corpus from each document's text."""
    return dedupe_lines(read_table(spark, folder, "documents"))


QUERIES = (
    personal_data_spans,
    length_bucketed_batches,
    near_duplicate_classes,
    page_main_text,
    document_languages,
    secret_spans,
    benchmark_contamination,
    toxicity_scores,
    quality_verdicts,
    deduplicated_lines,
)


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier chain on two labels: spam (low ``quality``), then ``toxic``."""
    category_labels = labels.select(
        "doc_id", (1 - F.col("quality")).alias("spam"), "toxic"
    )
    return train_toxicity_model(docs, category_labels, ["spam", "toxic"])


def _span_digest(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialise_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.concat_ws(",", formatted)

    def count_kind(kind: str) -> Column:
        return count_where(base_spans, lambda span: span.kind == kind).alias(
            f"n_{kind}"
        )

    digest = F.sha2(serialise_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_kind, kinds), digest, serialise_spans(spans).alias("spans")]
