"""Multi-label toxicity classification using a classifier chain over word and stem features."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.llm.classifier_chain import (
    LinkWeights,
    Occurrences,
    fit_chain,
    predict_chain,
)
from routecast.llm.frames import prepare_lookup
from routecast.llm.hashing import (
    WHITESPACE_BYTE_CLASSES,
    to_arrow_lists,
    distinct,
    locate,
    word_hashes,
)

SAMPLE_ROWS = 20_000
MAX_FEATURES = 8_000
FOLDS = 3
THRESHOLD = 0.5

# A feature's minimum positive document count, and minimum ratio of positive to negative rate.
MIN_SUPPORT, MIN_LIFT = 3, 16.0

# Word prefixes of these byte lengths are also used as features, so that inflected forms match.
STEM_BYTES = 4, 6, 8

# Runs of punctuation are tokenized as separate words.
_BYTE_CLASSES = WHITESPACE_BYTE_CLASSES + np.isin(
    np.arange(256), list(string.punctuation.encode())
)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier chain over ``categories``, with weights ``links`` and a hashed ``vocabulary``."""

    categories: Sequence[str]
    vocabulary: np.ndarray
    links: list[LinkWeights]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities for the full text; 0 if it has no words."""

        @F.arrow_udf(", ".join(f"`{category}` double" for category in self.categories))
        def predict(texts: pa.Array) -> pa.Array:
            feature_indices, has_words = [], []
            for features in _extract_features(texts):
                feature_indices.append(locate(features, self.vocabulary)[1])
                has_words.append(len(features) > 0)
            scores = (
                predict_chain(self.links, Occurrences.of(feature_indices)).T * has_words
            )
            return pa.StructArray.from_arrays(list(scores), list(self.categories))

        return predict(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    reject_categories: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``p_<category>`` for each category, and ``rejected``, without a shuffle.

    A document is rejected if any of ``reject_categories`` (default: all) scores strictly above the
    threshold. Null texts and texts without words score 0. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    scores = F.col("scores")
    return docs.select(
        "doc_id", model.probabilities(F.col("text")).alias("scores")
    ).select(
        "doc_id",
        *(scores[category].alias(f"p_{category}") for category in model.categories),
        _any_above(scores, reject_categories or model.categories, threshold).alias(
            "rejected"
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    reject_categories: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, preserving all columns."""
    scores = model.probabilities(F.col("text"))
    return docs.filter(
        ~_any_above(scores, reject_categories or model.categories, threshold)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a classifier chain over ``categories``, in order, on at most ``sample_rows`` documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Null labels are treated as unknown, and
    conflicting labels resolve to positive. Labels with no matching document are ignored. Texts are
    deduplicated so that they cannot leak across folds. Spark selects at most ``max_features``
    predictive features; only their occurrences in the sample are collected to the driver to fit.
    """
    sample_df = _sample_training_data(docs, labels, categories, sample_rows)
    vocabulary, feature_mask = _select_features(
        sample_df, len(categories), max_features
    )

    @F.arrow_udf("array<bigint>")
    def index_features(texts: pa.Array) -> pa.Array:
        return to_arrow_lists(
            [locate(features, vocabulary)[1] for features in _extract_features(texts)]
        )

    features_df = sample_df.select(
        "text_hash", "fold", "labels", index_features("text").alias("features")
    )
    table = checkpoint(features_df).orderBy("text_hash").limit(sample_rows).toArrow()
    occurrences = Occurrences.of([row.values.to_numpy() for row in table["features"]])
    targets = np.array(table["labels"].to_pylist(), float).reshape(-1, len(categories))
    links, _ = fit_chain(occurrences, targets, table["fold"].to_numpy(), feature_mask)
    return ToxicityModel(list(categories), vocabulary, links)


def _any_above(scores: Column, categories: Sequence[str], threshold: float) -> Column:
    return (
        F.array_max(F.array(*(scores[category] for category in categories))) > threshold
    )


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct hashes of each text's lowercased words and their stems."""
    for start in range(0, len(texts), 256):
        lowercased = pc.utf8_lower(texts[start : start + 256])
        hashes_by_length = (
            word_hashes(lowercased, _BYTE_CLASSES, length)
            for length in (None, *STEM_BYTES)
        )
        for words, *prefixes in zip(*hashes_by_length, strict=True):
            stems = (~prefix[prefix != words] for prefix in prefixes)
            yield distinct(np.concatenate([words, *stems]).view(np.int64))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int
) -> DataFrame:
    """Sample labelled ids by lowest hash; return their distinct texts, ``labels`` and ``fold``."""
    label_cols = [f"label_{idx}" for idx in range(len(categories))]
    max_label_aggs = [F.max(name).alias(name) for name in label_cols]
    sampled_labels_df = (
        labels.select(
            "doc_id", *(F.col(category).cast("int") for category in categories)
        )
        .toDF("doc_id", *label_cols)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*max_label_aggs)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts_df = docs.filter("text IS NOT NULL").select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )
    return checkpoint(
        texts_df.join(prepare_lookup(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(*max_label_aggs)
        .select(
            F.xxhash64("text").alias("text_hash"),
            F.pmod(F.xxhash64("text"), F.lit(FOLDS)).alias("fold"),
            F.array(*label_cols).alias("labels"),
            "text",
        )
    )


def _select_features(
    sample_df: DataFrame, n_categories: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and a mask of usable features per category and held-out fold.

    Fold index ``FOLDS`` matches no rows, so holding it out gives the mask for the final models.
    """
    category_folds = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(FOLDS + 1)
    ]

    @F.arrow_udf("array<bigint>")
    def hash_features(texts: pa.Array) -> pa.Array:
        return to_arrow_lists(list(_extract_features(texts)))

    def count_label(label: int) -> Column:
        labels, folds = F.col("labels"), F.col("fold")
        return F.array(
            *(
                F.count_if((labels[c] == label) & (folds != f))
                for c, f in category_folds
            )
        )

    count_aggs = count_label(1).alias("positives"), count_label(0).alias("negatives")
    totals = sample_df.agg(*count_aggs).first()

    def compute_lift(idx: int) -> Column:
        positives = F.col("positives")[idx]
        negatives = F.col("negatives")[idx]
        class_ratio = (totals.negatives[idx] + 1) / max(totals.positives[idx], 1)
        lift = positives / (negatives + 0.5) * class_ratio
        return F.when(positives >= MIN_SUPPORT, lift).otherwise(0)

    selected_df = (
        sample_df.select(
            "fold", "labels", F.explode_outer(hash_features("text")).alias("feature")
        )
        .filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(*count_aggs)
        .select(
            "feature",
            F.array(*map(compute_lift, range(len(category_folds)))).alias("lifts"),
        )
        .filter(F.array_max("lifts") >= MIN_LIFT)
        .orderBy(F.array_max("lifts").desc(), "feature")
        .limit(max_features)
    )
    rows = sorted(selected_df.collect())
    lifts = np.array([row.lifts for row in rows]).reshape(
        len(rows), n_categories, FOLDS + 1
    )
    return np.array([row.feature for row in rows], np.int64), np.moveaxis(
        lifts >= MIN_LIFT, 0, -1
    )
