"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text
classification" (EACL 2017). Its confidence is calibrated on held-out text by temperature scaling.
"""

import itertools
import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.expressions import text_or_empty

UNDETERMINED = "und"
SUBWORD_LENGTHS = 2, 3, 4

# Each sampled document is represented by excerpts of these lengths, taken at random offsets.
EXCERPT_CHARS = 12, 30, 80, 250

_CHARS_PER_STEP = 2**14
_MIN_UPDATES = 5_000
_CALIBRATION_STRIDE = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Attributes:
        sample_rows: maximum number of labelled documents to sample, split evenly across languages.
        max_languages: maximum number of languages to train on, most frequent first.
        min_score: the calibrated probability below which a prediction is rejected.
    """

    sample_rows: int = 8_000
    max_languages: int = 512
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    min_score: float = 0.75


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated linear softmax classifier that predicts ``languages`` from subword embeddings.

    The logits of a text with n subwords are scaled by ``sharpness * n ** length_power``, because an
    average over more subwords is more reliable. Scores below ``threshold`` are rejected.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    threshold: float = 0.0

    def logits(self, text: str) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits and the subword count of the full text."""
        subword_ids = _hash_subwords(text, len(self.embeddings))
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(subword_ids), _CHARS_PER_STEP):
            chunk = self.embeddings.take(
                subword_ids[start : start + _CHARS_PER_STEP], axis=0
            )
            embedding_sum += np.ones(len(chunk), np.float32) @ chunk
        return embedding_sum / max(len(subword_ids), 1) @ self.weights, len(subword_ids)

    def calibrated(
        self, logits: np.ndarray, n_subwords: np.ndarray | int
    ) -> np.ndarray:
        """Return per-language probabilities, capping length scaling at the longest excerpt length."""
        capped_length = np.minimum(
            n_subwords, max(EXCERPT_CHARS) * len(SUBWORD_LENGTHS)
        )
        return _softmax(logits * self.sharpness * capped_length**self.length_power)

    def predict(self, text: str | None) -> dict:
        """Return the most likely language, its probability, and whether the prediction is rejected."""
        logits, n_subwords = self.logits(text or "")
        if not n_subwords or not self.languages:
            return {"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}
        probabilities = self.calibrated(logits, n_subwords)
        language = self.languages[probabilities.argmax()]
        score = float(probabilities.max())
        return {
            "lang_pred": language,
            "score": score,
            "rejected": score < self.threshold,
        }


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, its calibrated ``score`` and ``rejected``. Predictions use
    the full text and no other column. Rejected rows still report the most likely language, and
    ties are broken alphabetically.

    Null texts and texts without letters get ``und`` with a score of 0, as does every text if the
    model had no training data. Each input row produces one output row, including duplicates and
    rows with a null id. Empty input returns no rows.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(text.as_py()) for text in texts])

    predictions_df = docs_df.select(
        "doc_id", predict(text_or_empty()).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train on a bounded sample of rows with a non-null ``lang`` and at least one letter in ``text``.

    Texts are deduplicated, and a fifth of the sample is held out for calibration.
    """
    sample = _sample_excerpts(labelled_df, config)
    languages = sorted({language for language, _ in sample})
    language_counts = dict.fromkeys(languages, 0)
    train_set, calibration_set = [], []
    for language, excerpts in sample:
        language_counts[language] += 1
        split = (
            train_set
            if language_counts[language] % _CALIBRATION_STRIDE
            else calibration_set
        )
        split += [(excerpt, languages.index(language)) for excerpt in excerpts]
    return _calibrate(_fit_sgd(train_set, languages, config), calibration_set)


def _sample_excerpts(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, list[str]]]:
    @F.arrow_udf("array<string>")
    def extract_excerpts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_excerpts(text.as_py()) for text in texts], pa.list_(pa.string())
        )

    texts_df = labelled_df.select("lang", "text").filter(F.col("lang").isNotNull())
    counts_df = texts_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    top_languages = counts_df.limit(config.max_languages).collect()
    if not top_languages:
        return []
    languages, totals = (
        F.lit(list(values)) for values in zip(*top_languages, strict=True)
    )

    # Estimate each row's rank within its language, as if the rows were sorted by text hash.
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    expected_rank = hash_fraction * F.map_from_arrays(languages, totals)[F.col("lang")]
    sample_df = (
        texts_df.withColumn("place", expected_rank)
        .filter(F.col("place") < config.sample_rows / len(top_languages))
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("place", "lang", extract_excerpts(text_or_empty()).alias("excerpts"))
        .distinct()
        .orderBy("place", "lang")
        .limit(config.sample_rows)
    )
    return [(row.lang, row.excerpts) for row in sample_df.collect()]


def _extract_excerpts(text: str) -> list[str]:
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    starts = (rng.integers(max(len(text) - length, 0) + 1) for length in EXCERPT_CHARS)
    return [
        text[start : start + length]
        for start, length in zip(starts, EXCERPT_CHARS, strict=True)
    ]


def _hash_subwords(text: str, n_buckets: int) -> np.ndarray:
    """Hash character n-grams to embedding indices, treating each run of non-letters as one separator."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    symbols = (code_points * is_letter)[keep_mask]

    hashes = (symbols + 1) * _HASH_MULTIPLIER
    hashes_by_length = []
    for length in range(2, max(SUBWORD_LENGTHS) + 1):
        hashes = (
            (hashes[:-1] >> 7) + hashes[:-1] + symbols[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in SUBWORD_LENGTHS:
            hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> (33 - n_buckets.bit_length())


def _fit_sgd(
    examples: list[tuple[str, int]], languages: list[str], config: TrainingConfig
) -> LanguageModel:
    """Fit the model with SGD. Unseen subwords keep a zero embedding, which lowers the score."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (config.dimensions, len(languages))).astype(np.float32)
    subword_bags = []
    for text, label in examples:
        subword_ids, counts = np.unique(
            _hash_subwords(text, len(embeddings)), return_counts=True
        )
        if len(subword_ids):
            subword_bags.append(
                (subword_ids, (counts / counts.sum()).astype(np.float32), label)
            )

    epochs = max(config.epochs, math.ceil(_MIN_UPDATES / max(len(subword_bags), 1)))
    shuffled_indices = np.concatenate(
        [rng.permutation(len(subword_bags)) for _ in range(epochs)]
    )
    for step, index in enumerate(shuffled_indices):
        subword_ids, frequencies, label = subword_bags[index]
        vectors = embeddings.take(subword_ids, axis=0)
        mean_embedding = frequencies @ vectors
        gradient = _softmax(mean_embedding @ weights)
        gradient[label] -= 1
        gradient *= config.learning_rate * (1 - step / len(shuffled_indices))
        embeddings[subword_ids] = vectors - np.outer(frequencies, weights @ gradient)
        weights -= np.outer(mean_embedding, gradient)
    return LanguageModel(languages, embeddings, weights, threshold=config.min_score)


def _calibrate(model: LanguageModel, examples: list[tuple[str, int]]) -> LanguageModel:
    """Grid-search the temperature parameters that minimise cross-entropy on held-out examples."""
    scored = [(*model.logits(text), label) for text, label in examples]
    if not (scored := [example for example in scored if example[1]]):
        return model
    logits, n_subwords, labels = map(np.array, zip(*scored, strict=True))

    # Smooth the labels with one pseudo-count so that perfect accuracy does not lead to unbounded
    # confidence.
    targets = np.eye(len(model.languages))[labels] + 1 / (
        len(labels) * len(model.languages)
    )

    def cross_entropy(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.calibrated(logits, n_subwords[:, None]) + 1e-30)
        ).sum()

    grid = itertools.product(np.geomspace(0.01, 4, 27).tolist(), (0.0, 0.25, 0.5, 0.75))
    return min(
        (replace(model, sharpness=s, length_power=p) for s, p in grid),
        key=cross_entropy,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
