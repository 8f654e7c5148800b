"""Personal data (PII) detection by weak supervision, using labeler votes instead of labelled text."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.llm.expressions import bind_once, mask_spans, matches, text_or_empty
from routecast.llm.personal_data_rules import (
    DETECTORS,
    KINDS,
    LABELERS,
    SHAPE_FEATURES,
    Detector,
)
from routecast.llm.weak_labels import (
    estimate_reliabilities,
    fit_to_soft_labels,
    posterior,
)

MIN_PROBABILITY = 0.6
MASK = "[redacted]"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the weights of the classifier trained from them.

    The weights correspond to the ``LABELERS`` votes, the ``SHAPE_FEATURES`` and the ``KINDS``.
    """

    reliabilities: dict[str, float]
    signal_weights: list[float]
    kind_weights: list[float]

    def probability(self, proposal: Column) -> Column:
        """Return the probability that a proposed span is personal data."""
        terms = F.zip_with(
            proposal.signals, F.lit(self.signal_weights), lambda x, w: x * w
        )
        logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return 1 / (1 + F.exp(-logit - F.lit(self.kind_weights)[proposal.kind]))

    def spans(self, proposals: Column, min_probability: float) -> Column:
        """Return the proposals that are certain or supported by both the votes and the classifier."""

        def has_support(proposal: Column) -> Column:
            votes = F.slice(proposal.signals, 1, len(LABELERS))
            return proposal.certain | (
                F.aggregate(votes, F.lit(0), lambda acc, vote: acc + vote) > 0
            )

        def classify(proposal: Column) -> Column:
            return F.struct(
                F.lit(KINDS)[proposal.kind].alias("kind"),
                *(proposal[name].alias(name) for name in ("start", "end", "certain")),
                self.probability(proposal).alias("probability"),
            )

        spans = F.transform(F.sort_array(F.filter(proposals, has_support)), classify)
        return F.filter(
            spans, lambda span: span.certain | (span.probability >= min_probability)
        )


def find_personal_data(
    docs: DataFrame,
    model: SpanModel | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and each text's personal data ``spans``, sorted by kind and position.

    A span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``probability`` and
    a ``certain`` flag. Well-formed email and IP addresses, card numbers and international phone
    numbers are certain and always reported. Other proposals need more positive than negative votes
    and a classifier score of at least ``min_probability``. Spans from different detectors may
    overlap. If no ``model`` is given, one is trained on all of ``docs``. No text is shuffled.

    Null and empty texts have no spans. Every input row produces one output row, including
    duplicates and rows without an id. Other columns are ignored, and empty input produces no rows.
    """
    proposals_df = _generate_proposals(docs)
    if model is None:
        proposals_df = checkpoint(proposals_df)
        model = _fit_span_model(proposals_df)
    spans = model.spans(F.col("proposals"), min_probability)
    return proposals_df.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    model: SpanModel,
    mask: str = MASK,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects with ``mask``. Null texts stay null."""
    spans = model.spans(bind_once(text_or_empty(), _run_detectors), min_probability)
    return docs.withColumn("text", mask_spans(F.col("text"), spans, mask))


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train a model from the votes on all proposals in ``docs``, for these or other documents."""
    return _fit_span_model(_generate_proposals(docs))


def _fit_span_model(proposals_df: DataFrame) -> SpanModel:
    """Fit the model on the driver from the counts of each distinct signal pattern.

    The number of patterns collected is bounded by the rules, not by the corpus size.
    """
    patterns = sorted(
        proposals_df.select(F.inline("proposals"))
        .groupBy("kind", "signals")
        .count()
        .collect()
    )
    n_signals = len(LABELERS) + len(SHAPE_FEATURES)
    signals = np.array([row.signals for row in patterns], float).reshape(-1, n_signals)
    one_hot_kinds = np.eye(len(KINDS))[[row.kind for row in patterns]]
    counts = np.array([row["count"] for row in patterns], float)

    votes = signals[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = posterior(votes, reliabilities)
    sample_weights = counts * votes.any(axis=1)
    weights = fit_to_soft_labels(
        np.hstack([signals, one_hot_kinds]), soft_labels, sample_weights
    ).tolist()
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist(), strict=True))
    return SpanModel(reliability_by_labeler, weights[:n_signals], weights[n_signals:])


def _generate_proposals(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", bind_once(text_or_empty(), _run_detectors).alias("proposals")
    )


def _run_detectors(text: Column) -> Column:
    """Return all detectors' proposals, evaluating each distinct ``needs`` prefilter only once."""
    groups = []
    for prefilter in dict.fromkeys(detector.needs for detector in DETECTORS):
        proposals = (
            _run_detector(detector, text)
            for detector in DETECTORS
            if detector.needs == prefilter
        )
        groups.append(
            F.when(text.rlike(prefilter), F.concat(*proposals)).otherwise(F.array())
        )
    return F.concat(*groups)


def _run_detector(detector: Detector, text: Column) -> Column:
    """Return one detector's proposals, each with its votes and shape features as ``signals``."""

    def build_proposal(match: Column) -> Column:
        votes = (labeler(detector, match) for labeler in LABELERS.values())
        shape_features = (
            feature(match).cast("int") for feature in SHAPE_FEATURES.values()
        )
        is_valid = detector.check(match.value) if detector.check else F.lit(True)
        return F.struct(
            F.lit(KINDS.index(detector.kind)).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            (is_valid if detector.certain else F.lit(False)).alias("certain"),
            F.array(*votes, *shape_features).cast("array<tinyint>").alias("signals"),
        )

    candidates = matches(text, detector.pattern)
    return F.transform(
        F.filter(candidates, lambda m: m.value.rlike(detector.plausible)),
        build_proposal,
    )
