"""Tests for toxicity classifier chains. The insults and threats are made-up nonsense words."""

import random
from collections import Counter

import numpy as np

from routecast.llm.classifier_chain import Occurrences, fit_chain, predict_chain
from routecast.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_docs_df,
    generate_random_text,
)

INSULTS = ["blorg", "Zwerch", "quoxle", "vexnub"]
THREATS = ["grawlix", "fwump", "dreeb"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int"


def test_holdout_documents_are_classified_using_full_text(spark):
    rng, docs, labels = random.Random(1), [], []
    for doc_id in range(1200):
        has_insult = rng.random() < 0.2
        has_threat = has_insult and rng.random() < 0.5
        toxic_words = (
            rng.sample(INSULTS, 2) * has_insult + rng.sample(THREATS, 2) * has_threat
        )
        docs.append(
            (
                doc_id,
                "!, ".join(
                    [
                        generate_random_text(rng, rng.randrange(5, 80)),
                        *toxic_words,
                        "end",
                    ]
                ),
            )
        )
        labels.append((doc_id, int(has_insult), int(has_threat)))
    docs += [
        (-1, generate_random_text(rng, 100_000) + " BLORG quoxle"),
        *EDGE_CASE_DOCS,
    ]
    edge_case_labels = [
        labels[0],
        (1, None, None),
        (None, 1, 1),
        (777_777, 1, 1),
        (9001, 1, 0),
    ]
    docs_df = make_docs_df(spark, docs)
    train_labels_df = spark.createDataFrame(
        labels[:800] + edge_case_labels, LABELS_SCHEMA
    )
    model = train_toxicity_model(
        docs_df, train_labels_df, ["insult", "threat"], sample_rows=700
    )

    scored_df = score_toxicity(docs_df, model)
    predictions_df = scored_df.selectExpr(
        "doc_id", "int(p_insult > 0.5)", "int(p_threat > 0.5)"
    )
    assert (collect_multiset(predictions_df) & Counter(labels[800:])).total() >= 396
    filtered_df = drop_toxic(docs_df, model).filter(
        "doc_id NOT BETWEEN 0 AND 1200 OR doc_id IS NULL"
    )
    assert filtered_df.dtypes == docs_df.dtypes and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_DOCS)


def test_model_trained_without_labels_rejects_nothing(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "threat"]
    )
    assert collect_multiset(score_toxicity(docs_df, model), "p_insult", "rejected") == {
        (0, False): len(EDGE_CASE_DOCS)
    }


def fit_with_features_on_first_category(feature_ids, labels):
    """Fit a chain of two identically labelled categories, with features enabled only for the first."""
    occurrences = Occurrences.of([np.array([feature_id]) for feature_id in feature_ids])
    feature_mask = np.zeros((2, 4, max(feature_ids) + 1), bool)
    feature_mask[0] = True
    folds = np.arange(len(labels)) % 3
    return occurrences, *fit_chain(
        occurrences, np.c_[labels, labels].astype(float), folds, feature_mask
    )


def test_downstream_classifier_learns_from_upstream_probability():
    labels = np.arange(300) % 2
    occurrences, classifiers, _ = fit_with_features_on_first_category(labels, labels)
    assert np.abs(predict_chain(classifiers, occurrences)[:, 1] - labels).max() < 0.05


def test_downstream_classifier_downweights_overfitted_predictions():
    labels = np.arange(300) % 2
    occurrences, classifiers, out_of_fold = fit_with_features_on_first_category(
        range(300), labels
    )
    assert ((predict_chain(classifiers, occurrences)[:, 0] > 0.5) == labels).all()
    assert (
        np.ptp(out_of_fold[:, 0]) < 0.01 and abs(classifiers[1].chain_weights[1]) < 0.5
    )
