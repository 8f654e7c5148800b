"""Tests for language identification using synthetic languages."""

import random

import pytest

from routecast.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_DOCS, collect_multiset, make_docs_df

SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ta".split(),
    "bb": "ka ki ku ma mi lo ré ta".split(),
    "cc": "да ни ко ру".split(),
}


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


def generate_labelled_texts(seed, count, max_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (language, generate_text(rng, language, rng.randint(1, max_words)))
        for language in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_texts(1, 3000, 30),
        (None, "unlabelled"),
        ("aa", None),
        ("bb", "123"),
    ]
    training_df = spark.createDataFrame(rows, "lang string, text string")
    return train_language_model(training_df, TrainingConfig(sample_rows=1500))


def test_scores_are_calibrated_and_accepted_predictions_are_accurate(model):
    results = [
        (model.predict(text), language)
        for language, text in generate_labelled_texts(2, 3000, 8)
    ]
    correct = [prediction["lang_pred"] == language for prediction, language in results]
    accepted = [
        ok
        for ok, (prediction, _) in zip(correct, results, strict=True)
        if not prediction["rejected"]
    ]
    assert sum(correct) / len(correct) > 0.9 and len(accepted) > 0.8 * len(correct)
    assert sum(accepted) / len(accepted) > max(0.96, sum(correct) / len(correct))
    assert sum(prediction["score"] for prediction, _ in results) == pytest.approx(
        sum(correct), rel=0.03
    )


def test_accepts_unambiguous_texts_despite_label_noise(spark):
    rows = generate_labelled_texts(4, 900, 30)
    rows[::25] = [("aa", text) for _, text in rows[::25]]
    model = train_language_model(
        spark.createDataFrame(rows, "lang string, text string")
    )
    rng = random.Random(5)
    assert not any(
        model.predict(generate_text(rng, language, 60))["rejected"]
        for language in [*SYLLABLES] * 20
    )


def test_rejects_unknown_script(model):
    assert model.predict("これは知らない言葉で書かれた文章です")["rejected"]


def test_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(3)
    mixed_text = (
        f"{generate_text(rng, 'aa', 20_000)} {generate_text(rng, 'cc', 80_000)}"
    )
    docs_df = make_docs_df(
        spark, [(1, mixed_text), (2, "12 + 30 = 42 ² 😀"), *EDGE_CASE_DOCS]
    )
    predictions = collect_multiset(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    )
    assert predictions.total() == len(EDGE_CASE_DOCS) + 2 and predictions[1, "cc"] == 1
    assert {doc_id for doc_id, language in predictions if language == "und"} == {
        2,
        9001,
        9002,
        9003,
        None,
    }


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(
        spark.createDataFrame([(None, "abc")], "lang string, text string")
    )
    assert model.predict("abc") == {"lang_pred": "und", "score": 0, "rejected": True}
