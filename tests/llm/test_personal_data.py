"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from routecast.llm.personal_data import (
    find_personal_data,
    train_span_model,
    redact_personal_data,
)
from routecast.llm.weak_labels import (
    estimate_reliabilities,
    fit_to_soft_labels,
    sigmoid,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_multiset,
    make_docs_df,
    has_native_plan,
)

TEXT_FRAGMENTS = [
    *"a@b.c _d@e.f @ . - + ( ) 😀 é 0 7 255 256 0001 1.2.3.4 +49".split(),
    *("4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999", " ", " ", "\n"),
]


def certain(row):
    return tuple(
        (span.kind, span.start, span.end) for span in row.spans if span.certain
    )


def test_certain_spans_match_brute_force(spark):
    rng = random.Random(1)
    docs = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for n in range(1500)
    ]
    docs += [(-1, " ".join(rng.choices(TEXT_FRAGMENTS, k=20_000))), *EDGE_CASE_DOCS]
    spans_df = find_personal_data(make_docs_df(spark, docs))
    assert has_native_plan(spans_df)
    assert Counter((row.doc_id, certain(row)) for row in spans_df.collect()) == Counter(
        (doc_id, tuple(brute_force.personal_data(text))) for doc_id, text in docs
    )


def test_long_repetitive_inputs_run_in_linear_time_without_deep_recursion(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "1." * 9_000,
    ]
    docs = [*enumerate(texts), (9, "x@y" + ".z" * 100_000)]
    spans_by_doc = {
        row.doc_id: certain(row)
        for row in find_personal_data(make_docs_df(spark, docs)).collect()
    }
    assert (
        spans_by_doc.pop(9) == (("email", 0, 200_003),)
        and len(spans_by_doc.pop(4)) == 2_250
    )
    assert not any(spans_by_doc.values())


def test_weak_supervision_adds_spans_and_rejects_false_positives(spark):
    expected = {
        "Call me on my mobile: (555) 010-4477 today": [("phone", "(555) 010-4477")],
        "write to kim [at] example [dot] org": [
            ("email", "kim [at] example [dot] org")
        ],
        "Dear Maria Testperson, welcome": [("name", "Maria Testperson")],
        "my IBAN is DE89 3704 0044 0532 0130 00": [
            ("bank_account", "DE89 3704 0044 0532 0130 00")
        ],
        "we live at 12 Sample Street now": [("address", "12 Sample Street")],
        "her ssn 078-05-1120": [("national_id", "078-05-1120")],
        "see order 555-010-4477 for details": [],
        "The Committee met in Central Park": [],
        "serial 9780306406157111 and version 10.2.300.4": [],
    }
    texts = list(expected)
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    model = train_span_model(docs_df)
    actual = {
        texts[row.doc_id]: [
            (s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans
        ]
        for row in find_personal_data(docs_df, model).collect()
    }
    assert actual == expected

    overlapping_pii = "😀 1.2.3.4@example.org, +1 555 010 4477"
    docs_df = make_docs_df(
        spark, [(1, overlapping_pii), (2, "kim@example.org"), *EDGE_CASE_DOCS]
    )
    redacted_df = redact_personal_data(docs_df, model, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_multiset(redacted_df, "doc_id", "text") == Counter(
        [(1, "😀 #, #"), (2, "#"), *EDGE_CASE_DOCS]
    )


def test_reliabilities_are_recovered_without_ground_truth():
    rng = np.random.default_rng(2)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    agreement_signs = np.where(rng.random((50_000, 4)) < reliabilities, 1, -1)
    votes = true_labels * agreement_signs * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_classifier_fits_soft_labels():
    features = np.random.default_rng(3).normal(size=(200, 3))
    weights = fit_to_soft_labels(
        features, sigmoid(features @ [2, -1, 0]), np.full(200, 1000)
    )
    assert weights == pytest.approx([2, -1, 0], abs=0.01)
