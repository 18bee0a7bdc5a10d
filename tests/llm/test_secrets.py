import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.llm import queries, secret_scan
from flowsift.llm.learning import sigmoid
from flowsift.llm.secret_examples import generate_synthetic_findings
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_duplicates_and_extra_columns,
)

# All credentials in this file are fake test values.
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"
TOKEN = "ghp_" + "x7Kq2LmZ9pRt4VwB8nYc1DfG5hJs3AeU6oTi"
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "abc",
    "AKIA",
    "Q7" * 4,
    "0a" * 6,
    "\U0001f600",
    "\n",
]
RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def reference_secret_spans(text):
    matches = (
        (kind, match)
        for kind, pattern, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents_df(
        spark,
        [
            generate_text(seed, 60, language)
            for seed, language in enumerate(["aa", "bb"] * 50)
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return secret_scan.fit_secret_model(generate_synthetic_findings(corpus))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_rules_match_reference_regex_search(text):
    assert [
        finding[:3] for finding in secret_scan.SecretModel().scan(pa.array([text]))[0]
    ] == reference_secret_spans(text)


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = 6 * rng.standard_normal(20_000)
    coefficients = secret_scan.fit_calibration(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1)
    )
    np.testing.assert_allclose(coefficients, [0.5, -1], atol=0.06)


def test_model_meets_target_recall_on_held_out_findings(corpus, model):
    held_out = generate_synthetic_findings(corpus, 2_000, seed=7).collect()
    is_reported = model.probabilities([row[:3] for row in held_out]) >= model.threshold
    is_secret = np.array([row.is_secret for row in held_out])
    assert (
        is_reported[is_secret].mean() >= 0.98 and is_reported[~is_secret].mean() <= 0.03
    )


def test_model_detects_secrets_missed_by_rules_without_false_positives(spark, model):
    texts = [
        f"kalo {TOKEN} mita",
        "kalo kalomitarunesopikalomitaru mita",
        "pwd = ${DB_PASS}",
        f"commit: {HEX_KEY}",
    ]
    actual = collect_by_id(
        secret_scan.scan_secrets(make_documents_df(spark, texts), model)
    )
    assert [
        [finding[:3] for finding in actual[doc_id].secrets] for doc_id in range(4)
    ] == [[("model", 5, 45)], [], [], [("hex", 8, 40)]]
    assert actual[3].secrets[0].probability < 0.5 < actual[0].secrets[0].probability


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f'{LONG_TEXT} é token = "{HEX_KEY}" end',
        HEX_KEY * 1_000,
    ]
    expected = [
        *EDGE_CASE_TEXTS,
        f'{LONG_TEXT} é token = "[REDACTED]" end',
        "[REDACTED]",
    ]
    rows = secret_scan.redact_secrets(
        with_duplicates_and_extra_columns(make_documents_df(spark, texts), "secrets"),
        model,
    ).collect()
    assert len(rows) == 2 * len(texts) and all(
        row[1:] == (expected[row.doc_id], "extra") for row in rows
    )


def test_empty_corpus_falls_back_to_rules_only(corpus):
    model = secret_scan.fit_secret_model(generate_synthetic_findings(corpus.limit(0)))
    assert model.scan(pa.array([f"{HEX_KEY} {TOKEN}"])) == [[("hex", 0, 32, None)]]
    assert secret_scan.scan_secrets(corpus.limit(0), model).collect() == []
