"""Credential detection and redaction.

A character-level convolutional network scores each candidate together with its context. The scores are calibrated
on held-out findings, and the threshold is chosen to reach a target recall on them.
High-confidence rule matches are always reported; other candidates are reported if they reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns
from flowsift.llm.batches import add_batch_columns, lengths_to_offsets
from flowsift.llm.convnet import ConvNet, ConvNetConfig
from flowsift.llm.learning import SEED, sigmoid
from flowsift.llm.secret_candidates import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    MODEL_KIND,
    Candidate,
    find_candidates,
)
from flowsift.llm.tables import sample_by_hash, materialize, sanitize_text

VALUE_CHARACTERS = 48
WINDOW_SIZE = CONTEXT_BEFORE + VALUE_CHARACTERS + CONTEXT_AFTER
# Input symbols are ASCII codes for the context, ASCII codes plus 128 for the value, and 0 for padding.
NETWORK_CONFIG = ConvNetConfig(
    n_symbols=256, embedding=12, widths=(2, 4, 7), filters_per_width=24
)
VALUE_MARKER_TABLE = bytes(code | 128 for code in range(256))
CALIBRATION_FRACTION = 0.25
FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)

ValueWithContext = tuple[str, str, str]


def _extract_windows(
    findings: Sequence[ValueWithContext],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input windows and per-finding offsets. A long value spans several windows with the same context."""
    windows, counts = [], []
    for before, value, after in findings:
        left = (
            before[-CONTEXT_BEFORE:]
            .encode("ascii", "replace")
            .rjust(CONTEXT_BEFORE, b"\0")
        )
        marked = value.encode("ascii", "replace").translate(VALUE_MARKER_TABLE)
        right = after[:CONTEXT_AFTER].encode("ascii", "replace")
        last_start = max(0, len(marked) - VALUE_CHARACTERS)
        starts = [*range(0, last_start, VALUE_CHARACTERS), last_start]
        windows += [
            (left + marked[i : i + VALUE_CHARACTERS] + right).ljust(WINDOW_SIZE, b"\0")
            for i in starts
        ]
        counts.append(len(starts))
    return np.frombuffer(b"".join(windows), np.uint8).reshape(
        -1, WINDOW_SIZE
    ), lengths_to_offsets(np.array(counts, np.int64))


def _compute_margins(net: ConvNet, findings: Sequence[ValueWithContext]) -> np.ndarray:
    """Return each finding's maximum logit margin for the secret class across its windows."""
    windows, offsets = _extract_windows(findings)
    return np.maximum.reduceat(np.diff(net.logits(windows))[:, 0], offsets[:-1]).astype(
        np.float64
    )


def fit_calibration(margins: np.ndarray, is_secret: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite on separable data."""
    n_secrets = is_secret.sum()
    n_harmless = (~is_secret).sum()
    targets = np.where(
        is_secret, (n_secrets + 1) / (n_secrets + 2), 1 / (n_harmless + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, (probs - targets) @ inputs)
    return coefficients


@dataclass(frozen=True)
class SecretModel:
    """A secret detector. Without a network, it reports only high-confidence rule matches, with no probabilities."""

    net: ConvNet | None = None
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def probabilities(self, findings: Sequence[ValueWithContext]) -> np.ndarray:
        if self.net is None:
            return np.full(len(findings), np.nan)
        return sigmoid(
            np.polyval(self.calibration, _compute_margins(self.net, findings))
        )

    def reported(self, texts: pa.Array) -> list[list[tuple[Candidate, float | None]]]:
        """Return the candidates classified as secrets in each text, with their probabilities."""
        candidates = find_candidates(texts)
        probs = self.probabilities(
            [
                (candidate.before, candidate.value, candidate.after)
                for candidate in candidates
            ]
        )
        findings = [[] for _ in range(len(texts))]
        for candidate, prob in zip(candidates, probs.tolist(), strict=True):
            if candidate.kind != MODEL_KIND or prob >= self.threshold:
                findings[candidate.row].append((candidate, prob if self.net else None))
        return findings

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int, float | None]]]:
        return [
            [(match.kind, match.start, match.end, prob) for match, prob in findings]
            for findings in self.reported(texts)
        ]


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_findings: int = 50_000,
    steps: int = 1_200,
    seed: int = SEED,
) -> SecretModel:
    """Train a model on labelled findings with columns ``before``, ``value``, ``after`` and ``is_secret``.

    Samples at most ``max_findings`` distinct rows, dropping null labels and treating null strings as empty.
    A quarter is held out for calibration. The threshold is 0.5, lowered as needed to reach ``min_recall``
    on the calibration split. If either split is missing a class, the returned model has no network.
    """
    parts = (
        F.right(sanitize_text("before"), F.lit(CONTEXT_BEFORE)),
        sanitize_text("value"),
    )
    parts += (F.left(sanitize_text("after"), F.lit(CONTEXT_AFTER)),)
    labelled = (
        findings.select(
            F.array(*parts).alias("parts"), F.col("is_secret").cast("boolean")
        )
        .dropna()
        .distinct()
    )
    sample = sample_by_hash(
        materialize(labelled),
        F.xxhash64(F.lit(seed), "parts", "is_secret"),
        max_findings,
    ).toArrow()
    examples = sample["parts"].to_pylist()
    is_secret = sample["is_secret"].to_numpy()
    n_holdout = int(CALIBRATION_FRACTION * len(examples))
    if any(len(set(labels)) < 2 for labels in np.split(is_secret, [n_holdout])):
        return SecretModel()

    windows, offsets = _extract_windows(examples[n_holdout:])
    net = ConvNet.fit(
        NETWORK_CONFIG,
        windows,
        np.repeat(is_secret[n_holdout:], np.diff(offsets)).astype(np.int64),
        steps,
        seed,
    )
    margins = _compute_margins(net, examples[:n_holdout])
    calibration = fit_calibration(margins, is_secret[:n_holdout])
    secret_probs = sigmoid(np.polyval(calibration, margins[is_secret[:n_holdout]]))
    return SecretModel(
        net,
        tuple(calibration),
        min(0.5, float(np.quantile(secret_probs, 1 - min_recall, method="lower"))),
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start``, ``end`` and ``probability``.

    Findings are sorted by start, then kind. Offsets are zero-based code points, with the end exclusive.
    The span of an assignment covers both its name and its value. Null and empty texts have no findings.
    """
    return add_batch_columns(
        docs,
        sanitize_text(),
        lambda texts: {"secrets": model.scan(texts)},
        f"secrets {FINDINGS_SCHEMA}",
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each detected value in ``text`` with ``mask``, merging overlapping spans. Null texts stay null."""

    def redact(texts: pa.Array) -> Columns:
        redacted = texts.to_numpy(zero_copy_only=False)
        for row, findings in enumerate(model.reported(texts.fill_null(""))):
            if findings:
                segments, cursor = [], 0
                for start, end in sorted(
                    (candidate.value_start, candidate.end) for candidate, _ in findings
                ):
                    if start >= cursor:
                        segments.append(redacted[row][cursor:start])
                    cursor = max(cursor, end)
                redacted[row] = mask.join([*segments, redacted[row][cursor:]])
        return {"text": redacted}

    return add_batch_columns(docs, F.make_valid_utf8("text"), redact, "text string")
