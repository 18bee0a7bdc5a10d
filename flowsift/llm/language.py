"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows that cover all of it. A language's score is its mean probability
across windows, weighted by letter byte count, so it also approximates the fraction of the text in that language.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns
from flowsift.llm.batches import RaggedArray, add_batch_columns, make_batch_udf
from flowsift.llm.convnet import ConvNet, ConvNetConfig
from flowsift.llm.learning import SEED, softmax
from flowsift.llm.tables import collect_labelled_sample, sanitize_text

UNDETERMINED = "und"
WINDOW_BYTES = 96
PADDING_ID = 256
NETWORK_CONFIG = ConvNetConfig(
    n_symbols=PADDING_ID + 1, embedding=8, widths=(2, 3, 5), filters_per_width=16
)
PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageIdModel:
    """Language classifier. If fitted on no examples, it has no network and predicts ``und`` for every text."""

    languages: list[str]
    net: ConvNet | None

    def predict(self, texts: pa.Array) -> Columns:
        if self.net is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_indices = _extract_windows(texts)
        weighted_probs = (
            softmax(self.net.logits(windows)) * _count_letter_bytes(windows)[:, None]
        )
        totals = np.column_stack(
            [
                np.bincount(text_indices, column, len(texts))
                for column in weighted_probs.T
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[totals.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": np.divide(
                totals.max(axis=1),
                totals.sum(axis=1),
                out=np.zeros(len(texts)),
                where=has_letter,
            ),
        }


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased byte windows of all texts and the index of each window's source text."""
    data = RaggedArray.of_bytes(pc.utf8_lower(texts))
    counts = -(-data.lengths // WINDOW_BYTES)
    return data.windows(WINDOW_BYTES, WINDOW_BYTES, counts, PADDING_ID), np.repeat(
        np.arange(len(texts)), counts
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    return np.count_nonzero((windows - ord("a") < 26) | (windows - 128 < 128), axis=1)


def fit_language_id_model(
    docs: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 2**24,
    steps: int = 1_000,
    seed: int = SEED,
) -> LanguageIdModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language label or no letters.

    The network is fitted on a random sample of at most ``max_documents`` whole texts and ``max_bytes`` bytes,
    balanced across languages as far as the available documents allow.
    """
    examples = docs.select("doc_id", "text", F.col("lang").alias("label")).where(
        _has_letter()
    )
    sample = collect_labelled_sample(
        examples, max_documents, max_bytes, seed, balanced=True
    )
    if not len(sample):
        return LanguageIdModel([], None)
    languages, label_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows, text_indices = _extract_windows(sample["text"].combine_chunks())
    # Truncate every third window so the network learns to classify short texts.
    truncated = windows[1::3]
    lengths = np.random.default_rng(seed).integers(4, WINDOW_BYTES // 2, len(truncated))
    truncated[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_ID
    return LanguageIdModel(
        languages.tolist(),
        ConvNet.fit(NETWORK_CONFIG, windows, label_ids[text_indices], steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``, between 0 and 1.

    Null texts and texts without letters get ``und`` with a score of 0. Ties are broken alphabetically.
    """
    return add_batch_columns(docs, sanitize_text(), model.predict, PREDICTION_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: any) and scores at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )

    def is_accepted(texts: pa.Array) -> Columns:
        predictions = model.predict(texts)
        return {
            "accepted": np.isin(predictions["lang_pred"], allowed_languages)
            & (predictions["score"] >= min_score)
        }

    return docs.where(
        make_batch_udf(docs.sparkSession, is_accepted, "accepted boolean")(
            sanitize_text()
        )["accepted"]
    )
