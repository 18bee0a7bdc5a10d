"""A word unigram model with add-one smoothing, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded number of the most frequent words
is sent to the tasks, which keeps those words out of the join that looks up the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns, map_batches
from flowsift.functions.workers import init_worker
from flowsift.llm.batches import (
    RaggedArray,
    add_batch_columns,
    lengths_to_offsets,
    split_words,
)
from flowsift.llm.tables import (
    select_id_and_text,
    limit_arrow_batches,
    materialize_in_large_batches,
    sanitize_text,
)
from flowsift.session import collect_small

# End-of-text marker. It cannot collide with a word.
END_TOKEN = "\n"
MAX_COMMON_WORD_LENGTH = 64
BANDS_PER_DOUBLING = 8
BYTE_HASHES = np.random.default_rng(0).permutation(256).astype(np.uint8)


@dataclass(frozen=True)
class WordCounts:
    """Word frequencies. ``counts`` has columns ``word`` and ``n``; both totals include the end token."""

    counts: DataFrame
    n_tokens: int
    n_words: int


def _join_words(words: pa.Array, word_ids: RaggedArray) -> pa.Array:
    """Convert each row of word ids to a space-separated string, which Spark transfers much faster than an array."""
    word_lists = pa.ListArray.from_arrays(
        pa.array(word_ids.offsets, pa.int32()), words.take(word_ids.values)
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.type))


def _count_words_by_bucket(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield a batch's word counts in at most 256 rows, one per hash bucket. A word always maps to the same ``pack``."""
    init_worker()
    words, word_ids = split_words(batch[0])
    counts = np.append(
        np.bincount(word_ids.values, minlength=len(words)), len(batch)
    ).astype("<u4")
    words = pa.concat_arrays([words, pa.array([END_TOKEN], words.type)])
    word_bytes = RaggedArray.of_bytes(words)
    hashes = np.add.reduceat(
        BYTE_HASHES.take(word_bytes.values), word_bytes.offsets[:-1], dtype=np.uint8
    )
    bucket_sizes = np.bincount(hashes)
    buckets = RaggedArray(
        np.argsort(hashes, kind="stable"),
        lengths_to_offsets(bucket_sizes[bucket_sizes > 0]),
    )
    packed_counts = RaggedArray(counts.take(buckets.values), buckets.offsets).to_bytes()
    yield {
        "pack": np.flatnonzero(bucket_sizes),
        "words": _join_words(words, buckets),
        "counts": packed_counts,
    }


def _sum_bucket_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
    encoded = pc.split_pattern(batch["words"], " ").flatten().dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), RaggedArray.of_bytes(batch["counts"], "<u4").values
    )
    yield {"word": encoded.dictionary, "n": counts.astype(np.int64)}


def count_words(docs: DataFrame) -> WordCounts:
    """Count the words in all rows. A null or empty text contributes only the end token.

    Most words recur in many batches, so counts are pre-aggregated by hash bucket before expanding to a row per word.
    """
    limit_arrow_batches(docs.sparkSession)
    buckets = map_batches(
        docs.select(sanitize_text()),
        _count_words_by_bucket,
        "pack int, words string, counts binary",
    )
    partial = map_batches(
        buckets.repartition("pack").sortWithinPartitions("pack"),
        _sum_bucket_counts,
        "word string, n long",
    )
    counts = materialize_in_large_batches(
        partial.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_tokens, n_words = counts.agg(F.sum("n"), F.count("*")).first()
    return WordCounts(counts, n_tokens or 0, n_words)


def _get_most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short words, taking as many whole log-frequency bands as fit within ``limit``."""
    band = F.floor(BANDS_PER_DOUBLING * F.log2("n"))
    short_words = counts.where(
        (F.octet_length("word") <= MAX_COMMON_WORD_LENGTH)
        & (F.col("word") != END_TOKEN)
    )
    band_sizes = sorted(
        collect_small(short_words.groupBy(band).count(), "bands of counts"),
        reverse=True,
    )
    running_totals = accumulate(size for _, size in band_sizes)
    cutoff = next(
        (
            band_id
            for (band_id, _), total in zip(band_sizes, running_totals, strict=True)
            if total > limit
        ),
        -1,
    )
    return short_words.where(band > cutoff).toArrow()


def score_words(
    docs: DataFrame, model: WordCounts, max_common_words: int = 2**18
) -> DataFrame:
    """Score each document with the unigram model.

    Returns ``doc_id``, ``n_tokens`` (words plus the end token), ``n_known`` (in-vocabulary tokens)
    and ``base_score`` (the log10 probability of all tokens).
    """
    common = _get_most_common_words(model.counts, max_common_words)
    common_words = common["word"].combine_chunks()
    log_counts = np.append(np.log10(common["n"].to_numpy() + 1), 0)
    n_end_tokens = (
        model.counts.where(F.col("word") == END_TOKEN).agg(F.sum("n")).first()[0] or 0
    )

    def score_common_words(texts: pa.Array) -> Columns:
        init_worker()
        words, word_ids = split_words(texts)
        common_idx = pc.index_in(words, common_words).fill_null(-1).to_numpy()
        rare_ids = word_ids.where((common_idx < 0).take(word_ids.values))
        return {
            "n_tokens": word_ids.lengths + 1,
            "n_known": word_ids.lengths - rare_ids.lengths + (n_end_tokens > 0),
            "logs": np.bincount(
                word_ids.owners,
                log_counts[common_idx].take(word_ids.values),
                len(texts),
            )
            + math.log10(n_end_tokens + 1),
            "rare": _join_words(words, rare_ids),
        }

    schema = "n_tokens long, n_known long, logs double, rare string"
    partial = materialize_in_large_batches(
        add_batch_columns(
            select_id_and_text(docs), F.col("text"), score_common_words, schema
        ).drop("text")
    )
    rare_words = partial.where(F.col("rare") != "").select(
        "doc_id", F.explode(F.split("rare", " ")).alias("word")
    )
    rare_counts = rare_words.join(model.counts.hint("shuffle_hash"), "word")
    rare_totals = rare_counts.groupBy("doc_id").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")
    )
    doc_totals = partial.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "logs")),
    )
    totals = doc_totals.join(rare_totals, "doc_id", "left").fillna(0)
    row_count = F.col("rows")
    log_normalizer = F.col("n_tokens") * math.log10(model.n_tokens + model.n_words + 1)
    return totals.select(
        "doc_id",
        F.expr("n_tokens div rows").alias("n_tokens"),
        F.expr("(n_known + more) div rows").alias("n_known"),
        ((F.col("logs") + F.col("more_logs") - log_normalizer) / row_count).alias(
            "base_score"
        ),
    )
