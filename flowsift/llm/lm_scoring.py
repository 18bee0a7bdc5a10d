"""Train the attention language model on a corpus and score documents with it.

Training runs for one epoch over every token of every training document. Texts are hash-partitioned into bounded
shards. In each round, some shards run gradient descent from the current weights and Spark averages their updates.
The first round uses one shard and later rounds use more, because averaging only works well after a warm-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import (
    Columns,
    map_batches,
    apply_in_groups,
    to_numpy_columns,
)
from flowsift.functions.workers import init_worker
from flowsift.llm.attention import AttentionModel, AttentionConfig
from flowsift.llm.batches import RaggedArray, add_batch_columns
from flowsift.llm.bpe import Tokenizer, encode_documents
from flowsift.llm.learning import SEED, Adam, Weights
from flowsift.llm.tables import (
    document_id,
    prepare_for_skew_join,
    materialize,
    materialize_in_large_batches,
    sanitize_text,
    semi_join_ids,
    anti_join_ids,
)
from flowsift.session import collect_arrow

SHARD_TOKENS = 2**22
STEPS_PER_SHARD = 256
LEARNING_RATE = 0.03
ROUND_GROWTH_FACTOR = 12


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([value.ravel() for value in weights.values()])


def _with_flat_weights(
    model: AttentionModel, flat_weights: np.ndarray
) -> AttentionModel:
    """Return a copy of the model whose weights are views into ``flat_weights``."""
    parts = np.split(
        flat_weights, np.cumsum([value.size for value in model.weights.values()])[:-1]
    )
    reshaped = {
        name: part.reshape(old.shape)
        for (name, old), part in zip(model.weights.items(), parts, strict=True)
    }
    return replace(model, weights=reshaped)


def _count_tokens(
    encoded: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Return the count of each token id, with the number of texts as the last element."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.append(
            np.bincount(
                RaggedArray.of_bytes(batch[0], id_dtype).values, minlength=vocab_size
            ),
            len(batch),
        )
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(
        encoded.select("token_ids"), count_batch, "id long, n long"
    )
    totals = to_numpy_columns(
        collect_arrow(
            partial_counts.groupBy("id").agg(F.sum("n").alias("n")),
            "token ids",
            vocab_size + 1,
        )
    )
    return np.bincount(totals["id"], totals["n"], vocab_size + 1)


def _train_round(
    model: AttentionModel, shards: DataFrame, id_dtype: np.dtype, seed: int
) -> AttentionModel:
    """Train on each shard, then update each weight by its mean delta over the shards that changed it."""

    def train_shard(shard: pa.Table) -> Columns:
        init_worker()
        before = _flatten_weights(model.weights)
        local_model = _with_flat_weights(model, after := before.copy())
        windows = local_model.windows(
            RaggedArray.of_bytes(
                shard.sort_by("doc_id")["token_ids"].combine_chunks(), id_dtype
            )
        )
        order = np.random.default_rng(seed).permutation(len(windows.tokens))
        optimizer = Adam(
            local_model.weights, LEARNING_RATE, min(STEPS_PER_SHARD, len(order))
        )
        for batch in np.array_split(order, optimizer.steps):
            optimizer.step(local_model.gradients(windows.take(batch)))
        changed = np.flatnonzero(after != before)
        return {"place": changed, "change": (after - before)[changed]}

    deltas = (
        apply_in_groups(shards, ["shard"], train_shard, "place int, change float")
        .groupBy("place")
        .avg("change")
    )
    flat_weights = _flatten_weights(model.weights)
    indices, mean_deltas = (column.to_numpy() for column in deltas.toArrow().columns)
    flat_weights[indices] += mean_deltas
    return _with_flat_weights(model, flat_weights)


def train_model(
    encoded: DataFrame,
    vocab_size: int,
    config: AttentionConfig = AttentionConfig(),
    shard_tokens: int = SHARD_TOKENS,
    seed: int = SEED,
) -> AttentionModel:
    """Train a model on a materialized DataFrame of ``doc_id`` and ``token_ids``.

    The token ids must be packed in the smallest dtype that holds ``vocab_size``.
    """
    id_dtype = np.min_scalar_type(vocab_size)
    counts = _count_tokens(encoded, vocab_size, id_dtype)
    model = AttentionModel.untrained(counts, config, seed)
    n_shards = -(-int(counts.sum()) // shard_tokens)
    shard_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_shards))
    first_shard, round_size = 0, 1
    while first_shard < n_shards:
        sharded = encoded.select(
            shard_id.cast("int").alias("shard"), "doc_id", "token_ids"
        )
        # Shards are small but compute-heavy, so give each its own partition and task.
        shards = sharded.where(
            F.col("shard").between(first_shard, first_shard + round_size - 1)
        ).repartitionById(round_size, "shard")
        model = _train_round(model, shards, id_dtype, seed)
        first_shard = first_shard + round_size
        round_size = min(round_size * ROUND_GROWTH_FACTOR, n_shards - first_shard)
    return model


def score_encoded(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the log10 probability of the packed ``token_ids`` followed by an end-of-text token."""
    id_dtype = np.min_scalar_type(len(model.weights["embedding"]) - 1)

    def score_batch(packed_ids: pa.Array) -> Columns:
        init_worker()
        scores = model.token_scores(RaggedArray.of_bytes(packed_ids, id_dtype))
        return {"score": np.add.reduceat(scores.values, scores.offsets[:-1])}

    return add_batch_columns(encoded, F.col("token_ids"), score_batch, "score double")


def _find_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents with duplicate text, each with the id of its ``original``.

    The original is the training document with the lowest id, or the lowest id overall if all copies are held out.
    """
    digests = materialize(
        docs.select("doc_id", "held_out", F.md5(sanitize_text()).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("held_out", "doc_id"))["doc_id"].alias("original")
    )
    return materialize(
        digests.join(prepare_for_skew_join(originals), "digest")
        .where("doc_id != original")
        .drop("digest")
    )


def _get_training_documents(encoded: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for all training documents. Duplicates reuse their original's token ids."""
    train_docs = encoded.where("NOT held_out").select("doc_id", "token_ids")
    train_duplicates = duplicates.where("NOT held_out")
    originals = semi_join_ids(
        train_docs, train_duplicates.selectExpr("original AS doc_id")
    ).dropDuplicates(["doc_id"])
    encoded_duplicates = train_duplicates.join(
        prepare_for_skew_join(originals.withColumnRenamed("doc_id", "original")),
        "original",
    )
    return train_docs.union(
        materialize(encoded_duplicates.select("doc_id", "token_ids"))
    )


def score_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    held_out: Column,
    config: AttentionConfig = AttentionConfig(),
    seed: int = SEED,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Returns ``held_out``, ``n_subwords``, ``score`` (the log10 probability of the text) and ``perplexity`` per document.
    Duplicate texts are encoded and scored once, but every copy is used in training.
    Null and empty texts are scored on the end-of-text token alone. Without training data, all tokens are equally likely.
    """
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    flagged_docs = docs.select(document_id().alias("doc_id"), is_held_out, "text")
    duplicates = _find_duplicates(flagged_docs)
    id_dtype = np.min_scalar_type(tokenizer.size)
    encoded = materialize_in_large_batches(
        encode_documents(
            anti_join_ids(flagged_docs, duplicates), tokenizer, id_dtype
        ).drop("text")
    )
    model = train_model(
        _get_training_documents(encoded, duplicates), tokenizer.size, config, seed=seed
    )
    scored = score_encoded(encoded, model)

    perplexity = F.pow(10, -F.col("score") / (F.col("n_tokens") + 1)).alias(
        "perplexity"
    )
    original_scores = materialize(
        scored.select(
            "doc_id",
            "held_out",
            F.col("n_tokens").alias("n_subwords"),
            "score",
            perplexity,
        )
    )
    duplicate_scores = duplicates.join(
        original_scores.drop("held_out").withColumnRenamed("doc_id", "original"),
        "original",
    ).drop("original")
    return original_scores.unionByName(duplicate_scores).dropDuplicates(["doc_id"])
