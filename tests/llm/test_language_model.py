import cProfile
import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowsift.llm import (
    attention,
    lm_scoring,
    queries,
    queries_sql,
    tree_softmax,
    unigrams,
)
from flowsift.llm.attention import AttentionModel, AttentionConfig
from flowsift.llm.batches import RaggedArray
from flowsift.llm.bpe import encode_documents
from flowsift.session import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_gradients,
    collect_by_id,
    make_documents_df,
    generate_text,
    randomize_weights,
    with_duplicates_and_extra_columns,
)

VOCAB_SIZE = 40


def make_ragged(rows):
    return RaggedArray.of_lists(pa.array(rows, pa.list_(pa.uint8())))


@pytest.fixture
def model():
    attention_model = AttentionModel.untrained(
        np.arange(VOCAB_SIZE + 1.0) ** 2,
        AttentionConfig(width=5, context=6, stride=4),
        seed=1,
    )
    randomize_weights(attention_model.weights)
    return attention_model


def test_gradients_match_finite_differences(model):
    token_ids = make_ragged([[3, 39, 0, 7, 7, 21, 38, 2, 9], [], [5, 30]])

    def loss():
        return -model.token_scores(token_ids).values.mean() * math.log(10)

    assert_gradients(model.weights, model.gradients(model.windows(token_ids)), loss)


def test_training_step_makes_fewer_calls_than_tree_nodes_visited():
    large_vocab_model = AttentionModel.untrained(
        np.ones(50_001), AttentionConfig(), seed=1
    )
    windows = large_vocab_model.windows(
        RaggedArray(
            np.random.default_rng(0).integers(50_000, size=12_000),
            np.array([0, 12_000]),
        )
    )
    with cProfile.Profile() as profile:
        gradients = large_vocab_model.gradients(windows)
    assert sum(entry.callcount for entry in profile.getstats()) < len(
        gradients["branch"].rows
    )


def test_chunk_size_does_not_affect_scores_or_gradients(model, monkeypatch):
    token_ids = make_ragged(
        [
            np.random.default_rng(length).integers(VOCAB_SIZE, size=length)
            for length in (0, 5, 300, 41)
        ]
    )
    expected = model.token_scores(token_ids).values
    monkeypatch.setattr(attention, "RUN_TOKENS", 28)
    monkeypatch.setattr(tree_softmax, "RUN_CHOICES", 1)
    scores = model.token_scores(token_ids).values
    gradients = model.gradients(model.windows(token_ids))
    monkeypatch.undo()
    np.testing.assert_allclose(scores, expected)
    assert_gradients(
        model.weights,
        gradients,
        lambda: -model.token_scores(token_ids).values.mean() * math.log(10),
    )


def test_scores_are_numerically_stable_with_extreme_weights():
    model = AttentionModel.untrained(np.ones(VOCAB_SIZE + 1), AttentionConfig(), seed=1)
    model.weights["embedding"] *= 100
    model.weights["branch"][1:] += np.random.default_rng(0).standard_normal(
        model.weights["branch"][1:].shape
    )
    scores = model.token_scores(
        make_ragged([[1, 2], *([1, 2, token] for token in range(VOCAB_SIZE))])
    )
    assert np.isfinite(scores.values).all()
    assert sum(10 ** row[2] for row in scores.rows()) == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_next_token_and_eos_probabilities_sum_to_one(model, length):
    prefix = list(range(length))
    scores = model.token_scores(
        make_ragged([prefix, *([*prefix, token] for token in range(VOCAB_SIZE))])
    )
    assert sum(10 ** row[length] for row in scores.rows()) == pytest.approx(1)


def test_each_token_is_scored_once_using_only_preceding_tokens(model):
    tokens = list(range(13))
    edited_tokens = [*tokens[:6], 39, *tokens[7:]]
    full_scores, prefix_scores, edited_scores = model.token_scores(
        make_ragged([tokens, tokens[:7], edited_tokens])
    ).rows()
    assert (len(full_scores), len(prefix_scores)) == (14, 8)
    np.testing.assert_allclose(prefix_scores[:7], full_scores[:7])
    np.testing.assert_allclose(edited_scores[:6], full_scores[:6])
    assert edited_scores[8] != full_scores[8], "the next window overlaps the edit"


def test_sharded_training_learns_attention_pattern(spark):
    # Each token repeats the one two positions earlier, a dependency only attention can capture.
    pairs = np.random.default_rng(0).integers(6, size=(600, 2), dtype=np.uint8)
    rows = [(doc_id, np.tile(pair, 20).tobytes()) for doc_id, pair in enumerate(pairs)]
    encoded_df = create_local_df(spark, rows, "doc_id long, token_ids binary")
    models = [
        lm_scoring.train_model(
            encoded_df.repartition(n_partitions), 6, shard_tokens=8_000
        )
        for n_partitions in (1, 5)
    ]
    scores = [model.token_scores(make_ragged([[1, 4] * 8])).values for model in models]
    assert 10 ** scores[0][2:-1].mean() > 0.8
    np.testing.assert_allclose(*scores, rtol=1e-4)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, tokenizer):
    text = generate_text(999, 300)
    texts = [text, "".join(random.Random(0).sample(text, len(text))), *EDGE_CASE_TEXTS]
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, texts), "score", "held_out", "token_ids", "shard"
    )
    result = lm_scoring.score_documents(
        docs_df, tokenizer, F.col("doc_id") < 2
    ).collect()
    scores = {row.doc_id: row for row in result}
    assert len(result) == len(texts) and all(
        -math.inf < row.score < 0 for row in result
    )
    assert scores[0].held_out and 3 * scores[0].perplexity < scores[1].perplexity
    assert scores[2].n_subwords == 0 and scores[2].score == pytest.approx(
        scores[3].score
    )


def test_training_includes_duplicate_texts(spark, tokenizer):
    docs_df = make_documents_df(
        spark,
        [
            generate_text(1, 20),
            generate_text(2, 20),
            generate_text(2, 20),
            generate_text(3, 20),
            *30 * [generate_text(1, 20)],
        ],
    )
    encoded_df = encode_documents(
        docs_df, tokenizer, np.min_scalar_type(tokenizer.size)
    )
    model = lm_scoring.train_model(encoded_df.where("doc_id >= 2"), tokenizer.size)
    expected = dict(
        lm_scoring.score_encoded(encoded_df, model).select("doc_id", "score").collect()
    )
    actual_df = lm_scoring.score_documents(docs_df, tokenizer, F.col("doc_id") < 2)
    assert dict(actual_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, rel=1e-4
    )


def test_empty_training_set_gives_uniform_distribution(spark, tokenizer):
    docs_df = make_documents_df(spark, ["a b"])
    assert lm_scoring.score_documents(
        docs_df, tokenizer, F.lit(True)
    ).first().perplexity == pytest.approx(50_258, 1e-3)
    assert (
        lm_scoring.score_documents(docs_df.limit(0), tokenizer, F.lit(False)).collect()
        == []
    )
    assert list(
        unigrams.score_words(docs_df, unigrams.count_words(docs_df.limit(0))).first()
    ) == [0, 3, 0, 0.0]


def test_word_counts_are_aggregated_across_batches(spark):
    texts = [
        *(
            generate_text(seed, 2_000, language)
            for seed in range(4)
            for language in ("aa", "cc")
        ),
        *EDGE_CASE_TEXTS,
    ]
    expected = Counter(
        word.decode()
        for text in texts
        for word in (text or "").encode().lower().split()
    )
    actual = unigrams.count_words(make_documents_df(spark, texts)).counts.collect()
    assert sorted(map(tuple, actual)) == sorted(
        [*expected.items(), (unigrams.END_TOKEN, len(texts))]
    )


@pytest.mark.parametrize("common_words", [0, 1, 100])
def test_word_scores_do_not_depend_on_broadcast_vocabulary_size(spark, common_words):
    counts = unigrams.count_words(make_documents_df(spark, ["A a\vb", None, "É"]))
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, [" a B é ", None]), "word", "n", "rare"
    )
    scores = collect_by_id(unigrams.score_words(docs_df, counts, common_words))
    assert (counts.n_tokens, counts.n_words) == (7, 4)
    assert list(scores[0]) == [
        0,
        4,
        3,
        pytest.approx(math.log10(3 * 2 * 1 * 4 / 12**4)),
    ]
    assert list(scores[1]) == [1, 1, 1, pytest.approx(math.log10(4 / 12))]


def test_unigram_baseline_matches_reference_sql(spark, small_tables):
    docs_table = pq.read_table(f"{small_tables}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs_table["doc_id"].to_pylist()
    ]
    connection = duckdb.connect().register(
        "documents", docs_table.append_column("held_out", [held_out])
    )
    expected = pa.table(connection.sql(queries_sql.UNIGRAM_SCORES_SQL))
    assert_same_rows(
        queries.language_model_scores(spark, small_tables).select(
            expected.column_names
        ),
        expected,
    )
