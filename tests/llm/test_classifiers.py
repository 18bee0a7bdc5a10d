import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsift.llm import language, quality, queries
from flowsift.llm.convnet import ConvNet, ConvNetConfig
from flowsift.llm.learning import softmax
from flowsift.llm.tables import collect_labelled_sample
from flowsift.session import create_local_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_gradients,
    collect_by_id,
    make_documents_df,
    generate_text,
    randomize_weights,
    with_duplicates_and_extra_columns,
)

# Synthetic spam that makes a document low quality.
SPAM = "BUY NOW!!! $$$ " * 30


def test_sample_respects_size_limits_and_keeps_rare_labels(spark):
    rows = [
        (n, "x" * 10, "rare" if n < 3 else None if n < 10 else "common")
        for n in range(500)
    ]
    examples_df = create_local_df(spark, rows, "doc_id long, text string, label string")
    labels = collect_labelled_sample(examples_df, 20, 10**6, seed=1, balanced=True)[
        "label"
    ].to_pylist()
    assert (labels.count("rare"), labels.count("common"), len(labels)) == (3, 17, 20)
    assert len(collect_labelled_sample(examples_df, 20, 95, seed=1)) == 9


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = ConvNet.untrained(
        ConvNetConfig(n_symbols=30, embedding=3, widths=(1, 4), filters_per_width=5),
        3,
        rng,
    )
    windows = rng.integers(30, size=(6, 11))
    classes = rng.integers(3, size=6)
    randomize_weights(net.weights)

    def compute_loss():
        return -np.log(softmax(net.logits(windows))[np.arange(6), classes]).mean()

    assert_gradients(net.weights, net.gradients(windows, classes), compute_loss)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["aa"] * 60 + ["bb"] * 20 + ["cc"] * 3)
    ]
    rows += [
        (100, generate_text(100, 60), None),
        (101, None, "dd"),
        (None, "123", "ee"),
    ]
    return language.fit_language_id_model(
        create_local_df(spark, rows, "doc_id long, text string, lang string"), steps=200
    )


def test_language_prediction_uses_full_text(spark, language_model):
    texts = [
        generate_text(500, 8, "aa"),
        generate_text(501, 8, "bb").upper(),
        generate_text(502, 300, "aa") + " " + generate_text(503, 900, "cc"),
    ]
    predictions = collect_by_id(
        language.identify_languages(make_documents_df(spark, texts), language_model)
    )
    assert (
        language_model.languages
        == [predictions[n].lang_pred for n in range(3)]
        == ["aa", "bb", "cc"]
    )
    assert 0.7 < predictions[2].score < 0.95


def test_texts_without_letters_are_undetermined_and_rejected(spark, language_model):
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred", "accepted"
    )
    for row in language.identify_languages(docs_df, language_model).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und", 0 < row.score <= 1) == (has_letter, has_letter)
    accepted_rows = language.filter_by_language(
        docs_df, language_model, min_score=0
    ).collect()
    assert sorted((row.doc_id, row.score) for row in accepted_rows) == [
        (n, "extra") for n in (3, 3, 5, 5, 6, 6)
    ]


def test_language_model_without_training_data_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, ["some text"]).withColumn("lang", F.lit("aa"))
    model = language.fit_language_id_model(docs_df.limit(0))
    assert language.identify_languages(docs_df, model).first()[-2:] == ("und", 0.0)
    assert (
        language.filter_by_language(
            make_documents_df(spark, EDGE_CASE_TEXTS), model
        ).count()
        == 3
    )
    assert language.identify_languages(docs_df.limit(0), model).collect() == []


def test_language_accuracy_on_held_out_documents(spark, tables):
    predictions_df = queries.document_languages(spark, tables).join(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg(F.expr("int(lang = lang_pred)")))
        .first()[0]
        >= 0.97
    )


def test_attention_gradients_match_finite_differences():
    model = quality.QualityModel.untrained(np.random.default_rng(0))
    labels = np.array([1.0, 0.0, 1.0])
    bags = quality.to_bags(
        pa.array([generate_text(0, 200), generate_text(1, 60) + SPAM, ""])
    )
    randomize_weights(model.weights, 0.1)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).mean()

    assert_gradients(model.weights, model.gradients(bags, labels), compute_loss)


def test_attention_locates_spam_passage(spark):
    def generate_text_with_spam(seed):
        text = generate_text(seed, 400)
        offset = random.Random(seed).randrange(2_000)
        return text[:offset] + SPAM + text[offset:]

    texts = [
        generate_text(n, 400) if n % 2 else generate_text_with_spam(n)
        for n in range(120)
    ]
    labels_df = create_local_df(
        spark,
        [(0, None), (None, 1), *((n, n % 2) for n in range(120))],
        "doc_id long, quality int",
    )
    model = quality.fit_quality_model(
        with_duplicates_and_extra_columns(make_documents_df(spark, texts), "label"),
        labels_df,
        steps=400,
    )

    clean_text = generate_text(999, 1_000)
    predictions = collect_by_id(
        quality.score_quality(
            make_documents_df(spark, [clean_text, clean_text + SPAM]), model
        )
    )
    assert predictions[0].score > 0.9 > 0.1 > predictions[1].score
    assert predictions[1].key_passage >= predictions[1].n_passages - 2
    edge_case_rows = quality.score_quality(
        with_duplicates_and_extra_columns(
            make_documents_df(spark, EDGE_CASE_TEXTS), "score"
        ),
        model,
    ).collect()
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 and row.n_passages >= 1 for row in edge_case_rows
    )


def test_quality_model_without_labels_returns_neutral_score(spark):
    docs_df = make_documents_df(spark, ["some text"])
    model = quality.fit_quality_model(
        docs_df, create_local_df(spark, [], "doc_id long, quality int")
    )
    assert quality.score_quality(docs_df, model).first().score == 0.5
    assert quality.score_quality(docs_df.limit(0), model).collect() == []


def test_quality_recall_on_held_out_documents(spark, tables):
    predictions_df = queries.quality_scores(spark, tables).join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id"
    )
    recalls = (
        predictions_df.where("held_out")
        .groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.85 for _, recall in recalls)
