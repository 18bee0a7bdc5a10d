"""Predefined corpus queries with the signature ``query(spark, sf_dir)``, each over a full table in that directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    html_text,
    jaccard,
    language,
    licenses,
    lm_scoring,
    quality,
    secret_scan,
    unigrams,
)
from flowsift.llm.nn_descent import NNDescentConfig
from flowsift.llm.secret_examples import generate_synthetic_findings
from flowsift.llm.tables import read_corpus, materialize
from flowsift.sources.tables import read_table


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold, based on the CRC32 of its id. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with an attention model and a unigram baseline, both trained with a seventh held out."""
    docs = read_corpus(spark, sf_dir)
    held_out = _is_held_out(7, 2)
    word_counts = unigrams.count_words(docs.where(~held_out))
    baseline = materialize(unigrams.score_words(docs, word_counts)).withColumn(
        "train_tokens", F.lit(word_counts.n_tokens).cast("long")
    )
    scores = baseline.join(
        lm_scoring.score_documents(docs, bpe.Tokenizer.load(), held_out), "doc_id"
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load()
    encoded = bpe.encode_documents(
        read_corpus(spark, sf_dir), tokenizer, bpe.PACKED_ID_DTYPE
    )
    return bpe.decode_documents(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard.cluster_near_duplicates(
        read_corpus(spark, sf_dir), width=4, threshold=0.85
    ).drop("n_rows")


def embedding_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_dedup.cluster_embeddings(
        read_corpus(spark, sf_dir, "embeddings"), NNDescentConfig(0.93), within="label"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training with a fifth of the labels held out. Scores of 0.3 or more count as good."""
    docs = read_corpus(spark, sf_dir)
    held_out = _is_held_out(5, 0)
    model = quality.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_passages",
        "key_passage",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return html_text.extract_text(read_corpus(spark, sf_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_corpus(spark, sf_dir)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(
        docs, decontamination.find_leaks(docs, benchmark)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training with a third of the documents held out."""
    docs = read_corpus(spark, sf_dir)
    held_out = _is_held_out(3, 1)
    predictions = language.identify_languages(
        docs, language.fit_language_id_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate mentions of MIT, Apache and GPL."""

    def concat_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(read_corpus(spark, sf_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )
