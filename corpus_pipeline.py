"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is materialized as
Parquet. ``sf_dir`` is the corpus directory, containing the ``documents`` and ``benchmark`` tables. All stages but the
last preserve their input columns. Nulls, duplicate rows and empty tables follow the conventions of ``flowsift.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import bpe, decontamination, jaccard, language, secret_scan
from flowsift.llm.secret_examples import generate_synthetic_findings
from flowsift.llm.tables import read_corpus, materialize
from flowsift.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop documents with no letters or no confident language match."""
    return language.filter_by_language(docs, language.fit_language_id_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity >= 0.8 over five-word shingles, keeping the smallest id."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars``. No documents are dropped."""
    model = secret_scan.fit_secret_model(generate_synthetic_findings(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids`` and the token count, ``n_tokens``."""
    return bpe.encode_documents(docs, bpe.Tokenizer.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
