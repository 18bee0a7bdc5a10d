"""License name and notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram of a text is joined to the template positions with the same hash and votes for the diagonal
``text position - template position``. An exact copy of a template puts all its votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into a
candidate span, which is then verified against the text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.llm.grams import covered_positions, ngram_hash, explode_ngram_starts
from flowsift.llm.license_templates import TEMPLATES, LicenseTemplate
from flowsift.llm.tables import select_id_and_text, materialize
from flowsift.session import broadcast_if_small

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NAME_NGRAM_SIZE = 2
NOTICE_NGRAM_SIZE = 4
DIAGONAL_TOLERANCE = 6
BYTES_PER_NGRAM = 64
BYTES_PER_SPAN = 128


def _extract_words(text: Column | str) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    lower = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lower, F.lit(WORD_PATTERN), 0)


def _build_catalogue(templates: Sequence[LicenseTemplate]) -> Column:
    """Return the templates as a constant array column, with each text split into words."""
    return F.array(
        *(
            F.struct(
                F.lit(template.label).alias("label"),
                _extract_words(F.lit(template.text)).alias("words"),
                F.lit(template.is_notice).alias("is_notice"),
                F.lit(template.is_base).alias("is_base"),
                F.array_join(_extract_words(F.lit(template.keyword)), " ").alias(
                    "keyword"
                ),
            )
            for template in templates
        )
    )


def _build_template_ngrams(spark: SparkSession, catalogue: Column) -> DataFrame:
    templates_df = (
        spark.range(1)
        .select(F.posexplode(catalogue).alias("template", "entry"))
        .select("template", "entry.*")
    )
    name_ngrams, notice_ngrams = (
        templates_df.where(F.col("is_notice") == is_notice)
        .withColumn("template_place", explode_ngram_starts("words", ngram_size))
        .withColumns(
            {
                "gram": ngram_hash("words", "template_place", ngram_size),
                "length": F.size("words"),
            }
        )
        .select("gram", "template", "template_place", "length", "is_notice")
        for is_notice, ngram_size in (
            (False, NAME_NGRAM_SIZE),
            (True, NOTICE_NGRAM_SIZE),
        )
    )
    return name_ngrams.union(notice_ngrams)


def _build_text_ngrams(texts: DataFrame) -> DataFrame:
    positions = texts.select(
        "doc_id", _extract_words("text").alias("words")
    ).withColumn("place", explode_ngram_starts("words", NAME_NGRAM_SIZE))
    hashes = F.array(
        ngram_hash("words", "place", NAME_NGRAM_SIZE),
        ngram_hash("words", "place", NOTICE_NGRAM_SIZE),
    )
    return positions.select("doc_id", "place", F.explode(hashes).alias("gram"))


def _find_candidate_spans(votes: DataFrame, min_coverage: float) -> DataFrame:
    """Group votes by diagonal, merge nearby diagonals for notices, and keep spans with enough template coverage."""
    group_keys = ["doc_id", "template", "length", "is_notice"]
    diagonals = votes.groupBy(
        *group_keys, (F.col("place") - F.col("template_place")).alias("diagonal")
    ).agg(
        F.collect_set("template_place").alias("voters"),
        F.min("place").alias("start"),
        F.max("place").alias("last"),
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    is_same_band = F.col("is_notice") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= DIAGONAL_TOLERANCE
    )
    with_band_starts = diagonals.withColumn(
        "opens", F.when(is_same_band, 0).otherwise(1)
    )
    bands = with_band_starts.withColumn("band", F.sum("opens").over(window)).groupBy(
        *group_keys, "band"
    )
    ngram_size = F.when(F.col("is_notice"), NOTICE_NGRAM_SIZE).otherwise(
        NAME_NGRAM_SIZE
    )
    merged = bands.agg(
        covered_positions(
            F.array_distinct(F.flatten(F.collect_set("voters"))), ngram_size
        ).alias("covered"),
        F.min("start").alias("start"),
        (F.max("last") + ngram_size).alias("end"),
    )
    with_coverage = merged.withColumns(
        {
            "coverage": F.size("covered") / F.col("length"),
            "template_start": F.array_min("covered"),
            "template_end": F.array_max("covered") + 1,
        }
    )
    meets_coverage = F.col("coverage") >= F.when(
        F.col("is_notice"), min_coverage
    ).otherwise(1.0)
    return with_coverage.where(meets_coverage).select(
        "doc_id",
        F.struct("template", "start", "end", "template_start", "template_end").alias(
            "span"
        ),
    )


def _score_span(span: Column, catalogue: Column) -> Column:
    """Return the span with its ``score``: covered template characters minus edit distance, over template length."""
    template = catalogue[span["template"]]

    def join_words(words: Column, start: Column, end: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, end - start), " ")

    actual = join_words(F.col("words"), span["start"], span["end"])
    expected = join_words(
        template["words"], span["template_start"], span["template_end"]
    )
    similarity = (F.length(expected) - F.levenshtein(actual, expected)) / F.length(
        F.array_join(template["words"], " ")
    )
    is_eligible = F.when(
        template["is_notice"], actual.contains(template["keyword"])
    ).otherwise(actual == expected)
    return F.struct(
        span["start"].cast("long").alias("start"),
        span["end"].cast("long").alias("end"),
        template["label"].alias("label"),
        template["is_base"].alias("is_base"),
        F.when(is_eligible, similarity).alias("score"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``n_words`` and the license ``matches`` for each document.

    Each match has ``start``, ``end``, ``label``, ``is_base`` and ``score``. Matches are sorted by ``start``, and
    overlapping ones are all included. Word positions are zero-based and ``end`` is exclusive.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null and empty texts
    have no words and no matches. A name needs at least two words to be detected, and a notice at least four.
    """
    texts = select_id_and_text(docs)
    catalogue = _build_catalogue(templates)
    index_bytes = BYTES_PER_NGRAM * sum(len(template.text) for template in templates)
    index = broadcast_if_small(
        _build_template_ngrams(docs.sparkSession, catalogue), index_bytes
    )
    spans = materialize(
        _find_candidate_spans(_build_text_ngrams(texts).join(index, "gram"), min_score)
    )

    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    joined = texts.join(
        broadcast_if_small(spans_by_doc, spans.count() * BYTES_PER_SPAN),
        "doc_id",
        "left",
    )
    tokenized = joined.withColumn(
        "words", F.when(F.col("spans").isNotNull(), _extract_words("text"))
    )
    scored = F.transform("spans", lambda span: _score_span(span, catalogue))
    n_words = F.coalesce(
        F.array_size("words"), F.regexp_count("text", F.lit(MIXED_CASE_WORD_PATTERN))
    )
    matches = F.coalesce(
        F.sort_array(F.filter(scored, lambda match: match["score"] >= min_score)),
        F.array(),
    )
    result = tokenized.select(
        "doc_id", n_words.cast("long").alias("n_words"), matches.alias("matches")
    )
    return result.dropDuplicates(["doc_id"])
