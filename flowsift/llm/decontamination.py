"""Finding benchmark items in documents, also with other numbers, names or units, by built-in functions alone.

Texts become templates in which those three kinds of word are typed placeholders. Every window of a document's
template is joined by hash to the items' windows. Matches at one offset form an alignment, whose slots must be
filled consistently: where the item repeats a value the document repeats one too, and different values stay apart.
The same join matches windows of the literal words in lower case, which finds what templates cannot: stretches that
are mostly placeholders, items shorter than a window, and copies with other capitals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.grams import covered_positions, ngram_hash, explode_ngram_starts
from flowsift.llm.tables import (
    select_id_and_text,
    materialize,
    sanitize_text,
    semi_join_ids,
    anti_join_ids,
)
from flowsift.session import broadcast_if_small, union_all

# A word, a number, or the sign of a unit next to a number.
TOKEN_PATTERN = (
    r"[\p{L}\p{M}]+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°](?:(?<=[0-9] ?.)|(?= ?[0-9]))"
)
CAPITALIZED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
BYTES_PER_TOKEN = 192

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
# Units of length, mass, volume, time, money and proportion: those with a regular plural, then the rest.
COUNTABLE_UNITS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare "
    "milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon "
    "second minute hour day week month year cent dollar euro rupee degree"
).split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph yen percent $ € £ ¥ % °".split()
UNITS = [*COUNTABLE_UNITS, *(f"{unit}s" for unit in COUNTABLE_UNITS), *OTHER_UNITS]
# Common words that are capitalized for their place in a sentence, not because they are names.
FUNCTION_WORDS = (
    "after all an and are as at be before but by can did do does each every find for from given has have he her his "
    "how if in is it its let many much my no not of on or our she so some suppose that the their then there these "
    "they this to was we were what when where which while who why will with you your"
).split()


def _to_placeholder(token: Column, word: Column) -> Column:
    """A token's placeholder, or its ``word``: the token in lower case. Most tokens need only the first test."""
    is_plain = token.between("a", "{") & ~token.isin(NUMBER_WORDS + UNITS)
    return (
        F.when(is_plain, word)
        .when(token.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when(token.rlike(CAPITALIZED_PATTERN) & ~word.isin(FUNCTION_WORDS), NAME)
        .otherwise(word)
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``tokens``, their lower-case ``words`` and the ``template``, all of one length."""
    tokens = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
    ).drop("text")
    words = tokens.withColumn(
        "words", F.transform("tokens", lambda token: F.lower(token))
    )
    return words.withColumn("template", F.zip_with("tokens", "words", _to_placeholder))


def _build_item_variants(benchmark: DataFrame) -> DataFrame:
    """Every item as written, and in lower case for copies that have lost the capitals that mark names."""
    text = sanitize_text()
    forms = benchmark.select(
        "item_id", F.explode(F.array(text, F.lower(text))).alias("text")
    ).distinct()
    return _build_templates(forms.withColumn("form", F.xxhash64("item_id", "text")))


def _literal_hash(place: str, width: int) -> Column:
    return F.xxhash64(F.lit("literal"), ngram_hash("words", place, width))


def _literal_width(width: int) -> Column:
    """The length of an item's literal windows. Null for a lone word, whose use is no sign of a copy."""
    return F.when(F.size("words") > 1, F.least(F.size("words"), F.lit(width)))


def _build_window_index(
    forms: DataFrame, width: int, literal_widths: Sequence[int]
) -> DataFrame:
    """The items' windows. Those of mostly placeholders are only literal, or any table of figures would match."""

    def entries(
        items: DataFrame, window: Column, length: int, is_literal: bool
    ) -> DataFrame:
        starts = items.withColumn("item_place", explode_ngram_starts("words", length))
        return starts.withColumns(
            {"window": window, "width": F.lit(length), "is_literal": F.lit(is_literal)}
        )

    n_slots = F.size(
        F.filter(F.slice("template", F.col("item_place") + 1, width), _is_placeholder)
    )
    templated = entries(
        forms, ngram_hash("template", "item_place", width), width, False
    ).where(3 * n_slots <= 2 * width)
    literal = (
        entries(
            forms.where(_literal_width(width) == length),
            _literal_hash("item_place", length),
            length,
            True,
        )
        for length in literal_widths
    )
    return union_all([templated, *literal]).select(
        "window", "form", "item_place", "width", "is_literal"
    )


def _find_alignments(
    texts: DataFrame, index: DataFrame, width: int, literal_widths: Sequence[int]
) -> DataFrame:
    """The item places that matching windows cover, per document, form and offset.

    Literal matches align on their own, so that they count whatever fills the slots around them.
    """
    hashes = F.array(
        ngram_hash("template", "place", width),
        *(_literal_hash("place", n) for n in literal_widths),
    )
    starts = _build_templates(texts).withColumn(
        "place", explode_ngram_starts("words", min(literal_widths, default=width))
    )
    matches = starts.select("doc_id", "place", F.explode(hashes).alias("window")).join(
        index, "window"
    )
    offset = (F.col("place") - F.col("item_place")).alias("offset")
    aligned = matches.groupBy("doc_id", "form", offset, "width", "is_literal")
    found = aligned.agg(F.collect_set("item_place").alias("starts"))
    return found.select(
        "doc_id",
        "form",
        "offset",
        covered_positions("starts", F.col("width")).alias("covered"),
    )


def _add_slot_consistency(
    alignments: DataFrame, texts: DataFrame, forms: DataFrame
) -> DataFrame:
    """Add how consistently each alignment fills its slots, and how many it fills with another value."""
    listed = F.collect_list(F.struct("form", "offset", "covered")).alias("alignments")
    hits = _build_templates(semi_join_ids(texts, alignments).dropDuplicates(["doc_id"]))
    hits = hits.select("doc_id", "tokens").join(
        alignments.groupBy("doc_id").agg(listed), "doc_id"
    )

    def read(alignment: Column) -> Column:
        values = F.transform(
            alignment["covered"],
            lambda place: F.get("tokens", place + alignment["offset"]),
        )
        return alignment.withField("values", values)

    def bind(place: Column, value: Column) -> Column:
        kind = F.get("template", place)
        original = F.get("tokens", place)
        return F.when(
            _is_placeholder(kind),
            F.struct(
                F.lower(original).alias("original"), F.lower(value).alias("value")
            ),
        )

    filled = hits.select("doc_id", F.inline(F.transform("alignments", read))).join(
        forms, "form"
    )
    bound = filled.withColumn(
        "slots", F.array_compact(F.zip_with("covered", "values", bind))
    )
    n_pairs, n_originals, n_values = (
        F.size(F.array_distinct(f"slots{part}")) for part in ("", ".original", ".value")
    )
    conflicts = n_pairs - F.least(n_originals, n_values)
    return bound.withColumns(
        {
            "consistency": 1 - conflicts / F.greatest(F.size("slots"), F.lit(1)),
            "changed_slots": F.size(
                F.filter("slots", lambda slot: slot["original"] != slot["value"])
            ),
        }
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds.

    An item is held if consistent alignments cover ``min_tokens`` of its tokens or the share ``min_coverage``.
    ``matched_tokens`` and ``coverage`` give those figures; ``changed_slots`` is 0 for a verbatim copy.
    Punctuation and spacing are ignored, and so are the capitals of a verbatim copy. A window of which over two
    thirds are numbers, names or units counts only with the item's own values, and so does an item of fewer than
    ``window`` tokens, which must occur whole. Null and empty texts and lone words match nothing on either side.
    """
    texts = select_id_and_text(docs)
    forms = materialize(_build_item_variants(benchmark))
    size = F.size("tokens") * BYTES_PER_TOKEN + 3 * F.octet_length(
        F.array_join("tokens", "")
    )
    forms_bytes, literal_widths = forms.agg(
        F.zeroifnull(F.sum(size)), F.collect_set(_literal_width(window))
    ).first()
    index = broadcast_if_small(
        _build_window_index(forms, window, literal_widths), forms_bytes
    )
    alignments = materialize(_find_alignments(texts, index, window, literal_widths))
    checked = _add_slot_consistency(
        alignments, texts, broadcast_if_small(forms, forms_bytes)
    )
    consistent = checked.where(F.col("consistency") >= min_consistency).groupBy(
        "doc_id", "item_id"
    )
    matched = F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long")
    leaks = consistent.agg(
        matched.alias("matched_tokens"),
        (matched / F.max(F.size("tokens"))).alias("coverage"),
        F.max("changed_slots").cast("long").alias("changed_slots"),
    )
    return leaks.where(
        (F.col("matched_tokens") >= min_tokens) | (F.col("coverage") >= min_coverage)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Per document: whether it is ``contaminated``, by which ``item_ids``, and the largest figures of its leaks."""
    figures = ("matched_tokens", "coverage", "changed_slots")
    found = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in figures),
    )
    flagged = (
        select_id_and_text(docs)
        .select("doc_id")
        .distinct()
        .join(found, "doc_id", "left")
        .fillna(0, figures)
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return flagged.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        item_ids,
        *figures,
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows, unchanged, of the documents that have no leak."""
    return anti_join_ids(docs, materialize(leaks.select("doc_id").distinct()))
