import re

import pytest

from flowsift.llm import decontamination, queries
from flowsift.llm.license_templates import (
    BASE_LICENSE_NAMES,
    LICENSE_NOTICES,
    TEMPLATES,
)
from flowsift.llm.licenses import scan_licenses
from flowsift.session import create_local_df
from tests.llm.building import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_duplicates_and_extra_columns,
)

# Synthetic benchmark question.
QUESTION_TEMPLATE = "{} walks {} {} to school and {} rides {} {} further. How far does {} go if {} turns back halfway?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "3", "miles", "Ann", "two", "miles", "Ann", "Tom"
)


def make_benchmark_df(spark, *texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def has_no_python_udfs(df):
    return not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def join_kind(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr("flowsift.session.BROADCAST_BYTES", -1)


def test_detects_consistent_slot_substitutions_but_not_inconsistent_ones(
    spark, join_kind
):
    texts = [
        f"{LONG_TEXT} {BENCHMARK_ITEM} {generate_text(1, 30)}",
        BENCHMARK_ITEM.upper().replace(" ", " \n").replace("SCHOOL", "SCHOOL$$$"),
        QUESTION_TEMPLATE.format(
            "Émile", "1,250.5", "km", "Joy", "17", "km", "Joy", "Émile"
        ),
        BENCHMARK_ITEM.replace("further.", "further than that."),
        QUESTION_TEMPLATE.format("Bo", "4", "km", "Joy", "17", "hours", "Max", "Sue"),
        " ".join(BENCHMARK_ITEM.split()[:9]),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    ]
    benchmark_df = make_benchmark_df(
        spark, BENCHMARK_ITEM, "9 8 7 6 5 4 3 2 1 0 11 12 13 14"
    )
    leaks_df = decontamination.find_leaks(make_documents_df(spark, texts), benchmark_df)
    actual = collect_by_id(leaks_df)
    assert set(actual) == {0, 1, 2, 3} and has_no_python_udfs(leaks_df)
    assert [
        (actual[doc_id].coverage, actual[doc_id].changed_slots) for doc_id in range(4)
    ] == [(1, 0), (1, 0), (1, 8), (1, 0)]


def test_detects_numeric_short_and_title_cased_verbatim_copies(spark, join_kind):
    # Synthetic benchmark questions written for this test.
    numeric_item = "What is the mean of 12, 15, 18, 22, 31, 40, 44, 51, 60, 72?"
    short_item = "Who painted Blue Harbour?"
    digits_item = "9 8 7 6 5 4 3 2 1 0"
    leaked_texts = [
        f"{generate_text(1, 9)} {numeric_item} {generate_text(2, 9)}",
        f"{generate_text(3, 9)} {short_item}",
        BENCHMARK_ITEM.title(),
        digits_item,
        short_item.upper(),
    ]
    clean_texts = [
        "Who painted Red Meadow?",
        "Who painted Blue",
        " ".join(map(str, range(100))),
    ]
    benchmark_df = make_benchmark_df(
        spark, numeric_item, short_item, BENCHMARK_ITEM, digits_item
    )
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, leaked_texts + clean_texts), benchmark_df
    )
    actual = sorted(
        (row.doc_id, row.item_id, row.coverage, row.changed_slots)
        for row in leaks_df.collect()
    )
    assert actual == [
        (doc_id, item_id, 1, 0) for doc_id, item_id in enumerate([0, 1, 2, 3, 1])
    ] and has_no_python_udfs(leaks_df)


def test_edge_case_documents_and_items_produce_no_matches(spark):
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, [BENCHMARK_ITEM, *EDGE_CASE_TEXTS]),
        "tokens",
        "window",
        "item_id",
        "contaminated",
    )
    benchmark_df = with_duplicates_and_extra_columns(
        make_benchmark_df(spark, None, "", "x", BENCHMARK_ITEM, BENCHMARK_ITEM),
        "form",
        "doc_id",
    )
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    flags = sorted(
        row[:3]
        for row in decontamination.flag_contaminated(docs_df, leaks_df).collect()
    )
    assert flags == [
        (0, True, [3, 4]),
        *((i + 1, False, []) for i in range(len(EDGE_CASE_TEXTS))),
    ]
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert decontamination.find_leaks(docs_df, benchmark_df.limit(0)).collect() == []
    assert decontamination.find_leaks(docs_df.limit(0), benchmark_df).collect() == []


def test_leak_report_flags_verbatim_items_but_not_unrelated_documents(spark, tables):
    def get_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(6)), strict=False))

    items = [
        row.text for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect()
    ]
    benchmark_ngrams = set().union(*map(get_ngrams, items))
    report = collect_by_id(queries.benchmark_leaks(spark, tables))
    for doc in spark.read.parquet(f"{tables}/documents.parquet").collect():
        contains_item = any(item in doc.text for item in items)
        has_ngram_overlap = bool(get_ngrams(doc.text) & benchmark_ngrams)
        assert contains_item <= report[doc.doc_id].contaminated <= has_ngram_overlap
    assert any(row.contaminated for row in report.values())


def test_edited_notice_matches_are_merged_across_alignment_diagonals(spark, join_kind):
    lgpl_notice = next(
        template.text
        for template in TEMPLATES
        if template.label == "lgpl" and template.is_notice
    )
    edited_mit_notice = (
        LICENSE_NOTICES["mit"]
        .replace("any person", "any natural or legal person")
        .replace("merge, publish, ", "")
    )
    texts = [
        f"{generate_text(0, 10)} {edited_mit_notice} {generate_text(1, 10)}",
        f"{lgpl_notice} {lgpl_notice}",
        LICENSE_NOTICES["mit"][:70],
    ]
    scanned_df = scan_licenses(make_documents_df(spark, texts))
    actual = collect_by_id(scanned_df)
    (match,) = actual[0].matches
    assert (match.label, match.start, match.end) == (
        "mit",
        10,
        actual[0].n_words - 10,
    ) and 0.85 < match.score < 1
    notices = [
        (match.label, match.score)
        for match in actual[1].matches
        if match.end - match.start > 9
    ]
    assert notices == 2 * [("lgpl", 1)]
    assert actual[2].matches == [] and has_no_python_udfs(scanned_df)


def reference_base_positions(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    phrases = [
        (name.encode().split(), label) for name, label in BASE_LICENSE_NAMES.items()
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for name, label in phrases
        if words[start : start + len(name)] == name
    ]
    return len(words), matches


def test_finds_every_occurrence_of_license_names(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT-license mit_LICENSE",
        "general public x public license",
        "émit license mıt license",
    ]
    texts += [f"{LONG_TEXT} General\nPublic License", "apache license " * 500]
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, texts), "words", "gram", "matches"
    )
    actual = [
        (row.n_words, [(m.start, m.label) for m in row.matches])
        for row in sorted(scan_licenses(docs_df).collect())
    ]
    assert actual == [reference_base_positions(text) for text in texts]
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_license_report_matches_reference_search(spark, tables):
    report = collect_by_id(queries.license_labels(spark, tables))
    for doc in spark.read.parquet(f"{tables}/documents.parquet").collect():
        (n_words, matches), row = reference_base_positions(doc.text), report[doc.doc_id]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
