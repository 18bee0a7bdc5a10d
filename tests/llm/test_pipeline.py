import corpus_pipeline
from flowsift.llm import bpe
from flowsift.session import create_local_df
from tests.llm.building import (
    LONG_TEXT,
    generate_text,
    with_duplicates_and_extra_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(77, 30)
# Fake credential for testing.
SECRET = 'token = "9f86d081884c7d659a2feaa0c55ad015"'


def write_corpus(spark, corpus_dir, docs_df):
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(
        spark, [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tokenizer, tmp_path
):
    clean_texts = {
        doc_id: generate_text(doc_id, 120, "bb" if doc_id % 2 else "aa")
        for doc_id in range(40)
    } | {40: LONG_TEXT, None: generate_text(41, 50)}
    rows = [
        (doc_id, text, "bb" if doc_id and doc_id % 2 else "aa", None, None)
        for doc_id, text in clean_texts.items()
    ]
    dirty_texts = [
        None,
        "",
        "12 34",
        clean_texts[0],
        clean_texts[2] + " kalo",
        f"{generate_text(50, 60)} {BENCHMARK_ITEM}",
        f"{generate_text(51, 60)} {SECRET}",
    ]
    rows += [(100 + i, text, None, "web", 1) for i, text in enumerate(dirty_texts)]
    docs_df = with_duplicates_and_extra_columns(
        create_local_df(spark, rows, COLUMNS), "score", "component_id", "n_tokens"
    )

    result = bpe.decode_documents(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs_df)), tokenizer
    ).collect()
    assert {row.doc_id: row.decoded for row in result} == clean_texts | {
        106: f'{generate_text(51, 60)} token = "[REDACTED]"'
    }
    assert len(result) == len(clean_texts) + 1
    for row in result:
        assert (row.n_chars, row.n_tokens, row.score) == (
            len(row.decoded),
            len(row.token_ids),
            "extra",
        )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    docs_df = create_local_df(spark, [], COLUMNS)
    corpus_dir = write_corpus(spark, tmp_path, docs_df)
    results = [stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
