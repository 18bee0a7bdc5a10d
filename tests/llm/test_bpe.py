import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsift.errors import FlowsiftError
from flowsift.llm import bpe, queries
from flowsift.llm.batches import RaggedArray
from flowsift.session import create_local_df
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_duplicates_and_extra_columns,
)

FRAGMENTS = [*" \n\t.,!'aé×÷7", "  ", "'s", "the", "<|endoftext|>", "<|", " ", "\x1c"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCAB_FILE)
    )


def expected_ids(reference_tokenizer, texts):
    return [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == expected_ids(library, texts)
    assert tokenizer.decode(ids) == texts


def test_long_pieces_with_tied_ranks_merge_left_to_right(tokenizer, library):
    texts = [
        unit * count
        for unit in ("a", "ab", "-", "\n", "語")
        for count in (3, 255, 511, 512, 20_001)
    ]
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == expected_ids(
        library, texts
    )


@pytest.mark.parametrize("room", [0, 2_000, 2**20])
def test_cached_encode_matches_reference_tokenizer(
    tokenizer, library, monkeypatch, room
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", room)
    cache = bpe.ChunkCache()
    for seed in (1, 2, 1, 3):
        texts = [
            generate_text(seed, 500),
            "",
            "".join(FRAGMENTS[seed:]),
            generate_text(seed, 50, "cc"),
        ]
        assert tokenizer.encode(
            pa.array(texts), cache
        ).to_lists().to_pylist() == expected_ids(library, texts)
    assert min(room, 1) <= sum(map(len, cache.chunks.to_pylist())) <= room


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(tokenizer, library, ids):
    rows = RaggedArray.of_lists(pa.array([ids], pa.list_(pa.int32())))
    assert tokenizer.decode(rows) == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    docs_df = with_duplicates_and_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "token_ids", "decoded", "other"
    )
    rows = bpe.decode_documents(
        bpe.encode_documents(docs_df, tokenizer), tokenizer
    ).collect()
    expected = expected_ids(library, EDGE_CASE_TEXTS)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.token_ids, row.decoded, row.other) == (
            expected[row.doc_id],
            row.text or "",
            "extra",
        )
    assert bpe.encode_documents(docs_df.limit(0), tokenizer).collect() == []


def test_decode_skips_null_and_invalid_ids(spark, tokenizer):
    encoded_df = create_local_df(
        spark, [(None,), ([None, 64, -1],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode_documents(encoded_df, tokenizer).collect()
    ] == ["", "a"]


def test_load_rejects_unsupported_vocabulary_type():
    with pytest.raises(FlowsiftError):
        bpe.Tokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_round_trip_report_hashes_ids_and_text(spark, small_tables, library):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    report = collect_by_id(queries.token_round_trip(spark, small_tables))
    for doc, ids in zip(
        docs, expected_ids(library, [doc.text for doc in docs]), strict=True
    ):
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), doc.text.encode())
        ]
        assert list(report[doc.doc_id]) == [doc.doc_id, len(ids), *digests]
