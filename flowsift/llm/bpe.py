"""Byte-level BPE encoding and decoding that produces the same token ids as the ``tokenizers`` library.

Each batch is pre-tokenized into pieces, BPE merges run once per distinct piece (see ``merging``), and the ids are
reassembled per document. No shuffle is needed, and only the vocabulary is sent to the tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from flowsift.errors import FlowsiftError, MissingInputError
from flowsift.functions.batches import Columns
from flowsift.functions.workers import init_worker
from flowsift.llm.batches import RaggedArray, add_batch_columns, lengths_to_offsets
from flowsift.llm.merging import GAP, MergeRules, merge_pieces
from flowsift.llm.tables import sanitize_text

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"
# Standard byte-level BPE pre-tokenization: contractions, runs of letters, digits or symbols, and whitespace.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Possible UTF-8 lead bytes of a Unicode whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# UTF-8 lead byte of U+00C0 to U+00FF, which are all letters except U+00D7 and U+00F7.
ACCENT_LEAD_BYTE = 0xC3
PACKED_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 4 * 2**20


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest sequentially from U+0100."""
    non_printable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte)) if byte in non_printable else chr(byte)
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    has_options = (
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, options))
    )
    has_bracketed_specials = all(
        re.fullmatch(r"[<\[]\S+", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in spec["added_tokens"]
    )
    if has_options or not (is_byte_level and has_bracketed_specials):
        raise FlowsiftError("Only plain byte-level BPE vocabularies are supported")


def _encode_distinct_chunks(
    texts: pa.Array,
    cut: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], RaggedArray],
) -> RaggedArray:
    """Split texts at a cheap-to-find subset of pre-tokenizer boundaries and encode each distinct chunk once."""
    data = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[cut(data.values)] = is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = RaggedArray(data.values, boundaries).to_bytes().dictionary_encode()
    return (
        encode(chunks.dictionary)
        .take(chunks.indices.to_numpy())
        .join(np.searchsorted(boundaries, data.offsets))
    )


class ChunkCache:
    """Cache of token ids by chunk, shared across batches. Stops growing once its chunks fill ``REMEMBERED_BYTES``."""

    def __init__(self) -> None:
        self.chunks = self.ids = pa.array([], pa.binary())

    def recall(
        self, chunks: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of all chunks, calling ``encode`` on the cache misses."""
        indices = pc.index_in(chunks, self.chunks).fill_null(-1).to_numpy().copy()
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self.ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self.ids, encode(misses).to_bytes()])
        if n_to_cache := np.searchsorted(
            RaggedArray.of_bytes(misses).offsets[1:],
            REMEMBERED_BYTES - self.chunks.nbytes,
        ):
            self.chunks = pa.concat_arrays([self.chunks, misses[:n_to_cache]])
            self.ids = ids[: len(self.chunks)]
        return RaggedArray.of_bytes(ids.take(indices), np.int32)


class Tokenizer:
    """Byte-level BPE tokenizer built from a vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self.rules = MergeRules(
            *np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
            .reshape(-1, 3)
            .T
        )
        self.byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        to_latin = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.translate(to_latin).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.large_binary(),
        )

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Tokenizer:
        """Load a vocabulary file, defaulting to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Give the path of a vocabulary file, or set TOKENIZER_DIR"
            )
        return cls(
            json.loads(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
                ).read_bytes()
            )
        )

    def encode(self, texts: pa.Array, cache: ChunkCache | None = None) -> RaggedArray:
        """Encode non-null texts as token ids. Special tokens that appear in a text map to their own ids."""
        encode = (
            self._encode_chunks
            if cache is None
            else partial(cache.recall, encode=self._encode_chunks)
        )
        encode_words = partial(
            _encode_distinct_chunks, cut=self._cuts_within_words, encode=encode
        )
        return _encode_distinct_chunks(texts, self._cuts_between_words, encode_words)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < self.size)
        token_bytes = RaggedArray.of_bytes(
            self.spellings.take(
                np.where(is_known, ids.values, self.size).astype(np.int32)
            )
        )
        return [
            str(row, "utf-8", "replace") for row in token_bytes.join(ids.offsets).rows()
        ]

    def _cuts_between_words(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets of spaces that directly precede a word."""
        is_word_start = np.ones(256, bool)
        is_word_start[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self.special_ids)]
        ] = False
        spaces = np.flatnonzero(data[:-1] == 32)
        return spaces[is_word_start.take(data[1:].take(spaces))]

    def _cuts_within_words(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets where non-letter ASCII follows a Latin letter, or a letter follows a single newline."""
        is_letter = (data | 32) - ord("a") < 26
        is_delimiter = (data < 128) & ~is_letter
        for byte in set("".join(self.special_ids).encode()):
            is_delimiter &= data != byte
        is_letter_end = is_letter[1:-1] | (data[:-2] == ACCENT_LEAD_BYTE) & (
            data[1:-1] | 32 != "÷".encode()[1]
        )
        is_line_break = (
            (data[:-2] - ord("!") < 94)
            & (data[1:-1] == ord("\n"))
            & (is_letter | (data == ACCENT_LEAD_BYTE))[2:]
        )
        return np.flatnonzero(is_letter_end & is_delimiter[2:] | is_line_break) + 2

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        pieces, counts = self._split(chunks)
        return (
            self._encode_pieces(pieces.dictionary)
            .take(pieces.indices.to_numpy())
            .join(lengths_to_offsets(counts))
        )

    def _split(self, chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all pieces in order and the count per chunk. Most chunks are one word and skip the pre-tokenizer."""
        chunks = chunks.cast(pa.string())
        is_word = pc.match_substring_regex(chunks, LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        pretokenized = self._search(
            chunks.filter(~is_word).to_numpy(zero_copy_only=False)
        )
        counts = np.ones(len(chunks), np.int64)
        counts[~is_word] = pretokenized.value_lengths().to_numpy()
        words = chunks.filter(is_word)
        other_pieces = pretokenized.values.dictionary_encode()
        indices = np.repeat(np.cumsum(is_word) - 1, counts)
        indices[np.repeat(~is_word, counts)] = (
            len(words) + other_pieces.indices.to_numpy()
        )
        return (
            pa.DictionaryArray.from_arrays(
                indices, pa.concat_arrays([words, other_pieces.dictionary])
            ),
            counts,
        )

    def _search(self, chunks: np.ndarray) -> pa.ListArray:
        # Use the regex engine of ``tokenizers``: other engines disagree on which newer Unicode characters are letters.
        pre_tokenize = Split(Regex(PRETOKENIZE_PATTERN), "isolated").pre_tokenize_str
        specials_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        split_on_specials = re.compile(f"({specials_pattern or '(?!)'})").split

        def split_pieces(part: str) -> list[str]:
            return (
                [part]
                if part in self.special_ids
                else [piece for piece, _ in pre_tokenize(part)]
            )

        chunk_pieces = [
            [piece for part in split_on_specials(chunk) for piece in split_pieces(part)]
            for chunk in chunks
        ]
        return pa.array(chunk_pieces, pa.list_(pa.string()))

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(pieces)
        symbols = self.byte_ids[data.values]
        for token, token_id in self.special_ids.items():
            if (row := pieces.index(token).as_py()) >= 0:
                symbols[data.offsets[row] : data.offsets[row + 1]] = GAP
                symbols[data.offsets[row]] = token_id
        return merge_pieces(RaggedArray(symbols, data.offsets), self.rules)


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, packed_as: np.dtype | None = None
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Null and empty texts have no tokens; nothing is truncated or padded.

    The ids are an array or, if ``packed_as`` is set, a binary value packed with that dtype for training data loaders.
    """
    if packed_as is not None and tokenizer.size - 1 > np.iinfo(packed_as).max:
        raise FlowsiftError(f"{tokenizer.size:,} ids do not fit in {packed_as}")

    # Each task gets its own empty copy of the cache and populates it across batches.
    cache = ChunkCache()

    def encode_batch(texts: pa.Array) -> Columns:
        init_worker()
        ids = tokenizer.encode(texts, cache)
        token_ids = (
            ids.to_lists()
            if packed_as is None
            else RaggedArray(ids.values.astype(packed_as), ids.offsets).to_bytes()
        )
        return {"token_ids": token_ids, "n_tokens": ids.lengths}

    ids_type = "array<int>" if packed_as is None else "binary"
    return add_batch_columns(
        docs, sanitize_text(), encode_batch, f"token_ids {ids_type}, n_tokens long"
    )


def decode_documents(
    encoded: DataFrame, tokenizer: Tokenizer, packed_as: np.dtype = PACKED_ID_DTYPE
) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids`` (an array, or binary of ``packed_as``). Null ids give empty text."""
    is_packed = isinstance(encoded.schema["token_ids"].dataType, BinaryType)

    def decode_batch(token_ids: pa.Array) -> Columns:
        ids = (
            RaggedArray.of_bytes(token_ids.fill_null(b""), packed_as)
            if is_packed
            else RaggedArray.of_lists(token_ids)
        )
        return {"decoded": tokenizer.decode(ids)}

    return add_batch_columns(
        encoded, F.col("token_ids"), decode_batch, "decoded string"
    )
