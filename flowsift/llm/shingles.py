"""Word shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flowsift.llm.batches import RaggedArray, lengths_to_offsets, split_words

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words, word_ids = split_words(texts)
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
    shingle_sets = [np.empty(0, np.int64)]
    for token_hashes in RaggedArray(
        word_hashes.take(word_ids.values), word_ids.offsets
    ).rows():
        shingle_width = max(1, min(width, len(token_hashes)))
        shingles = token_hashes[: len(token_hashes) - shingle_width + 1].copy()
        for offset in range(1, shingle_width):
            shingles *= HASH_MULTIPLIER
            shingles += token_hashes[offset : offset + len(shingles)]
        shingles = np.sort(shingles.view(np.int64))
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return RaggedArray(
        np.concatenate(shingle_sets),
        lengths_to_offsets(np.array([len(s) for s in shingle_sets[1:]], np.int64)),
    )


def hash_shingle_sets(shingle_sets: RaggedArray) -> list[bytes]:
    return [xxh3_128_digest(shingles) for shingles in shingle_sets.rows()]
