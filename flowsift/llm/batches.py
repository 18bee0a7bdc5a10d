"""Helpers for processing Arrow batches of texts as flat NumPy arrays with row offsets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns, ddl_to_arrow_schema, to_record_batch
from flowsift.llm.tables import limit_arrow_batches, unused_column_name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """View a non-null Arrow string or binary array as rows of the given numeric dtype."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists; null lists become empty rows."""
        lengths = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls(
            array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        ]

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        return RaggedArray.of_bytes(
            self.to_bytes().take(row_indices), self.values.dtype
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return RaggedArray(
            self.values.take(indices), np.searchsorted(indices, self.offsets)
        )

    def join(self, bounds: np.ndarray) -> RaggedArray:
        """Concatenate the rows between each pair of consecutive bounds into one row."""
        return RaggedArray(self.values, self.offsets[bounds])

    def windows(
        self,
        width: int,
        stride: int,
        counts: np.ndarray,
        fill_value: int,
        left_pad: int = 0,
    ) -> np.ndarray:
        """Return ``counts[i]`` sliding windows over row ``i``, from index ``-left_pad``, padded with ``fill_value``."""
        padded_offsets = lengths_to_offsets(
            np.maximum(counts * stride + width, self.lengths + left_pad)
        )
        padded = np.full(
            padded_offsets[-1] + width,
            fill_value,
            np.promote_types(self.values.dtype, np.min_scalar_type(fill_value)),
        )
        for start, row in zip(padded_offsets[:-1] + left_pad, self.rows(), strict=True):
            padded[start : start + len(row)] = row
        starts = np.repeat(padded_offsets[:-1], counts) + stride * concat_ranges(
            0, counts
        )
        return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize a batch, returning its vocabulary and each text as indices into that vocabulary.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    codes = encoded.indices.to_numpy()
    word_ids = RaggedArray(
        (np.cumsum(is_word, dtype=np.int32) - 1)[codes],
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    return encoded.dictionary.filter(is_word), word_ids.where(is_word[codes])


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on size-limited batches and returns its columns as a struct."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(batch: pa.Array) -> pa.Array:
        return to_record_batch(func(batch), schema).to_struct_array()

    limit_arrow_batches(spark)
    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, ddl).asNondeterministic()


def add_batch_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each batch of ``input_col``, replacing any with the same names."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(
        temp_col, make_batch_udf(df.sparkSession, func, ddl)(input_col)
    )
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in ddl_to_arrow_schema(ddl).names}
    ).drop(temp_col)
