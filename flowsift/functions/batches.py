"""Helpers for converting array columns between Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: table[name].to_numpy(zero_copy_only=False) for name in table.column_names
    }


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema; integer scalars are expanded to constant columns."""
    is_scalar = {
        name: isinstance(column, int | np.integer) for name, column in columns.items()
    }
    num_rows = next(
        len(column) for name, column in columns.items() if not is_scalar[name]
    )
    arrays = [
        np.full(num_rows, columns[name]) if is_scalar[name] else columns[name]
        for name in schema.names
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    table: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``work`` to each non-empty Arrow batch, emitting one output batch per column mapping it yields."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in work(batch):
                yield to_record_batch(columns, schema)

    return table.mapInArrow(apply, ddl)


def apply_in_groups(
    table: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by integer keys and return the keys with the output of ``work``. Each group must fit in memory."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        key_columns = {
            name: value.as_py() for name, value in zip(keys, key, strict=True)
        }
        return pa.table(to_record_batch({**key_columns, **work(group)}, schema))

    return table.groupBy(*keys).applyInArrow(apply, ddl)


def map_vectors(
    vectors: Column | str, width: int, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to an array column, one Arrow batch at a time."""

    def apply(batch: pa.Array) -> pa.Array:
        return to_vectors(func(to_matrix(batch, width)))

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply, "array<double>").asNondeterministic()(vectors)


def map_to_struct(
    vectors: Column, width: int, func: Callable[[np.ndarray], Columns], ddl: str
) -> Column:
    """Like ``map_vectors``, but ``func`` returns several named columns, which are packed into a struct."""
    schema = ddl_to_arrow_schema(ddl)

    def apply(batch: pa.Array) -> pa.Array:
        return to_record_batch(func(to_matrix(batch, width)), schema).to_struct_array()

    return F.arrow_udf(apply, ddl).asNondeterministic()(vectors)


def top_n_by_magnitude(
    outputs: np.ndarray, n: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``n`` largest-magnitude elements in each row.

    Magnitudes are compared after rounding to ``decimals``, if given; ties go to the lower index.
    """
    magnitudes = (
        np.abs(outputs) if decimals is None else np.abs(outputs).round(decimals)
    )
    indices = np.argsort(-magnitudes, kind="stable")[:, :n].astype(np.int32)
    return indices, np.take_along_axis(outputs, indices, axis=1)


def map_vectors_top_n(
    vectors: Column,
    width: int,
    func: Callable[[np.ndarray], np.ndarray],
    n: int,
    decimals: int | None = None,
) -> Column:
    """Like ``map_vectors``, but return only the indices (``places``) and ``values`` from ``top_n_by_magnitude``."""

    def select_top_n(values: np.ndarray) -> Columns:
        return dict(
            zip(
                ("places", "values"),
                map(to_vectors, top_n_by_magnitude(func(values), n, decimals)),
                strict=True,
            )
        )

    return map_to_struct(
        vectors, width, select_top_n, "places array<int>, values array<double>"
    )
