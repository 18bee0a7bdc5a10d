"""Sliding-window word n-grams using only Spark built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_ngram_starts(words_col: str, width: int) -> Column:
    """Generate one row for each zero-based start position of an n-gram of ``width`` words."""
    return F.explode(
        F.when(
            F.size(words_col) >= width, F.sequence(F.lit(0), F.size(words_col) - width)
        )
    )


def ngram_hash(words_col: str, start_col: str, width: int) -> Column:
    """Hash ``width`` words starting at ``start_col``. Indexing in place avoids array copies in generated code."""
    return F.xxhash64(
        F.lit(width),
        *(F.get(words_col, F.col(start_col) + offset) for offset in range(width)),
    )


def covered_positions(starts: Column | str, width: Column | int) -> Column:
    """Return the distinct positions covered by the n-grams at the given start positions."""
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + width - 1))
        )
    )
