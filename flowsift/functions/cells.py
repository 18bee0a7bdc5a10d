"""SQL expression builders for individual feature values.

Flows have dozens of features. Composing their expressions as SQL strings costs one JVM
call per DataFrame instead of several per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOAT_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote a column name for SQL, so it can safely contain spaces, dots or slashes."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal. Dollar signs are also escaped to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def array_expr(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def is_missing(name: str, kind: str) -> str:
    return (
        f"(isnull({quoted(name)}) OR isnan({quoted(name)}))"
        if kind in FLOAT_TYPES
        else f"isnull({quoted(name)})"
    )


def is_infinite(name: str, kind: str) -> str:
    return (
        f"(abs({quoted(name)}) <=> {kind}('inf'))" if kind in FLOAT_TYPES else "false"
    )


def is_finite(name: str, kind: str) -> str:
    """Return a predicate that the value is non-null and, when cast to ``kind``, neither NaN nor infinite."""
    not_null = f"isnotnull({quoted(name)})"
    return (
        f"({not_null} AND abs({kind}({quoted(name)})) < {kind}('inf'))"
        if kind in FLOAT_TYPES
        else not_null
    )


def nan_as_null(name: str, kind: str) -> str:
    return (
        f"if(isnan({quoted(name)}), NULL, {quoted(name)})"
        if kind in FLOAT_TYPES
        else quoted(name)
    )


def finite_or_null(name: str, kind: str) -> str:
    return (
        f"if({is_finite(name, kind)}, {quoted(name)}, NULL)"
        if kind in FLOAT_TYPES
        else quoted(name)
    )


def all_finite(dtypes: Mapping[str, str]) -> str:
    """Return a predicate that no feature is null, NaN or infinite. It never evaluates to null."""
    return _combine_balanced(
        "AND", [is_finite(name, kind) for name, kind in dtypes.items()] or ["true"]
    )


def _combine_balanced(operator: str, terms: list[str]) -> str:
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_combine_balanced(operator, terms[:middle])} {operator} {_combine_balanced(operator, terms[middle:])})"


def as_vector(features: Iterable[str]) -> Column:
    """Assemble the features, in the given order, into one array of doubles."""
    return F.expr(array_expr(f"double({quoted(name)})" for name in features)).cast(
        "array<double>"
    )


def unpivot_features(
    flows: DataFrame, features: Iterable[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per flow and feature, with ``id_cols``, ``feature_no`` and a double ``value``.

    One aggregate over this long format runs as a tight loop and is faster than hundreds of per-column aggregates.
    """
    vector_df = flows.select(*id_cols, as_vector(features).alias("cells"))
    return vector_df.select(
        "*", F.posexplode_outer("cells").alias("feature_no", "value")
    ).drop("cells")


def name_at(names: Iterable[str], index_expr: str) -> str:
    """Return a SQL expression that looks up a name by zero-based index."""
    return f"{array_expr(map(text, names))}[{index_expr}]"


def names_at(names: Sequence[str], indices_expr: str, n: int) -> Column:
    """Look up the names for the first ``n`` elements of an array of distinct indices."""
    return F.expr(
        array_expr(
            name_at(names, f"{indices_expr}[{i}]") for i in range(min(n, len(names)))
        )
    )


def percent(part: Column | str, total: Column | int, decimals: int = 4) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even, or 0 if ``total`` is 0."""
    part = F.col(part) if isinstance(part, str) else part
    return F.coalesce(
        F.bround(F.try_divide(part * 100.0, F.lit(total)), decimals), F.lit(0.0)
    )
