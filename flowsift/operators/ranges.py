"""Per-feature value ranges, used to detect constant columns and downcast types."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowsift.functions import cells, labels
from flowsift.functions.cells import quoted
from flowsift.operators.cleaning import is_measurement, with_family
from flowsift.schema import feature_types
from flowsift.session import create_local_df

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# The aggregates that define a value range, as (alias, aggregate function, source column).
_MIN_MAX_SPECS = (
    ("lowest", F.min, "value"),
    ("highest", F.max, "value"),
    ("lowest_whole", F.min, "whole"),
    ("highest_whole", F.max, "whole"),
)


class ValueRange(NamedTuple):
    """The minimum and maximum of a feature; both None when it has no values."""

    lowest: float | None
    highest: float | None

    @classmethod
    def covering(cls, values: Sequence[float]) -> ValueRange:
        return cls(min(values, default=None), max(values, default=None))

    @property
    def is_constant(self) -> bool:
        return self.lowest == self.highest

    def converted(self, precision: type = float) -> ValueRange:
        """Return the range after casting to a floating-point type. Rounding preserves order, so casting the bounds is enough."""
        return (
            self
            if self.lowest is None
            else ValueRange(*(float(precision(bound)) for bound in self))
        )


def unpivot_exact_values(
    flows: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Unpivot to one row per feature value. Integers are also kept in ``whole``, because doubles lose precision on large ones."""
    types = feature_types(flows)
    integer_array_sql = cells.array_expr(
        f"bigint({quoted(name) if dtype in INTEGER_BITS else 'NULL'})"
        for name, dtype in types.items()
    )
    unpivoted = cells.unpivot_features(
        flows, types, *passthrough_columns, F.expr(integer_array_sql).alias("wholes")
    )
    return unpivoted.withColumn("whole", F.expr("wholes[feature_no]")).drop("wholes")


def build_min_max_aggregates() -> list[Column]:
    """Build the min and max aggregates for the output of ``unpivot_exact_values``."""
    return [agg_func(source).alias(name) for name, agg_func, source in _MIN_MAX_SPECS]


def get_ranges_by_feature(
    groups: Iterable[Row], features: Sequence[str]
) -> dict[str, ValueRange]:
    """Return each feature's range from collected rows with a feature_no and the ``build_min_max_aggregates`` columns."""
    bounds_by_feature: dict[str, list[float]] = {name: [] for name in features}
    for group in groups:
        is_integer = group.lowest_whole is not None
        bounds = (
            (group.lowest_whole, group.highest_whole)
            if is_integer
            else (group.lowest, group.highest)
        )
        bounds_by_feature[features[group.feature_no]] += bounds
    return {
        name: ValueRange.covering(bounds) for name, bounds in bounds_by_feature.items()
    }


def get_narrowest_type(name: str, dtype: str, value_range: ValueRange) -> str:
    """Return float for a measurement or, for an integer, the smallest signed type that holds its range."""
    if dtype not in INTEGER_BITS:
        return "float" if is_measurement(name, dtype) else dtype
    magnitude = max(-(value_range.lowest or 0), (value_range.highest or 0) + 1)
    return next(
        int_type
        for int_type, bits in INTEGER_BITS.items()
        if magnitude <= 2 ** (bits - 1)
    )


def infer_narrow_types(flows: DataFrame) -> DataFrame:
    """Return each feature's smallest safe type, its finite range and the number of values that downcasting would change."""
    types = feature_types(flows)
    finite_values = unpivot_exact_values(flows).where(
        cells.is_finite("value", "double")
    )
    groups = (
        finite_values.groupBy("feature_no")
        .agg(
            *build_min_max_aggregates(),
            F.expr("count_if(float(value) != value) AS lossy"),
        )
        .collect()
    )
    lossy_counts = {group.feature_no: group.lossy for group in groups}

    rows = []
    for feature_no, (name, value_range) in enumerate(
        get_ranges_by_feature(groups, list(types)).items()
    ):
        n_changed = (
            lossy_counts.get(feature_no, 0) if is_measurement(name, types[name]) else 0
        )
        rows.append(
            (
                name,
                get_narrowest_type(name, types[name], value_range),
                *value_range.converted(),
                n_changed,
            )
        )
    schema = "feature string, narrow_type string, lowest double, highest double, changed_cells bigint"
    return create_local_df(flows.sparkSession, rows, schema)


def find_constant_columns(flows: DataFrame, label_groups: DataFrame) -> DataFrame:
    """Flag the features that are constant before and after cleaning, and number the remaining ones in order.

    Deduplication does not change value ranges, so a single scan computes both without shuffling the flows.
    """
    types = {
        name: "float" if is_measurement(name, dtype) else dtype
        for name, dtype in feature_types(flows).items()
    }
    labelled_flows = with_family(
        flows.withColumn("label", labels.repair_label("label")), label_groups, "left"
    )
    is_clean = F.expr(
        f"label_grouped IS NOT NULL AND {cells.all_finite(types)} AS is_clean"
    )
    non_missing_values = unpivot_exact_values(labelled_flows, is_clean).where(
        f"NOT {cells.is_missing('value', 'double')}"
    )
    groups = (
        non_missing_values.groupBy("is_clean", "feature_no")
        .agg(*build_min_max_aggregates())
        .collect()
    )
    raw_ranges = get_ranges_by_feature(groups, list(types))
    clean_ranges = get_ranges_by_feature((g for g in groups if g.is_clean), list(types))

    rows, input_no = [], 0
    for name, dtype in types.items():
        value_range = (
            clean_ranges[name].converted(np.float32)
            if dtype == "float"
            else clean_ranges[name]
        )
        if value_range.is_constant:
            rows.append(
                (
                    name,
                    raw_ranges[name].is_constant,
                    True,
                    value_range.converted().lowest,
                    None,
                )
            )
        else:
            input_no += 1
            rows.append((name, raw_ranges[name].is_constant, False, None, input_no))
    schema = "feature string, constant_raw boolean, constant_clean boolean, only_value double, input_no int"
    return create_local_df(flows.sparkSession, rows, schema)
