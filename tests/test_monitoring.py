"""Test drift detection and full verdicts on small synthetic datasets."""

from datetime import date, datetime, timezone

import numpy as np
import pytest

from flowsift.operators import drift
from flowsift.plans import detection
from flowsift.session import configured, create_local_df
from flowsift.streaming.arrivals import live_flow_schema
from tests.building import (
    DETECTOR_FEATURES,
    INF,
    NAN,
    make_df,
    make_learnable_flows,
    study,
    collect_sorted_tuples,
)

MONDAY, TUESDAY = (
    datetime(2020, 1, day, 23, 30, tzinfo=timezone.utc) for day in (6, 7)
)


@pytest.fixture(scope="module")
def split(spark):
    column_mapping = dict(zip(["x0", "x1", "x2", "x3"], DETECTOR_FEATURES, strict=True))
    return study(spark, *make_learnable_flows()).withColumnsRenamed(column_mapping)


def make_live_flows_df(spark, rows):
    return create_local_df(
        spark,
        [(flow_id, MONDAY, MONDAY, *row) for flow_id, row in rows],
        live_flow_schema(DETECTOR_FEATURES),
    )


def test_drift_compares_finite_single_precision_values_by_utc_day(spark):
    values = [-0.0, 0.1 + 1e-12, 7.0, 7.0, NAN, 1e300]
    rows = [
        *((flow_id, MONDAY, TUESDAY, x, None) for flow_id, x in enumerate(values)),
        (9, None, TUESDAY, None, None),
    ]
    live_df = create_local_df(spark, rows + rows[:1], live_flow_schema(["x"]))
    train_df = make_df(spark, x=[0.0, 0.1, 1.0, 2.0])
    with configured(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        actual = collect_sorted_tuples(
            drift.compute_daily_drift(live_df, train_df, ["x"])
        )
    assert actual == [
        (date(2020, 1, 6), "x", 6, 1, 1, 0.5),
        (date(2020, 1, 7), "x", 1, 1, 0, None),
    ]
    assert {
        row.distance
        for row in drift.compute_daily_drift(
            live_df, train_df.limit(0), ["x"]
        ).collect()
    } == {None}


def test_full_verdicts_impute_zero_without_held_out_flows(
    spark, workspace, split, models
):
    live_df = make_live_flows_df(spark, 2 * [(1, (INF, NAN, 1.0, None, None))])
    (row,) = detection.store_full_verdicts(
        workspace, live_df, split.where("side = 'train'"), models
    ).collect()
    assert (row.defaulted, row.verdict, row.attack_types[0]) == (
        ["b", "c"],
        "ATTACK",
        "DoS",
    )
    assert dict(zip(row.reasons, row.reason_values, strict=True)) == {
        "a": INF,
        "b": 0,
        "unused": 1,
        "c": 0,
    }
