"""Compare each SQL-expressible query with its reference SQL on the provided tables and on synthetic edge cases."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowsift.queries import (
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    sampling,
    sampling_sql,
    training,
    training_sql,
)
from flowsift.schema import CAPTURE_FEATURES
from tests.building import INF, NAN
from tests.comparing import assert_same_rows, run_sql

PREPARATION_CASES = [
    (preparation.audit_capture_headers, preparation_sql.CAPTURE_HEADERS),
    (preparation.ingest_captures, preparation_sql.INGESTED_FLOWS),
    (preparation.profile_raw_flows, preparation_sql.RAW_PROFILE),
    (preparation.narrow_column_types, preparation_sql.NARROW_TYPES),
    (preparation.repair_labels, preparation_sql.LABEL_REPAIRS),
    (preparation.validate_labels, preparation_sql.UNKNOWN_LABELS),
    (preparation.nonfinite_by_class, preparation_sql.NONFINITE_BY_LABEL),
    (preparation.duplicates_by_class, preparation_sql.DUPLICATES_BY_LABEL),
    (preparation.constant_columns, preparation_sql.CONSTANT_COLUMNS),
    (preparation.cleaning_log, preparation_sql.CLEANING_LOG),
    (preparation.capture_file_quality, preparation_sql.FILE_QUALITY),
    (preparation.label_conflicts, preparation_sql.LABEL_CONFLICTS),
    (preparation.clean_flows, preparation_sql.CLEAN_FLOWS),
    (preparation.clean_class_distribution, preparation_sql.FAMILY_DISTRIBUTION),
    (preparation.class_balance, preparation_sql.CLASS_BALANCE),
]

EXPLORATION_CASES = [
    (exploration.explore_flows, exploration_sql.TARGET_CORRELATIONS),
    (exploration.correlation_matrix, exploration_sql.CORRELATION_MATRIX),
    (exploration.class_histograms, exploration_sql.CLASS_HISTOGRAMS),
    (exploration.class_medians, exploration_sql.CLASS_MEDIANS),
    (exploration.redundant_features, exploration_sql.REDUNDANT_FEATURES),
    (exploration.leakage_audit, exploration_sql.SHARED_VECTORS),
    (exploration.leakage_summary, exploration_sql.LEAKAGE_COUNTS),
    (exploration.split_balance, exploration_sql.SPLIT_BALANCE),
]

SAMPLING_CASES = [
    (sampling.sampling_report, sampling_sql.SAMPLING_REPORT),
    (sampling.class_weights, sampling_sql.CLASS_WEIGHTS),
]

TRAINING_CASES = [
    (training.standardize_features, training_sql.STANDARDIZED_FEATURES),
    (training.knn_classify, training_sql.NEIGHBOUR_VOTES),
]

EVALUATION_CASES = [
    (evaluation.classification_metrics, evaluation_sql.CLASSIFICATION_METRICS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_MATRIX),
    (evaluation.per_class_report, evaluation_sql.PER_CLASS_REPORT),
    (evaluation.accuracy_gap_report, evaluation_sql.ACCURACY_GAPS),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    (evaluation.pr_curve, evaluation_sql.PRECISION_RECALL_CURVE),
    (evaluation.roc_auc, evaluation_sql.ROC_AREAS),
    (evaluation.average_precision, evaluation_sql.AVERAGE_PRECISION),
    (evaluation.fold_metric_summary, evaluation_sql.FOLD_SUMMARY),
    (evaluation.class_stability, evaluation_sql.CLASS_STABILITY),
    (evaluation.lead_verdict, evaluation_sql.BEST_MODEL_COMPARISON),
]

DETECTION_CASES = [
    (detection.score_flows, detection_sql.RAW_FLOW_VERDICTS),
    (detection.rank_attack_types, detection_sql.ATTACK_TYPES),
    (detection.score_with_defaults, detection_sql.DEFAULTED_VERDICTS),
    (detection.triage_flows, detection_sql.TRIAGE),
    (detection.full_verdicts, detection_sql.FULL_VERDICTS),
    (detection.live_feature_drift, detection_sql.DAILY_DRIFT),
    (detection.class_examples, detection_sql.CLASS_EXAMPLES),
    (detection.saved_model_scorecard, detection_sql.SCORECARD),
    (detection.detection_by_label, detection_sql.DETECTION_BY_LABEL),
    (detection.shapley_contributions, detection_sql.CONTRIBUTIONS),
    (detection.shapley_summary, detection_sql.CONTRIBUTION_SUMMARY),
    (detection.explain_top_alert, detection_sql.TOP_ALERT),
    (detection.reason_codes, detection_sql.REASON_CODES),
    (detection.multiclass_attribution, detection_sql.FAMILY_ATTRIBUTION),
    (detection.decisive_features_by_family, detection_sql.DECISIVE_FEATURES),
]

CASES = [
    *(
        ("given", *pair)
        for pair in PREPARATION_CASES
        + EXPLORATION_CASES
        + SAMPLING_CASES
        + TRAINING_CASES
        + EVALUATION_CASES
        + DETECTION_CASES
    ),
    *(("awkward", *pair) for pair in PREPARATION_CASES + EVALUATION_CASES),
]


@pytest.fixture(scope="module")
def results(request, spark, tables, awkward_tables):
    """Map each selected case to a future of its Spark and SQL results. The queries are small, so they run concurrently."""
    table_dirs = {"given": tables, "awkward": awkward_tables}

    def run_case(dataset, query, sql):
        return query(spark, table_dirs[dataset]).toArrow(), run_sql(
            sql, table_dirs[dataset]
        )

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_case, *case)
            for case in (test.callspec.params["case"] for test in selected_tests)
        }


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[1].__name__} on {case[0]} tables"
)
def test_query_equals_its_sql(results, case):
    actual, expected = results[case].result()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_assert_same_rows_detects_small_float_difference():
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": [1.0, 2.000001]}))


@pytest.fixture(scope="module")
def awkward_tables(tmp_path_factory, small_tables):
    table_dir = tmp_path_factory.mktemp("awkward")
    shutil.copy(f"{small_tables}/label_groups.parquet", table_dir)
    rows_by_table = {
        "flows": make_edge_case_flows(),
        "capture_lines": make_edge_case_lines(),
        "predictions": make_edge_case_predictions(),
    }
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{name}.parquet"
        )
    return str(table_dir)


def make_edge_case_flows():
    # The corrupt and misspelled labels are synthetic test data.
    unknown_labels = (None, None, "", " \t", "benign", "nan", "Bot\xa0", "x" * 9000)
    row_overrides = [
        *[{}] * 12,
        {"flow_bytes_s": -0.0},
        {"flow_bytes_s": 0.1},
        {"flow_bytes_s": 0.1 + 1e-12},
        {"flow_bytes_s": 1e300},
        {"flow_packets_s": -INF, "idle_std": NAN},
        {"flow_packets_s": NAN},
        {"flow_packets_s": None},
        {"idle_max": None, "label": None},
        {"idle_mean": 1e-60},
        {
            "destination_port": 127,
            "flow_duration": 128,
            "idle_min": -32768,
            "active_max": 2**31,
        },
        {"label": "DoS Hulk"},
        {"label": "DoS Hulk", "active_min": 1},
        {"label": "DoS  GoldenEye\x0b", "active_min": 1},
        {"label": "Web Attack ï¿½� XSS", "active_min": 2},
        {"label": "Bot", "active_min": 2},
        *[{"label": label, "syn_flag_count": 9} for label in unknown_labels],
    ]
    base_row = {**dict.fromkeys(CAPTURE_FEATURES, 0), "label": "BENIGN"}
    return [
        {
            **base_row,
            **overrides,
            "flow_id": 100 - 3 * index,
            "source_file": f"{index % 3}.csv",
        }
        for index, overrides in enumerate(row_overrides)
    ]


def make_edge_case_lines():
    lines_by_file = {
        "a.csv": [
            " Label,Flow Bytes/s, flow bytes/s\t,Fwd Header Length,Fwd Header Length,Fwd Header Length,,Débit",
            "Bot, 1.5e3 ,2,+3,-.5,6,7,8",
            "",
            "Bot,-INFINITY,,inf,NaN",
            ",1d,,0x10,1e",
            " ",
            "Bot,1,2,3,4,5,6,7,8",
        ],
        "header only.csv": ["Idle Max"],
        "empty header.csv": ["", "1"],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines)
    ]
    return [
        dict(zip(("line_id", "source_file", "line_no", "line_text"), (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


def make_edge_case_predictions():
    rng, rows = np.random.default_rng(0), []
    model_specs = [
        ("binary", "tied", ["BENIGN", "ATTACK"], [0.0, 0.25, 0.5, 1.0]),
        ("binary", "distinct", ["BENIGN", "ATTACK"], rng.random(5000)),
        ("binary", "one score", ["BENIGN", "ATTACK"], [0.5]),
        ("binary", "saw no attack", ["BENIGN"], [0.0, 0.1]),
        ("binary", "saw only attacks", ["ATTACK"], [0.9, 1.0]),
        ("multi", "alone", ["BENIGN", "DoS"], [0.0, 0.5, 1.0]),
    ]
    for task, model, actual_classes, probabilities in model_specs:
        classes = ["BENIGN", "ATTACK"] if task == "binary" else ["BENIGN", "Bot", "DoS"]
        for flow_id in range(150):
            scores = [
                {"class_name": c, "probability": rng.choice(probabilities)}
                for c in rng.permutation(classes)
            ]
            row = {
                "flow_id": flow_id,
                "task": task,
                "model": model,
                "fold": 1 + flow_id % (2 * len(actual_classes) - 1),
            }
            predicted = rng.choice(
                actual_classes if len(actual_classes) == 1 else classes
            )
            row |= {
                "actual": rng.choice(actual_classes),
                "predicted": predicted,
                "scores": scores if flow_id else None,
            }
            rows.append(row)
    return rows
