"""The flow schema: feature columns, labels and the two classification tasks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from flowsift.errors import MissingFeatureError

SEED = 42

BENIGN, ATTACK = "BENIGN", "ATTACK"
BINARY, MULTI = TASKS = ("binary", "multi")
TRAIN, TEST = "train", "test"

# The features a flow meter exports, in column order, with their SQL types.
CAPTURE_FEATURES = {
    "destination_port": "bigint",
    "flow_duration": "bigint",
    "total_fwd_packets": "bigint",
    "total_backward_packets": "bigint",
    "total_length_of_fwd_packets": "bigint",
    "total_length_of_bwd_packets": "bigint",
    "fwd_packet_length_max": "bigint",
    "fwd_packet_length_min": "bigint",
    "fwd_packet_length_mean": "double",
    "fwd_packet_length_std": "double",
    "bwd_packet_length_max": "bigint",
    "bwd_packet_length_min": "bigint",
    "bwd_packet_length_mean": "double",
    "bwd_packet_length_std": "double",
    "flow_bytes_s": "double",
    "flow_packets_s": "double",
    "flow_iat_mean": "double",
    "flow_iat_std": "double",
    "flow_iat_max": "bigint",
    "flow_iat_min": "bigint",
    "fwd_iat_total": "bigint",
    "fwd_iat_mean": "double",
    "fwd_iat_std": "double",
    "fwd_iat_max": "bigint",
    "fwd_iat_min": "bigint",
    "bwd_iat_total": "bigint",
    "bwd_iat_mean": "double",
    "bwd_iat_std": "double",
    "bwd_iat_max": "bigint",
    "bwd_iat_min": "bigint",
    "fwd_psh_flags": "bigint",
    "bwd_psh_flags": "bigint",
    "fwd_urg_flags": "bigint",
    "bwd_urg_flags": "bigint",
    "fwd_header_length": "bigint",
    "bwd_header_length": "bigint",
    "fwd_packets_s": "double",
    "bwd_packets_s": "double",
    "min_packet_length": "bigint",
    "max_packet_length": "bigint",
    "packet_length_mean": "double",
    "packet_length_std": "double",
    "packet_length_variance": "double",
    "fin_flag_count": "bigint",
    "syn_flag_count": "bigint",
    "rst_flag_count": "bigint",
    "psh_flag_count": "bigint",
    "ack_flag_count": "bigint",
    "urg_flag_count": "bigint",
    "cwe_flag_count": "bigint",
    "ece_flag_count": "bigint",
    "down_up_ratio": "double",
    "average_packet_size": "double",
    "avg_fwd_segment_size": "double",
    "avg_bwd_segment_size": "double",
    "fwd_header_length_1": "bigint",
    "fwd_avg_bytes_bulk": "bigint",
    "fwd_avg_packets_bulk": "bigint",
    "fwd_avg_bulk_rate": "bigint",
    "bwd_avg_bytes_bulk": "bigint",
    "bwd_avg_packets_bulk": "bigint",
    "bwd_avg_bulk_rate": "bigint",
    "subflow_fwd_packets": "bigint",
    "subflow_fwd_bytes": "bigint",
    "subflow_bwd_packets": "bigint",
    "subflow_bwd_bytes": "bigint",
    "init_win_bytes_forward": "bigint",
    "init_win_bytes_backward": "bigint",
    "act_data_pkt_fwd": "bigint",
    "min_seg_size_forward": "bigint",
    "active_mean": "double",
    "active_std": "double",
    "active_max": "bigint",
    "active_min": "bigint",
    "idle_mean": "double",
    "idle_std": "double",
    "idle_max": "bigint",
    "idle_min": "bigint",
}

# Maps each canonical label to its family.
LABEL_FAMILIES = {
    "BENIGN": "BENIGN",
    "DoS Hulk": "DoS",
    "DoS GoldenEye": "DoS",
    "DoS slowloris": "DoS",
    "DoS Slowhttptest": "DoS",
    "DDoS": "DDoS",
    "PortScan": "PortScan",
    "FTP-Patator": "Brute Force",
    "SSH-Patator": "Brute Force",
    "Web Attack - Brute Force": "Web Attack",
    "Web Attack - XSS": "Web Attack",
    "Web Attack - Sql Injection": "Web Attack",
    "Bot": "Bot",
    "Infiltration": "Infiltration",
    "Heartbleed": "Heartbleed",
}

# Numeric ID, label and metadata columns that must not be used as features.
NON_FEATURE_COLUMNS = frozenset(
    {
        "flow_id",
        "line_no",
        "copies",
        "label_binary",
        "train_quota",
        "fold",
        "class_no",
        "weight",
    }
)


def feature_types(df: DataFrame) -> dict[str, str]:
    """Map each feature column to its SQL type, in column order."""
    return {
        field.name: field.dataType.simpleString()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NON_FEATURE_COLUMNS
    }


def feature_columns(df: DataFrame) -> list[str]:
    """Return all numeric columns except the key, target and metadata columns, in column order."""
    return list(feature_types(df))


def require_features(df: DataFrame, features: Iterable[str]) -> None:
    """Raise ``MissingFeatureError`` listing any required features that the DataFrame lacks."""
    available_columns = set(df.columns)
    if missing := [name for name in features if name not in available_columns]:
        raise MissingFeatureError(
            f"The input lacks these model features: {', '.join(missing)}"
        )


def train_side(split: DataFrame) -> DataFrame:
    return split.where(f"side = '{TRAIN}'")


def held_out_side(split: DataFrame) -> DataFrame:
    return split.where(f"side = '{TEST}'")
