"""Names of the job outputs that downstream jobs read. Human-readable reports are stored under ``reports/``."""

FILE_NUMBERS = "file_numbers"
RAW_FLOWS = "raw_flows"
NARROWED_FLOWS = "narrowed_flows"
CLEANED = "cleaned"
CLEANING_LOG = "reports/cleaning_log"
MERGED_FLOWS = "merged_flows"
MERGE_DECISIONS = "merge_decisions"
OVERLONG_LINES = "quarantine/overlong_lines"
UNKNOWN_LABELS = "quarantine/unknown_labels"
UNKNOWN_LABEL_LIST = "reports/unknown_labels"

SAMPLE = "sample"
SPLIT = "split"
SHARED_VECTORS = "shared_vectors"
SPLIT_BALANCE = "reports/split_balance"
SELECTED_FEATURES = "selected_features"

HELD_OUT_PREDICTIONS = "predictions/held_out"
OUT_OF_FOLD_PREDICTIONS = "predictions/out_of_fold"
BEST_SETTINGS = "best_settings"
EVALUATION = "reports/final_evaluation"

UNRELEASED_MODELS = "unreleased"
RETRAINED_MODELS = "retrained"
MANIFEST = "manifest"

VERDICTS = "verdicts"
FULL_VERDICTS = "full_verdicts"
CAPTURE_VERDICTS = "capture_verdicts"
FEATURE_DRIFT = "feature_drift"
