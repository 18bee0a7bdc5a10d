"""Command-line interface: ``python -m flowsift <job> --workspace FOLDER``.

Each job reads the outputs of upstream jobs from the workspace, unless an option specifies another source.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flowsift.errors import FlowsiftError
from flowsift.operators import correlation, sampling
from flowsift.plans import (
    comparison,
    detection,
    outputs,
    preparation,
    release,
    retraining,
    robustness,
    selection,
    tuning,
)
from flowsift.plans.end_to_end import STAGES, EndToEndPipeline
from flowsift.schema import BINARY, SEED
from flowsift.session import build_session
from flowsift.sources.bundles import SavedModels, load_models, read_models
from flowsift.sources.tables import default_label_groups, read_parquet
from flowsift.sources.workspace import Workspace
from flowsift.streaming import cleaning, live
from flowsift.streaming.arrivals import (
    FileStreamSource,
    live_flow_schema,
    raw_flow_schema,
)

MAX_DISPLAY_ROWS = 100

LIVE_STREAMS = {
    "verdicts": (live.start_verdicts, live.read_verdicts),
    "alerts": (live.start_alerts, live.read_alerts),
    "hourly-alerts": (live.start_hourly_alerts, live.read_hourly_alerts),
    "confusion": (live.start_confusion, live.read_confusion),
}

OPTIONS: dict[str, dict[str, Any]] = {
    "captures": {"help": "folder of Latin-1 capture CSV files"},
    "--captures": {"help": "folder of Latin-1 capture CSV files, for the ingest stage"},
    "arrivals": {"help": "folder in which Parquet files of flows arrive"},
    "flows": {"help": "Parquet table of flows"},
    "result": {"choices": LIVE_STREAMS, "help": "what to keep up to date"},
    "--input": {"help": "Parquet table to read instead of the previous job's output"},
    "--label-groups": {
        "help": "Parquet table of label and label_grouped (default: the built-in families)"
    },
    "--features": {
        "nargs": "+",
        "help": "model features (default: those chosen by the select job)",
    },
    "--models": {
        "help": "folder with model_bundles and tree_nodes tables (default: the workspace's bundles)"
    },
    "--shelf": {
        "default": "bundles",
        "help": f"the workspace's models to use: bundles or {outputs.RETRAINED_MODELS}",
    },
    "--max-train-rows": {
        "type": int,
        "help": "fit on a sample of about this many train flows (default: on all)",
    },
    "--test-share": {
        "type": Fraction,
        "default": sampling.TEST_SHARE,
        "help": "share of test flows (default: 0.2)",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the random draws"},
    "--threshold": {
        "type": float,
        "default": correlation.REDUNDANCY_THRESHOLD,
        "help": "correlation above which a feature only repeats an earlier one",
    },
    "--settings": {
        "help": "Parquet table of tuned settings (default: the tune job's winners, if any)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unknown labels instead of quarantining their flows",
    },
    "--ungrouped": {
        "action": "store_true",
        "help": "keep every known label as a class of its own",
    },
    "--size": {
        "type": int,
        "help": "sample size (default: 16%% of the flows, at most 400,000)",
    },
    "--candidates": {
        "type": int,
        "default": tuning.CANDIDATES,
        "help": "settings to draw per model",
    },
    "--stage": {"choices": STAGES, "help": "run only this stage, finished or not"},
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed at its first start",
    },
    "--keep-running": {
        "action": "store_true",
        "help": "wait for more files instead of stopping",
    },
}

EXPERIMENT_OPTIONS = ("--input", "--features", "--max-train-rows")
SPLIT_OPTIONS = ("--test-share", "--seed")
MODEL_OPTIONS = ("--models", "--shelf")
STREAM_OPTIONS = ("--files-per-batch", "--keep-running", "--state-partitions")


class JobContext:
    """Holds a job's parsed options and resolves its inputs from them."""

    def __init__(self, workspace: Workspace, options: argparse.Namespace):
        self.workspace = workspace
        self.spark = workspace.spark
        self.options = options

    def table(self, table_name: str) -> DataFrame:
        path = self.options.input
        return (
            read_parquet(self.spark, path)
            if path
            else self.workspace.read_table(table_name)
        )

    def label_groups(self) -> DataFrame:
        path = self.options.label_groups
        return (
            read_parquet(self.spark, path) if path else default_label_groups(self.spark)
        )

    def split(self) -> DataFrame:
        return sampling.cap_train_rows(
            self.table(outputs.SPLIT), self.options.max_train_rows
        )

    def features(self) -> list[str]:
        return self.options.features or self.workspace.read_document(
            outputs.SELECTED_FEATURES
        )

    def study(self) -> tuple[Workspace, DataFrame, list[str]]:
        return self.workspace, self.split(), self.features()

    def flows(self) -> DataFrame:
        return read_parquet(self.spark, self.options.flows)

    def models(self) -> SavedModels:
        models_dir = self.options.models
        return (
            read_models(self.spark, models_dir)
            if models_dir
            else load_models(self.workspace, self.options.shelf)
        )

    def arrivals(self, schema: StructType) -> FileStreamSource:
        options = self.options
        stream_args = (
            options.files_per_batch,
            options.keep_running,
            options.state_partitions,
        )
        return FileStreamSource(self.workspace, options.arrivals, schema, *stream_args)


# A job returns a DataFrame to display, or None if it only writes its output to storage.
Job = Callable[[JobContext], DataFrame | None]
JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        JOBS[name] = job, options
        return job

    return register


@register_job("run", "--captures", "--label-groups", "--stage", "--max-train-rows")
def _run_pipeline(request: JobContext) -> DataFrame | None:
    """Run the pipeline from capture files to saved models, resuming where an earlier run stopped."""
    options = request.options
    pipeline = EndToEndPipeline(
        request.workspace,
        options.captures,
        request.label_groups(),
        options.max_train_rows,
    )
    return pipeline.run_stage(options.stage) if options.stage else pipeline.run()


@register_job("ingest", "captures")
def _ingest(request: JobContext) -> DataFrame:
    """Merge capture files into one table of raw flows."""
    return (
        preparation.ingest(request.workspace, request.options.captures)
        .groupBy("source_file")
        .count()
    )


@register_job("profile", "--input")
def _profile(request: JobContext) -> DataFrame:
    """Count the rows, data quality issues, duplicates and labels of raw flows."""
    return preparation.profile(
        request.workspace, request.table(outputs.RAW_FLOWS)
    ).orderBy("section", "item")


@register_job("narrow", "--input")
def _downcast(request: JobContext) -> DataFrame:
    """Downcast raw flows to the smallest safe types and store them."""
    return preparation.narrow(request.workspace, request.table(outputs.RAW_FLOWS))


@register_job("clean", "--input", "--label-groups", "--strict", "--ungrouped")
def _clean(request: JobContext) -> DataFrame:
    """Build the cleaned table from raw flows."""
    flows = request.table(outputs.RAW_FLOWS)
    options = request.options
    preparation.clean(
        request.workspace,
        flows,
        request.label_groups(),
        options.strict,
        not options.ungrouped,
    )
    return request.workspace.read_report(outputs.CLEANING_LOG)


@register_job("merge", "flows", "--label-groups")
def _merge(request: JobContext) -> DataFrame:
    """Merge new raw flows into the stored clean flows, without duplicates."""
    return (
        preparation.merge(request.workspace, request.flows(), request.label_groups())
        .groupBy("action")
        .count()
    )


@register_job("explore", "--input")
def _explore(request: JobContext) -> DataFrame:
    """Rank features by their association with attacks; store proportions, correlations and histograms."""
    return preparation.explore(request.workspace, request.table(outputs.CLEANED))


@register_job("sample", "--input", "--size", *SPLIT_OPTIONS)
def _sample(request: JobContext) -> DataFrame:
    """Draw the modelling sample from the cleaned table and split it."""
    cleaned_df = request.table(outputs.CLEANED)
    options = request.options
    size = options.size or sampling.MODELLING_SAMPLE_SIZE
    preparation.sample_and_split(
        request.workspace, cleaned_df, size, options.test_share, options.seed
    )
    return request.workspace.read_report(outputs.SPLIT_BALANCE)


@register_job("split", "--input", *SPLIT_OPTIONS)
def _split(request: JobContext) -> DataFrame:
    """Split the full cleaned table into training and test sets."""
    workspace = request.workspace
    options = request.options
    split_df = preparation.split(
        workspace, request.table(outputs.CLEANED), options.test_share, options.seed
    )
    preparation.audit_split(workspace, split_df)
    return workspace.read_report(outputs.SPLIT_BALANCE)


@register_job("select", "--input", "--max-train-rows", "--threshold", "--seed")
def _select(request: JobContext) -> DataFrame:
    """Select the model features."""
    options = request.options
    return selection.select_features(
        request.workspace,
        request.split(),
        threshold=options.threshold,
        seed=options.seed,
    )


@register_job("compare", *EXPERIMENT_OPTIONS)
def _compare(request: JobContext) -> DataFrame:
    """Rank six classifier types on the test set."""
    return comparison.compare_models(*request.study())


@register_job("accuracy-gaps", "--input")
def _accuracy_gaps(request: JobContext) -> DataFrame:
    """Report where high accuracy masks a low detection rate."""
    return comparison.report_accuracy_gaps(
        request.workspace, request.table(outputs.HELD_OUT_PREDICTIONS)
    )


@register_job("cross-validate", *EXPERIMENT_OPTIONS)
def _cross_validate(request: JobContext) -> DataFrame:
    """Cross-validate the tree models."""
    return comparison.cross_validate(*request.study())


@register_job("imbalance", *EXPERIMENT_OPTIONS)
def _imbalance(request: JobContext) -> DataFrame:
    """Compare class weighting, undersampling and oversampling."""
    return comparison.compare_imbalance_strategies(*request.study())


@register_job("tune", *EXPERIMENT_OPTIONS, "--candidates")
def _tune(request: JobContext) -> DataFrame:
    """Run a random hyperparameter search for the random forest and the boosted trees."""
    return tuning.tune(*request.study(), request.options.candidates)


@register_job("evaluate", *EXPERIMENT_OPTIONS, "--settings")
def _evaluate(request: JobContext) -> DataFrame:
    """Evaluate default and tuned boosted trees once on the test set."""
    if path := request.options.settings:
        tuned_params = release.load_tuned_hyperparams(read_parquet(request.spark, path))
    else:
        tuned_params = release.load_tuned_settings(request.workspace)
    return release.evaluate_holdout(*request.study(), tuned_params)


@register_job("save", *EXPERIMENT_OPTIONS)
def _save(request: JobContext) -> DataFrame:
    """Fit the final models and save them as bundles."""
    return release.save_models(*request.study()).drop("features")


@register_job("confirm", "--input", *SPLIT_OPTIONS, "--threshold")
def _confirm(request: JobContext) -> DataFrame:
    """Repeat the experiment on a new split, and compare the cross-validation and test scores."""
    flows = request.table(outputs.SPLIT)
    options = request.options
    return robustness.confirm_study(
        request.workspace, flows, options.test_share, options.seed, options.threshold
    )


@register_job("unseen-families", *EXPERIMENT_OPTIONS)
def _evaluate_unseen_families(request: JobContext) -> DataFrame:
    """Hold out each attack family in turn, and check whether it is still detected."""
    workspace = request.workspace
    split_df = request.table(outputs.SPLIT)
    return robustness.detect_unseen_families(
        workspace, split_df, request.features(), request.options.max_train_rows
    )


@register_job("retrain", "flows", "--input", "--max-train-rows", *MODEL_OPTIONS)
def _retrain(request: JobContext) -> DataFrame:
    """Retrain both models with labelled live flows added, and save them alongside the current ones."""
    return retraining.retrain(
        request.workspace, request.split(), request.flows(), request.models()
    )


@register_job("drift", "flows", "--input", "--features")
def _measure_drift(request: JobContext) -> DataFrame:
    """Measure the daily feature drift of live flows relative to the training set."""
    split_df = request.table(outputs.SPLIT)
    features = request.features()
    report = detection.report_drift(
        request.workspace, request.flows(), split_df, features
    )
    return report.orderBy("distance", ascending=False)


@register_job("explain", "--input", *MODEL_OPTIONS)
def _explain(request: JobContext) -> DataFrame:
    """Report feature importance for the saved models."""
    return detection.explain_models(
        request.workspace, request.table(outputs.SPLIT), request.models()
    )


@register_job("triage", "flows", *MODEL_OPTIONS)
def _triage(request: JobContext) -> DataFrame:
    """Store a verdict, attack types and reasons for every flow of a table."""
    return (
        detection.triage(request.workspace, request.flows(), request.models())
        .groupBy("verdict")
        .count()
    )


@register_job("verdicts", "flows", "--input", *MODEL_OPTIONS)
def _score_verdicts(request: JobContext) -> DataFrame:
    """Like triage, but impute missing features and add family probabilities and signed feature contributions."""
    split_df = request.table(outputs.SPLIT)
    models = request.models()
    return (
        detection.store_full_verdicts(
            request.workspace, request.flows(), split_df, models
        )
        .groupBy("verdict")
        .count()
    )


@register_job("score-captures", "captures", *MODEL_OPTIONS)
def _score_captures(request: JobContext) -> DataFrame:
    """Store a verdict for every line of a folder of capture files."""
    verdicts = detection.score_captures(
        request.workspace, request.options.captures, request.models()[BINARY]
    )
    return verdicts.groupBy("verdict").count()


@register_job("stream", "result", "arrivals", *MODEL_OPTIONS, *STREAM_OPTIONS)
def _stream_scores(request: JobContext) -> DataFrame:
    """Score live flows as their files arrive."""
    (start_query, read_output), models = (
        LIVE_STREAMS[request.options.result],
        request.models(),
    )
    schema = live_flow_schema(
        feature for model in models.values() for feature in model.features
    )
    start_query(request.arrivals(schema), models).awaitTermination()
    return read_output(request.workspace)


@register_job("stream-clean", "arrivals", "--label-groups", *STREAM_OPTIONS)
def _stream_clean(request: JobContext) -> DataFrame:
    """Clean and deduplicate raw flows as their files arrive."""
    cleaning.start_cleaning(
        request.arrivals(raw_flow_schema()), request.label_groups()
    ).awaitTermination()
    return cleaning.read_clean_flows(request.workspace).groupBy("label_grouped").count()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowsift", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder that holds the jobs' outputs"
        )
        subparser.add_argument(
            "--master", help="Spark master (default: as configured or submitted)"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flowsift").setLevel(logging.INFO)
    try:
        result = options.run(
            JobContext(
                Workspace(build_session(options.master), options.workspace), options
            )
        )
    except FlowsiftError as error:
        print(f"flowsift: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
