"""End-to-end pipeline from capture files to saved models, with stages that can be resumed or run individually."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from flowsift.errors import MissingInputError
from flowsift.operators.sampling import cap_train_rows, class_sizes
from flowsift.plans import outputs, preparation, release, selection
from flowsift.schema import TASKS, TEST, TRAIN
from flowsift.session import create_local_df
from flowsift.sources import files
from flowsift.sources.bundles import load_models, save_bundle
from flowsift.sources.captures import list_captures
from flowsift.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGES = ("ingest", "clean", "split", "select", "fit", "evaluate", "publish")

Facts = dict[str, Any]


@dataclass(frozen=True)
class EndToEndPipeline:
    """Resumable pipeline in which each stage reads only persisted upstream outputs and writes its checkpoint last.

    A checkpoint identifies the stage's input: the capture files, or the version of the previous
    stage's checkpoint. Adding, changing or removing a capture, or rerunning a stage, therefore invalidates
    all downstream stages. ``max_train_rows`` caps the flows used for feature selection and training.
    """

    workspace: Workspace
    capture_folder: str | None
    label_groups: DataFrame
    max_train_rows: int | None = None

    def run(self) -> DataFrame:
        """Run all incomplete or stale stages and return one summary row per task."""
        for stage in STAGES:
            if self.is_finished(stage):
                logger.info("Stage %s is already finished", stage)
            else:
                self.run_stage(stage)
        return self.summary()

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it has already completed. Fails if a required upstream output is missing."""
        logger.info("Running stage %s", stage)
        stage_handlers: tuple[Callable[[], Facts], ...] = (
            self._ingest,
            self._clean,
            self._split,
            self._select,
            self._fit,
            self._evaluate,
            self._publish,
        )
        checkpoint = {
            "source": self._source(stage),
            "facts": stage_handlers[STAGES.index(stage)](),
        }
        self.workspace.write_document(f"progress/{stage}", checkpoint)

    def is_finished(self, stage: str) -> bool:
        name = f"progress/{stage}"
        source = self._source(stage)
        return self.workspace.has(name) and source in (
            None,
            self.workspace.read_document(name)["source"],
        )

    def summary(self) -> DataFrame:
        split_counts = self._facts("split")
        row_counts = (
            self._facts("ingest")["rows"],
            self._facts("clean")["rows"],
            split_counts[TRAIN],
            split_counts[TEST],
        )
        features = self.workspace.read_document(outputs.SELECTED_FEATURES)
        scores = (
            self.workspace.read_report(outputs.EVALUATION)
            .where(f"settings = '{release.DEFAULT}'")
            .collect()
        )
        return create_local_df(
            self.workspace.spark,
            [(row.task, *row_counts, features, row.accuracy, row.f1) for row in scores],
            "task string, raw_rows bigint, clean_rows bigint, train_rows bigint, test_rows bigint, "
            "features array<string>, accuracy double, f1 double",
        )

    def _source(self, stage: str) -> str | None:
        if not (stage_index := STAGES.index(stage)):
            return self._captures_digest()
        version = self.workspace.version(f"progress/{STAGES[stage_index - 1]}")
        return (
            f"{version}, {self.max_train_rows} flows"
            if stage == "select" and self.max_train_rows
            else version
        )

    def _captures_digest(self) -> str | None:
        spark = self.workspace.spark
        folder = self.capture_folder
        if folder is None or not files.exists(spark, folder):
            return folder
        n_files, digest = (
            list_captures(spark, folder)
            .selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))")
            .first()
        )
        return f"{folder}: {n_files} files, digest {digest}"

    def _bounded_split(self) -> DataFrame:
        return cap_train_rows(
            self.workspace.read_table(outputs.SPLIT), self.max_train_rows
        )

    def _facts(self, stage: str) -> Facts:
        return self.workspace.read_document(f"progress/{stage}")["facts"]

    def _ingest(self) -> Facts:
        if self.capture_folder is None:
            raise MissingInputError("The ingest stage needs a folder of capture files")
        return {"rows": preparation.ingest(self.workspace, self.capture_folder).count()}

    def _clean(self) -> Facts:
        raw_flows = self.workspace.read_table(outputs.RAW_FLOWS)
        return {
            "rows": preparation.clean(
                self.workspace, raw_flows, self.label_groups
            ).count()
        }

    def _split(self) -> Facts:
        split = preparation.split(
            self.workspace, self.workspace.read_table(outputs.CLEANED)
        )
        preparation.audit_split(self.workspace, split)
        return class_sizes(split, "side")

    def _select(self) -> Facts:
        selection.select_features(self.workspace, self._bounded_split(), compare=False)
        return {}

    def _fit(self) -> Facts:
        workspace = self.workspace
        split = self._bounded_split()
        features = workspace.read_document(outputs.SELECTED_FEATURES)
        candidates = release.fit_final_models(split, features)
        for candidate in candidates:
            save_bundle(workspace, candidate.model, outputs.UNRELEASED_MODELS)
        return {
            "fit_seconds": {
                candidate.model.task: candidate.fit_seconds for candidate in candidates
            }
        }

    def _evaluate(self) -> Facts:
        models = load_models(self.workspace, outputs.UNRELEASED_MODELS)
        candidates = [
            release.ReleaseCandidate(
                models[task], fit_seconds=self._facts("fit")["fit_seconds"][task]
            )
            for task in TASKS
        ]
        release.evaluate_final_models(
            self.workspace, self.workspace.read_table(outputs.SPLIT), candidates
        )
        return {}

    def _publish(self) -> Facts:
        models = load_models(self.workspace, outputs.UNRELEASED_MODELS)
        fitted_models = [models[task] for task in TASKS]
        release.publish_models(
            self.workspace, self.workspace.read_table(outputs.SPLIT), fitted_models
        )
        return {}
