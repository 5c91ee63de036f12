"""Manage the output files and report of a job run.

Each run writes to its own subfolder of the job's output folder. Once a rerun completes, it supersedes the earlier
output for readers that use ``latest_run``. Cleanup of old runs is left to the storage retention policy.
"""

import json
import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tabmine.session import new_scratch_path
from tabmine.sources.folders import list_complete_folders, mark_complete, write_text
from tabmine.sources.tables import Schema, read_csv, write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main table, reported metrics, output folder and fitted model, if any."""

    table: DataFrame
    report: dict
    folder: str
    model: Transformer | None = None


class Run:
    """Collects the output of one job run. Uses shared scratch space if no ``output`` folder is given."""

    def __init__(self, spark: SparkSession, job: str, output: str | None = None):
        self.spark = spark
        self.job = job
        self.report = {}
        run_id = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{(output or new_scratch_path(spark, job)).rstrip('/')}/{run_id}"

    def note(self, **metrics) -> None:
        """Log metrics and record them for ``report.json``."""
        self.report.update(metrics)
        log.info("%s: %s", self.job, json.dumps(metrics, default=str))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV under the run folder."""
        write_csv(df, f"{self.folder}/{name}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def save_model(self, model: PipelineModel) -> None:
        """Save a fitted model and record its path in the report."""
        model.save(f"{self.folder}/model")
        self.note(model=f"{self.folder}/model")

    def finish(
        self, result_df: DataFrame, model: Transformer | None = None
    ) -> JobResult:
        """Write the report and mark the run complete."""
        write_text(
            self.spark,
            f"{self.folder}/report.json",
            json.dumps(self.report, indent=2, default=str),
        )
        mark_complete(self.spark, self.folder)
        return JobResult(result_df, self.report, self.folder, model)


def latest_run(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest completed run."""
    completed_runs = list_complete_folders(spark, output)
    if not completed_runs:
        raise FileNotFoundError(f"There is no finished run in {output}.")
    return completed_runs[-1]


def export_csv(df: DataFrame, output: str, omit_key: str | None = None) -> str:
    """Publish a CSV export that supersedes earlier ones and return its folder. Drops ``omit_key`` if given."""
    run = Run(df.sparkSession, "export", output)
    run.write_csv("rows", df.drop(omit_key) if omit_key else df)
    return f"{run.finish(df).folder}/rows"


def read_export(spark: SparkSession, output: str, schema: Schema) -> DataFrame:
    """Read the latest completed CSV export."""
    return read_csv(spark, f"{latest_run(spark, output)}/rows", schema)
