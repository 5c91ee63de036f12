"""CSV validation, schema inference and export queries."""

from pyspark.sql import DataFrame, SparkSession

from tabmine.queries.tables import EXAM_LAYOUT, load
from tabmine.session import new_scratch_path
from tabmine.sources.deliveries import (
    infer_column_types,
    explode_file_lines,
    validate_files,
)
from tabmine.sources.runs import export_csv, read_export


def validate_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming exam file for missing columns, malformed lines and non-numeric values."""
    return validate_files(_load_exam_lines(spark, data_dir), EXAM_LAYOUT)


def infer_exam_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each incoming exam file from all of its values."""
    return infer_column_types(_load_exam_lines(spark, data_dir))


def export_surveys_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flight surveys, including free text, to CSV and read them back."""
    surveys = load(spark, data_dir, "flight_surveys")
    export_dir = new_scratch_path(spark, "export")
    export_csv(surveys, export_dir)
    return read_export(spark, export_dir, surveys.schema)


def _load_exam_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_file_lines(
        load(spark, data_dir, "exam_files").select("file_id", "body")
    )
