"""Reproducible holdout splits, samples and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabmine.operators import splits
from tabmine.queries.tables import load
from tabmine.session import materialize_checkpoint

SAMPLE_ROWS = 20_000
_SUBSET = "IF(is_test, 'test', 'train') AS subset"


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 25% of houses for testing, keeping all sales of a house in the same subset."""
    houses = materialize_checkpoint(
        load(spark, data_dir, "houses")
        .groupBy("house_id")
        .agg(count("*").alias("sale_rows"))
    )
    return splits.split_holdout(houses, "house_id", 0.25).selectExpr(
        "house_id", "sale_rows", _SUBSET
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of labelled isolates for testing, stratified by class."""
    isolates = materialize_checkpoint(
        load(spark, data_dir, "isolates")
        .select("isolate_id", "not_mdr")
        .dropna()
        .distinct()
    )
    return splits.split_stratified(isolates, "isolate_id", "not_mdr", 0.2).selectExpr(
        "isolate_id", "not_mdr", _SUBSET
    )


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled patients 70/10/20 into training, validation and test sets, stratified by outcome."""
    return splits.split_three_way(
        load(spark, data_dir, "patients").select("patient_no", "outcome"),
        "patient_no",
        "outcome",
    )


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample wound checks, stratified by clinic with proportional allocation."""
    checks = load(spark, data_dir, "wound_checks").select(
        "check_id", "clinic_id", "case_id", "checked_at"
    )
    return splits.sample_stratified(
        materialize_checkpoint(checks.distinct()), "check_id", "clinic_id", SAMPLE_ROWS
    )


def kfold_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled survey to one of five stratified folds, once in ID order and once shuffled."""
    surveys = materialize_checkpoint(
        load(spark, data_dir, "flight_surveys")
        .select("survey_id", "satisfied")
        .dropna()
        .distinct()
    )
    ordered = splits.assign_contiguous_folds(
        surveys, "survey_id", "satisfied"
    ).withColumnRenamed("fold", "ordered_fold")
    shuffled = splits.assign_contiguous_folds(
        ordered, "survey_id", "satisfied", seed=splits.DEFAULT_SEED
    )
    return shuffled.withColumnRenamed("fold", "shuffled_fold")
