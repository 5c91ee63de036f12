"""Data profiling queries: column statistics and relationships between columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tabmine.functions.labels import map_observations
from tabmine.operators import information
from tabmine.operators.cooccurrence import cooccurrence_counts, cooccurrence_totals
from tabmine.operators.quantiles import medians
from tabmine.operators.statistics import (
    class_shares,
    column_stats,
    correlation_matrix,
    covariance_matrix,
)
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans.sequences import INFECTION_PHRASES
from tabmine.queries.tables import DRUGS, INDICATORS, PATIENT_MEASURES, load

EMBEDDING_DIMENSIONS = 64


def indicator_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each development indicator."""
    districts = load(spark, data_dir, "districts")
    medians_df = create_local_dataframe(
        spark,
        medians(districts, INDICATORS).items(),
        "column_name string, median double",
    )
    stats = column_stats(districts, INDICATORS).join(
        broadcast(medians_df), "column_name"
    )
    return stats.selectExpr(
        "column_name AS indicator",
        "present",
        "missing",
        "minimum",
        "maximum",
        "mean",
        "median",
        "std_population",
        "std_sample",
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across the patient measures and outcome."""
    return correlation_matrix(
        load(spark, data_dir, "patients"), [*PATIENT_MEASURES, "outcome"]
    )


def wide_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample covariance matrix of the embedding dimensions."""
    return covariance_matrix(
        load(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIMENSIONS
    )


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutual information between glucose and age, and between blood pressure and BMI."""
    pairs = [("glucose", "age"), ("blood_pressure", "bmi")]
    estimates = information.mutual_information(
        load(spark, data_dir, "patients"), pairs, "patient_no"
    )
    return estimates.toDF("measure_a", "measure_b", "pair_rows", "nats")


def drug_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drug pair, count the isolates resistant to both drugs and to each drug individually."""
    pairs = cooccurrence_counts(
        cooccurrence_totals(load(spark, data_dir, "isolates"), DRUGS), DRUGS
    )
    return pairs.filter("from_state < to_state").selectExpr(
        "from_state AS drug_a",
        "to_state AS drug_b",
        "together",
        "from_rows AS rows_a",
        "to_rows AS rows_b",
    )


def note_symbols_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of note symbols (infection, no infection or unknown) for each clinic."""
    symbol = coalesce(map_observations(col("note"), INFECTION_PHRASES), lit("Unknown"))
    checks = (
        load(spark, data_dir, "wound_checks")
        .select("check_id", "clinic_id", symbol.alias("symbol"))
        .distinct()
    )
    return class_shares(checks, "symbol", ["clinic_id"]).withColumnRenamed(
        "class_rows", "checks"
    )


def outcome_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's distribution of observed outcomes, to check whether the cohorts are comparable."""
    return class_shares(
        load(spark, data_dir, "patients").filter("outcome IS NOT NULL"),
        "outcome",
        ["cohort"],
    )
