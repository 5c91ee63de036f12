"""Queries that detect, nullify and drop outliers."""

from pyspark.sql import DataFrame, SparkSession

from tabmine.models.outliers import (
    OutlierFences,
    blank_group_outliers,
    count_group_outliers,
)
from tabmine.operators.columns import nullify_non_finite, union_runs
from tabmine.plans.cleaning import audit_outlier_removal
from tabmine.queries.tables import (
    HOUSE_VALUES,
    INDICATORS,
    SCREENING_MEASURES,
    load,
    table_path,
)
from tabmine.session import materialize_checkpoint


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR bounds and outlier counts per house column, using interpolated and discrete quartiles."""
    houses = load(spark, data_dir, "houses")
    models = OutlierFences(HOUSE_VALUES).fit_each(houses, ["interpolated", "discrete"])
    outlier_counts = union_runs(
        {method: model.count_outliers(houses) for method, model in models.items()},
        "method",
    )
    return outlier_counts.select(
        "column_name",
        "method",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "below",
        "above",
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's IQR bounds with a single-pass quantile sketch, then count outliers exactly."""
    districts = load(spark, data_dir, "districts")
    outlier_counts = (
        OutlierFences(INDICATORS, method="approximate")
        .fit(districts)
        .count_outliers(districts)
    )
    return outlier_counts.withColumnRenamed("column_name", "indicator").selectExpr(
        "* EXCEPT (below, above)", "below + above AS outliers"
    )


def drop_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop screenings that contain outliers. Incomplete rows are kept for later imputation."""
    screenings = load(spark, data_dir, "screenings").select(
        "screening_id", *SCREENING_MEASURES
    )
    return nullify_non_finite(
        OutlierFences(SCREENING_MEASURES)
        .fit(screenings)
        .drop_rows(screenings, keep_incomplete=True)
    )


def blank_outliers_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace screening values outside their site's IQR bounds with null, keeping all rows."""
    screenings = load(spark, data_dir, "screenings").select(
        "screening_id", "site", *SCREENING_MEASURES
    )
    return blank_group_outliers(screenings, ["site"], SCREENING_MEASURES)


def clinic_delay_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clinic's reporting delay quartiles and upper IQR bound in seconds, and count the outliers."""
    checks = load(spark, data_dir, "wound_checks")
    # Use integer microseconds to avoid rounding errors in the quartiles and bounds.
    delays = checks.selectExpr(
        "check_id",
        "clinic_id",
        "unix_micros(received_at) - unix_micros(checked_at) AS delay",
    )
    seconds_exprs = (
        f"{name} / 1e6 AS {name}" for name in ("q1", "median", "q3", "upper_fence")
    )
    stats = count_group_outliers(
        materialize_checkpoint(delays.distinct().drop("check_id")),
        ["clinic_id"],
        "delay",
    )
    return stats.selectExpr(
        "clinic_id", "value_count AS checks", *seconds_exprs, "outliers"
    )


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the screening measures before and after dropping incomplete and outlier rows."""
    audit = audit_outlier_removal(
        spark,
        table_path(data_dir, "screenings"),
        columns=SCREENING_MEASURES,
        key="screening_id",
    )
    return audit.table.selectExpr(
        "stage",
        "column_name AS measure",
        "row_count",
        "missing",
        "minimum",
        "maximum",
        "mean",
    )
