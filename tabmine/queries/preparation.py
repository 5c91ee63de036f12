"""Preprocessing queries: binning, encoding, imputation and scaling, as single steps or full pipelines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tabmine.functions import sql
from tabmine.functions.numeric import log_transform
from tabmine.models.binning import EqualFrequencyBins, EqualWidthBins
from tabmine.models.chained import ChainedLinearImputer
from tabmine.models.encoding import OneHotEncoder, mixed_features
from tabmine.models.imputation import RegressionImputer, SimpleImputer
from tabmine.models.scaling import MinMaxScaler, StandardScaler
from tabmine.operators.columns import (
    nullify_non_finite,
    numeric_columns,
    with_expressions,
)
from tabmine.plans.cleaning import clean_table, prepare_labeled
from tabmine.plans.rules import AGE_BANDS
from tabmine.queries.tables import (
    COHORT_MEASURES,
    FLIGHT_CATEGORIES,
    FLIGHT_NUMBERS,
    INDICATORS,
    NUTRIENTS,
    PATIENT_MEASURES,
    SCREENING_MEASURES,
    TRAINING_END,
    load,
    table_path,
)
from tabmine.sources.runs import Run


def clean_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insurance records with BMI outliers removed, missing values imputed and features scaled to [0, 1]."""
    return clean_table(
        spark, table_path(data_dir, "policies"), outlier_column="bmi", key="policy_id"
    ).table.drop("hot_columns")


def clean_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean nutrition records: smooth protein, remove calorie outliers, impute missing values and scale to [0, 1]."""
    result = clean_table(
        spark,
        table_path(data_dir, "foods"),
        outlier_column="calories",
        quartiles="discrete",
        smooth=["protein"],
        key="food_id",
        ignore=["food_name"],
    )
    return result.table.selectExpr(
        "food_id", *NUTRIENTS, "get(hot_columns, 0) AS hot_column", "filled_columns"
    )


def prepare_labeled_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized numeric features for the surveys that are valid for training."""
    return prepare_labeled(
        load(spark, data_dir, "flight_surveys"), "satisfied", keys=["survey_id"]
    )


def smooth_by_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign policy charges to three equal-frequency bins and smooth them to the bin midpoints."""
    policies = nullify_non_finite(
        load(spark, data_dir, "policies").select("policy_id", "charges")
    )
    bins = EqualFrequencyBins("charges").fit(policies)
    return bins.smooth(bins.transform(policies), "smoothed")


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each isolate to one of three equal-width bins by the horse's age."""
    ages = load(spark, data_dir, "isolates").select("isolate_id", "age")
    bins = EqualWidthBins("age", len(AGE_BANDS)).fit(ages)
    return bins.label(bins.transform(ages), AGE_BANDS, "age_band").drop(
        "bin_low", "bin_high"
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the survey categories. The wide table, with one column per flag, is written to ``encoded``."""
    surveys = load(spark, data_dir, "flight_surveys")
    run = Run(spark, "one-hot")
    encoder = OneHotEncoder(FLIGHT_CATEGORIES).fit(surveys)
    run.write_csv(
        "encoded",
        encoder.transform(
            surveys.select(*numeric_columns(surveys), *FLIGHT_CATEGORIES)
        ),
    )
    return run.finish(
        encoder.with_flags(surveys).select("survey_id", "flags", "hot_columns")
    ).table


def impute_median_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all screenings with the medians and modes from the training period."""
    screenings = load(spark, data_dir, "screenings")
    imputer = SimpleImputer(SCREENING_MEASURES, ["site"]).fit(
        screenings.filter(f"taken_at < {TRAINING_END}")
    )
    return imputer.transform(screenings).selectExpr(
        "screening_id",
        "site",
        *SCREENING_MEASURES,
        "size(filled_columns) AS filled_cells",
    )


def impute_by_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute test patients' blood pressure from the other measures using a regression fit on the training cohort."""
    patients = load(spark, data_dir, "patients")
    imputer = RegressionImputer("blood_pressure", COHORT_MEASURES).fit(
        patients.filter("cohort = 'train'")
    )
    test = patients.filter("cohort = 'test'").withColumn(
        "given_pressure", col("blood_pressure")
    )
    return imputer.transform(test).select(
        "patient_no", "given_pressure", "blood_pressure"
    )


def impute_chained_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing screening values with ten iterations of chained regressions of each measure on the others."""
    screenings = load(spark, data_dir, "screenings")
    imputed = (
        ChainedLinearImputer(SCREENING_MEASURES, sweeps=10)
        .fit(screenings)
        .transform(screenings)
    )
    return imputed.selectExpr(
        "screening_id", *SCREENING_MEASURES, "size(filled_columns) AS filled_cells"
    )


def scale_minmax_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each indicator to [0, 1], with and without a log transform to reduce skew."""
    log_exprs = {
        f"log_{name}": log_transform(expr(sql.finite(name))) for name in INDICATORS
    }
    districts = _pack_arrays(
        load(spark, data_dir, "districts").withColumns(log_exprs),
        {"log_value": list(log_exprs)},
    )
    scaled = MinMaxScaler([*INDICATORS, *log_exprs]).fit(districts).transform(districts)
    packed = _pack_arrays(scaled, {"scaled": INDICATORS, "log_scaled": list(log_exprs)})
    return _explode_arrays(
        packed,
        "district_id",
        "indicator",
        INDICATORS,
        ["scaled", "log_value", "log_scaled"],
    )


def standardize_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population and sample z-scores from training cohort statistics, then invert the scaling."""
    patients = load(spark, data_dir, "patients")
    population_scaler, sample_scaler = (
        StandardScaler(PATIENT_MEASURES, ddof).fit(patients.filter("cohort = 'train'"))
        for ddof in (0, 1)
    )
    z_scores = {
        "z_population": sql.array(population_scaler.scores().values()),
        "z_sample": sql.array(sample_scaler.scores().values()),
    }
    restored = _pack_arrays(
        population_scaler.restore(
            population_scaler.transform(with_expressions(patients, z_scores))
        ),
        {"restored": PATIENT_MEASURES},
    )
    exploded = _explode_arrays(
        restored, "patient_no", "measure", PATIENT_MEASURES, [*z_scores, "restored"]
    )
    return exploded.withColumn("restored", F.round("restored", 6))


def survey_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete numeric feature vector for each survey using preprocessing fit on the training period."""
    surveys = load(spark, data_dir, "flight_surveys")
    preprocessor = mixed_features(FLIGHT_NUMBERS, FLIGHT_CATEGORIES).fit(
        surveys.filter(f"submitted_at < {TRAINING_END}")
    )
    return preprocessor.transform(surveys).select("survey_id", "features")


def _pack_arrays(
    df: DataFrame, array_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    return with_expressions(
        df,
        {name: sql.feature_array(columns) for name, columns in array_columns.items()},
    )


def _explode_arrays(
    df: DataFrame,
    key: str,
    name_column: str,
    names: Sequence[str],
    array_columns: Sequence[str],
) -> DataFrame:
    exploded = df.selectExpr(
        key,
        *array_columns,
        f"posexplode({sql.array(map(sql.literal, names))}) AS (position, {name_column})",
    )
    return exploded.selectExpr(
        key, name_column, *(f"{name}[position] AS {name}" for name in array_columns)
    )
