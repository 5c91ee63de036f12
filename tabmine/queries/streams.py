"""Streaming queries. Each query processes all available input and returns its output table."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabmine.functions.labels import map_observations
from tabmine.functions.numeric import safe_divide
from tabmine.models.bayes import BernoulliBayes
from tabmine.models.imputation import SimpleImputer
from tabmine.models.outliers import OutlierFences
from tabmine.models.scaling import StandardScaler
from tabmine.operators.hidden_models import create_global_model
from tabmine.plans.sequences import INFECTION_PHRASES
from tabmine.queries.tables import (
    DRUGS,
    EXAM_LAYOUT,
    PATIENT_MEASURES,
    RESISTANCE_STATES,
    SCREENING_MEASURES,
    TRAINING_END,
    load,
    table_path,
)
from tabmine.session import new_scratch_path
from tabmine.streaming import jobs
from tabmine.streaming.runtime import read_stream

# Hidden Markov model of a horse's defence level. Transitions apply between consecutive checks, and the
# emission columns are the probabilities of observing no infection and an infection, in that order.
DEFENCE_MODEL = {
    "states": ["Low", "High"],
    "initial": np.array([0.5, 0.5]),
    "transition": np.array([[0.5, 0.5], [0.3, 0.7]]),
    "emission": np.array([[0.2, 0.8], [0.6, 0.4]]),
}


def stream_prepare_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null outliers, impute and scale incoming screenings using a pipeline fitted on the training cohort."""
    stages = [
        stage_cls(SCREENING_MEASURES)
        for stage_cls in (OutlierFences, SimpleImputer, StandardScaler)
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        load(spark, data_dir, "patients").filter("cohort = 'train'")
    )
    output_exprs = [
        "screening_id",
        *SCREENING_MEASURES,
        "size(filled_columns) AS filled_cells",
    ]
    screenings = read_stream(spark, table_path(data_dir, "screenings"))
    return jobs.apply_model(
        screenings,
        pipeline_model,
        output_exprs,
        new_scratch_path(spark, "prepared-screenings"),
    ).result()


def stream_score_isolates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict multi-drug resistance once for each isolate reported after the training period."""
    train_df = load(spark, data_dir, "isolates").filter(
        f"reported_at < {TRAINING_END} AND not_mdr IN (0, 1)"
    )
    model = BernoulliBayes(DRUGS, "not_mdr").fit(train_df)
    output_dir = new_scratch_path(spark, "isolate-scores")
    isolates = read_stream(spark, table_path(data_dir, "isolates")).filter(
        f"reported_at >= {TRAINING_END}"
    )
    output_exprs = ["isolate_id", "clinic_id", "prediction", "probability"]
    return jobs.apply_model(
        isolates, model, output_exprs, output_dir, once_per="isolate_id"
    ).result()


def stream_update_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train a Gaussian naive Bayes diabetes model on incoming labelled patients."""
    patients = read_stream(spark, table_path(data_dir, "patients"))
    model = jobs.start_bayes_model_stream(
        patients, PATIENT_MEASURES, "outcome", new_scratch_path(spark, "bayes-model")
    ).result()
    return model.selectExpr(
        "outcome",
        "feature AS measure",
        "class_rows",
        "prior",
        "value_count",
        "mean",
        "variance",
    )


def stream_clinic_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a Markov chain of resistance co-occurrences for each clinic, ignoring duplicate isolates."""
    isolates = read_stream(spark, table_path(data_dir, "isolates"))
    output_dir = new_scratch_path(spark, "clinic-chains")
    job = jobs.start_cooccurrence_chains_stream(
        isolates, "isolate_id", RESISTANCE_STATES, ["clinic_id"], output_dir
    )
    return job.result().drop("stationary_share")


def stream_weekly_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count infections per clinic and event-time week; late records update the week they belong to."""
    checks = read_stream(spark, table_path(data_dir, "wound_checks"))
    observations = checks.withColumn(
        "symbol", map_observations(col("note"), INFECTION_PHRASES)
    )
    symbol_columns = {
        "Infection": "infected",
        "No Infection": "clear",
        None: "unmapped",
    }
    weekly_counts = jobs.weekly_symbol_counts(
        observations, "check_id", ["clinic_id"], "checked_at", symbol_columns
    )
    weekly_rates = weekly_counts.withColumn(
        "infection_share", safe_divide(col("infected"), expr("infected + clear"))
    )
    return jobs.upsert_aggregate(
        weekly_rates,
        ["clinic_id", "week_start"],
        new_scratch_path(spark, "weekly-infections"),
    ).result()


def stream_case_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most likely current hidden state (low or high defence) of each recovering horse."""
    job = jobs.start_hidden_states_stream(
        read_stream(spark, table_path(data_dir, "wound_checks")),
        create_global_model(spark, **DEFENCE_MODEL),
        INFECTION_PHRASES,
        new_scratch_path(spark, "case-conditions"),
        key="check_id",
        sequence="case_id",
        time="checked_at",
        text="note",
    )
    return job.result().withColumnsRenamed(
        {"checked_at": "last_checked_at", "state_name": "current_state"}
    )


def stream_exam_files(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Return the most recently delivered examination for each patient."""
    deliveries = read_stream(
        spark, table_path(data_dir, "exam_files"), files_per_batch=files_per_batch
    )
    job = jobs.start_latest_rows_stream(
        deliveries,
        EXAM_LAYOUT,
        ["delivered_at", "file_id"],
        new_scratch_path(spark, "latest-exams"),
    )
    return job.result().select(
        "patient_no", "file_id", "delivered_at", *PATIENT_MEASURES, "outcome"
    )
