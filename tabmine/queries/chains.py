"""Markov chain and hidden Markov model (HMM) queries."""

from pyspark.sql import DataFrame, SparkSession

from tabmine.operators import markov
from tabmine.operators.cooccurrence import cooccurrence_chain, cooccurrence_totals
from tabmine.plans.sequences import decode_from_cooccurrence, decode_with_models
from tabmine.queries.tables import DRUGS, RESISTANCE_STATES, load, table_path

# Emission probabilities (no infection, infection) for each resistance state.
RESISTANCE_EMISSIONS = {
    "ampicillin": (0.4, 0.6),
    "penicillin": (0.3, 0.7),
    "not_mdr": (0.8, 0.2),
}
WOUND_NOTES = {
    "sequence": ["case_id"],
    "order": ["checked_at", "check_id"],
    "text": "note",
}


def resistance_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one Markov chain over all 14 drugs to measure resistance co-occurrence and centrality."""
    return cooccurrence_chain(
        cooccurrence_totals(load(spark, data_dir, "isolates"), DRUGS), DRUGS
    )


def clinic_resistance_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Markov chain per clinic, with transitions weighted by resistance co-occurrence counts."""
    totals = cooccurrence_totals(
        load(spark, data_dir, "isolates"), RESISTANCE_STATES, ["clinic_id"]
    )
    return cooccurrence_chain(totals, RESISTANCE_STATES, ["clinic_id"])


def stationary_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution of wound conditions for each clinic's model."""
    return markov.stationary_distribution(
        _load_clinic_chains(spark, data_dir), ["clinic_id"]
    )


def state_redistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of wound conditions for up to ten steps, per clinic and initial state."""
    return markov.state_redistribution(
        _load_clinic_chains(spark, data_dir), ["clinic_id"], steps=10
    )


def decode_resistance_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the most likely sequence of resistance states for each case from its infection notes."""
    isolates_path = table_path(data_dir, "isolates")
    checks_path = table_path(data_dir, "wound_checks")
    return decode_from_cooccurrence(
        spark,
        isolates_path,
        events=checks_path,
        emissions=RESISTANCE_EMISSIONS,
        **WOUND_NOTES
    ).table


def decode_case_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the most likely wound condition at each check using the treating clinic's HMM."""
    checks_path = table_path(data_dir, "wound_checks")
    models_path = table_path(data_dir, "clinic_models")
    steps = decode_with_models(
        spark, checks_path, models=models_path, by=["clinic_id"], **WOUND_NOTES
    ).table
    return steps.select(
        "check_id", "clinic_id", "case_id", "step", "state_name", "log_probability"
    )


def _load_clinic_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load(spark, data_dir, "clinic_models").filter("entry_kind = 'transition'")
    transitions = entries.selectExpr(
        "clinic_id", "state_name AS from_state", "leads_to AS to_state", "weight"
    )
    return markov.normalize_transitions(transitions, ["clinic_id"])
