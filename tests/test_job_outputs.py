"""Tests for the reports and output tables of the modelling and decoding jobs. All data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from tabmine.plans.reducers import compare_reducers
from tabmine.plans.sequences import decode_from_cooccurrence, decode_with_models
from tabmine.sources.tables import read_table, write_csv
from tests.support import assert_close, to_pandas, create_df_from_rows

PARAM_GRID = {"final.max_depth": (0, 2)}
NOTE_COLUMNS = {"sequence": ["case"], "order": ["hour"], "text": "note"}


@pytest.fixture
def answers():
    rng = np.random.default_rng(4)
    labels = np.arange(200) % 2
    informative_features = {
        "comfort": rng.random(200) + 2 * labels,
        "wifi": rng.random(200) + 2 * labels,
    }
    return pd.DataFrame(
        {
            "id": np.arange(200),
            **informative_features,
            "delay": rng.random(200),
            "happy": labels,
        }
    )


@pytest.fixture
def notes(spark):
    rows = [
        (1, 10, 1, "no infection"),
        (1, 10, 2, "Infection"),
        (1, 10, 3, "limping"),
        (2, 20, 1, "infection"),
    ]
    return create_df_from_rows(
        spark, "clinic long, case long, hour long, note string", *rows, rows[0]
    )


def read_job_output(spark, result, name, *sort_cols):
    return to_pandas(read_table(spark, f"{result.folder}/{name}"), *sort_cols)


def assert_tuned_and_tested(spark, result, label):
    baseline_accuracy, best_accuracy = (
        candidate["mean_accuracy"] for candidate in result.report["settings"]
    )
    assert result.report["best_setting"] == {"final.max_depth": 2}
    assert (
        baseline_accuracy < 0.6
        and result.report["cross_validated_accuracy"] == best_accuracy > 0.95
    )
    predictions = read_job_output(spark, result, "predictions", "id")
    assert len(predictions) == 40
    assert_close(
        result.report["test_accuracy"],
        (predictions.prediction == predictions[label]).mean(),
    )
    return predictions


def test_compare_reducers_writes_selected_features_loadings_and_ranking(spark, answers):
    df = spark.createDataFrame(answers.assign(name="someone"))
    result = compare_reducers(
        spark, df, label="happy", name="name", kept_features=1, key="id"
    )
    selected = read_job_output(spark, result, "selected_features")
    assert list(selected.feature) == result.report["selected_features"] == ["comfort"]
    ranking = read_job_output(spark, result, "comparison")
    assert (
        set(ranking.method) == {"forward", "pca", "lda"}
        and ranking.method[0] == result.report["best_method"]
    )
    assert set(read_job_output(spark, result, "loadings").feature) == {
        "comfort",
        "wifi",
        "delay",
    }


def test_decode_from_cooccurrence_reports_chain_and_writes_unmatched_events(
    spark, notes
):
    flags = create_df_from_rows(spark, "calm int, sore int", (1, 1), (1, 1), (1, 0))
    emissions = {"calm": [0.9, 0.1], "sore": [0.2, 0.8]}
    result = decode_from_cooccurrence(
        spark, flags, events=notes, emissions=emissions, **NOTE_COLUMNS
    )
    assert (result.report["pair_counts"], result.report["transitions"]) == (
        [[0, 2], [2, 0]],
        [[0, 1], [1, 0]],
    )
    assert (result.report["stationary"], result.report["unmatched_events"]) == (
        [0.5, 0.5],
        1,
    )
    assert list(read_job_output(spark, result, "unmatched").note) == ["limping"]
    assert list(read_job_output(spark, result, "paths", "case").case) == [10, 20]


def test_decode_with_models_reports_groups_without_model(spark, notes):
    entries = [
        (1, "transition", "calm", "sore", 1.0),
        (1, "transition", "sore", "sore", 1.0),
        (1, "emission", "calm", "No Infection", 1.0),
        (1, "emission", "sore", "Infection", 1.0),
    ]
    schema = "clinic long, entry_kind string, state_name string, leads_to string, weight double"
    result = decode_with_models(
        spark,
        notes,
        models=create_df_from_rows(spark, schema, *entries),
        by=["clinic"],
        **NOTE_COLUMNS,
    )
    assert result.report == {"unmatched_events": 1, "groups_without_model": 1}
    assert list(read_job_output(spark, result, "without_model").clinic) == [2]
    assert list(read_job_output(spark, result, "steps", "hour").state_name) == [
        "calm",
        "sore",
    ]
