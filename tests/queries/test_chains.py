import numpy as np
import pandas as pd
import pytest

from tabmine.queries import chains, streams
from tabmine.queries.tables import RESISTANCE_STATES
from tests import brute_force
from tests.support import assert_close, query_test


@pytest.fixture
def observations(table):
    """Return deduplicated checks that mention infection, in time order; ``symbol`` is 1 for a positive finding."""
    checks = (
        table("wound_checks", ["note"])
        .drop_duplicates("check_id")
        .sort_values(["checked_at", "check_id"])
    )
    notes = checks.note.str.lower()
    return checks.assign(symbol=1 - notes.str.contains("no infection"))[
        notes.str.contains("infection")
    ]


def normalize_weights(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=-1, keepdims=True)
    return weights / np.where(totals > 0, totals, 1)


def build_weight_matrix(
    entries: pd.DataFrame, kind: str, states: list, targets: list
) -> np.ndarray:
    weights = np.zeros((len(states), len(targets) + 1))
    for entry in entries[entries.entry_kind == kind].itertuples():
        target_index = (
            targets.index(entry.leads_to) if entry.leads_to in targets else -1
        )
        weights[states.index(entry.state_name), target_index] += entry.weight
    return weights


@query_test(chains.stationary_distributions)
def test_stationary_distributions(result, table):
    entries = table("clinic_models", ["leads_to"]).query(
        "entry_kind == 'transition' and weight > 0"
    )
    expected = []
    for clinic_id, clinic_entries in entries.groupby("clinic_id"):
        states = sorted({*clinic_entries.state_name, *clinic_entries.leads_to})
        transition = normalize_weights(
            build_weight_matrix(clinic_entries, "transition", states, states)
        )[:, :-1]
        stationary = brute_force.stationary_distribution(
            transition + np.diag(transition.sum(axis=1) == 0)
        )
        expected += [(clinic_id, *pair) for pair in zip(states, stationary)]
    actual = result("clinic_id", "state_name")
    assert list(zip(actual.clinic_id, actual.state_name)) == [
        row[:2] for row in expected
    ]
    assert_close(actual.share, [row[2] for row in expected])
    assert not actual.share.between(0, 1e-9, inclusive="neither").any()


@query_test(chains.decode_resistance_paths)
def test_decode_resistance_paths(result, table, observations):
    flags = (table("isolates")[RESISTANCE_STATES] == 1).to_numpy(int)
    cooccurrence = flags.T @ flags * (1 - np.eye(3))
    model = (
        normalize_weights(cooccurrence.sum(axis=1)),
        normalize_weights(cooccurrence),
        np.array([[0.4, 0.6], [0.3, 0.7], [0.8, 0.2]]),
    )
    actual = result("case_id")
    for row, (case_id, checks) in zip(
        actual.itertuples(), observations.groupby("case_id"), strict=True
    ):
        path, log_prob = brute_force.viterbi(list(checks.symbol), *model)
        assert (row.case_id, row.observations, list(row.path)) == (
            case_id,
            len(path),
            [RESISTANCE_STATES[state] for state in path],
        )
        assert_close(row.log_probability, log_prob)


@query_test(chains.decode_case_conditions)
def test_decode_case_conditions(result, table, observations):
    entries = table("clinic_models").query(
        "weight > 0 and (entry_kind == 'initial' or leads_to.notna())"
    )
    expected = []
    for clinic_id, clinic_entries in entries.groupby("clinic_id"):
        states = sorted(
            {
                *clinic_entries.state_name,
                *clinic_entries.leads_to[clinic_entries.entry_kind == "transition"],
            }
        )
        initial = build_weight_matrix(clinic_entries, "initial", states, []).ravel()
        transition = normalize_weights(
            build_weight_matrix(clinic_entries, "transition", states, states)
        )[:, :-1]
        emission = normalize_weights(
            build_weight_matrix(
                clinic_entries, "emission", states, ["No Infection", "Infection"]
            )
        )
        for case_id, checks in observations[
            observations.clinic_id == clinic_id
        ].groupby("case_id"):
            path, log_prob = brute_force.viterbi(
                list(checks.symbol),
                normalize_weights(initial + (not initial.any())),
                transition,
                emission,
            )
            steps = enumerate(zip(checks.check_id, path), start=1)
            expected += [
                (check_id, clinic_id, case_id, step, states[state], log_prob)
                for step, (check_id, state) in steps
            ]
    actual = result("clinic_id", "case_id", "step")
    assert [row[:-1] for row in actual.itertuples(index=False)] == [
        row[:-1] for row in expected
    ]
    assert_close(actual.log_probability, [row[-1] for row in expected])


@query_test(streams.stream_case_condition)
def test_stream_case_condition(result, observations):
    actual = result("case_id")
    for row, (case_id, checks) in zip(
        actual.itertuples(index=False), observations.groupby("case_id"), strict=True
    ):
        path, log_prob = brute_force.viterbi(
            list(checks.symbol),
            [0.5, 0.5],
            [[0.5, 0.5], [0.3, 0.7]],
            [[0.2, 0.8], [0.6, 0.4]],
        )
        assert row[:-1] == (
            case_id,
            len(checks),
            checks.checked_at.max(),
            ["Low", "High"][path[-1]],
        )
        assert_close(row.log_probability, log_prob)
