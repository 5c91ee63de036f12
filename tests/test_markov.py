import numpy as np
import pytest

from tabmine.operators import decoding, markov
from tabmine.operators.cooccurrence import cooccurrence_chain, cooccurrence_totals
from tabmine.operators.hidden_models import create_global_model
from tests import brute_force
from tests.support import (
    assert_close,
    to_pandas,
    create_df_from_rows,
    create_df_from_columns,
)

WEATHER_TRANSITIONS = np.array([[0.2, 0.6, 0.2], [0.3, 0, 0.7], [0.5, 0, 0.5]])


@pytest.fixture
def chains(spark):
    transitions = [
        ("weather", str(src), str(dst), 10 * probability)
        for (src, dst), probability in np.ndenumerate(WEATHER_TRANSITIONS)
    ]
    transitions += [
        ("periodic", "a", "b", 1.0),
        ("periodic", "b", "a", 2.0),
        ("slow leak", "a", "a", 1.0),
        ("slow leak", "a", "end", 1e-30),
    ]
    return markov.normalize_transitions(
        create_df_from_rows(
            spark,
            "chain string, from_state string, to_state string, weight double",
            *transitions,
        ),
        ["chain"],
    )


@pytest.mark.parametrize("matrix_states", [3, 1], ids=["as-matrix", "by-joins"])
def test_stationary_distribution(chains, matrix_states):
    actual = to_pandas(
        markov.stationary_distribution(chains, ["chain"], matrix_states),
        "chain",
        "state_name",
    )
    assert_close(actual.share, [0.5, 0.5, 0, 1, 25 / 71, 15 / 71, 31 / 71], 1e-12)


def test_stationary_distribution_of_large_chains(spark):
    transitions, expected = [], {}
    for size in (513, 2_000, 2_700):
        states = np.arange(size)
        forward_edges = [(state, state + 1, 1.0) for state in range(size - 1)]
        bidirectional_edges = forward_edges + [
            (dst, src, weight) for src, dst, weight in forward_edges
        ]
        is_endpoint = (states == 0) | (states == size - 1)
        scenarios = {
            "padded": (
                [(0, 1, 1e-10), *((state, state, 1.0) for state in states)],
                np.append([0, 2], np.ones(size - 2)) / size,
            ),
            "slow leak": (
                [*forward_edges[:-1], (size - 2, 0, 1.0), (0, size - 1, 1e-30)],
                states == size - 1,
            ),
            "periodic": ([*forward_edges, (size - 1, 0, 1.0)], np.full(size, 1 / size)),
            "path": (bidirectional_edges, (2 - is_endpoint) / (2 * size - 2)),
            "two traps": (
                [edge for edge in bidirectional_edges if not is_endpoint[edge[0]]],
                is_endpoint / 2,
            ),
        }
        for scenario, (edges, distribution) in scenarios.items():
            transitions += [
                (f"{scenario} {size}", f"{src:04}", f"{dst:04}", weight)
                for src, dst, weight in edges
            ]
            expected[f"{scenario} {size}"] = distribution
    df = create_df_from_rows(
        spark,
        "name string, from_state string, to_state string, weight double",
        *transitions,
    )
    actual = to_pandas(
        markov.stationary_distribution(
            markov.normalize_transitions(df, ["name"]), ["name"]
        ),
        "state_name",
    )
    for name, distribution in expected.items():
        assert_close(actual.share[actual.name == name], distribution, 1e-10)


@pytest.mark.parametrize("matrix_states", [3, 2], ids=["as-matrix", "by-joins"])
def test_two_step_transition_probabilities(chains, matrix_states):
    actual = to_pandas(
        markov.state_redistribution(chains, ["chain"], 2, matrix_states), "state_name"
    ).query("step == 2")
    assert_close(actual.query("start_state == '1'").probability, [0.41, 0.18, 0.41])
    assert list(
        actual.query("chain == 'periodic' and start_state == 'a'").state_name
    ) == ["a"]


def test_cooccurrence_chain_and_stationary_distribution(spark):
    pattern_counts = {
        (0, 0, 1): 180,
        (0, 1, 0): 12,
        (0, 1, 1): 55,
        (1, 0, 0): 3,
        (1, 0, 1): 6,
        (1, 1, 0): 107,
    }
    df = create_df_from_rows(
        spark,
        "a int, b int, c int, lone int",
        *(
            (*flags, None)
            for flags, count in pattern_counts.items()
            for _ in range(count)
        ),
    )
    chain = to_pandas(
        cooccurrence_chain(cooccurrence_totals(df, df.columns), df.columns)
    ).groupby("from_state")
    assert_close(chain.stationary_share.first(), np.array([113, 162, 61, 0]) / 336)
    assert_close(chain.probability.sum(), [1, 1, 1, 0])


def test_short_sequence_decoding_matches_hand_computed_result(spark):
    model = create_global_model(
        spark,
        ["wet", "dry"],
        [0.5, 0.5],
        [[0.5, 0.5], [0.3, 0.7]],
        [[0.8, 0.2], [0.4, 0.6]],
    )
    events = create_df_from_columns(
        spark,
        case=[1] * 5,
        at=[3, 1, 2, 4, 5],
        symbol=["sad", "glad", "glad", "other", None],
    )
    [row] = decoding.per_sequence(
        decoding.decode_chunks(events, model, ["case"], ["at"], ["sad", "glad"]),
        ["case"],
    ).collect()
    assert (row.observations, row.path) == (3, ["dry"] * 3)
    assert_close(np.exp(row.log_probability), 0.03528)


def test_chunked_decoding_matches_full_sequence_decoding(spark):
    rng = np.random.default_rng(1)
    # The first two states are symmetric, so paths tie at every step, including across chunk boundaries.
    model = (
        np.full(3, 1 / 3),
        np.array([[0, 0.7, 0.3], [0.7, 0, 0.3], [0.2, 0.2, 0.6]]),
        np.array([[0.8, 0.2], [0.8, 0.2], [0.3, 0.7]]),
    )
    case_ids = rng.permutation(np.repeat(range(4), [900, 61, 20, 1]))
    symbols = rng.integers(0, 2, len(case_ids))
    events = create_df_from_columns(
        spark, case=case_ids, at=np.arange(len(case_ids)), symbol=symbols.astype(str)
    )
    models = create_global_model(spark, ["0", "1", "2"], *model)
    chunks = decoding.decode_chunks(
        events, models, ["case"], ["at"], ["0", "1"], max_whole_events=20
    ).checkpoint()
    assert chunks.selectExpr("max(size(events))").first()[0] == 30

    steps = to_pandas(decoding.explode_decoded_events(chunks, ["case"]), "at")
    paths = to_pandas(decoding.per_sequence(chunks, ["case"]), "case")
    flagged_events = events.selectExpr("*", "at < 400 AS is_early")
    spans = decoding.summarize_spans(
        flagged_events,
        models,
        ["case", "is_early"],
        ["at"],
        ["0", "1"],
        max_whole_events=20,
    )
    final_states = to_pandas(
        decoding.final_states(spans, ["0", "1", "2"], ["case"]), "case"
    )
    for case_id in range(4):
        path, score = brute_force.viterbi(symbols[case_ids == case_id], *model)
        assert (
            list(steps.state_name[case_ids == case_id])
            == list(paths.path[case_id])
            == list(map(str, path))
        )
        assert list(steps.step[case_ids == case_id]) == list(range(1, len(path) + 1))
        assert (
            final_states.observations[case_id],
            final_states.state_name[case_id],
        ) == (len(path), str(path[-1]))
        assert_close(
            [
                *steps.log_probability[case_ids == case_id],
                paths.log_probability[case_id],
                final_states.log_probability[case_id],
            ],
            score,
        )
