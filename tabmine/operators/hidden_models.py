"""Hidden Markov models stored as DataFrame rows.

A model consists of its ``states`` and three flattened arrays of log probabilities: ``initial`` indexed by state,
``transition`` by state and next state, and ``emission`` by state and symbol. Probabilities are clipped to at
least ``MIN_PROBABILITY`` so that every sequence has a valid path.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, count_distinct, expr, struct

from tabmine.functions import sql
from tabmine.operators.summaries import create_local_dataframe, task_count
from tabmine.session import materialize_checkpoint

MIN_PROBABILITY = 1e-12
MAX_STATES = 1_024
_MODEL_SCHEMA = "states array<string>, initial array<double>, transition array<double>, emission array<double>"


def create_global_model(
    spark: SparkSession,
    states: Sequence[str],
    initial: np.ndarray,
    transition: np.ndarray,
    emission: np.ndarray,
) -> DataFrame:
    """Create a single-row model table shared by all sequences. Ties resolve to the state listed first."""
    return create_local_dataframe(
        spark,
        [(list(states), *map(_to_log_probabilities, (initial, transition, emission)))],
        _MODEL_SCHEMA,
    )


def models_from_entries(
    entries: DataFrame,
    by: Sequence[str],
    symbols: Sequence[str],
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Build one model per ``by`` group from manually maintained ``(entry_kind, state_name, leads_to, weight)`` rows.

    ``entry_kind`` is ``initial``, ``transition`` or ``emission``. Only finite, positive weights are used.
    Duplicate entries are summed, and weights are normalized to sum to 1. Without initial entries, the initial
    distribution is uniform. Ties resolve to the state whose name sorts first.
    """
    quoted_keys = [sql.quoted(name) for name in by]
    valid_entries = entries.filter(
        f"weight > 0 AND {sql.is_finite('weight')} AND (entry_kind = 'initial' OR leads_to IS NOT NULL)"
    )
    # Group emissions of unknown symbols under NULL, since only their total weight matters.
    known_symbols = sql.array(map(sql.literal, symbols))
    target = expr(
        f"IF(entry_kind = 'transition' OR array_contains({known_symbols}, leads_to), leads_to, NULL) AS leads_to"
    )
    summed_entries = materialize_checkpoint(
        valid_entries.groupBy(*quoted_keys, "entry_kind", "state_name", target).agg(
            expr("sum(weight) AS weight")
        )
    )

    state_names = summed_entries.selectExpr(
        *quoted_keys,
        "stack(2, state_name, IF(entry_kind = 'transition', leads_to, NULL)) AS state",
    )
    state_counts = state_names.groupBy(*quoted_keys).agg(
        count_distinct("state").alias("states")
    )
    largest_state_count, total_cells = state_counts.selectExpr(
        "coalesce(max(states), 0)", "coalesce(sum(states * states), 0)"
    ).first()
    if largest_state_count > max_states:
        raise ValueError(
            f"A model has {largest_state_count} states; max_states is {max_states}."
        )

    def build_models(entry_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_model(model_entries, symbols)
                for model_entries in entry_lists.to_pylist()
            ]
        )

    repartitioned = summed_entries.repartition(
        task_count(entries.sparkSession, total_cells), *quoted_keys
    )
    grouped = repartitioned.groupBy(*quoted_keys).agg(
        collect_list(struct("entry_kind", "state_name", "leads_to", "weight")).alias(
            "entries"
        )
    )
    return grouped.select(
        *quoted_keys, arrow_udf(build_models, _MODEL_SCHEMA)("entries").alias("model")
    ).select(*quoted_keys, "model.*")


def _build_model(entries: list[dict], symbols: Sequence[str]) -> dict:
    targets = {
        entry["leads_to"] for entry in entries if entry["entry_kind"] == "transition"
    }
    states = sorted(targets.union(entry["state_name"] for entry in entries))
    state_index = {state: index for index, state in enumerate(states)}
    initial = np.zeros(len(states))
    transition = np.zeros((len(states), len(states)))
    emission = np.zeros((len(states), len(symbols) + 1))
    for kind, state, target, weight in map(dict.values, entries):
        if kind == "initial":
            initial[state_index[state]] += weight
        elif kind == "transition":
            transition[state_index[state], state_index[target]] += weight
        elif kind == "emission":
            emission[
                state_index[state], -1 if target is None else symbols.index(target)
            ] += weight
    return {
        "states": states,
        "initial": _to_log_probabilities(
            _normalize_weights(initial if initial.any() else np.ones(len(states)))
        ),
        "transition": _to_log_probabilities(_normalize_weights(transition)),
        "emission": _to_log_probabilities(_normalize_weights(emission)[:, :-1]),
    }


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    totals = weights.sum(axis=-1, keepdims=True)
    return weights / np.where(totals > 0, totals, 1)


def _to_log_probabilities(probabilities: np.ndarray) -> list[float]:
    return np.log(np.maximum(probabilities, MIN_PROBABILITY)).ravel().tolist()
