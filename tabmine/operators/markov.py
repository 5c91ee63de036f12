"""Operations on many Markov chains at once.

Chains are stored as transitions ``(*by, from_state, to_state, probability)``. A chain with few enough states is
solved as a matrix in a single task; larger chains are propagated or reduced with joins.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabmine.functions import sql
from tabmine.kernels.elimination import limiting_distribution
from tabmine.operators.joins import lookup_join
from tabmine.operators.summaries import task_count
from tabmine.session import materialize_checkpoint, materialize_parquet

MAX_MATRIX_STATES = 512
NEGLIGIBLE_PROBABILITY = 1e-9
_TRANSITION_COLUMNS = ["from_state", "to_state", "probability"]
_COLLECT_TRANSITIONS_EXPR = (
    f"collect_list(struct({', '.join(_TRANSITION_COLUMNS)})) AS moves"
)
_STATIONARY_SCHEMA = "state_name string, share double, class string"
_NOT_SELF_LOOP = "from_state != to_state"
_SOURCE_KEYS = ["chain", "from_state"]
_TARGET_KEYS = ["chain", "to_state"]


def normalize_transitions(moves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Normalize each transition's ``weight`` into a probability.

    Only finite, positive weights are used, and duplicate transitions are summed. A state with no outgoing
    transitions becomes absorbing.
    """
    keys = [sql.quoted(name) for name in by]
    valid = moves.filter(
        f"from_state IS NOT NULL AND to_state IS NOT NULL AND weight > 0 AND {sql.is_finite('weight')}"
    )
    with_self_loops = valid.selectExpr(
        *keys,
        "stack(2, from_state, to_state, DOUBLE(weight), to_state, to_state, 0D) AS (from_state, to_state, weight)",
    )
    summed = materialize_checkpoint(
        with_self_loops.groupBy(*keys, "from_state", "to_state").agg(
            F.sum("weight").alias("weight")
        )
    )
    totals = summed.groupBy(*keys, "from_state").agg(F.sum("weight").alias("total"))
    with_totals = lookup_join(summed, totals, [*by, "from_state"]).filter(
        "weight > 0 OR total = 0"
    )
    return with_totals.selectExpr(
        *keys,
        "from_state",
        "to_state",
        "coalesce(try_divide(weight, total), 1) AS probability",
    )


def stationary_distribution(
    chains: DataFrame, by: Sequence[str], matrix_states: int = 2_048
) -> DataFrame:
    """Return each chain's stationary distribution from a uniform start, as ``(*by, state_name, share)``.

    ``share`` is the long-run fraction of steps spent in a state, which is also defined for periodic and reducible
    chains. It is computed by state elimination, which needs no subtraction or convergence criterion, so even very
    small exit probabilities are fully accounted for. A chain with more than ``matrix_states`` states is first reduced
    with joins, which takes a few iterations for a sparse chain but many for a dense one.
    """
    keys = [sql.quoted(name) for name in by]
    small_chains, large_chains = _split_chains_by_size(chains, by, matrix_states)
    distribution = _apply_per_matrix(
        small_chains, by, _stationary_from_uniform_start, _STATIONARY_SCHEMA
    ).drop("class")
    if large_chains is not None:
        transitions = large_chains.selectExpr(
            f"struct({', '.join([*keys, '0 AS _any'])}) AS chain", *_TRANSITION_COLUMNS
        )
        large_distribution = _stationary_by_joins(transitions, matrix_states).select(
            "chain.*", "state_name", "share"
        )
        distribution = distribution.unionByName(large_distribution.drop("_any"))
    return distribution.withColumn(
        "share", expr(f"IF(share < {NEGLIGIBLE_PROBABILITY}, 0, share)")
    )


def state_redistribution(
    chains: DataFrame,
    by: Sequence[str],
    steps: int,
    matrix_states: int = MAX_MATRIX_STATES,
) -> DataFrame:
    """Return the n-step transition probabilities for all states reachable in 0 to ``steps`` steps.

    The output columns are ``(*by, start_state, step, state_name, probability)``.
    """
    small_chains, large_chains = _split_chains_by_size(chains, by, matrix_states)
    schema = "start_state string, step int, state_name string, probability double"
    results = [
        _apply_per_matrix(
            small_chains,
            by,
            lambda states, moves: _matrix_powers(states, moves, steps),
            schema,
        )
    ]
    if large_chains is not None:
        distribution = large_chains.selectExpr(
            *map(sql.quoted, by),
            "from_state AS start_state",
            "from_state AS state_name",
            "1D AS share",
        ).distinct()
        for step in range(steps + 1):
            distribution = materialize_checkpoint(
                _propagate_one_step(distribution, large_chains, by, ["start_state"])
                if step
                else distribution
            )
            results.append(
                distribution.withColumnRenamed("share", "probability").withColumn(
                    "step", lit(step)
                )
            )
    return reduce(DataFrame.unionByName, results)


def _split_chains_by_size(
    chains: DataFrame, by: Sequence[str], matrix_states: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the small chains, collected into one row each, and the large chains' transitions (``None`` if absent)."""
    keys = [sql.quoted(name) for name in by]
    chains = materialize_checkpoint(chains)
    sizes = chains.groupBy(*keys).agg(
        expr("count(DISTINCT from_state) AS _states"), expr("count(*) AS _moves")
    )
    max_states, num_transitions = sizes.selectExpr(
        "coalesce(max(_states), 0)", "coalesce(sum(_moves), 0)"
    ).first()
    large_chains = None
    if max_states > matrix_states:
        with_sizes = lookup_join(chains, sizes, by)
        large_chains = materialize_checkpoint(
            with_sizes.filter(f"_states > {matrix_states}").select(
                *map(sql.quoted, chains.columns)
            )
        )
        chains = with_sizes.filter(f"_states <= {matrix_states}")
    partitioned = (
        chains.repartition(task_count(chains.sparkSession, num_transitions), *keys)
        if by
        else chains
    )
    return partitioned.groupBy(*keys).agg(expr(_COLLECT_TRANSITIONS_EXPR)), large_chains


def _apply_per_matrix(
    grouped_chains: DataFrame,
    by: Sequence[str],
    solve: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply ``solve(states, matrix)``, which returns a dict of columns, to each chain's transition matrix."""

    def solve_partition(batches):
        for batch in batches:
            for row, chain in enumerate(batch["moves"]):
                columns = solve(*_to_transition_matrix(chain.values))
                keys = {
                    name: pa.repeat(batch[name][row], len(columns["state_name"]))
                    for name in by
                }
                yield pa.record_batch(keys | columns)

    key_schema = [
        f"{sql.quoted(name)} {grouped_chains.schema[name].dataType.simpleString()}"
        for name in by
    ]
    return grouped_chains.filter("size(moves) > 0").mapInArrow(
        solve_partition, ", ".join([*key_schema, schema])
    )


def _to_transition_matrix(chain: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    sources, targets, probabilities = (
        field.to_numpy(zero_copy_only=False) for field in chain.flatten()
    )
    states, (rows, columns) = np.unique(
        np.stack([sources, targets]), return_inverse=True
    )
    matrix = np.zeros((len(states), len(states)))
    matrix[rows, columns] = probabilities
    return states, matrix


def _stationary_from_uniform_start(states: np.ndarray, moves: np.ndarray) -> dict:
    np.fill_diagonal(moves, 1 / len(states))
    return _stationary_from_diagonal(states, moves)


def _stationary_from_diagonal(states: np.ndarray, moves: np.ndarray) -> dict:
    distribution, classes = limiting_distribution(moves)
    return {
        "state_name": states,
        "share": distribution,
        "class": pa.array(states[classes], pa.string(), mask=classes < 0),
    }


def _matrix_powers(states: np.ndarray, moves: np.ndarray, steps: int) -> dict:
    powers = [np.eye(len(states))]
    reachable = [np.eye(len(states), dtype=bool)]
    for _ in range(steps):
        powers.append(powers[-1] @ moves)
        reachable.append(reachable[-1] @ (moves > 0))
    step, start, end = np.nonzero(reachable)
    probability = np.maximum(np.array(powers)[step, start, end], math.ulp(0.0))
    return {
        "start_state": states[start],
        "step": step.astype(np.int32),
        "state_name": states[end],
        "probability": probability,
    }


def _propagate_one_step(
    distribution: DataFrame,
    chains: DataFrame,
    by: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Advance ``distribution(*by, *extra_keys, state_name, share)`` by one transition."""
    flows = lookup_join(
        chains,
        distribution.withColumnRenamed("state_name", "from_state"),
        [*by, "from_state"],
    )
    return flows.groupBy(
        *map(sql.quoted, by), *extra_keys, col("to_state").alias("state_name")
    ).agg(expr("sum(share * probability) AS share"))


def _stationary_by_joins(moves: DataFrame, matrix_states: int) -> DataFrame:
    """Compute ``limiting_distribution`` with joins. As in that kernel, self-loops store the initial probabilities."""
    states = materialize_parquet(
        moves.selectExpr("chain", "from_state AS state_name").distinct()
    )
    with_counts = states.join(states.groupBy("chain").count(), "chain")
    transitions = materialize_parquet(
        moves.filter(_NOT_SELF_LOOP).union(
            with_counts.selectExpr("chain", "state_name", "state_name", "1 / count")
        )
    )
    elimination_history = []
    while True:
        linked_states = materialize_parquet(
            _prioritize_linked_states(transitions, len(elimination_history))
        )
        large_chains = (
            linked_states.groupBy("chain").count().filter(f"count > {matrix_states}")
        )
        if large_chains.isEmpty():
            break
        transitions, incoming = _eliminate_states(
            transitions,
            _select_independent_states(
                transitions, linked_states.join(large_chains, "chain", "semi")
            ),
        )
        elimination_history.append(incoming)

    grouped_chains = (
        transitions.join(linked_states, _SOURCE_KEYS, "semi")
        .groupBy("chain")
        .agg(expr(_COLLECT_TRANSITIONS_EXPR))
    )
    isolated_states = transitions.join(linked_states, _SOURCE_KEYS, "anti").select(
        "chain", "from_state", "probability", "to_state"
    )
    distribution = _apply_per_matrix(
        grouped_chains, ["chain"], _stationary_from_diagonal, _STATIONARY_SCHEMA
    ).union(isolated_states)
    distribution = materialize_parquet(distribution.filter("class IS NOT NULL"))
    for incoming in reversed(elimination_history):
        distribution = materialize_parquet(
            _restore_eliminated_states(distribution, incoming)
        )
    return states.join(distribution, ["chain", "state_name"], "left").fillna(
        0.0, "share"
    )


def _prioritize_linked_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Assign each non-isolated state an elimination priority, ``turn``. Non-absorbing, low-degree states sort first."""
    edges = transitions.filter(_NOT_SELF_LOOP)
    endpoints = edges.selectExpr(
        "chain", "stack(2, from_state, TRUE, to_state, FALSE) AS (from_state, exits)"
    )
    priority_expr = f"struct(NOT any(exits) AS stays, count(*) AS moves, xxhash64({seed}, from_state) AS lot) AS turn"
    return endpoints.groupBy(*_SOURCE_KEYS).agg(expr(priority_expr))


def _select_independent_states(
    transitions: DataFrame, linked_states: DataFrame
) -> DataFrame:
    """Select the non-absorbing states that sort before all their neighbours and so can be eliminated in parallel."""
    edges = (
        transitions.filter(_NOT_SELF_LOOP)
        .join(linked_states, _SOURCE_KEYS)
        .join(linked_states.toDF("chain", "to_state", "rival"), _TARGET_KEYS)
    )
    deferred_states = edges.selectExpr(
        "chain", "IF(turn < rival, to_state, from_state) AS from_state"
    )
    return linked_states.filter("NOT turn.stays").join(
        deferred_states.distinct(), _SOURCE_KEYS, "anti"
    )


def _eliminate_states(
    transitions: DataFrame, selected_states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Eliminate ``selected_states`` and return the reduced chain and the transitions into those states.

    Each incoming transition's ``ratio`` is its probability divided by the exit probability of its target.
    """
    outgoing = transitions.filter(_NOT_SELF_LOOP).join(
        selected_states, _SOURCE_KEYS, "semi"
    )
    exit_totals = materialize_parquet(
        outgoing.groupBy(*_SOURCE_KEYS).agg(F.sum("probability").alias("leaving"))
    )
    targets = exit_totals.withColumnRenamed("from_state", "to_state")
    with_exit_totals = transitions.join(targets, _TARGET_KEYS)
    incoming = with_exit_totals.selectExpr(
        *_SOURCE_KEYS, "to_state AS via", "probability / leaving AS ratio"
    )
    next_hops = transitions.filter(_NOT_SELF_LOOP).withColumnRenamed(
        "from_state", "via"
    )
    two_hop_paths = incoming.join(next_hops, ["chain", "via"]).filter(_NOT_SELF_LOOP)
    # An eliminated state's initial probability passes to its successors, where it is again stored as a self-loop.
    source_expr = "IF(from_state = via, to_state, from_state)"
    bypasses = two_hop_paths.selectExpr(
        "chain", source_expr, "to_state", "ratio * probability"
    )
    unaffected = transitions.join(exit_totals, _SOURCE_KEYS, "anti").join(
        targets, _TARGET_KEYS, "anti"
    )
    merged = (
        unaffected.select("chain", *_TRANSITION_COLUMNS)
        .union(bypasses)
        .groupBy(*_SOURCE_KEYS, "to_state")
    )
    return materialize_parquet(
        merged.agg(F.sum("probability").alias("probability"))
    ), incoming.filter("from_state != via")


def _restore_eliminated_states(
    distribution: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Back-substitute the eliminated states' probabilities and rescale each closed class to its previous total."""
    flows = incoming.join(
        distribution.withColumnRenamed("state_name", "from_state"), _SOURCE_KEYS
    )
    restored = flows.groupBy("chain", "via", "class").agg(
        expr("sum(share * ratio)"), lit(0.0)
    )
    combined = distribution.selectExpr(
        "chain", "state_name", "class", "share AS weight", "share"
    ).union(restored)
    scales = combined.groupBy("chain", "class").agg(
        expr("sum(share) / sum(weight) AS scale")
    )
    return combined.join(scales, ["chain", "class"]).selectExpr(
        "chain", "state_name", "weight * scale AS share", "class"
    )
