"""Distributed Viterbi decoding of event sequences under hidden Markov models.

Short sequences are decoded whole, many per task. Long sequences are split into chunks that are decoded in
parallel: each chunk first computes a transfer matrix of best scores for every (start, end) state pair, these
small matrices are combined to find the states at chunk boundaries, and each chunk then decodes its own part
of the path. The result is identical to decoding the sequence without chunking.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from tabmine.functions import sql
from tabmine.kernels.arrow import (
    group_indices,
    to_list_array,
    to_matrix,
    to_ragged_array,
)
from tabmine.kernels.viterbi import TIE_TOLERANCE, viterbi_decode, max_and_argmax
from tabmine.operators.columns import with_expressions_once
from tabmine.operators.joins import lookup_join
from tabmine.operators.ranking import with_rank
from tabmine.operators.summaries import task_count
from tabmine.session import materialize_checkpoint

MAX_UNCHUNKED_EVENTS = 16_384
_MAX_SCORES_PER_BATCH = 4_000_000


def decode_chunks(
    events: DataFrame,
    models: DataFrame,
    sequence_keys: Sequence[str],
    order_by: Sequence[str],
    symbols: Sequence[str],
    by: Sequence[str] = (),
    max_whole_events: int = MAX_UNCHUNKED_EVENTS,
) -> DataFrame:
    """Run Viterbi decoding on the ``symbol`` column of each sequence in a materialized events DataFrame.

    ``by`` is the subset of ``sequence_keys`` used to join ``models``, and ``order_by`` must be unique within
    a sequence. Sequences without a model and events whose symbol is not in ``symbols`` are dropped.
    Reshape the result with ``explode_decoded_events`` or ``per_sequence``.
    """
    short_sequences, chunks = _group_and_chunk_sequences(
        events, models, sequence_keys, order_by, symbols, by, max_whole_events
    )
    decoded = short_sequences.withColumn("decoded", _viterbi("initial", "-1"))
    results = [decoded.withColumn("log_probability", array_max("decoded.scores"))]
    if chunks is not None:
        results.append(
            _decode_chunked_sequences(materialize_checkpoint(chunks), sequence_keys)
        )
    path_expr = "transform(decoded.path, state -> states[state]) AS path"
    columns = [
        *map(sql.quoted, sequence_keys),
        "first_step",
        "events",
        path_expr,
        "log_probability",
    ]
    return reduce(DataFrame.union, (result.selectExpr(*columns) for result in results))


def explode_decoded_events(
    chunks: DataFrame, sequence_keys: Sequence[str]
) -> DataFrame:
    """Return one row per event: sort columns, 1-based ``step``, ``state_name`` and the path's ``log_probability``."""
    exploded = chunks.selectExpr(
        "*", "posexplode(arrays_zip(events, path)) AS (place, pair)"
    )
    return exploded.selectExpr(
        *map(sql.quoted, sequence_keys),
        "pair.events.*",
        "first_step + place AS step",
        "pair.path AS state_name",
        "log_probability",
    ).drop("code")


def per_sequence(chunks: DataFrame, sequence_keys: Sequence[str]) -> DataFrame:
    """Return one row per sequence with its full ``path``.

    Prefer ``explode_decoded_events`` when a path may be too large for a single row.
    """
    return chunks.groupBy(*map(sql.quoted, sequence_keys)).agg(
        F.sum(size("path")).alias("observations"),
        expr(
            "flatten(sort_array(collect_list(struct(first_step, path))).path) AS path"
        ),
        F.max("log_probability").alias("log_probability"),
    )


def summarize_spans(
    events: DataFrame,
    model: DataFrame,
    span_keys: Sequence[str],
    order_by: Sequence[str],
    symbols: Sequence[str],
    max_whole_events: int = MAX_UNCHUNKED_EVENTS,
) -> DataFrame:
    """Aggregate each span of a sequence (e.g. one week) into the summary that ``final_states`` needs.

    A summary holds the ``observations`` count, the ``last`` event, and one ``transfers`` matrix per chunk: the
    best score for each end state, given each possible previous state or the initial distribution. A
    late-arriving event therefore only changes the summary of its own span.
    """
    quoted_keys = [sql.quoted(name) for name in span_keys]
    short_spans, long_span_chunks = _group_and_chunk_sequences(
        events, model, span_keys, order_by, symbols, (), max_whole_events
    )
    chunks = (
        short_spans
        if long_span_chunks is None
        else short_spans.unionByName(long_span_chunks)
    )
    with_previous_state = chunks.withColumn(
        "before", expr("explode(sequence(0, size(states)))")
    )
    start_scores_expr = (
        "slice(concat(transition, initial), before * size(states) + 1, size(states))"
    )
    scored = with_previous_state.withColumn(
        "scores", _viterbi(start_scores_expr, "-1")["scores"]
    )
    return scored.groupBy(*quoted_keys).agg(
        expr("sum(IF(before = 0, size(events), 0)) AS observations"),
        expr("max(element_at(events, -1)) AS last"),
        expr(
            "sort_array(collect_list(struct(first_step, before, scores))).scores AS transfers"
        ),
    )


def final_states(
    spans: DataFrame, states: Sequence[str], sequence_keys: Sequence[str]
) -> DataFrame:
    """Return each sequence's last event with the final state and log probability of its Viterbi path.

    ``spans`` is the output of ``summarize_spans``.
    """
    sequences = spans.groupBy(*map(sql.quoted, sequence_keys)).agg(
        F.sum("observations").alias("observations"),
        F.max("last").alias("last"),
        expr(
            "flatten(sort_array(collect_list(struct(last, transfers))).transfers) AS transfers"
        ),
    )
    rows_per_chunk = len(states) + 1
    next_scores_expr = sql.array(
        f"array_max({sql.array(f'scores[{a}] + transfers[first_row + {a}][{b}]' for a in range(len(states)))})"
        for b in range(len(states))
    )
    scores_expr = f"""aggregate(sequence(0, size(transfers) - 1, {rows_per_chunk}), transfers[{len(states)}],
                           (scores, first_row) -> IF(first_row = 0, scores, {next_scores_expr}))"""
    is_best = (
        f"transform(scores, score -> score >= array_max(scores) - {TIE_TOLERANCE})"
    )
    result = with_expressions_once(sequences, {"scores": scores_expr}).selectExpr(
        *map(sql.quoted, sequence_keys),
        "observations",
        "last.*",
        f"{sql.choice(states, f'array_position({is_best}, TRUE) - 1')} AS state_name",
        "array_max(scores) AS log_probability",
    )
    return result.drop("code")


def _group_and_chunk_sequences(
    events: DataFrame,
    models: DataFrame,
    sequence_keys: Sequence[str],
    order_by: Sequence[str],
    symbols: Sequence[str],
    by: Sequence[str],
    max_whole_events: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the short sequences and the chunks of any long ones, each with ``first_step``, ``events`` and model."""
    quoted_keys = [sql.quoted(name) for name in sequence_keys]
    sort_columns = [sql.quoted(name) for name in order_by]
    code_expr = f"INT(array_position({sql.array(map(sql.literal, symbols))}, symbol)) - 1 AS code"
    events = events.selectExpr(*quoted_keys, *sort_columns, code_expr).where(
        "code >= 0"
    )
    lengths = events.groupBy(*quoted_keys).agg(expr("count(*) AS length"))
    max_length, total_events = lengths.selectExpr(
        "coalesce(max(length), 0)", "coalesce(sum(length), 0)"
    ).first()

    def group_events(df: DataFrame, *chunk_columns: str) -> DataFrame:
        repartitioned = df.repartition(
            task_count(events.sparkSession, total_events), *quoted_keys, *chunk_columns
        )
        sorted_events = sort_array(collect_list(struct(*sort_columns, "code")))
        chunks = lookup_join(
            repartitioned.groupBy(*quoted_keys, *chunk_columns).agg(
                sorted_events.alias("events")
            ),
            models,
            by,
        )
        return chunks if chunk_columns else chunks.withColumn("first_step", expr("1L"))

    if max_length <= max_whole_events:
        return group_events(events), None
    with_length = lookup_join(
        events, lengths.where(f"length > {max_whole_events}"), sequence_keys, "left"
    )
    # Keep both the chunk size and the chunks per sequence near the square root of the maximum sequence length.
    chunk_size = max(math.isqrt(max_length), max_whole_events // 16, 1)
    ranked = with_rank(with_length.where("length IS NOT NULL"), order_by, sequence_keys)
    chunked = ranked.withColumn("first_step", expr(f"rank - rank % {chunk_size} + 1"))
    return group_events(with_length.where("length IS NULL")), group_events(
        chunked, "first_step"
    )


def _viterbi(start_scores_expr: str, end_state_expr: str) -> Column:
    """Return a struct column with a chunk's ``scores`` per end state and its best ``path`` to the given end state.

    Both arguments are SQL expressions. ``start_scores_expr`` gives the score of each state at the chunk's first
    event, and ``end_state_expr`` gives the end state index (-1 selects the highest-scoring state).
    """

    def decode(
        codes: pa.Array,
        start_scores: pa.Array,
        transitions: pa.Array,
        emissions: pa.Array,
        end_states: pa.Array,
    ) -> pa.Array:
        lengths = codes.value_lengths().to_numpy()

        def decode_batch(states: int, indices: np.ndarray) -> pa.Array:
            scores, paths = viterbi_decode(
                codes.take(indices).flatten().to_numpy(),
                lengths[indices],
                to_matrix(start_scores.take(indices)),
                to_matrix(transitions.take(indices)).reshape(
                    len(indices), states, states
                ),
                to_matrix(emissions.take(indices)).reshape(len(indices), states, -1),
                end_states.take(indices).to_numpy(),
            )
            return pa.StructArray.from_arrays(
                [to_list_array(scores), to_ragged_array(paths, lengths[indices])],
                ["scores", "path"],
            )

        # Decode chunks whose models have the same number of states together, in batches of bounded size.
        batches = [
            (states, group_rows[batch_indices])
            for states, group_rows in group_indices(
                start_scores.value_lengths().to_numpy()
            )
            for _, batch_indices in group_indices(
                np.cumsum((lengths[group_rows] + states) * states)
                // _MAX_SCORES_PER_BATCH
            )
        ]
        decoded = pa.concat_arrays(
            [decode_batch(states, indices) for states, indices in batches]
        )
        return decoded.take(
            np.argsort(np.concatenate([indices for _, indices in batches]))
        )

    decode_udf = arrow_udf(decode, "scores array<double>, path array<int>")
    return decode_udf(
        "events.code",
        expr(start_scores_expr),
        "transition",
        "emission",
        expr(end_state_expr),
    )


def _decode_chunked_sequences(
    chunks: DataFrame, sequence_keys: Sequence[str]
) -> DataFrame:
    chunk_keys = [*sequence_keys, "first_step"]
    quoted_keys = [sql.quoted(name) for name in chunk_keys]
    exploded_states = expr("explode(sequence(0, size(states) - 1))")

    fixed_start_expr = (
        "transform(initial, (score, other) -> IF(other = state, 0D, DOUBLE('-inf')))"
    )
    transfers = chunks.withColumn("state", exploded_states).select(
        *quoted_keys,
        "state",
        _viterbi(fixed_start_expr, "-1")["scores"].alias("scores"),
        expr("initial[state] AS start"),
        expr("slice(transition, state * size(states) + 1, size(states)) AS moves"),
    )
    forward_schema = "arrival array<double>, came_from array<int>, best_end int, log_probability double"
    with_start_scores = lookup_join(
        chunks,
        _apply_per_sequence(transfers, sequence_keys, _forward_pass, forward_schema),
        chunk_keys,
    )

    with_first_state = with_start_scores.withColumn(
        "state", exploded_states
    ).withColumn("first_state", _viterbi("arrival", "state")["path"][0])
    backpointers = with_first_state.selectExpr(
        *quoted_keys, "state", "best_end", "came_from[first_state] AS earlier_end"
    )
    with_end_state = lookup_join(
        with_start_scores,
        _apply_per_sequence(
            backpointers, sequence_keys, _backward_pass, "end_state int"
        ),
        chunk_keys,
    )
    return with_end_state.withColumn("decoded", _viterbi("arrival", "end_state"))


def _apply_per_sequence(
    pieces: DataFrame,
    sequence_keys: Sequence[str],
    func: Callable[[pd.DataFrame, int], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each sequence's rows (one per chunk and state) and return its columns, one row per chunk."""
    chunk_keys = [*sequence_keys, "first_step"]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["first_step", "state"])
        return pdf.loc[pdf["state"] == 0, chunk_keys].assign(
            **func(pdf, pdf["state"].max() + 1)
        )

    key_schema = pieces.select(*map(sql.quoted, chunk_keys)).schema.toDDL()
    return pieces.groupBy(*map(sql.quoted, sequence_keys)).applyInPandas(
        apply, f"{key_schema}, {schema}"
    )


def _forward_pass(pieces: pd.DataFrame, states: int) -> dict:
    """Compute each chunk's start scores and its backpointers to the previous chunk's end states."""
    transitions = np.stack(pieces["moves"][:states])
    start_scores = [pieces["start"].to_numpy()[:states]]
    backpointers = [np.zeros(states, np.int32)]
    log_probability = 0.0
    for transfer in np.stack(pieces["scores"]).reshape(-1, states, states):
        scores = (start_scores[-1][:, None] + transfer).max(axis=0)
        max_score, best_end = max_and_argmax(scores, axis=0)
        next_scores, previous_states = max_and_argmax(
            (scores - max_score)[:, None] + transitions, axis=0
        )
        start_scores.append(next_scores)
        backpointers.append(previous_states.astype(np.int32))
        log_probability += max_score
    return {
        "arrival": start_scores[:-1],
        "came_from": backpointers[:-1],
        "best_end": best_end,
        "log_probability": log_probability,
    }


def _backward_pass(pieces: pd.DataFrame, states: int) -> dict:
    """Backtrack to find each chunk's end state on the Viterbi path of the full sequence."""
    end_states = [pieces["best_end"].iloc[0]]
    for backpointers in pieces["earlier_end"].to_numpy().reshape(-1, states)[:0:-1]:
        end_states.append(backpointers[end_states[-1]])
    return {"end_state": end_states[::-1]}
