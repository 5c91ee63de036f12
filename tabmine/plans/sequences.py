"""Jobs that infer hidden states from sequences of free-text notes."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tabmine.functions import sql
from tabmine.functions.labels import map_observations
from tabmine.operators.columns import normalize_columns, select_columns
from tabmine.operators.cooccurrence import cooccurrence_chain, cooccurrence_totals
from tabmine.operators.decoding import (
    decode_chunks,
    explode_decoded_events,
    per_sequence,
)
from tabmine.operators.hidden_models import (
    MAX_STATES,
    models_from_entries,
    create_global_model,
)
from tabmine.session import materialize_checkpoint
from tabmine.sources.runs import JobResult, Run
from tabmine.sources.tables import Schema, Source, read_table

# Maps each observation symbol to the phrase to match in a wound note. The longer phrase comes first.
INFECTION_PHRASES = {"No Infection": "no infection", "Infection": "infection"}


def decode_from_cooccurrence(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    events: Source,
    emissions: Mapping[str, Sequence[float]],
    sequence: Sequence[str],
    order: Sequence[str],
    text: str,
    phrases: Mapping[str, str] = INFECTION_PHRASES,
    schema: Schema = None,
) -> JobResult:
    """Decode each note sequence using a Markov chain built from flag co-occurrences in ``source``.

    ``emissions`` maps each flag column (a hidden state) to its emission probabilities for the symbols in
    ``phrases``. The chain's stationary distribution is used as the initial distribution. Records the chain in the
    run report, writes the decoded sequences to ``paths``, and writes notes that match no phrase to ``unmatched``.
    """
    run = Run(spark, "decode-from-cooccurrence", output)
    states = list(emissions)
    flags_df = normalize_columns(read_table(spark, source, schema), required=states)
    pair_counts = np.zeros((len(states),) * 2, int)
    transition_probs = np.zeros((len(states),) * 2)
    start_probs = np.zeros(len(states))
    for row in cooccurrence_chain(
        cooccurrence_totals(flags_df, states), states
    ).collect():
        index = states.index(row.from_state), states.index(row.to_state)
        pair_counts[index] = row.together
        transition_probs[index] = row.probability
        start_probs[index[0]] = row.stationary_share or 0
    run.note(
        states=states,
        pair_counts=pair_counts.tolist(),
        transitions=transition_probs.tolist(),
        stationary=start_probs.tolist(),
    )

    observations = _extract_observations(
        run, read_table(spark, events), [*sequence, *order], text, phrases
    )
    model = create_global_model(
        spark, states, start_probs, transition_probs, np.array(list(emissions.values()))
    )
    paths = per_sequence(
        decode_chunks(observations, model, sequence, order, list(phrases)), sequence
    )
    return run.finish(run.write_table("paths", paths))


def decode_with_models(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    models: Source,
    by: Sequence[str],
    sequence: Sequence[str],
    order: Sequence[str],
    text: str,
    phrases: Mapping[str, str] = INFECTION_PHRASES,
    max_states: int = MAX_STATES,
    schema: Schema = None,
) -> JobResult:
    """Decode each note sequence using the hidden Markov model for its ``by`` group.

    Writes each note's decoded state to ``steps``, notes that match no phrase to ``unmatched``, and groups that
    have notes but no valid model to ``without_model``.
    """
    run = Run(spark, "decode-with-models", output)
    keys = [*by, *sequence]
    observations = _extract_observations(
        run, read_table(spark, source, schema), [*keys, *order], text, phrases
    )
    entries = normalize_columns(
        read_table(spark, models),
        [*by, "entry_kind", "state_name", "leads_to"],
        ["weight"],
    )
    models_df = materialize_checkpoint(
        models_from_entries(entries, by, list(phrases), max_states)
    )
    unmatched_groups = run.write_table(
        "without_model",
        select_columns(observations, *by).distinct().join(models_df, list(by), "anti"),
    )
    run.note(groups_without_model=unmatched_groups.count())
    return run.finish(
        run.write_table(
            "steps",
            explode_decoded_events(
                decode_chunks(observations, models_df, keys, order, list(phrases), by),
                keys,
            ),
        )
    )


def _extract_observations(
    run: Run,
    events: DataFrame,
    key_columns: Sequence[str],
    text: str,
    phrases: Mapping[str, str],
) -> DataFrame:
    """Return deduplicated events with their ``symbol``, keeping only unmatched text to avoid shuffling long notes."""
    symbol = map_observations(sql.column(text), phrases)
    mapped = normalize_columns(events, [*key_columns, text]).select(
        *map(sql.column, key_columns),
        symbol.alias("symbol"),
        when(symbol.isNull(), sql.column(text)).alias(text),
    )
    deduplicated = materialize_checkpoint(mapped.distinct())
    run.note(
        unmatched_events=run.write_table(
            "unmatched", deduplicated.filter("symbol IS NULL").drop("symbol")
        ).count()
    )
    return deduplicated
