"""DuckDB reference implementations of the Markov chain queries that can be expressed in SQL."""

from collections.abc import Sequence
from itertools import permutations

from tabmine.queries.tables import DRUGS, RESISTANCE_STATES


def cooccurrence_chains(table: str, states: Sequence[str] = RESISTANCE_STATES) -> str:
    """Build SQL for co-occurrence counts and the resulting Markov chain, per clinic and ordered state pair."""
    pair_counts_sql = " UNION ALL ".join(
        f"""SELECT clinic_id, '{a}' AS from_state, '{b}' AS to_state, count(*) FILTER ({a} = 1 AND {b} = 1) AS together
            FROM {table} GROUP BY clinic_id"""
        for a, b in permutations(states, 2)
    )
    return f"""
        SELECT *, coalesce(together / nullif(sum(together) OVER leaving, 0), 0) AS probability,
               sum(together) OVER leaving / nullif(sum(together) OVER (PARTITION BY clinic_id), 0) AS stationary_share
        FROM ({pair_counts_sql}) WINDOW leaving AS (PARTITION BY clinic_id, from_state)"""


RESISTANCE_CHAINS = cooccurrence_chains("isolates")

DRUG_CHAIN = f"""
    SELECT * EXCLUDE (clinic_id)
    FROM ({cooccurrence_chains("(SELECT * REPLACE (0 AS clinic_id) FROM isolates)", DRUGS)})
"""

STATES_BY_STEP = """
    WITH RECURSIVE weights AS (
        SELECT clinic_id, state_name, leads_to, weight / sum(weight) OVER (PARTITION BY clinic_id, state_name) AS chance
        FROM clinic_models WHERE entry_kind = 'transition' AND leads_to IS NOT NULL AND isfinite(weight) AND weight > 0
    ),
    states AS (SELECT clinic_id, state_name FROM weights UNION SELECT clinic_id, leads_to FROM weights),
    walk AS (
        SELECT clinic_id, state_name AS start_state, 0 AS step, state_name, 1::DOUBLE AS probability FROM states
        UNION ALL
        SELECT clinic_id, start_state, step + 1, coalesce(leads_to, state_name), sum(probability * coalesce(chance, 1))
        FROM walk LEFT JOIN weights USING (clinic_id, state_name) WHERE step < 10 GROUP BY ALL
    )
    FROM walk
"""
