"""SQL implementations of the data profiling queries."""

from itertools import combinations

from tabmine.queries.fragments_sql import NOTE_SYMBOL, unpivot
from tabmine.queries.tables import DRUGS, INDICATORS, PATIENT_MEASURES

INDICATOR_SUMMARIES = f"""
    SELECT name AS indicator, count(value) AS present, count(*) - count(value) AS missing, min(value) AS minimum,
           max(value) AS maximum, avg(value) AS mean, median(value) AS median,
           stddev_pop(value) AS std_population, stddev_samp(value) AS std_sample
    FROM {unpivot("districts", INDICATORS)} GROUP BY name
"""

MEASURE_CORRELATIONS = f"""
    WITH measured AS {unpivot("patients", [*PATIENT_MEASURES, "outcome"])}
    SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_rows,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM measured a JOIN measured b USING (patient_no) GROUP BY ALL
"""

EMBEDDING_COVARIANCE = """
    WITH entries AS (
        SELECT vec_id, unnest(embedding)::DOUBLE AS value, (generate_subscripts(embedding, 1) - 1)::INT AS dim
        FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    )
    SELECT a.dim AS dim_a, b.dim AS dim_b, covar_samp(a.value, b.value) AS covariance
    FROM entries a JOIN entries b USING (vec_id) GROUP BY ALL
"""

DRUG_PAIR_COUNTS = " UNION ALL ".join(
    f"""SELECT '{a}' AS drug_a, '{b}' AS drug_b, count(*) FILTER ({a} = 1 AND {b} = 1) AS together,
               count(*) FILTER ({a} = 1) AS rows_a, count(*) FILTER ({b} = 1) AS rows_b FROM isolates"""
    for a, b in combinations(sorted(DRUGS), 2)
)

NOTE_SYMBOL_SHARES = f"""
    SELECT clinic_id, {NOTE_SYMBOL} AS symbol, count(*) AS checks,
           count(*) / sum(count(*)) OVER (PARTITION BY clinic_id) AS share
    FROM (SELECT DISTINCT * FROM wound_checks) GROUP BY clinic_id, symbol
"""

OUTCOME_SHARES = """
    SELECT cohort, outcome, count(*) AS class_rows, count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share
    FROM patients WHERE outcome IS NOT NULL GROUP BY cohort, outcome
"""
