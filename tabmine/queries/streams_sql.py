"""Batch SQL equivalents of the streaming queries after all input has been processed."""

from tabmine.queries.chains_sql import cooccurrence_chains
from tabmine.queries.files_sql import ACCEPTED_EXAM_LINES
from tabmine.queries.fragments_sql import (
    NOTE_SYMBOL,
    TRAINING_END,
    best_posterior,
    unpivot,
    format_each,
    nullify_non_finite,
    inside_fences,
    z_score,
)
from tabmine.queries.tables import DRUGS, PATIENT_MEASURES, SCREENING_MEASURES

_FITTED = "IF(screening_id IS NULL, {0}, NULL)"

PREPARED_SCREENINGS = f"""
    WITH both_tables AS (FROM screenings UNION ALL BY NAME FROM patients WHERE cohort = 'train'),
    blanked AS (
        SELECT screening_id,
               {format_each(f"IF({inside_fences(fitted=_FITTED)}, {{0}}::DOUBLE, NULL) AS {{0}}", SCREENING_MEASURES)}
        FROM {nullify_non_finite("both_tables", SCREENING_MEASURES)}
    ),
    filled AS (
        SELECT screening_id, {format_each("({0} IS NULL)::INT", SCREENING_MEASURES, " + ")} AS filled_cells,
               {format_each(f"coalesce({{0}}, median({_FITTED}) OVER ()) AS {{0}}", SCREENING_MEASURES)}
        FROM blanked
    )
    SELECT screening_id, {format_each(z_score(_FITTED) + " AS {0}", SCREENING_MEASURES)}, filled_cells
    FROM filled QUALIFY screening_id IS NOT NULL
"""

ISOLATE_SCORES = f"""
    WITH results AS {unpivot("isolates", DRUGS)},
    model AS (
        SELECT not_mdr AS label, name, count(*) AS size, (count(*) FILTER (value = 1) + 1) / (count(*) + 2) AS chance
        FROM results WHERE reported_at < {TRAINING_END} AND not_mdr IN (0, 1) GROUP BY ALL
    ),
    scores AS (
        SELECT isolate_id, clinic_id, label, ln(max(size)) + sum(ln(IF(value = 1, chance, 1 - chance))) AS score
        FROM (SELECT DISTINCT * FROM results WHERE reported_at >= {TRAINING_END}) JOIN model USING (name) GROUP BY ALL
    )
    {best_posterior("scores", "isolate_id, clinic_id")}
"""

BAYES_MODEL = f"""
    SELECT outcome, name AS measure, count(*) AS class_rows, count(*) / sum(count(*)) OVER (PARTITION BY name) AS prior,
           count(value) AS value_count, avg(value) AS mean, var_pop(value) AS variance
    FROM {unpivot("patients", PATIENT_MEASURES)} WHERE outcome IS NOT NULL GROUP BY outcome, name
"""

CLINIC_CHAINS = f"""
    SELECT * EXCLUDE (stationary_share) FROM ({cooccurrence_chains("(SELECT DISTINCT * FROM isolates)")})
    WHERE together > 0
"""

WEEKLY_INFECTIONS = f"""
    SELECT clinic_id, date_trunc('week', make_timestamp(epoch_us(checked_at)))::DATE AS week_start,
           count(*) FILTER (symbol = 'Infection') AS infected, count(*) FILTER (symbol = 'No Infection') AS clear,
           count(*) FILTER (symbol = 'Unknown') AS unmapped,
           coalesce(infected / nullif(infected + clear, 0), 0) AS infection_share
    FROM (SELECT DISTINCT *, {NOTE_SYMBOL} AS symbol FROM wound_checks) GROUP BY clinic_id, week_start
"""

LATEST_EXAMS = f"""
    SELECT patient_no, * EXCLUDE (patient_no, line_no) FROM ({ACCEPTED_EXAM_LINES})
    QUALIFY row_number() OVER (PARTITION BY patient_no ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
"""
