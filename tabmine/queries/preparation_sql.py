"""SQL implementations of the data preparation queries."""

from tabmine.queries.fragments_sql import (
    TRAINING_END,
    unpivot,
    format_each,
    nullify_non_finite,
    inside_fences,
    z_score,
)
from tabmine.queries.tables import (
    FLIGHT_CATEGORIES,
    FLIGHT_NUMBERS,
    INDICATORS,
    PATIENT_MEASURES,
    SCREENING_MEASURES,
)

_MODE = "(SELECT {0} FROM training WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)"
_LEVELS = "(SELECT list(DISTINCT {0} ORDER BY {0}) FROM training WHERE {0} IS NOT NULL) AS {0}_levels"
_FLAGS = format_each(
    "[(level IS NOT DISTINCT FROM {0})::INT FOR level IN {0}_levels]",
    FLIGHT_CATEGORIES,
    " || ",
)
_TRAINING_VALUE = "IF(cohort = 'train', value, NULL)"

PREPARED_SURVEYS = f"""
    SELECT survey_id, {format_each(z_score() + " AS {0}", FLIGHT_NUMBERS)}, satisfied
    FROM (SELECT * FROM flight_surveys WHERE satisfied IS NOT NULL
          QUALIFY {format_each(inside_fences(), FLIGHT_NUMBERS, " AND ")})
"""

SMOOTHED_CHARGES = f"""
    SELECT policy_id, charges, (charges > edges[2])::INT + (charges > edges[3])::INT AS bin,
           edges[bin + 1] AS bin_low, edges[bin + 2] AS bin_high, (bin_low + bin_high) / 2 AS smoothed
    FROM (SELECT *, quantile_cont(charges, [0, 1 / 3, 2 / 3, 1]) OVER () AS edges
          FROM {nullify_non_finite("policies", ["charges"])})
"""

AGE_BANDS = """
    SELECT isolate_id, age, (3 * (age - low) > high - low)::INT + (3 * (age - low) > 2 * (high - low))::INT AS bin,
           ['Young', 'Middle-aged', 'Old'][bin + 1] AS age_band
    FROM (SELECT *, min(age) OVER () AS low, max(age) OVER () AS high FROM isolates)
"""

CATEGORY_FLAGS = f"""
    WITH training AS (FROM flight_surveys)
    SELECT survey_id, {_FLAGS} AS flags,
           [name FOR name IN [{format_each("'{0}_' || {0}", FLIGHT_CATEGORIES)}] IF name IS NOT NULL] AS hot_columns
    FROM (SELECT *, {format_each(_LEVELS, FLIGHT_CATEGORIES)} FROM flight_surveys)
"""

IMPUTED_SCREENINGS = f"""
    WITH measured AS {nullify_non_finite("screenings", SCREENING_MEASURES)},
    training AS (FROM measured WHERE taken_at < {TRAINING_END})
    SELECT screening_id, coalesce(measured.site, {_MODE.format("site")}) AS site,
           {format_each("coalesce(measured.{0}, (SELECT median({0}::DOUBLE) FROM training)) AS {0}", SCREENING_MEASURES)},
           {format_each("(measured.{0} IS NULL)::INT", ["site", *SCREENING_MEASURES], " + ")} AS filled_cells
    FROM measured
"""

SCALED_INDICATORS = f"""
    SELECT district_id, name AS indicator,
           (value - min(value) OVER same) / nullif(max(value) OVER same - min(value) OVER same, 0) AS scaled, log_value,
           (log_value - min(log_value) OVER same)
           / nullif(max(log_value) OVER same - min(log_value) OVER same, 0) AS log_scaled
    FROM (SELECT *, ln(IF(value > 0, value, NULL)) AS log_value FROM {unpivot("districts", INDICATORS)})
    WINDOW same AS (PARTITION BY name)
"""

STANDARDIZED_MEASURES = f"""
    SELECT patient_no, name AS measure,
           {z_score(_TRAINING_VALUE, "stddev_pop", "same").format("value")} AS z_population,
           {z_score(_TRAINING_VALUE, "stddev_samp", "same").format("value")} AS z_sample,
           round(z_population * stddev_pop({_TRAINING_VALUE}) OVER same
                 + avg({_TRAINING_VALUE}) OVER same, 6) AS restored
    FROM {unpivot("patients", PATIENT_MEASURES)} WINDOW same AS (PARTITION BY name)
"""

FEATURE_VECTORS = f"""
    WITH training AS (FROM flight_surveys WHERE submitted_at < {TRAINING_END}),
    filled AS (
        SELECT survey_id, submitted_at < {TRAINING_END} AS trains, {format_each(_LEVELS, FLIGHT_CATEGORIES)},
               {format_each("coalesce({0}, (SELECT median({0}::DOUBLE) FROM training)) AS {0}", FLIGHT_NUMBERS)},
               {format_each(f"coalesce({{0}}, {_MODE}) AS {{0}}", FLIGHT_CATEGORIES)}
        FROM flight_surveys
    )
    SELECT survey_id, [{format_each(z_score("IF(trains, {0}, NULL)"), FLIGHT_NUMBERS)}] || {_FLAGS} AS features FROM filled
"""
