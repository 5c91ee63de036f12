"""DuckDB reference implementations of the outlier queries."""

from tabmine.queries.fragments_sql import (
    unpivot,
    format_each,
    nullify_non_finite,
    inside_fences,
)
from tabmine.queries.tables import HOUSE_VALUES, SCREENING_MEASURES

_SCREENINGS = nullify_non_finite("screenings", SCREENING_MEASURES)
_INSIDE_SITE_FENCES = inside_fences("PARTITION BY site")

HOUSE_FENCES = f"""
    WITH entries AS {unpivot("houses", HOUSE_VALUES)},
    quartiles AS (
        SELECT name, 'interpolated' AS method, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM entries GROUP BY name
        UNION ALL
        SELECT name, 'discrete', quantile_disc(value, 0.25), quantile_disc(value, 0.75) FROM entries GROUP BY name
    ),
    fences AS (
        SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 9) AS upper_fence
        FROM quartiles
    )
    SELECT name AS column_name, method, q1, q3, lower_fence, upper_fence,
           count(*) FILTER (value < lower_fence) AS below, count(*) FILTER (value > upper_fence) AS above
    FROM fences JOIN entries USING (name) GROUP BY ALL
"""

ROWS_WITHOUT_OUTLIERS = f"""
    SELECT screening_id, {", ".join(SCREENING_MEASURES)} FROM {_SCREENINGS}
    QUALIFY {format_each(f"coalesce({inside_fences()}, TRUE)", SCREENING_MEASURES, " AND ")}
"""

OUTLIERS_NULLED_BY_SITE = f"""
    SELECT screening_id, site, {format_each(f"IF({_INSIDE_SITE_FENCES}, {{0}}, NULL) AS {{0}}", SCREENING_MEASURES)},
           [name FOR name IN marks IF name IS NOT NULL] AS blanked_columns
    FROM (SELECT *, [{format_each(f"IF(NOT {_INSIDE_SITE_FENCES}, '{{0}}', NULL)", SCREENING_MEASURES)}] AS marks
          FROM {_SCREENINGS})
"""

DELAY_FENCES = """
    WITH delays AS (SELECT DISTINCT check_id, clinic_id, epoch_us(received_at) - epoch_us(checked_at) AS delay
          FROM wound_checks),
    quartiles AS (SELECT clinic_id, quantile_cont(delay::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM delays GROUP BY clinic_id)
    SELECT clinic_id, count(*) AS checks, q[1] / 1e6 AS q1, q[2] / 1e6 AS median, q[3] / 1e6 AS q3,
           (q[3] + 1.5 * (q[3] - q[1])) / 1e6 AS upper_fence,
           count(*) FILTER (delay NOT BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])) AS outliers
    FROM delays JOIN quartiles USING (clinic_id) GROUP BY clinic_id, q
"""

CLEANING_AUDIT = f"""
    WITH stages AS (
        SELECT 'before' AS stage, * FROM {_SCREENINGS}
        UNION ALL
        (SELECT 'after', * FROM {_SCREENINGS} QUALIFY {format_each(inside_fences(), SCREENING_MEASURES, " AND ")})
    )
    SELECT stage, name AS measure, count(*) AS row_count, count(*) - count(value) AS missing,
           min(value) AS minimum, max(value) AS maximum, avg(value) AS mean
    FROM {unpivot("stages", SCREENING_MEASURES)} GROUP BY ALL
"""
