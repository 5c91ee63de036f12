"""DuckDB reference implementations of the regression and naive Bayes queries."""

from tabmine.queries.fragments_sql import (
    TRAINING_END,
    best_posterior,
    unpivot,
    format_each,
    shuffle_rank,
)
from tabmine.queries.tables import FLIGHT_CATEGORIES, FLIGHT_RATINGS, PATIENT_MEASURES

_CATEGORY_SELECT_TEMPLATE = "SELECT survey_id, submitted_at, satisfied, '{0}' AS name, {0}::VARCHAR AS level FROM flight_surveys"

AREA_REGRESSIONS = """
    SELECT area_id, sale_rows, IF(fits, slope, NULL) AS slope, IF(fits, intercept, NULL) AS intercept,
           IF(fits, r2, NULL) AS r2
    FROM (
        SELECT area_id, count(*) AS sale_rows, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
               regr_r2(y, x) AS r2,
               count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS fits
        FROM (SELECT area_id, ln(sqft_living) AS x, ln(price) AS y FROM houses
              WHERE area_id IS NOT NULL AND isfinite(price) AND price > 0 AND sqft_living > 0)
        GROUP BY area_id
    )
"""

GAUSSIAN_PREDICTIONS = f"""
    WITH split AS (
        SELECT *, 10 * {shuffle_rank("patient_no", seed=1)} < 3 * count(*) OVER () AS is_test
        FROM patients WHERE {format_each("isfinite({0})", [*PATIENT_MEASURES, "outcome"], " AND ")}
    ),
    measured AS {unpivot("split", PATIENT_MEASURES)},
    model AS (
        SELECT outcome AS label, name, count(*) AS size, avg(value) AS mean, var_pop(value) + 1e-9 * (
            SELECT var_pop(value) FROM measured WHERE NOT is_test GROUP BY name ORDER BY 1 DESC LIMIT 1) AS variance
        FROM measured WHERE NOT is_test GROUP BY outcome, name
    ),
    scores AS (
        SELECT patient_no, outcome, label,
               ln(max(size)) - sum(ln(variance) + (value - mean) ** 2 / variance) / 2 AS score
        FROM measured JOIN model USING (name) WHERE is_test GROUP BY ALL
    )
    SELECT *, avg((prediction = outcome)::INT) OVER () AS test_accuracy
    FROM ({best_posterior("scores", "patient_no, outcome")})
"""

RESISTANCE_PREDICTIONS = f"""
    WITH split AS (
        SELECT *, 4 * {shuffle_rank("isolate_id", within="not_mdr")} < count(*) OVER (PARTITION BY not_mdr) AS is_test
        FROM isolates WHERE ampicillin IN (0, 1) AND penicillin IN (0, 1) AND not_mdr IN (0, 1)
    ),
    tested AS (SELECT ampicillin, penicillin, not_mdr, count(*) AS test_rows FROM split WHERE is_test GROUP BY ALL),
    model AS (
        SELECT not_mdr AS label, name, count(*) / sum(count(*)) OVER (PARTITION BY name) AS prior,
               (sum(value) + 1) / (count(*) + 2) AS chance
        FROM {unpivot("split", ["ampicillin", "penicillin"])} WHERE NOT is_test GROUP BY not_mdr, name
    ),
    scores AS (
        SELECT ampicillin, penicillin, not_mdr, test_rows, label AS prediction,
               ln(max(prior) + 1e-12) + sum(ln(IF(value = 1, chance, 1 - chance))) AS score
        FROM {unpivot("tested", ["ampicillin", "penicillin"])} JOIN model USING (name) GROUP BY ALL
    )
    SELECT *, sum(IF(prediction = not_mdr, test_rows, 0)) OVER () / sum(test_rows) OVER () AS test_accuracy
    FROM (FROM scores QUALIFY row_number() OVER (PARTITION BY ampicillin, penicillin, not_mdr ORDER BY score DESC,
                       prediction) = 1)
"""

CATEGORICAL_PREDICTIONS = f"""
    WITH answers AS ({format_each(_CATEGORY_SELECT_TEMPLATE, [*FLIGHT_CATEGORIES, *FLIGHT_RATINGS], " UNION ALL ")}),
    training AS (SELECT satisfied AS label, name, level FROM answers
          WHERE satisfied IS NOT NULL AND submitted_at < {TRAINING_END}),
    classes AS (SELECT label, name, count(*) AS size, count(level) AS present FROM training GROUP BY ALL),
    known AS (SELECT name, level, count(*) OVER (PARTITION BY name) AS levels FROM training WHERE level IS NOT NULL
          GROUP BY name, level),
    counts AS (SELECT label, name, level, count(*) AS with_level FROM training GROUP BY ALL),
    scores AS (
        SELECT survey_id, label, ln(max(size)) + coalesce(sum(ln((coalesce(with_level, 0) + 1) / (present + levels))),
                     0) AS score
        FROM (SELECT DISTINCT survey_id, name, level FROM answers WHERE submitted_at >= {TRAINING_END})
        JOIN classes USING (name) LEFT JOIN known USING (name, level) LEFT JOIN counts USING (label, name, level)
        GROUP BY ALL
    )
    {best_posterior("scores", "survey_id")}
"""
