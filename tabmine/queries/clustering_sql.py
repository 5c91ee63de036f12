"""DuckDB reference implementations of the clustering queries that can be expressed in SQL."""

from tabmine.plans.segments import SEGMENT_RULES
from tabmine.queries.fragments_sql import format_each
from tabmine.queries.tables import SHOPPER_FEATURES

_Z_SCORE = "coalesce(({0} - (SELECT avg({0}) FROM used)) / (SELECT nullif(stddev_pop({0}), 0) FROM used), 0) AS {0}_z"

CAMPAIGN_PROFILES = f"""
    WITH used AS (FROM shoppers WHERE age + income + spending IS NOT NULL),
    means AS (
        SELECT coalesce(campaign, 'none') AS campaign, count(*) AS members,
               {format_each("round_even(100 * sum({0}) / count(*), 0) / 100 AS {0}", SHOPPER_FEATURES)}
        FROM used GROUP BY 1
    )
    SELECT *, CASE {" ".join(f"WHEN {rule} THEN '{name}'" for name, rule in SEGMENT_RULES.items())} END AS segment
    FROM (SELECT *, {format_each(_Z_SCORE, SHOPPER_FEATURES)} FROM means)
"""
