"""SQL implementations of the feature reduction queries, where expressible in SQL."""

from tabmine.queries.fragments_sql import unpivot
from tabmine.queries.tables import HOUSE_VALUES

FEATURE_VARIANCES = f"""
    SELECT name AS feature, count(value) AS value_count, var_pop(value) AS variance,
           coalesce(variance > 0.7, FALSE) AS is_kept
    FROM {unpivot("houses", HOUSE_VALUES[1:])} GROUP BY name
"""
