"""Test that queries return the same rows when small inputs are forced through the large-table code paths."""

from functools import wraps

import pytest
from pyspark.sql.functions import lit

from tabmine.operators.joins import BROADCAST_BYTES_SETTING
from tabmine.queries import neighbors, preparation, rules
from tests.support import assert_same_rows

LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
QUERIES = [
    neighbors.nearest_neighbors,
    neighbors.knn_weighted_scores,
    preparation.clean_policies,
    rules.order_brand_rules,
    rules.strong_resistance_rules,
]


def on_both_paths(query):
    @wraps(query)
    def run_both_paths(spark, data_dir):
        session = spark.newSession()
        for key, value in LARGE_TABLE_SETTINGS.items():
            session.conf.set(key, value)
        large_path_df = spark.createDataFrame(
            query(session, data_dir).withColumn("is_large", lit(True)).toArrow()
        )
        return (
            query(spark, data_dir)
            .withColumn("is_large", lit(False))
            .union(large_path_df)
        )

    return run_both_paths


@pytest.mark.parametrize("query", list(map(on_both_paths, QUERIES)))
def test_small_and_large_table_paths_return_same_rows(query, arrow_result):
    is_large = arrow_result["is_large"].to_numpy()
    rows = arrow_result.drop_columns("is_large")
    assert is_large.any()
    assert_same_rows(rows.filter(is_large), rows.filter(~is_large))
