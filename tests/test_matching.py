import numpy as np
import pytest

from tabmine.operators import matching
from tabmine.operators.matching import impute_by_matching
from tabmine.plans.cleaning import clean_table
from tabmine.session import get_shared_dir
from tabmine.sources.folders import glob_paths
from tests.support import (
    assert_close,
    to_pandas,
    create_points_df,
    create_df_from_columns,
)


def generate_correlated_data(num_rows):
    rng = np.random.default_rng(5)
    latent = rng.normal(size=num_rows)
    truth = np.column_stack(
        [latent + rng.normal(size=num_rows), 50 - 9 * latent, latent > 0.5]
    )
    return truth, rng.random(truth.shape) < 0.25


def completed(table, features, **settings):
    return to_pandas(impute_by_matching(table, features, "id", **settings), "id")[
        features
    ].to_numpy(float)


@pytest.mark.parametrize(
    "settings",
    [{}, {"shard_cells": 20_000, "sweeps": 4}],
    ids=["one shard", "three shards"],
)
def test_imputation_draws_from_all_observed_rows_and_preserves_correlations(
    spark, settings
):
    truth, missing_mask = generate_correlated_data(20_000)
    df, features = create_points_df(spark, np.where(missing_mask, np.nan, truth))
    imputed = completed(df, features, **settings)
    assert (imputed[~missing_mask] == truth[~missing_mask]).all()
    assert (
        len(np.unique(imputed[missing_mask[:, 0], 0])) > 0.75 * missing_mask[:, 0].sum()
    )
    for column, missing in enumerate(missing_mask.T):
        assert np.isin(imputed[missing, column], truth[~missing, column]).all()
        assert_close(imputed[missing, column].std() / truth[:, column].std(), 1, 0.05)
        assert_close(
            np.corrcoef(imputed[missing].T)[column], np.corrcoef(truth.T)[column], 0.1
        )


def test_imputation_is_independent_of_partitioning_and_aggregation_strategy(
    spark, at_scale, monkeypatch
):
    truth, missing_mask = generate_correlated_data(500)
    df, features = create_points_df(spark, np.where(missing_mask, np.nan, truth))
    single_shard_result = completed(df, features, sweeps=2)
    monkeypatch.setattr(matching, "_chain_alone", matching._run_distributed_sweeps)
    assert (
        single_shard_result == completed(df.repartition(3), features, sweeps=2)
    ).all()


def test_sparse_column_uses_nearest_donors_across_shards(spark):
    sizes = np.random.default_rng(3).uniform(0, 100, 400)
    observed = np.arange(400) < 15
    df, features = create_points_df(
        spark, np.column_stack([sizes, np.where(observed, 2 * sizes, np.nan)])
    )
    imputed = completed(df, features, sweeps=1, donors=1, shard_cells=70)
    assert (
        imputed[:, 1]
        == 2 * sizes[np.abs(sizes[:, None] - sizes[observed]).argmin(axis=1)]
    ).all()


@pytest.mark.parametrize("columns", [3, 1], ids=["related columns", "tied predictions"])
def test_sharded_imputation_matches_single_shard(spark, columns):
    truth, missing_mask = generate_correlated_data(500)
    df, features = create_points_df(
        spark, np.where(missing_mask, np.nan, truth)[:, :columns]
    )
    single_shard_result = completed(df, features, sweeps=2)
    assert (
        single_shard_result
        == completed(df, features, sweeps=2, shard_cells=125 * columns)
    ).all()


@pytest.mark.parametrize(
    "shard_cells", [2**22, 10_000], ids=["one shard", "two shards"]
)
def test_trees_capture_interaction_missed_by_linear_regression(spark, shard_cells):
    factors = np.random.default_rng(2).uniform(-1, 1, (6_000, 2))
    products = factors.prod(axis=1)
    missing_mask = np.arange(6_000) % 5 == 0
    df, features = create_points_df(
        spark, np.column_stack([factors, np.where(missing_mask, np.nan, products)])
    )

    def compute_correlation(trees):
        imputed = completed(
            df, features, sweeps=1, trees=trees, shard_cells=shard_cells
        )[missing_mask, 2]
        assert np.isin(imputed, products[~missing_mask]).all()
        return np.corrcoef(imputed, products[missing_mask])[0, 1]

    assert compute_correlation(trees=0) < 0.8 and compute_correlation(trees=30) > 0.97


def test_cleaning_with_trees_handles_single_feature(spark):
    df = create_df_from_columns(spark, id=np.arange(4), grams=[2.0, np.nan, 5.0, None])
    cleaned = to_pandas(
        clean_table(spark, df, outlier_column="grams", key="id", trees=3).table, "id"
    )
    assert cleaned.grams.notna().all() and list(cleaned.filled_columns.map(len)) == [
        0,
        1,
        0,
        1,
    ]


def test_imputation_handles_duplicates_empty_columns_and_shards_without_donors(spark):
    ids = [*range(20), 3, 3]
    df = create_df_from_columns(
        spark, id=ids, rare=[7.0, *[np.inf] * 21], blank=[np.nan] * 22, whole=ids
    )
    imputed = completed(df, ["rare", "blank", "whole"], sweeps=1, shard_cells=12)
    assert_close(imputed, [[7, np.nan, row_id] for row_id in sorted(ids)])


def test_cleaning_imputes_from_high_cardinality_category(spark):
    makers = np.arange(7_500) % 2_500
    df = create_df_from_columns(
        spark,
        id=np.arange(7_500),
        maker=[f"maker {maker_id}" for maker_id in makers],
        grams=np.where(np.arange(7_500) < 2_500, np.nan, makers),
    )
    cleaned = to_pandas(
        clean_table(spark, df, outlier_column="grams", key="id").table, "id"
    )
    assert_close(cleaned.grams, makers / 2_499, 0.002)
    assert list(cleaned.filled_columns.map(list)) == [["grams"]] * 2_500 + [[]] * 5_000


def test_distributed_step_runs_at_most_three_jobs(spark):
    truth, missing_mask = generate_correlated_data(300)
    df, features = create_points_df(
        spark, np.where(missing_mask & [True, False, False], np.nan, truth)
    )
    sc = spark.sparkContext

    def count_jobs(sweeps):
        sc.setLocalProperty("spark.jobGroup.id", f"{sweeps} sweeps")
        try:
            completed(df, features, sweeps=sweeps, shard_cells=300)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{sweeps} sweeps"))

    assert 0 < count_jobs(3) - count_jobs(1) <= 2 * 3


def test_sharded_imputation_with_category_matches_single_shard_and_removes_temp_tables(
    spark,
):
    truth, missing_mask = generate_correlated_data(300)
    makers = np.arange(300) % 7
    df, features = create_points_df(
        spark, np.where(missing_mask, np.nan, truth + makers[:, None]), maker=makers
    )
    temp_table_glob = f"{get_shared_dir(spark)}/table-*"
    paths_before = glob_paths(spark, temp_table_glob)
    single_shard_result = completed(df, features, level="maker", sweeps=1)
    assert (
        single_shard_result
        == completed(df, features, level="maker", sweeps=1, shard_cells=300)
    ).all()
    assert glob_paths(spark, temp_table_glob) == paths_before


def test_distributed_steps_use_all_cores_with_balanced_range_partitions(
    spark, monkeypatch
):
    truth, missing_mask = generate_correlated_data(2_000)
    df, features = create_points_df(
        spark, np.where(missing_mask & [True, False, False], np.nan, truth)
    )
    original_match = matching._matched
    partition_sizes = []

    def match_spy(shards, firsts, step, boundaries, closest):
        partition_sizes.extend(
            np.bincount(
                np.searchsorted(boundaries, truth @ step.slopes + step.intercepts[0])
            )
        )
        return original_match(shards, firsts, step, boundaries, closest)

    monkeypatch.setattr(matching, "_matched", match_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    assert (
        completed(df, features, sweeps=1)
        == completed(df, features, sweeps=1, shard_cells=3_000)
    ).all()
    assert len(partition_sizes) == 6 and max(partition_sizes) < 1.5 * len(truth) / 6
