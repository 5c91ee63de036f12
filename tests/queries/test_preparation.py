import re

import numpy as np
import pandas as pd

from tabmine.queries import outliers, preparation, profiling
from tabmine.queries.tables import COHORT_MEASURES, NUTRIENTS, SCREENING_MEASURES
from tests import brute_force
from tests.support import assert_close, query_test


def assert_imputed_and_scaled(cleaned: pd.DataFrame, source: pd.DataFrame):
    """Assert that observed values are only min-max scaled and imputed values are drawn from observed ones.

    Columns with enough imputed rows must also roughly preserve their correlations with the other columns.
    """
    scaled = (source - source.min()) / (source.max() - source.min())
    assert list(map(list, cleaned.filled_columns)) == [
        list(source.columns[null_mask]) for null_mask in source.isna().to_numpy()
    ]
    non_constant_cols = source.columns[source.nunique() > 1]
    assert cleaned[source.columns.difference(non_constant_cols)].isna().all(axis=None)
    for name in non_constant_cols:
        is_imputed = source[name].isna()
        assert_close(cleaned[name][~is_imputed], scaled[name][~is_imputed])
        assert (
            brute_force.distances(
                cleaned[[name]][is_imputed], scaled[[name]][~is_imputed]
            ).min(axis=1)
            < 1e-9
        ).all()
        if source[is_imputed].drop_duplicates().shape[0] >= 150:
            correlations = [
                cleaned[non_constant_cols][mask].corr()[name]
                for mask in (is_imputed, ~is_imputed)
            ]
            assert (correlations[0] - correlations[1]).abs().max() < 0.35


@query_test(preparation.clean_policies)
def test_clean_policies(result, table):
    policies = table("policies").drop(columns="policy_id")
    is_number = policies.bmi.map(
        lambda text: bool(
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
        )
    )
    bmi = policies.bmi.where(is_number).astype(float).replace(np.inf, np.nan)
    policies["bmi"] = bmi.where(brute_force.is_within_outlier_bounds(bmi))
    assert_imputed_and_scaled(result("policy_id"), policies)


@query_test(preparation.clean_foods)
def test_clean_foods(result, table):
    foods = table("foods")
    cleaned = result("food_id")
    bin_edges = np.nanquantile(foods.protein, [0, 1 / 3, 2 / 3, 1])
    midpoints = ((bin_edges[1:] + bin_edges[:-1]) / 2)[
        np.searchsorted(bin_edges[1:-1].round(9), foods.protein)
    ]
    foods["protein"] = np.where(foods.protein.isna(), np.nan, midpoints)
    foods["calories"] = foods.calories.where(
        brute_force.is_within_outlier_bounds(foods.calories, "inverted_cdf")
    )
    assert_imputed_and_scaled(cleaned, foods[NUTRIENTS])
    assert list(cleaned.hot_column) == [
        None if manufacturer is None else f"manufacturer_{manufacturer}"
        for manufacturer in foods.manufacturer
    ]


@query_test(preparation.impute_by_regression)
def test_impute_by_regression(result, table):
    patients = table("patients")
    imputed = result("patient_no")
    is_train = patients.cohort == "train"
    is_test = patients.cohort == "test"
    predictors = patients[COHORT_MEASURES].fillna(
        patients[COHORT_MEASURES][is_train].median()
    )
    fit_mask = is_train & patients.blood_pressure.notna()
    slopes, intercept = brute_force.least_squares(
        predictors[fit_mask], patients.blood_pressure[fit_mask]
    )
    assert_close(imputed.blood_pressure, predictors[is_test] @ slopes + intercept)
    assert_close(imputed.given_pressure, patients.blood_pressure[is_test])


@query_test(preparation.impute_chained_linear)
def test_impute_chained_linear(result, table):
    measures = table("screenings")[SCREENING_MEASURES]
    imputed = result("screening_id")
    assert_close(
        imputed[SCREENING_MEASURES],
        brute_force.impute_chained_linear(measures.to_numpy(float), 10),
    )
    assert_close(imputed.filled_cells, measures.isna().sum(axis=1))


@query_test(outliers.approx_outlier_fences)
def test_approx_outlier_fences_have_bounded_rank_error_and_exact_counts(result, table):
    districts = table("districts")
    for row in result().itertuples():
        values = districts[row.indicator].dropna()
        assert row.value_count == len(values)
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values > estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )
        assert row.outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()


@query_test(profiling.mutual_information)
def test_mutual_information(result, table):
    estimates = result("measure_a")
    assert list(estimates.measure_b) == ["bmi", "age"]
    for row in estimates.itertuples():
        points = brute_force.z_scores(
            table("patients", [row.measure_a, row.measure_b])[
                [row.measure_a, row.measure_b]
            ]
        )
        jittered = points + np.random.default_rng(0).normal(0, 1e-10, points.shape)
        assert row.pair_rows == len(points)
        assert (
            abs(row.nats - brute_force.kraskov_mutual_information(*jittered.T))
            <= 0.01 + 2 / len(points) ** 0.5
        )
