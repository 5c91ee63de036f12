import numpy as np
import pytest

from tabmine.models.binning import EqualFrequencyBins, EqualWidthBins
from tabmine.models.chained import ChainedLinearImputer, ChainedMatchingImputer
from tabmine.models.encoding import OneHotEncoder
from tabmine.models.imputation import RegressionImputer, SimpleImputer
from tabmine.models.regression import LinearRegression, r2_score
from tabmine.models.scaling import MinMaxScaler, StandardScaler
from tests import brute_force
from tests.support import (
    assert_close,
    to_pandas,
    create_points_df,
    create_df_from_columns,
)

NAN = np.nan


def fit_transform(estimator, df):
    return to_pandas(estimator.fit(df).transform(df))


def test_bins_are_right_closed(spark):
    assert_close(
        fit_transform(
            EqualWidthBins("x"), create_df_from_columns(spark, x=[0, 3, 6, 9, None])
        ).bin,
        [0, 0, 1, 2, None],
    )
    assert list(
        fit_transform(EqualWidthBins("x"), create_df_from_columns(spark, x=[4, 4])).bin
    ) == [0, 0]
    df = create_df_from_columns(spark, x=[1, 2, 4, 10])
    assert list(to_pandas(EqualFrequencyBins("x").fit(df).smooth(df)).x) == [
        1.5,
        1.5,
        3,
        7,
    ]


def test_duplicate_bin_edges_raise_error(spark):
    with pytest.raises(ValueError, match="edges of x coincide"):
        EqualFrequencyBins("x").fit(create_df_from_columns(spark, x=[1, 1, 1, 1, 2]))


def test_scalers_handle_constant_and_empty_columns(spark):
    df = create_df_from_columns(
        spark, flat=[0.1, 0.1, 0.1, NAN], blank=[NAN] * 4, x=[1, 2, 3, None]
    )
    assert_close(
        fit_transform(StandardScaler(df.columns, ddof=1), df).T,
        [[0, 0, 0, None], [None] * 4, [-1, 0, 1, None]],
    )
    assert_close(
        fit_transform(MinMaxScaler(df.columns), df).T,
        [[None] * 4, [None] * 4, [0, 0.5, 1, None]],
    )


def test_one_hot_keeps_every_level_and_ignores_unseen_ones(spark):
    encoder = OneHotEncoder(["kind"]).fit(
        create_df_from_columns(spark, kind=["b", "B", "a.b ", None])
    )
    encoded_df = encoder.transform(
        create_df_from_columns(spark, kind=["b", "new", None], n=[1, 2, 3])
    )
    assert encoded_df.columns == ["n", "kind_B", "kind_a.b ", "kind_b"]
    assert list(map(tuple, encoded_df.collect())) == [
        (1, 0, 0, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="more than 3 levels"):
        OneHotEncoder(["id"], max_levels=3).fit(spark.range(4))


def test_simple_imputer_breaks_ties_by_lowest_value_and_skips_empty_columns(spark):
    df = create_df_from_columns(
        spark, x=[1.0, 4.0, NAN], blank=[NAN] * 3, kind=["b", "B", None]
    )
    last_row = (
        SimpleImputer(["x", "blank"], ["kind"]).fit(df).transform(df).collect()[-1]
    )
    assert tuple(last_row) == (2.5, None, "B", ["x", "kind"])


def test_collinear_features_yield_minimum_norm_solution(spark):
    x = np.arange(10.0)
    df = create_df_from_columns(spark, x=x, twice=2 * x, flat=x * 0 + 0.1, y=5 * x + 1)
    model = LinearRegression(["x", "twice", "flat"], "y").fit(df)
    assert_close([*model.slopes.values(), model.intercept], [1, 2, 0, 1])
    assert_close(r2_score(model.transform(df), "y"), 1)
    assert r2_score(df, "x", "y") < 0 and r2_score(df, "flat", "y") is None


def test_regression_imputer_treats_absent_predictor_as_missing(spark):
    train_df = create_df_from_columns(
        spark, a=[0, 1, 2, 3, 4], b=[5, 1, 3, 2, 9], y=[50, 11, 32, 23, 94]
    )
    test_df = create_df_from_columns(spark, a=[7, None], y=[-1, None])
    assert_close(
        to_pandas(RegressionImputer("y", ["a", "b"]).fit(train_df).transform(test_df)),
        [[7, 37], [None, 32]],
    )
    assert_close(
        to_pandas(
            RegressionImputer("y", ["a", "b"], overwrite=False)
            .fit(train_df)
            .transform(test_df)
        ).y,
        [-1, 32],
    )


@pytest.mark.parametrize(
    ("width", "sweeps"), [(4, 5), (13, 1)], ids=["by-patterns", "by-scans"]
)
def test_chained_linear_imputer_matches_brute_force(spark, width, sweeps):
    rng = np.random.default_rng(width)
    values = rng.normal(size=(200, 1)) + rng.normal(size=(200, width))
    values[rng.random(values.shape) < 0.2] = NAN
    df, features = create_points_df(spark, values, blank=np.full(200, NAN))
    imputed = fit_transform(ChainedLinearImputer([*features, "blank"], sweeps), df)
    assert_close(imputed[features], brute_force.impute_chained_linear(values, sweeps))
    assert imputed.blank.isna().all() and list(imputed.filled_columns.map(len)) == list(
        np.isnan(values).sum(axis=1)
    )


def test_matching_imputer_preserves_observed_values_variance_and_correlations(spark):
    rng = np.random.default_rng(5)
    latent = rng.normal(size=4_000)
    truth = np.column_stack(
        [
            latent + rng.normal(size=4_000),
            50 - 9 * latent,
            latent > 0.5,
            rng.normal(size=4_000),
        ]
    )
    missing_mask = rng.random(truth.shape) < 0.25
    df, features = create_points_df(spark, np.where(missing_mask, NAN, truth))
    model = ChainedMatchingImputer(features, "id").fit(df)
    imputed = to_pandas(model.transform(df), "id")[features].to_numpy()
    assert (imputed[~missing_mask] == truth[~missing_mask]).all()
    assert (
        imputed
        == to_pandas(model.transform(df.repartition(3)), "id")[features].to_numpy()
    ).all()
    for column, missing in enumerate(missing_mask.T):
        assert np.isin(imputed[missing, column], truth[~missing, column]).all()
        assert_close(imputed[missing, column].std() / truth[:, column].std(), 1, 0.05)
        assert_close(
            np.corrcoef(imputed[missing].T)[column], np.corrcoef(truth.T)[column], 0.1
        )
