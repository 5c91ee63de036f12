"""Multivariate imputation by chained equations (MICE; van Buuren and Groothuis-Oudshoorn, 2011).

Each sweep regresses every column in turn on the current values of the others, using the rows where it was
observed, and re-imputes its missing values. The fitted model is the list of these steps. Each row is imputed
independently by replaying the steps, so no intermediate DataFrame is ever shuffled or materialized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tabmine.functions import sql
from tabmine.kernels.arrow import to_list_array, to_matrix
from tabmine.kernels.chained import (
    RegressionStep,
    sample_donors,
    merge_donors,
    observed_gram_matrices,
    fit_regression_step,
    apply_steps,
)
from tabmine.models.base import Fitted, Learner
from tabmine.models.imputation import FILLED_COLUMNS
from tabmine.operators.columns import with_expressions
from tabmine.operators.moments import Moments, compute_grouped_moments, compute_moments
from tabmine.operators.quantiles import medians
from tabmine.operators.statistics import column_summaries
from tabmine.operators.summaries import aggregate_blocks, resident

_MAX_PATTERN_COLUMNS = 12


@dataclass(eq=False)
class ChainedLinearImputer(Learner):
    """Deterministically imputes missing values with regression predictions, starting from column medians.

    Each imputed value is an affine function of the row's observed values, and the function depends only on the
    row's missingness pattern. For up to 12 columns, a single scan for per-pattern moments therefore
    covers all sweeps; wider inputs are scanned once per step.
    """

    columns: Sequence[str]
    sweeps: int = 10

    def _fit(self, df: DataFrame) -> "ChainedImputerModel":
        initial_values = {
            name: median
            for name, median in medians(df, self.columns).items()
            if median is not None
        }
        model = ChainedImputerModel(list(self.columns), initial_values, [])
        if initial_values:
            get_moments = (
                _moments_from_patterns
                if len(initial_values) <= _MAX_PATTERN_COLUMNS
                else _moments_from_scans
            )(df, model)
            for target in list(range(len(initial_values))) * self.sweeps:
                predictor_idx = np.delete(np.arange(len(initial_values)), target)
                slopes, intercept = get_moments(target).least_squares(
                    predictor_idx, target
                )
                model.steps.append(
                    RegressionStep(target, np.insert(slopes, target, 0), intercept)
                )
        return model


@dataclass(eq=False)
class ChainedMatchingImputer(Learner):
    """Imputes by predictive mean matching, copying the observed value from a row with a similar prediction.

    Imputed values therefore occur in the data and preserve the columns' variance and correlations. Each sweep
    buckets the observed rows by prediction and samples ``donors`` rows per bucket. A missing value is taken from
    one of the sampled donors nearest its own prediction. A single scan samples a sweep's donors and accumulates
    the Gram matrices for the next sweep's regressions. All randomness derives from ``seed`` and each row's ``key``.

    ``predictors`` names an array column of additional fully observed features, such as one-hot indicators.

    The model size is bounded, so it can be saved and applied to other DataFrames and to streams. To impute a
    single DataFrame using all of its rows as potential donors, use ``operators.matching.impute_by_matching``.
    """

    columns: Sequence[str]
    key: str
    predictors: str | None = None
    sweeps: int = 10
    donors: int = 5
    seed: int = 42

    def _fit(self, df: DataFrame) -> "ChainedImputerModel":
        if self.sweeps < 1:
            raise ValueError("Matching needs at least one sweep.")
        means = {
            name: summary.mean
            for name, summary in column_summaries(df, self.columns).items()
            if summary.count
        }
        model = ChainedImputerModel(
            list(self.columns),
            means,
            [],
            self.key,
            self.predictors,
            self.donors,
            self.seed,
        )
        if not means:
            return model
        with resident(df.select(*model.inputs())) as input_df:
            gram_matrices, _ = self._scan(input_df, model, [])
            origin = np.pad(
                list(means.values()), (0, gram_matrices.shape[1] - 1 - len(means))
            )
            for _ in range(self.sweeps):
                regressions = [
                    fit_regression_step(gram, origin, target)
                    for target, gram in enumerate(gram_matrices)
                ]
                gram_matrices, donor_pools = self._scan(input_df, model, regressions)
                for (step, _), donors in zip(regressions, donor_pools):
                    model.steps.append(
                        step._replace(
                            donors=donors[:2, np.argsort(donors[0], kind="stable")]
                        )
                    )
        return model

    def _scan(
        self, df: DataFrame, model: "ChainedImputerModel", regressions: list
    ) -> tuple[np.ndarray, list]:
        initial_values = np.array(list(model.starts.values()))
        steps = model.steps
        n_donors = self.donors

        def summarize_block(block: pa.Table):
            features = to_matrix(block["given"])
            seeds = block["seed"].to_numpy()
            imputed = apply_steps(features, seeds, initial_values, steps, n_donors)
            observed = np.isfinite(features[:, : len(initial_values)])
            donor_pools = [
                sample_donors(
                    imputed,
                    seeds,
                    observed[:, step.target],
                    step,
                    span,
                    len(steps) + step.target,
                    n_donors,
                )
                for step, span in regressions
            ]
            return (
                observed_gram_matrices(imputed, observed, initial_values),
                donor_pools,
            )

        def merge(left, right):
            return left[0] + right[0], [
                merge_donors(pair, n_donors) for pair in zip(left[1], right[1])
            ]

        return aggregate_blocks(df, summarize_block, merge)


@dataclass(eq=False)
class ChainedImputerModel(Fitted):
    """``transform`` imputes missing values and lists each row's imputed columns in ``filled_columns``.

    Observed values are unchanged, and a column with no observed values in the training data stays null.
    """

    columns: list[str]
    starts: dict[str, float]
    steps: list[RegressionStep]
    key: str | None = None
    predictors: str | None = None
    donors: int = 1
    seed: int = 0

    def __post_init__(self):
        super().__post_init__()
        self.steps = [RegressionStep(*step) for step in self.steps]

    def inputs(self) -> list:
        """Return the columns that determine a row's imputed values: the ``given`` features and the random ``seed``."""
        features = sql.feature_array(list(self.starts))
        if self.predictors:
            features = f"concat({features}, {sql.feature_array(self.predictors)})"
        seed = f"xxhash64({self.seed}, {sql.quoted(self.key) if self.key else 0})"
        return [expr(features).alias("given"), expr(seed).alias("seed")]

    def _transform(self, df: DataFrame) -> DataFrame:
        initial_values = np.array(list(self.starts.values()))
        steps = list(self.steps)
        n_donors = self.donors

        def impute_batch(features: pa.Array, seeds: pa.Array) -> pa.Array:
            return to_list_array(
                apply_steps(
                    to_matrix(features),
                    seeds.to_numpy(),
                    initial_values,
                    steps,
                    n_donors,
                )[:, : len(initial_values)]
            )

        expressions = {name: sql.finite(name) for name in self.columns}
        expressions |= {name: f"_filled[{i}]" for i, name in enumerate(self.starts)}
        imputed_columns = sql.names_where(
            {name: f"{sql.finite(name)} IS NULL" for name in self.starts}
        )
        if self.starts:
            df = df.withColumn(
                "_filled", arrow_udf(impute_batch, "array<double>")(*self.inputs())
            )
        return with_expressions(
            df, {**expressions, FILLED_COLUMNS: imputed_columns}
        ).drop("_filled")


def _moments_from_scans(
    df: DataFrame, model: ChainedImputerModel
) -> Callable[[int], Moments]:
    """Return a function that computes moments over the rows where a target column is observed.

    Each call rescans the data and applies the steps fitted so far.
    """
    columns = list(model.starts)
    return lambda target: compute_moments(
        model.transform(df.filter(sql.is_finite(columns[target]))), columns
    )


def _moments_from_patterns(
    df: DataFrame, model: ChainedImputerModel
) -> Callable[[int], Moments]:
    """Like ``_moments_from_scans``, but scan once and apply each new step to every missingness pattern's moments."""
    columns = list(model.starts)
    pattern = " + ".join(
        f"IF({sql.is_finite(name)}, 0, {1 << i})" for i, name in enumerate(columns)
    )
    initial_exprs = (
        f"coalesce({sql.finite(name)}, {sql.number(value)})"
        for name, value in model.starts.items()
    )
    pattern_moments = compute_grouped_moments(
        df.selectExpr(f"{pattern} AS pattern", f"{sql.array(initial_exprs)} AS point"),
        "point",
        "pattern",
    )
    missing = (
        np.array(list(pattern_moments))[:, None] >> np.arange(len(columns)) & 1 == 1
    )
    counts, means, scatters = map(np.array, zip(*pattern_moments.values()))

    def update_and_pool_moments(target: int) -> Moments:
        for step in model.steps[-1:]:
            linear_map = np.eye(len(columns))
            imputed = missing[:, step.target]
            linear_map[step.target] = step.slopes
            means[imputed, step.target] = means[imputed] @ step.slopes + step.intercept
            scatters[imputed] = linear_map @ scatters[imputed] @ linear_map.T
        observed = ~missing[:, target]
        offsets = means[observed] - means[observed][0]
        shift = np.average(offsets, axis=0, weights=counts[observed])
        between_scatter = (offsets - shift).T * counts[observed] @ (offsets - shift)
        return Moments(
            counts[observed].sum(),
            means[observed][0] + shift,
            scatters[observed].sum(axis=0) + between_scatter,
        )

    return update_and_pool_moments
