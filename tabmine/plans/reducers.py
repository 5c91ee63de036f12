"""Jobs that compare dimensionality reduction methods by k-NN classification accuracy."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tabmine.functions import sql
from tabmine.models.neighbors import NearestNeighbors
from tabmine.models.reduction import DiscriminantAxes, PrincipalComponents
from tabmine.models.scaling import StandardScaler, standardize
from tabmine.models.selection import select_forward
from tabmine.models.validation import FoldScores, cross_validate
from tabmine.operators.columns import select_columns
from tabmine.operators.splits import (
    DEFAULT_SEED,
    assign_contiguous_folds,
    assign_shuffled_folds,
)
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans.inputs import read_features
from tabmine.session import materialize_checkpoint, run_concurrently
from tabmine.sources.runs import JobResult, Run
from tabmine.sources.tables import Schema, Source, read_table


class _ReducerResult(NamedTuple):
    method: str
    scores: FoldScores
    selected: list[str]


def compare_reducers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    name: str,
    kept_features: int = 3,
    discriminant_axes: int = 2,
    neighbors: int = 9,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Rank forward selection, PCA and linear discriminant analysis (LDA) by cross-validated accuracy.

    Every column except the key, ``name`` and label is a feature and must be numeric. Scaling and projections are
    refitted in each fold; forward selection runs only once. Writes ``selected_features``, the PCA
    ``loadings`` and the ``comparison`` as CSV.
    """
    run = Run(spark, "compare-reducers", output)
    raw_df = read_table(spark, source, schema)
    non_feature_cols = {column.lower() for column in (key, name, label) if column}
    features = [
        column for column in raw_df.columns if column.lower() not in non_feature_cols
    ]
    dataset = read_features(spark, raw_df, None, key, features, label, [name])
    classifier = NearestNeighbors(features, label, dataset.key, neighbors)
    scaled_df = standardize(dataset.complete(), features)
    folds_df = materialize_checkpoint(
        assign_shuffled_folds(dataset.complete(), dataset.key, label, seed=seed)
    )
    projections = {
        "pca": PrincipalComponents(features, kept_features),
        "lda": DiscriminantAxes(
            features,
            label,
            min(discriminant_axes, len(classifier.classes(folds_df)) - 1),
        ),
    }

    def evaluate(method: str) -> _ReducerResult:
        if method in projections:
            input_cols = projections[method].outputs
            preprocessor = Pipeline(
                stages=[StandardScaler(features), projections[method]]
            )
        else:
            input_cols = select_forward(
                assign_contiguous_folds(scaled_df, dataset.key, label),
                classifier,
                kept_features,
            )[-1].features
            preprocessor = StandardScaler(input_cols)
        [scores] = cross_validate(
            folds_df, [replace(classifier, features=input_cols)], preprocessor
        )
        return _ReducerResult(
            method, scores, [] if method in projections else input_cols
        )

    forward_result, *projection_results = run_concurrently(
        spark, evaluate, ["forward", *projections]
    )
    comparison_df = _rank_reducers(spark, [forward_result, *projection_results])
    run.note(
        selected_features=forward_result.selected,
        best_method=comparison_df.first()["method"],
    )
    run.write_csv(
        "selected_features",
        create_local_dataframe(
            spark, zip(forward_result.selected), "feature string"
        ).coalesce(1),
    )
    run.write_csv(
        "loadings", projections["pca"].fit(scaled_df).loadings(spark).coalesce(1)
    )
    run.write_csv("comparison", comparison_df.coalesce(1))
    return run.finish(comparison_df)


def compare_reducers_in_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    features: Sequence[str] = (),
    components: int = 3,
    discriminant_axes: int = 1,
    neighbors: int = 9,
    key: str | None = None,
    schema: Schema = None,
) -> JobResult:
    """Compare in-sample accuracy on the original features and on their PCA and LDA projections.

    Each row is one of its own neighbours, so the scores are useful for comparing feature spaces but
    overestimate out-of-sample accuracy.
    """
    run = Run(spark, "compare-reducers-in-sample", output)
    dataset = read_features(spark, source, schema, key, features, label)
    scaled_df = materialize_checkpoint(
        standardize(dataset.complete(), dataset.features, ddof=1)
    )
    projections = {
        "pca": PrincipalComponents(dataset.features, components),
        "lda": DiscriminantAxes(dataset.features, label, discriminant_axes),
    }

    def evaluate(method: str) -> tuple:
        projection = projections.get(method)
        train_df = (
            projection.fit(scaled_df).transform(scaled_df) if projection else scaled_df
        )
        input_cols = projection.outputs if projection else dataset.features
        model = NearestNeighbors(input_cols, label, dataset.key, neighbors).fit(
            train_df
        )
        scored_df = model.transform(select_columns(train_df, label, *input_cols))
        num_rows, num_correct = scored_df.selectExpr(
            "count(*)", f"count_if(prediction = {sql.quoted(label)})"
        ).first()
        return method, len(input_cols), num_rows, num_correct, num_correct / num_rows

    results = run_concurrently(spark, evaluate, ["original", *projections])
    run.note(accuracy={method: accuracy for method, *_, accuracy in results})
    result_schema = (
        "method string, dimensions int, row_count long, correct long, accuracy double"
    )
    return run.finish(create_local_dataframe(spark, results, result_schema))


def _rank_reducers(spark: SparkSession, results: Sequence[_ReducerResult]) -> DataFrame:
    ranked_results = sorted(
        results, key=lambda result: (-result.scores.mean, result.method)
    )
    rows = [
        (method, float(scores.mean), scores.deviation, rank, selected_features)
        for rank, (method, scores, selected_features) in enumerate(
            ranked_results, start=1
        )
    ]
    result_schema = "method string, mean_accuracy double, std_accuracy double, place int, features array<string>"
    return create_local_dataframe(spark, rows, result_schema)
