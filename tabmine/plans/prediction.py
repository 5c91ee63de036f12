"""Jobs that train a model and evaluate it on held-out data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from tabmine.functions import sql
from tabmine.functions.numeric import log_transform
from tabmine.models.bayes import BernoulliBayes, GaussianBayes
from tabmine.models.classifier import Classifier
from tabmine.models.imputation import RegressionImputer, SimpleImputer
from tabmine.models.neighbors import NearestNeighbors
from tabmine.models.reduction import PrincipalComponents
from tabmine.models.regression import LinearRegression, r2_score
from tabmine.models.scaling import StandardScaler
from tabmine.models.trees import DecisionTree, fit_trees
from tabmine.models.validation import (
    accuracy,
    first_best,
    holdout_search,
    parameter_grid,
)
from tabmine.operators.columns import (
    align_columns,
    drop_incomplete_rows,
    normalize_columns,
    select_columns,
)
from tabmine.operators.joins import lookup_join
from tabmine.operators.splits import (
    DEFAULT_SEED,
    split_holdout,
    split_stratified,
    split_three_way,
)
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans.inputs import read_features
from tabmine.session import materialize_checkpoint
from tabmine.sources.runs import JobResult, Run
from tabmine.sources.tables import Schema, Source, read_table, cast_columns

# Default hyperparameter grid for decision tree tuning.
TREE_GRID = {
    "max_depth": (3, 5),
    "min_split": (5, 10),
    "min_leaf": (3, 5),
    "min_decrease": (0.01, 0.001),
    "alpha": (0.001, 0.0001),
}


def tune_tree(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    features: Sequence[str] = (),
    grid: Mapping[str, Sequence] = TREE_GRID,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Tune a decision tree by grid search and evaluate it, using a 70/10/20 train/validation/test split.

    Selects the first parameter combination with the best validation score. Writes the tree's ``rules`` as CSV
    and reports its outline. Returns every row with its subset, rule and prediction.
    """
    run = Run(spark, "tune-tree", output)
    dataset = read_features(spark, source, schema, key, features, label)
    split_df = split_three_way(dataset.complete(), dataset.key, label, seed=seed)
    param_sets = parameter_grid(grid)
    estimators = [
        replace(DecisionTree(dataset.features, label), **params)
        for params in param_sets
    ]
    fit_results = fit_trees(
        estimators,
        split_df.filter("subset != 'test'"),
        held_out="subset = 'validation'",
    )
    best_index = first_best([score or 0 for _, score in fit_results])
    tree = fit_results[best_index][0]

    scored_df = select_columns(
        tree.with_rule(tree.transform(split_df)),
        dataset.key,
        "subset",
        label,
        "rule",
        "prediction",
    )
    is_correct = expr(f"DOUBLE(prediction = {sql.quoted(label)})")
    subset_metrics = (
        scored_df.groupBy("subset").agg(count("*"), avg(is_correct)).collect()
    )
    run.note(
        sizes={subset: size for subset, size, _ in subset_metrics},
        accuracies={
            subset: subset_accuracy for subset, _, subset_accuracy in subset_metrics
        },
        setting=best_index + 1,
        parameters=param_sets[best_index],
        tree=tree.outline(),
    )
    run.write_csv("rules", tree.rule_table(spark).coalesce(1))
    return run.finish(scored_df, tree)


def fill_then_classify(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    target: str,
    label: str,
    test_source: Source | None = None,
    features: Sequence[str] = (),
    max_neighbors: int = 19,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Impute a feature missing from the test set by regression, then tune ``k`` for a k-NN classifier.

    Without ``test_source``, a stratified 25% of the input is held out. Writes ``filled_test_rows`` and
    ``accuracy_by_k`` as CSV, and reports the smallest ``k`` with the best accuracy.
    """
    run = Run(spark, "fill-then-classify", output)
    dataset = read_features(
        spark, source, schema, key, features, label, required=[target]
    )
    features = list(dict.fromkeys([*dataset.features, target]))
    if test_source is None:
        split_df = split_stratified(dataset.rows, dataset.key, label, 0.25, seed)
        train_df = split_df.filter("NOT is_test").drop("is_test")
        test_df = split_df.filter("is_test").drop("is_test")
    else:
        train_df = dataset.rows
        test_df = cast_columns(
            normalize_columns(read_table(spark, test_source), required=[label]),
            train_df.schema,
        )
    test_df = (
        RegressionImputer(target, [name for name in features if name != target])
        .fit(train_df)
        .transform(test_df)
    )
    run.write_csv("filled_test_rows", test_df)

    train_df = drop_incomplete_rows(
        select_columns(train_df, dataset.key, label, *features), [label]
    )
    preprocessor = Pipeline(
        stages=[SimpleImputer(features), StandardScaler(features)]
    ).fit(train_df)
    train_df = preprocessor.transform(train_df)
    test_df = preprocessor.transform(
        align_columns(test_df, select_columns(train_df, label, *features).schema)
    )
    classifier = NearestNeighbors(features, label, dataset.key)
    search = holdout_search(
        train_df, test_df, classifier, {"k": range(1, max_neighbors + 1)}
    )
    metric_rows = [
        (
            params["k"],
            sum(score.rows.values()),
            sum(score.correct.values()),
            index == search.best,
        )
        for index, (params, score) in enumerate(zip(search.settings, search.scores))
    ]
    metrics_df = create_local_dataframe(
        spark, metric_rows, "k int, test_rows long, correct long, is_best boolean"
    ).selectExpr(
        "k",
        "test_rows",
        "correct",
        "try_divide(correct, test_rows) AS accuracy",
        "is_best",
    )
    run.write_csv("accuracy_by_k", metrics_df.coalesce(1))
    run.note(
        **metrics_df.filter("is_best")
        .selectExpr("k AS best_k", "accuracy")
        .first()
        .asDict()
    )
    return run.finish(metrics_df, PipelineModel([preprocessor, search.model]))


def price_regressions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    price: str,
    size: str,
    features: Sequence[str] = (),
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Regress log price on log size, both alone and with additional features.

    Holds out 25% of the keys with all their rows, so that a resale cannot leak into training. Writes both
    models' ``predictions`` for those rows, and returns the coefficients with each model's test R-squared.
    """
    run = Run(spark, "price-regressions", output)
    dataset = read_features(
        spark, source, schema, key, features, required=[price, size]
    )
    log_scaled_df = dataset.rows.withColumns(
        {name: log_transform(sql.column(name)) for name in (price, size)}
    )
    model_cols = [price, size, *dataset.features]
    sales_df = drop_incomplete_rows(
        select_columns(log_scaled_df, dataset.key, *model_cols), model_cols
    )
    key_split_df = split_holdout(
        materialize_checkpoint(select_columns(sales_df, dataset.key).distinct()),
        dataset.key,
        seed=seed,
    )
    sales_df = materialize_checkpoint(
        lookup_join(sales_df, key_split_df, [dataset.key])
    )
    feature_sets = {"simple": [size], "multiple": [size, *dataset.features]}
    models = {
        name: LinearRegression(cols, price, name).fit(sales_df.filter("NOT is_test"))
        for name, cols in feature_sets.items()
    }

    pipeline_model = PipelineModel(list(models.values()))
    scored_df = pipeline_model.transform(sales_df.filter("is_test"))
    predictions_df = run.write_table(
        "predictions", select_columns(scored_df, dataset.key, price, *models)
    )
    split_counts = sales_df.selectExpr(
        "count_if(NOT is_test)", "count_if(is_test)"
    ).first()
    run.note(test_r2={name: r2_score(predictions_df, price, name) for name in models})
    coefficients = [
        (name, term, value, *split_counts, run.report["test_r2"][name])
        for name, model in models.items()
        for term, value in {"intercept": model.intercept, **model.slopes}.items()
    ]
    result_schema = "model string, term string, coefficient double, train_rows long, test_rows long, test_r2 double"
    return run.finish(
        create_local_dataframe(spark, coefficients, result_schema), pipeline_model
    )


def nearest_row_holdout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    features: Sequence[str] = (),
    test_share: float = 0.25,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Train a 1-nearest-neighbour classifier on unscaled features and evaluate it on a holdout set."""
    dataset = read_features(spark, source, schema, key, features, label)
    split_df = split_holdout(dataset.complete(), dataset.key, test_share, seed=seed)
    return _score_holdout(
        Run(spark, "nearest-row-holdout", output),
        split_df,
        NearestNeighbors(dataset.features, label, dataset.key, k=1),
    )


def gaussian_holdout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    features: Sequence[str] = (),
    test_share: float = 0.3,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Train Gaussian naive Bayes on complete rows and evaluate it on a holdout set."""
    dataset = read_features(spark, source, schema, key, features, label)
    split_df = split_holdout(dataset.complete(), dataset.key, test_share, seed=seed)
    return _score_holdout(
        Run(spark, "gaussian-holdout", output),
        split_df,
        GaussianBayes(dataset.features, label),
    )


def flag_holdout(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    flags: Sequence[str],
    test_share: float = 0.25,
    key: str | None = None,
    seed: int = DEFAULT_SEED,
    schema: Schema = None,
) -> JobResult:
    """Train Bernoulli naive Bayes to predict a 0/1 label from 0/1 flags, and evaluate it on a stratified holdout set.

    Rows with identical flags get the same score, so the result has one row per combination of flags and label.
    """
    run = Run(spark, "flag-holdout", output)
    dataset = read_features(spark, source, schema, key, flags, label)
    binary_df = dataset.rows.filter(
        sql.all_of(f"{sql.quoted(name)} IN (0, 1)" for name in [*flags, label])
    )
    split_df = split_holdout(
        select_columns(binary_df, dataset.key, *flags, label),
        dataset.key,
        test_share,
        per=label,
        seed=seed,
    )
    model = BernoulliBayes(flags, label).fit(split_df.filter("NOT is_test"))
    combinations_df = (
        split_df.filter("is_test")
        .groupBy(*map(sql.quoted, [*flags, label]))
        .agg(count("*").alias("test_rows"))
    )
    scored_df = materialize_checkpoint(
        model.transform(combinations_df).withColumn(
            "score", expr(f"array_max({sql.array(model.log_scores())})")
        )
    )
    correct_count_expr = f"sum(IF(prediction = {sql.quoted(label)}, test_rows, 0))"
    run.note(
        test_accuracy=scored_df.selectExpr(
            f"{correct_count_expr} / sum(test_rows)"
        ).first()[0]
    )
    return run.finish(scored_df, model)


def train_scorer(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    label: str,
    features: Sequence[str],
    components: int = 3,
    schema: Schema = None,
) -> JobResult:
    """Fit a pipeline of median imputation, scaling, PCA and Gaussian naive Bayes, and save it as ``model``."""
    run = Run(spark, "train-scorer", output)
    labelled_df = drop_incomplete_rows(
        normalize_columns(read_table(spark, source, schema), [label], features), [label]
    )
    pca = PrincipalComponents(features, components)
    stages = [
        SimpleImputer(features),
        StandardScaler(features),
        pca,
        GaussianBayes(pca.outputs, label),
    ]
    model = Pipeline(stages=stages).fit(labelled_df)
    run.save_model(model)
    return run.finish(model.stages[2].loadings(spark), model)


def score_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str,
    key: str,
    schema: Schema = None,
) -> JobResult:
    """Load a saved model and write the ``scores`` table, with one prediction per key."""
    run = Run(spark, "score-table", output)
    scored_df = PipelineModel.load(model).transform(
        normalize_columns(read_table(spark, source, schema), [key])
    )
    return run.finish(
        run.write_table(
            "scores",
            select_columns(scored_df, key, "prediction", "probability").dropDuplicates(
                [key]
            ),
        )
    )


def _score_holdout(run: Run, split_df: DataFrame, classifier: Classifier) -> JobResult:
    model = classifier.fit(split_df.filter("NOT is_test"))
    scored_df = run.write_table(
        "predictions",
        model.transform(split_df.filter("is_test")).drop(
            "is_test", *classifier.features
        ),
    )
    run.note(test_accuracy=accuracy(scored_df, classifier.label))
    return run.finish(scored_df, model)
