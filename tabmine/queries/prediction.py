"""Regression, naive Bayes, decision tree and neural network queries."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from tabmine.functions.numeric import log_transform
from tabmine.models.bayes import CategoricalBayes, GaussianBayes
from tabmine.models.imputation import SimpleImputer
from tabmine.models.neural import NeuralNetwork
from tabmine.models.regression import fit_lines_by_group
from tabmine.models.scaling import StandardScaler
from tabmine.models.trees import DecisionTree
from tabmine.models.validation import accuracy, cross_validate
from tabmine.operators.columns import drop_incomplete_rows
from tabmine.operators.splits import split_holdout, assign_shuffled_folds
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans import prediction
from tabmine.queries.tables import (
    FLIGHT_CATEGORIES,
    FLIGHT_NUMBERS,
    FLIGHT_RATINGS,
    HOUSE_VALUES,
    INDICATORS,
    PATIENT_MEASURES,
    SCREENING_MEASURES,
    TRAINING_END,
    load,
    table_path,
    with_metric,
)
from tabmine.session import materialize_checkpoint
from tabmine.sources.runs import Run


def house_price_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a house price regression on all features with one on living area alone."""
    houses_path = table_path(data_dir, "houses")
    return prediction.price_regressions(
        spark,
        houses_path,
        price="price",
        size="sqft_living",
        features=HOUSE_VALUES[2:],
        key="house_id",
    ).table


def area_price_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of price with respect to living area, using a log-log regression per ``area_id``."""
    houses = load(spark, data_dir, "houses").filter("area_id IS NOT NULL")
    log_df = houses.withColumns(
        {name: log_transform(col(name)) for name in ("price", "sqft_living")}
    )
    return fit_lines_by_group(
        log_df, ["area_id"], "sqft_living", "price"
    ).withColumnRenamed("row_count", "sale_rows")


def gaussian_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict diabetes for a 30% patient holdout set using Gaussian naive Bayes trained on the rest."""
    patients_path = table_path(data_dir, "patients")
    result = prediction.gaussian_holdout(
        spark,
        patients_path,
        label="outcome",
        features=PATIENT_MEASURES,
        key="patient_no",
        seed=1,
    )
    return with_metric(result, "test_accuracy").select(
        "patient_no", "outcome", "prediction", "probability", "test_accuracy"
    )


def resistance_bayes_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on a holdout set, predicting multi-drug resistance from only two drug results."""
    drugs = ["ampicillin", "penicillin"]
    result = prediction.flag_holdout(
        spark,
        table_path(data_dir, "isolates"),
        label="not_mdr",
        flags=drugs,
        key="isolate_id",
    )
    return with_metric(result, "test_accuracy").select(
        *drugs, "not_mdr", "test_rows", "prediction", "score", "test_accuracy"
    )


def categorical_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on training-period categories and ratings, then predict satisfaction for later surveys."""
    surveys = load(spark, data_dir, "flight_surveys")
    features = [*FLIGHT_CATEGORIES, *FLIGHT_RATINGS]
    model = CategoricalBayes(features, "satisfied").fit(
        surveys.filter(f"submitted_at < {TRAINING_END}")
    )
    scored = model.transform(surveys.filter(f"submitted_at >= {TRAINING_END}"))
    return scored.select("survey_id", "prediction", "probability").distinct()


def cross_validate_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate Gaussian naive Bayes on district status, fitting preprocessing per fold to avoid data leakage."""
    districts = load(spark, data_dir, "districts").drop("district_name")
    folds_df = materialize_checkpoint(
        assign_shuffled_folds(districts, "district_id", "development_status")
    )
    preprocessor = Pipeline(
        stages=[SimpleImputer(INDICATORS), StandardScaler(INDICATORS)]
    )
    [scores] = cross_validate(
        folds_df, [GaussianBayes(INDICATORS, "development_status")], preprocessor
    )
    rows = [
        (
            fold,
            row_count,
            scores.correct[fold],
            scores.correct[fold] / row_count,
            float(scores.mean),
            scores.deviation,
        )
        for fold, row_count in scores.rows.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "fold int, test_rows long, correct long, accuracy double, mean_accuracy double, std_accuracy double",
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a diabetes model on patient data, then reload it to score every screening."""
    training_result = prediction.train_scorer(
        spark,
        table_path(data_dir, "patients"),
        label="outcome",
        features=SCREENING_MEASURES,
    )
    return prediction.score_table(
        spark,
        table_path(data_dir, "screenings"),
        model=training_result.report["model"],
        key="screening_id",
    ).table


def grow_gini_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree that predicts district status from indicators. Node ``n`` has children ``2n`` and ``2n + 1``."""
    districts = load(spark, data_dir, "districts")
    tree = DecisionTree(INDICATORS, "development_status", max_depth=5, min_leaf=5).fit(
        districts
    )
    return tree.node_table(spark).selectExpr(
        "INT(conv(concat('1', path), 2, 10)) AS node_no", "* EXCEPT (path)"
    )


def pruned_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract passenger satisfaction rules from a pruned decision tree, with their support and confidence."""
    tree = DecisionTree(
        FLIGHT_NUMBERS, "satisfied", max_depth=5, min_leaf=5, alpha=0.001
    )
    return tree.fit(load(spark, data_dir, "flight_surveys")).rule_table(spark)


def tune_outcome_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of 32 decision trees on glucose, BMI and age, and return each patient's matching rule."""
    patients_path = table_path(data_dir, "patients")
    result = prediction.tune_tree(
        spark,
        patients_path,
        label="outcome",
        features=["glucose", "bmi", "age"],
        key="patient_no",
    )
    accuracy_map = create_map(
        *(lit(item) for pair in result.report["accuracies"].items() for item in pair)
    )
    return result.table.withColumns(
        {
            "setting": lit(result.report["setting"]),
            "subset_accuracy": accuracy_map[col("subset")],
        }
    )


def neural_satisfaction(
    spark: SparkSession, data_dir: str, hidden: int = 50, alpha: float = 0.0001
) -> DataFrame:
    """Predict satisfaction probabilities for a holdout set using a small neural network on numeric survey features."""
    run = Run(spark, "neural-satisfaction")
    surveys = load(spark, data_dir, "flight_surveys").select(
        "survey_id", "satisfied", *FLIGHT_NUMBERS
    )
    valid_df = materialize_checkpoint(
        drop_incomplete_rows(
            surveys.filter("satisfied IN (0, 1)"), FLIGHT_NUMBERS
        ).distinct()
    )
    split_df = split_holdout(valid_df, "survey_id", 0.2, per="satisfied")
    network = NeuralNetwork(
        FLIGHT_NUMBERS,
        "satisfied",
        "survey_id",
        hidden,
        alpha,
        max_passes=500,
        early_stopping=True,
    )
    model = Pipeline(stages=[StandardScaler(FLIGHT_NUMBERS), network]).fit(
        split_df.filter("NOT is_test")
    )
    scored = model.transform(split_df.filter("is_test"))
    scored = scored.selectExpr(
        "survey_id",
        "satisfied",
        f"{model.stages[-1].probability_of(1)} AS probability",
        "prediction",
    )
    predictions = run.write_table("predictions", scored)
    run.note(
        passes=model.stages[-1].passes, test_accuracy=accuracy(predictions, "satisfied")
    )
    return run.finish(predictions, model).table
