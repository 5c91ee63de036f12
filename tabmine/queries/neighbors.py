"""Nearest-neighbor search and k-NN classification queries."""

from pyspark.sql import DataFrame, SparkSession

from tabmine.models.neighbors import NearestNeighbors
from tabmine.models.reduction import PrincipalComponents
from tabmine.models.scaling import StandardScaler
from tabmine.models.validation import accuracy, grid_search
from tabmine.operators.columns import drop_incomplete_rows
from tabmine.operators.neighbors import approx_knn_self_join, knn_join, radius_join
from tabmine.operators.splits import assign_shuffled_folds
from tabmine.operators.summaries import create_local_dataframe
from tabmine.plans.prediction import fill_then_classify, nearest_row_holdout
from tabmine.queries.tables import (
    COHORT_MEASURES,
    INDICATORS,
    NUTRIENTS,
    PATIENT_MEASURES,
    load,
    table_path,
    with_metric,
    standardize_complete_rows,
)
from tabmine.session import materialize_checkpoint


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test patient's five nearest neighbors in the training cohort."""
    train, test = _scale_train_test(*_load_cohorts(spark, data_dir))
    neighbors = knn_join(test, train, COHORT_MEASURES, 5, key="patient_no")
    return _explode_ranked_neighbors(neighbors, "patient_no", "neighbor_no")


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's nine nearest neighbors from a candidate set, or by exact search if it could miss one."""
    districts = standardize_complete_rows(
        load(spark, data_dir, "districts"), INDICATORS, "district_id"
    )
    pca = PrincipalComponents(INDICATORS, 9)
    projected = pca.fit(districts).transform(districts)
    neighbors = approx_knn_self_join(
        projected, INDICATORS, pca.outputs, 9, "district_id", shortlist=36
    )
    return _explode_ranked_neighbors(neighbors, "district_id", "neighbor_id")


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of foods whose standardized nutrient vectors are within a distance of 0.1."""
    foods = standardize_complete_rows(
        load(spark, data_dir, "foods"), NUTRIENTS, "food_id", ddof=1
    )
    return radius_join(foods, NUTRIENTS, 0.1, "food_id").toDF(
        "food_a", "food_b", "distance"
    )


def knn_weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test patient's diabetes probability using distance-weighted k-NN with k=5."""
    train, test = _load_cohorts(spark, data_dir)
    train, test = _scale_train_test(train.filter("outcome IN (0, 1)"), test)
    model = NearestNeighbors(
        COHORT_MEASURES, "outcome", "patient_no", k=5, weights="distance"
    ).fit(train)
    return model.transform(test).selectExpr(
        "patient_no", f"{model.probability_of(1)} AS probability", "prediction"
    )


def nearest_patient_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a 1-NN classifier of patient outcomes on a holdout set."""
    result = nearest_row_holdout(
        spark,
        table_path(data_dir, "patients"),
        label="outcome",
        features=PATIENT_MEASURES,
        key="patient_no",
    )
    scored = with_metric(result, "test_accuracy")
    return scored.selectExpr(
        "patient_no",
        "outcome",
        "neighbors[0].id AS neighbor_no",
        "prediction",
        "test_accuracy",
    )


def fill_pressure_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute blood pressure in the test cohort, then evaluate k-NN accuracy for k from 1 to 19."""
    patients = load(spark, data_dir, "patients")
    return fill_then_classify(
        spark,
        patients.filter("cohort = 'train'"),
        test_source=patients.filter("cohort = 'test'"),
        target="blood_pressure",
        label="outcome",
        features=PATIENT_MEASURES,
        key="patient_no",
    ).table


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation accuracy for each ``k`` and weighting scheme, plus the best model's test accuracy."""
    train, test = _load_cohorts(spark, data_dir)
    search = grid_search(
        materialize_checkpoint(assign_shuffled_folds(train, "patient_no", "outcome")),
        NearestNeighbors(COHORT_MEASURES, "outcome", "patient_no"),
        {"k": (3, 5, 7), "weights": ("uniform", "distance")},
        StandardScaler(COHORT_MEASURES),
    )
    test_accuracies = {
        search.best: accuracy(
            search.model.transform(test.filter("outcome IS NOT NULL")), "outcome"
        )
    }
    rows = [
        (
            *params.values(),
            float(scores.mean),
            scores.deviation,
            index in test_accuracies,
            test_accuracies.get(index),
        )
        for index, (params, scores) in enumerate(zip(search.settings, search.scores))
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, weights string, mean_accuracy double, std_accuracy double, is_best boolean, test_accuracy double",
    )


def _load_cohorts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    patients = drop_incomplete_rows(load(spark, data_dir, "patients"), COHORT_MEASURES)
    train, test = (
        patients.filter(f"cohort = '{cohort}'").select(
            "patient_no", "outcome", *COHORT_MEASURES
        )
        for cohort in ("train", "test")
    )
    return train, test


def _scale_train_test(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    scaler = StandardScaler(COHORT_MEASURES).fit(train)
    return scaler.transform(train), scaler.transform(test)


def _explode_ranked_neighbors(df: DataFrame, key: str, neighbor_key: str) -> DataFrame:
    pairs = df.selectExpr(key, "posexplode(neighbors) AS (place, neighbor)")
    return pairs.selectExpr(
        key,
        "place + 1 AS neighbor_rank",
        f"neighbor.id AS {neighbor_key}",
        "neighbor.distance",
    )
