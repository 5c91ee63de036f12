import numpy as np

from tabmine.queries import neighbors
from tabmine.queries.tables import (
    COHORT_MEASURES,
    INDICATORS,
    NUTRIENTS,
    PATIENT_MEASURES,
)
from tests import brute_force
from tests.brute_force import z_scores
from tests.support import assert_close, query_test


def split_train_test(patients):
    return patients[patients.cohort == "train"], patients[patients.cohort == "test"]


def standardize_features(test, train, features=COHORT_MEASURES):
    return z_scores(test[features], train[features]), z_scores(train[features])


@query_test(neighbors.nearest_neighbors)
def test_nearest_neighbors(result, table):
    train, test = split_train_test(table("patients", COHORT_MEASURES))
    indices, distances = brute_force.nearest(*standardize_features(test, train), 5)
    actual = result("patient_no", "neighbor_rank")
    assert list(actual.patient_no) == list(np.repeat(test.patient_no, 5))
    assert list(actual.neighbor_rank) == [1, 2, 3, 4, 5] * len(test)
    assert list(actual.neighbor_no) == list(
        train.patient_no.to_numpy()[indices.ravel()]
    )
    assert_close(actual.distance, distances.ravel())


@query_test(neighbors.approx_nearest_neighbors)
def test_approx_nearest_neighbors_has_high_recall(result, table):
    districts = table("districts", INDICATORS)
    points = z_scores(districts[INDICATORS])
    actual = result("district_id", "neighbor_rank")
    query_idx, neighbor_idx = (
        np.searchsorted(districts.district_id, actual[name])
        for name in ("district_id", "neighbor_id")
    )
    assert list(query_idx) == list(np.repeat(range(len(points)), 9))
    assert (query_idx != neighbor_idx).all() and not actual.duplicated(
        ["district_id", "neighbor_id"]
    ).any()
    assert_close(
        actual.distance,
        np.linalg.norm(points[query_idx] - points[neighbor_idx], axis=1),
    )
    assert actual.equals(actual.sort_values(["district_id", "distance", "neighbor_id"]))
    _, exact_distances = brute_force.nearest(
        points, points, 9, np.eye(len(points), dtype=bool)
    )
    assert (actual.distance <= exact_distances[query_idx, -1] + 1e-8).mean() >= 0.95


@query_test(neighbors.radius_pairs)
def test_radius_pairs(result, table):
    foods = table("foods", NUTRIENTS)
    distances = brute_force.distances(*[z_scores(foods[NUTRIENTS], ddof=1)] * 2).round(
        9
    )
    left_idx, right_idx = np.nonzero(np.triu(distances <= 0.1))
    expected = np.column_stack(
        [
            foods.food_id[left_idx],
            foods.food_id[right_idx],
            distances[left_idx, right_idx],
        ]
    )
    assert_close(result("food_a", "food_b"), expected)


@query_test(neighbors.knn_weighted_scores)
def test_knn_weighted_scores(result, table):
    train, test = split_train_test(table("patients", COHORT_MEASURES))
    train = train.dropna(subset="outcome")
    _, probabilities = brute_force.vote_shares(
        *standardize_features(test, train), train.outcome, 5, "distance"
    )
    scored = result("patient_no")
    assert_close(
        scored,
        np.column_stack(
            [test.patient_no, probabilities[:, 1], probabilities[:, 1] > 0.5]
        ),
    )


@query_test(neighbors.nearest_patient_holdout)
def test_nearest_patient_holdout(result, table):
    patients = table("patients", [*PATIENT_MEASURES, "outcome"])
    held_out = brute_force.is_held_out(patients, "patient_no", 4)
    train = patients[~held_out]
    test = patients[held_out]
    nearest = train.iloc[
        brute_force.nearest(test[PATIENT_MEASURES], train[PATIENT_MEASURES], 1)[
            0
        ].ravel()
    ]
    accuracy = np.full(len(test), (nearest.outcome.to_numpy() == test.outcome).mean())
    expected = np.column_stack(
        [test.patient_no, test.outcome, nearest.patient_no, nearest.outcome, accuracy]
    )
    assert_close(result("patient_no"), expected)


@query_test(neighbors.fill_pressure_then_classify)
def test_fill_pressure_then_classify(result, table):
    train, test = split_train_test(table("patients"))
    medians = train[COHORT_MEASURES].median()
    observed = train.dropna(subset="blood_pressure")
    slopes, intercept = brute_force.least_squares(
        observed[COHORT_MEASURES].fillna(medians), observed.blood_pressure
    )
    test = test.assign(
        blood_pressure=test[COHORT_MEASURES].fillna(medians) @ slopes + intercept
    )
    train = train.dropna(subset="outcome")
    test = test.dropna(subset="outcome")
    train, test = (df.fillna(train[PATIENT_MEASURES].median()) for df in (train, test))
    points = standardize_features(test, train, PATIENT_MEASURES)
    correct = np.array(
        [
            (brute_force.knn_predict(*points, train.outcome, k) == test.outcome).sum()
            for k in range(1, 20)
        ]
    )
    expected = [
        range(1, 20),
        [len(test)] * 19,
        correct,
        correct / len(test),
        np.arange(19) == correct.argmax(),
    ]
    assert_close(result("k"), np.column_stack(expected))


@query_test(neighbors.grid_search_knn)
def test_grid_search_knn(result, table):
    train, test = split_train_test(table("patients", [*COHORT_MEASURES, "outcome"]))
    folds = brute_force.shuffle_rank(train, "patient_no", within="outcome") % 5
    actual = result().set_index(["k", "weights"])
    mean_scores = {}
    for params in (
        (k, weights) for k in (3, 5, 7) for weights in ("uniform", "distance")
    ):

        def predict(queries, train_points, labels, params=params):
            return brute_force.knn_predict(
                z_scores(queries, train_points), z_scores(train_points), labels, *params
            )

        scores = brute_force.cross_validate_accuracy(
            train[COHORT_MEASURES], train.outcome, folds, predict
        )
        mean_scores[params] = sum(scores) / 5
        assert_close(
            actual.loc[params, ["mean_accuracy", "std_accuracy"]],
            [mean_scores[params], np.array(scores, float).std()],
        )
    best_params = max(mean_scores, key=mean_scores.get)
    assert (
        list(actual.index[actual.is_best])
        == list(actual.test_accuracy.dropna().index)
        == [best_params]
    )
    predicted = brute_force.knn_predict(
        *standardize_features(test, train), train.outcome, *best_params
    )
    assert_close(actual.test_accuracy[best_params], (predicted == test.outcome).mean())
