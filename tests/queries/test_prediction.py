import numpy as np
import pandas as pd
from tabmine.queries import prediction
from tabmine.queries.tables import (
    FLIGHT_CATEGORIES,
    FLIGHT_NUMBERS,
    HOUSE_VALUES,
    INDICATORS,
    SCREENING_MEASURES,
)
from tests import brute_force
from tests.brute_force import z_scores
from tests.support import assert_close, query_test

RISK_FEATURES = ["glucose", "bmi", "age"]


def assert_accuracy_meets_bayes_baseline(
    accuracy, test_points, test_labels, train_points, train_labels
):
    baseline = (
        brute_force.gaussian_predict(test_points, train_points, train_labels)
        == test_labels
    ).mean()
    assert accuracy >= baseline - (0.02 if len(test_labels) >= 500 else 0.08)


def project_onto_three_components(points, train_mask):
    return points @ brute_force.principal_axes(points[train_mask])[0][:, :3]


@query_test(prediction.house_price_regressions)
def test_house_price_regressions(result, table):
    houses = table("houses", HOUSE_VALUES).query("price > 0 and sqft_living > 0")
    houses = houses.assign(
        price=np.log(houses.price), sqft_living=np.log(houses.sqft_living)
    )
    keys = houses[["house_id"]].drop_duplicates()
    held_out = houses.house_id.isin(
        keys.house_id[brute_force.is_held_out(keys, "house_id", 4)]
    )
    train = houses[~held_out]
    test = houses[held_out]
    actual = result()
    for model, terms in (("simple", HOUSE_VALUES[1:2]), ("multiple", HOUSE_VALUES[1:])):
        slopes, intercept = brute_force.least_squares(train[terms], train.price)
        r2 = 1 - (
            (test[terms] @ slopes + intercept - test.price) ** 2
        ).mean() / test.price.var(ddof=0)
        model_rows = (
            actual[actual.model == model].set_index("term").drop(columns="model")
        )
        assert len(model_rows) == len(terms) + 1
        assert_close(
            model_rows.loc[["intercept", *terms]],
            [[value, len(train), len(test), r2] for value in (intercept, *slopes)],
        )


@query_test(prediction.cross_validate_bayes)
def test_cross_validate_bayes(result, table):
    districts = table("districts", ["development_status"])
    folds = (
        brute_force.shuffle_rank(districts, "district_id", within="development_status")
        % 5
    )

    def predict(queries, train, labels):
        queries, train = (
            np.where(np.isnan(points), np.nanmedian(train, axis=0), points)
            for points in (queries, train)
        )
        return brute_force.gaussian_predict(
            z_scores(queries, train), z_scores(train), labels
        )

    scores = np.array(
        brute_force.cross_validate_accuracy(
            districts[INDICATORS], districts.development_status, folds, predict
        ),
        float,
    )
    fold_sizes = np.bincount(folds)
    expected = [
        range(5),
        fold_sizes,
        scores * fold_sizes,
        scores,
        [scores.mean()] * 5,
        [scores.std()] * 5,
    ]
    assert_close(result("fold"), np.column_stack(expected))


@query_test(prediction.score_with_saved_model)
def test_score_with_saved_model(result, table):
    patients = table("patients", ["outcome"])
    screenings = table("screenings").drop_duplicates("screening_id")
    train, queries = (
        df[SCREENING_MEASURES].fillna(patients[SCREENING_MEASURES].median())
        for df in (patients, screenings)
    )
    axes = brute_force.principal_axes(z_scores(train))[0][:, :3]
    classes, posteriors = brute_force.gaussian_posteriors(
        z_scores(queries, train) @ axes, z_scores(train) @ axes, patients.outcome
    )
    expected = [
        screenings.screening_id,
        classes[posteriors.argmax(axis=1)],
        posteriors.max(axis=1),
    ]
    assert_close(result("screening_id"), np.column_stack(expected))


@query_test(prediction.grow_gini_tree)
def test_grow_gini_tree(result, table):
    districts = table("districts", [*INDICATORS, "development_status"])
    tree = brute_force.fit_gini_tree(
        districts[INDICATORS], districts.development_status, max_depth=5, min_leaf=5
    )
    nodes = result().set_index("node_no")
    assert len(nodes) == len(tree) > 5
    for path, (counts, feature, threshold) in tree.items():
        node = nodes.loc[int("1" + path, 2)]
        assert node.feature == (None if feature is None else INDICATORS[feature])
        assert_close(
            node.iloc[1:],
            [
                threshold,
                sum(counts),
                brute_force.weighted_gini_impurity(counts) / sum(counts),
                np.argmax(counts) + 1,
            ],
        )


@query_test(prediction.pruned_tree_rules)
def test_pruned_tree_rules(result, table):
    surveys = table("flight_surveys", [*FLIGHT_NUMBERS, "satisfied"])
    tree = brute_force.fit_gini_tree(
        surveys[FLIGHT_NUMBERS], surveys.satisfied, max_depth=5, min_leaf=5, alpha=0.001
    )

    def format_condition(path):
        _, feature, threshold = tree[path[:-1]]
        return f"{FLIGHT_NUMBERS[feature]} {'<=' if path[-1] == '0' else '>'} {threshold:.1f}"

    leaves = {
        " AND ".join(
            format_condition(path[: depth + 1]) for depth in range(len(path))
        ): counts
        for path, (counts, feature, _) in tree.items()
        if feature is None
    }
    rules = result().set_index("rule")
    assert sorted(rules.index) == sorted(leaves)
    for rule, counts in leaves.items():
        assert_close(
            rules.loc[rule],
            [
                np.argmax(counts),
                sum(counts),
                sum(counts) / len(surveys),
                max(counts) / sum(counts),
            ],
        )


@query_test(prediction.neural_satisfaction)
def test_neural_satisfaction(result, table):
    surveys = table("flight_surveys", [*FLIGHT_NUMBERS, "satisfied"]).drop_duplicates(
        "survey_id"
    )
    held_out = brute_force.is_held_out(surveys, "survey_id", 5, "satisfied")
    train = surveys[~held_out]
    test = surveys[held_out]
    scored = result("survey_id")
    assert list(scored.survey_id) == list(test.survey_id)
    assert scored.probability.between(0, 1).all() and list(scored.prediction) == list(
        scored.probability > 0.5
    )
    accuracy = (scored.prediction == scored.satisfied).mean()
    assert_accuracy_meets_bayes_baseline(
        accuracy,
        test[FLIGHT_NUMBERS],
        test.satisfied,
        train[FLIGHT_NUMBERS],
        train.satisfied,
    )
