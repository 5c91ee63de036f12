import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabmine.llm.lasso import fit_lasso_logistic
from tabmine.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_close, create_df_from_rows

LABEL_SCHEMA = "doc_id long, quality int"


def scores(model, docs_df):
    return np.array(
        [
            row["score"]
            for row in collect_sorted_by_id(
                docs_df.withColumn("score", model.score(col("text")))
            )
        ]
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((800, 30)) < 0.4
    totals = rng.integers(1, 4, 800)
    positives = rng.binomial(
        totals, 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))
    )
    intercept, weights = fit_lasso_logistic(features, positives, totals, penalty=0.02)
    residuals = (
        totals / (1 + np.exp(-intercept - features @ weights)) - positives
    ) / totals.sum()
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert_close(
        [residuals.sum(), *residuals @ features[:, :2]],
        [0, -0.02, 0.02],
        tolerance=1e-5,
    )
    assert np.abs(residuals @ features[:, 2:]).max() <= 0.02


def test_sparse_ensemble_learns_two_feature_interaction(spark):
    rng = random.Random(0)
    feature_pairs = [(rng.random() < 0.7, rng.random() < 0.3) for _ in range(700)]
    texts = [
        ("# " if has_symbols else " ").join(
            random_words(rng, rng.randint(10, 40) + 50 * is_long)
        )
        for is_long, has_symbols in feature_pairs
    ]
    is_high_quality = np.array(
        [is_long != has_symbols for is_long, has_symbols in feature_pairs]
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "label", "quality"
    )
    labels_df = create_df_from_rows(
        spark,
        LABEL_SCHEMA,
        *enumerate(is_high_quality[:500].astype(int)),
        (None, 1),
        (3, None),
        (900, 0),
        (4, 7),
    )
    model = fit_rule_ensemble(docs_df, labels_df.union(labels_df), max_rows=400)
    assert np.mean((scores(model, docs_df) > 0.5)[500:] == is_high_quality[500:]) > 0.97
    assert len(model.weights) < 40 and any(" and " in rule for rule in model.describe())
    assert (
        fit_rule_ensemble(
            docs_df.union(docs_df).repartition(3), labels_df, max_rows=400
        )
        == model
    )

    edge_case_scores = scores(
        model, create_documents_df(spark, [*EDGE_CASE_TEXTS, "long " * 100_000])
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and ((edge_case_scores > 0) & (edge_case_scores < 1)).all()
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0), (0, 1), (1, 0), (1, 1)], 1 / 2)],
)
def test_uninformative_labels_give_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, [None, "some words"])
    model = fit_rule_ensemble(
        docs_df, create_df_from_rows(spark, LABEL_SCHEMA, *labels)
    )
    assert_close(scores(model, docs_df), [score, score])


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert not len(
        scores(
            fit_rule_ensemble(
                docs_df, create_df_from_rows(spark, LABEL_SCHEMA, (1, 1))
            ),
            docs_df,
        )
    )
