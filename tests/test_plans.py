"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import numpy as np
import pytest
from tabmine.operators.decoding import decode_chunks
from tabmine.operators.hidden_models import create_global_model
from tabmine.operators.joins import lookup_join
from tabmine.operators.neighbors import radius_join
from tabmine.operators.ranking import with_rank
from tabmine.operators.splits import split_holdout
from tests.support import create_points_df

FEATURES = ["x0", "x1"]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "points")
    points = np.random.default_rng(0).normal(size=(300, 2))
    df, _ = create_points_df(
        spark, points, label=np.arange(300) % 2, unused=["text"] * 300
    )
    df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def plan_of(capsys):
    def get_validated_plan(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
        return plan

    return get_validated_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_holdout_split_does_not_shuffle(stored, plan_of):
    assert count_shuffles(plan_of(split_holdout(stored, "id", per="label"))) == 0


def test_global_rank_does_not_use_window(stored, plan_of):
    assert "Window" not in plan_of(with_rank(stored, ["x0"]))


def test_small_lookup_is_broadcast(stored, plan_of):
    assert (
        count_shuffles(
            plan_of(lookup_join(stored, stored.groupBy("label").count(), ["label"]))
        )
        == 0
    )


def test_lookup_above_broadcast_threshold_uses_salted_join(stored, plan_of, at_scale):
    plan = plan_of(lookup_join(stored, stored.groupBy("label").count(), ["label"]))
    assert re.search(r"hashpartitioning\(.*_salt", plan)


def test_radius_join_and_short_sequence_decoding_each_shuffle_once(
    spark, stored, plan_of
):
    assert count_shuffles(plan_of(radius_join(stored, FEATURES, 0.1, "id"))) == 1
    events_df = stored.withColumnRenamed("unused", "symbol")
    model = create_global_model(spark, ["only"], [1], [[1]], [[1]])
    assert (
        count_shuffles(
            plan_of(decode_chunks(events_df, model, ["label"], ["id"], ["text"]))
        )
        == 1
    )
