"""End-to-end CLI tests that run jobs on CSV files without a key column. All data is synthetic."""

import json

import numpy as np
import pandas as pd
import pytest

from tabmine import cli


@pytest.fixture
def people():
    rng = np.random.default_rng(11)
    is_positive = rng.random(160) < 0.4
    informative_features = {
        "Glucose": rng.normal(100 + 50 * is_positive, 12).round(),
        "Blood.Pressure": rng.normal(70 + 9 * is_positive, 5).round(),
    }
    noise_features = {
        "BMI": rng.normal(28, 3, 160).round(1),
        "Home Town": rng.choice(["Ash", "ash", "Elm"], 160),
    }
    return pd.DataFrame(
        informative_features | noise_features | {"Outcome": is_positive.astype(int)}
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_job(job, source, *options):
        source.to_csv(
            tmp_path / "input.csv",
            index=False,
            encoding="utf-8-sig",
            lineterminator="\r\n",
        )
        cli.main(
            [
                job,
                "--source",
                str(tmp_path / "input.csv"),
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )
        run_dir = max((tmp_path / "out").iterdir())
        outputs = {
            path.parent.name: pd.concat(map(pd.read_csv, path.parent.glob("*.csv")))
            for path in run_dir.glob("*/*.csv")
        }
        return json.loads((run_dir / "report.json").read_text()), outputs

    return run_job


def test_clean_table(run, people):
    people.loc[:3, "BMI"] = [2231, -31, np.nan, np.nan]
    report, outputs = run(
        "clean-table", people, "--outlier-column", "bmi", "--sweeps", "2"
    )
    cleaned = outputs["cleaned"]
    assert report["outlier_column"] == "BMI" and report["upper_fence"] < 40
    assert list(cleaned) == [
        "Glucose",
        "Blood.Pressure",
        "BMI",
        "Outcome",
        "Home Town_Ash",
        "Home Town_Elm",
        "Home Town_ash",
    ]
    assert (
        len(cleaned.dropna()) == 160
        and (cleaned.min() == 0).all()
        and (cleaned.max() == 1).all()
    )


def test_fill_then_classify_with_and_without_test_input(run, people, tmp_path):
    options = "--target", "Blood.Pressure", "--label", "outcome", "--max-neighbors", "3"
    report, outputs = run("fill-then-classify", people, *options)
    assert (
        list(outputs["accuracy_by_k"].test_rows) == [40] * 3
        and report["accuracy"] > 0.85
    )

    people[:30].assign(**{"Blood.Pressure": None}).drop(columns="BMI").to_csv(
        tmp_path / "test.csv", index=False
    )
    report, outputs = run(
        "fill-then-classify",
        people[30:],
        *options,
        "--test-source",
        str(tmp_path / "test.csv")
    )
    assert (
        outputs["filled_test_rows"]["Blood.Pressure"].between(55, 95).sum() == 30
        and report["accuracy"] > 0.85
    )


def test_invalid_test_values_become_null_under_training_schema(run, people, tmp_path):
    people[:30].assign(BMI=["NA", "unknown", *people.BMI[2:30]]).to_csv(
        tmp_path / "test.csv", index=False
    )
    options = (
        "--target",
        "Blood.Pressure",
        "--label",
        "Outcome",
        "--test-source",
        str(tmp_path / "test.csv"),
    )
    _, outputs = run(
        "fill-then-classify", people[30:], *options, "--max-neighbors", "1"
    )
    assert outputs["filled_test_rows"].BMI.isna().sum() == 2 and list(
        outputs["accuracy_by_k"].test_rows
    ) == [30]


def test_segments_are_reported_and_written(run, people):
    labels = people.Outcome
    customers = pd.DataFrame(
        {
            "age": people.BMI + 30 * labels,
            "income": people.Glucose,
            "spending": 80 - 60 * labels,
        }
    )
    report, outputs = run("segment-customers", customers, "--max-clusters", "3")
    assert (
        list(report["inertia"]),
        list(report["silhouette"]),
        report["clusters"],
    ) == ([*"123"], [*"23"], 2)
    assert report["silhouette_change"] <= 0.01
    np.testing.assert_allclose(
        pd.DataFrame(report["centers"]), customers.groupby(labels).mean(), rtol=1e-6
    )
    assert (
        outputs["customers"].groupby("cluster").size().tolist()
        == labels.value_counts().sort_index().tolist()
    )
    assert set(outputs["summary"].segment) == {
        "aspirational_spenders",
        "frugal_affluents",
    }


def test_outlier_audit_reports_row_counts_and_first_rows(run, people):
    people.loc[0, "BMI"] = 2231
    report, _ = run("audit-outlier-removal", people, "--columns", "BMI")
    q1, q3 = people.BMI.quantile([0.25, 0.75])
    inliers = people.BMI[people.BMI.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    for stage, values in (("before", people.BMI), ("after", inliers)):
        assert report[stage]["rows"] == len(values)
        assert [row["BMI"] for row in report[stage]["first_rows"]] == values.tolist()[
            :20
        ]


def test_tune_tree_with_a_custom_grid(run, people):
    report, outputs = run(
        "tune-tree", people, "--label", "Outcome", "--grid", '{"max_depth": [0, 1]}'
    )
    assert (
        report["parameters"] == {"max_depth": 1}
        and sum(report["sizes"].values()) == 160
    )
    assert (
        outputs["rules"].rule.str.startswith("Glucose").all()
        and len(report["tree"]) == 3
    )


def test_writes_no_rules_when_no_params_qualify(run, people):
    report, outputs = run(
        "mine-readable-rules",
        people[["Glucose", "Home Town", "Outcome"]],
        "--banded",
        "glucose",
    )
    assert (
        len(report["rule_counts"]) == 27
        and "no setting" in report["chosen"]
        and not outputs
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["clean-table", "--outlier-column", "weight"], "Missing column 'weight'"),
        (
            ["fill-then-classify", "--target", "Pulse", "--label", "Outcome"],
            "Missing columns ['Pulse']",
        ),
        (
            ["flag-holdout", "--label", "Outcome", "--flags", "ampicillin"],
            "Missing columns ['ampicillin']",
        ),
        (
            ["stack-on-clusters", "--cluster-by", "glucose", "bmi", "age"],
            "Missing columns ['age']",
        ),
        (
            ["compare-reducers", "--label", "Outcome", "--name", "BMI"],
            "['Home Town'] must be numeric",
        ),
    ],
)
def test_invalid_input_exits_with_error_message(
    run, people, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(arguments[0], people, *arguments[1:])
    assert exc_info.value.code == 1 and message in capsys.readouterr().err
