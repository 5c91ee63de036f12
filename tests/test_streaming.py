"""Streaming job tests. Each query restarts between input batches, and the first batch is replayed to simulate a crash."""

from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabmine.models.scaling import StandardScalerModel
from tabmine.operators.hidden_models import create_global_model
from tabmine.plans.sequences import INFECTION_PHRASES
from tabmine.queries.streams import DEFENCE_MODEL
from tabmine.queries.tables import EXAM_LAYOUT
from tabmine.streaming import jobs
from tabmine.streaming.runtime import read_stream
from tabmine.streaming.tables import StoredTable
from tests import brute_force
from tests.support import assert_close, create_df_from_columns


def timestamp_on_day(day):
    return datetime(2025, 1, day, 23, tzinfo=UTC)


def rows(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batches(start_query, *batches):
        input_dir = tmp_path / "inbox"
        job_dir = tmp_path / "job"
        input_dir.mkdir()
        for batch_id, columns in enumerate(batches):
            pq.write_table(pa.table(columns), input_dir / f"{batch_id}.parquet")
            result = start_query(
                read_stream(spark, str(input_dir)), str(job_dir)
            ).result()
            if batch_id == 0:
                # Simulate a crash after the output is written but before the batch is committed to the checkpoint.
                for commit_file in (job_dir / "checkpoint" / "commits").iterdir():
                    commit_file.unlink()
        return result

    return run_batches


def test_every_key_is_scored_once(deliver):
    model = StandardScalerModel(["x"], [1.0], [2.0])
    result = deliver(
        lambda stream, job_dir: jobs.apply_model(
            stream, model, ["id", "x"], job_dir, once_per="id"
        ),
        {"id": [1, 1, 2], "x": [3, 3, 5]},
        {"id": [2, 3], "x": [5, 7]},
    )
    assert rows(result) == [(1, 1), (2, 2), (3, 3)]


def test_late_event_updates_weekly_aggregate(deliver):
    def start_query(stream, job_dir):
        weekly_counts = jobs.weekly_symbol_counts(
            stream, "id", [], "at", {"ill": "ill", None: "unknown"}
        )
        return jobs.upsert_aggregate(weekly_counts, ["week_start"], job_dir)

    result = deliver(
        start_query,
        {
            "id": [1, 2],
            "at": [timestamp_on_day(5), timestamp_on_day(28)],
            "symbol": ["ill", "ill"],
        },
        {
            "id": [1, 3],
            "at": [timestamp_on_day(5), timestamp_on_day(1)],
            "symbol": ["ill", None],
        },
    )
    assert rows(result) == [(date(2024, 12, 30), 1, 1), (date(2025, 1, 27), 1, 0)]


def test_published_model_covers_all_batches(deliver):
    result = deliver(
        lambda stream, job_dir: jobs.start_bayes_model_stream(
            stream, ["x"], "y", job_dir
        ),
        {"x": [1.0, float("nan")], "y": [0, 1]},
        {"x": [5.0, None, 9.0], "y": [0, 0, None]},
    )
    assert rows(result) == [
        (0, 3, 0.75, "x", 2, 3, 4),
        (1, 1, 0.25, "x", 0, None, None),
    ]


def test_cooccurrence_chains_deduplicate_rows_across_batches(deliver):
    result = deliver(
        lambda stream, job_dir: jobs.start_cooccurrence_chains_stream(
            stream, "id", ["a", "b", "c"], ["site"], job_dir
        ),
        {"id": [1, 2], "site": [7, 8], "a": [1, 1], "b": [1, 1], "c": [0, 0]},
        {"id": [1, 3], "site": [7, 7], "a": [1, 1], "b": [1, None], "c": [0, 1]},
    )
    transitions = result.filter("from_state = 'a'").select(
        "site", "to_state", "together", "probability"
    )
    assert rows(transitions) == [(7, "b", 1, 0.5), (7, "c", 1, 0.5), (8, "b", 1, 1)]


def test_late_observation_is_decoded_in_event_time_order(spark, deliver, tmp_path):
    def start_query(stream, job_dir):
        model = create_global_model(spark, **DEFENCE_MODEL)
        return jobs.start_hidden_states_stream(
            stream,
            model,
            INFECTION_PHRASES,
            job_dir,
            key="id",
            sequence="horse",
            time="at",
            text="note",
        )

    # The notes are synthetic test data.
    result = deliver(
        start_query,
        {
            "id": [1, 2, 3],
            "horse": [1, 1, 2],
            "at": [timestamp_on_day(1), timestamp_on_day(9), timestamp_on_day(2)],
            "note": ["infection", "No infection", "infection"],
        },
        {
            "id": [2, 4],
            "horse": [1, 1],
            "at": [timestamp_on_day(9), timestamp_on_day(3)],
            "note": ["No infection", "Infection"],
        },
        {"id": [5], "horse": [1], "at": [timestamp_on_day(20)], "note": ["asleep"]},
    )
    first, second = rows(result)
    assert (first[:-1], second[:-1]) == (
        (1, 3, timestamp_on_day(9), "High"),
        (2, 1, timestamp_on_day(2), "Low"),
    )
    assert_close(
        first[-1], brute_force.viterbi([1, 1, 0], *list(DEFENCE_MODEL.values())[1:])[1]
    )
    assert rows(StoredTable(spark, f"{tmp_path}/job/unmatched").read()) == [
        (5, 1, timestamp_on_day(20), "asleep")
    ]


def test_late_file_does_not_overwrite_newer_records(spark, deliver, tmp_path):
    # The file contents are synthetic test data.
    header = "patient_no,Age,Outcome\n"
    result = deliver(
        lambda stream, job_dir: jobs.start_latest_rows_stream(
            stream, EXAM_LAYOUT, ["at"], job_dir
        ),
        {
            "at": [timestamp_on_day(5)],
            "body": [header + "1,30,0\n1,,1\n2,40,0\nbroken"],
        },
        {
            "at": [timestamp_on_day(1), timestamp_on_day(6)],
            "body": [header + "1,99,0\n3,50,1", header + "2,41,1"],
        },
    )
    assert rows(result.select("patient_no", "age", "outcome")) == [
        (1, None, 1),
        (2, 41, 1),
        (3, 50, 1),
    ]
    assert rows(StoredTable(spark, f"{tmp_path}/job/quarantine").read()) == [
        (timestamp_on_day(5), 4, "broken", "wrong number of fields")
    ]


def test_snapshots_keep_latest_rows_and_ignore_failed_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], merge_every=2)
    create_df_from_columns(spark, key=[0], value=[-1], _batch=[9]).write.parquet(
        f"{tmp_path}/000000000001-dead-changes"
    )
    for batch_id in range(4):
        table.write(
            create_df_from_columns(
                spark, key=[0, batch_id + 1], value=[batch_id, batch_id]
            ),
            batch_id,
        )
    assert rows(table.read()) == [(0, 3), (1, 0), (2, 1), (3, 2), (4, 3)]
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_appended_batches_are_compacted_to_limit_directories_read(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), merge_every=3, order=["week"])
    for batch_id in range(8):
        table.write(create_df_from_columns(spark, week=[0, batch_id]), batch_id)
    assert rows(table.read()) == [(0,)] * 9 + [(week,) for week in range(1, 8)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3


def test_compacting_recent_batches_does_not_rewrite_base_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], merge_every=3)
    table.replace(create_df_from_columns(spark, key=[0, 1], value=[99, 99]), 99)
    for batch_id in (100, 101, 102, 102, 103, 104):
        table.write(
            create_df_from_columns(
                spark, key=[1, batch_id], value=[batch_id, batch_id]
            ),
            batch_id,
        )
    assert rows(table.read()) == [
        (0, 99),
        (1, 104),
        *((batch_id, batch_id) for batch_id in range(100, 105)),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert (
        spark.read.parquet(*map(str, tmp_path.iterdir())).filter("key = 0").count() == 1
    )
