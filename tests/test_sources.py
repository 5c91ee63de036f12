from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tabmine.plans.cleaning import load_deliveries
from tabmine.queries.tables import EXAM_LAYOUT
from tabmine.session import session_settings, get_shared_dir
from tabmine.sources.deliveries import read_folder_lines
from tabmine.sources.runs import Run, export_csv, latest_run, read_export
from tabmine.sources.tables import read_table, write_csv
from tests.made_up_tables import EXAM_FILE_CONTENTS
from tests.support import assert_same_rows, to_pandas, create_df_from_columns


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, content in enumerate(EXAM_FILE_CONTENTS):
        (input_dir / f"lab {index}+.csv").write_bytes(content.encode())
    return str(input_dir)


def test_reads_csv_with_bom_padded_header_and_empty_column(spark, tmp_path):
    path = tmp_path / "exams.CSV"
    path.write_text(
        " Age ,Pressure,Co2-Emissions\r\n31,,1.70E+11\r\n",
        encoding="utf-8-sig",
        newline="",
    )
    assert read_table(spark, str(path)).first().asDict() == {
        "Age": 31,
        "Pressure": None,
        "Co2-Emissions": 1.7e11,
    }
    typed_df = read_table(
        spark, str(path), "`co2-emissions` double, pressure int, age long"
    )
    assert typed_df.dtypes == [
        ("age", "bigint"),
        ("pressure", "int"),
        ("co2-emissions", "double"),
    ]


def test_csv_round_trip_preserves_multiline_fields(spark, tmp_path):
    df = create_df_from_columns(
        spark, id=[1, 2], remark=['late,\n"cold"\nfood', "fine"], label=[0, 1]
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_same_rows(read_table(spark, str(tmp_path / "rows")).toArrow(), df.toArrow())


def test_schema_inference_ignores_null_markers_and_integral_decimals_cast_to_int(
    spark, tmp_path
):
    path = tmp_path / "exams.csv"
    path.write_text(
        "age,bmi,visits,town\n30.0,NA,2,N/A\n,27.5,null,Ash\n30.5,31,4,Elm\n"
    )
    inferred_df = read_table(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "double",
        "double",
        "bigint",
        "string",
    ]
    assert list(map(tuple, inferred_df.take(2))) == [
        (30, None, 2, None),
        (None, 27.5, None, "Ash"),
    ]
    typed_rows = read_table(spark, str(path), "age int, town string").collect()
    assert [(row.age, row.town) for row in typed_rows] == [
        (30, "N/A"),
        (None, "Ash"),
        (None, "Elm"),
    ]


# Synthetic files, intentionally malformed.
@pytest.mark.parametrize(
    "second",
    ["id,income,age\n2,902,32\n", "id,age,income\n2,32\n", "id,age,income\n2,3,2,9\n"],
)
def test_mismatched_headers_and_malformed_records_raise_error(spark, tmp_path, second):
    (tmp_path / "a.csv").write_text("id,age,income\n1,31,901\n")
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|MALFORMED|header does not conform"
    ):
        read_table(spark, str(tmp_path)).select("id").collect()


def test_reads_catalog_table_and_raises_on_missing_input(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("three_rows")
    assert read_table(spark, "three_rows").count() == 3
    for missing_source in ("no_such_table", str(tmp_path / "absent.csv")):
        with pytest.raises(FileNotFoundError, match="no input"):
            read_table(spark, missing_source)


def test_export_round_trip_preserves_edge_case_values(spark, tmp_path):
    # Synthetic strings covering CSV quoting and escaping edge cases.
    texts = [
        "#first",
        "text",
        ' "',
        "a\r\nb\n\r",
        "\r",
        "\\",
        '\\"',
        "null",
        "\t",
        "\x00",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        None,
    ]
    timestamp = datetime(2025, 4, 5, 13, 30, 0, 1, UTC)
    df = create_df_from_columns(
        spark,
        text=texts,
        at=[timestamp] * 11 + [None],
        number=[0.1 + 0.2, float("inf")] * 5 + [-1e-300, None],
    )
    export_csv(df, str(tmp_path))
    assert_same_rows(
        read_export(spark, str(tmp_path), df.schema).toArrow(), df.toArrow()
    )


def test_only_completed_rerun_replaces_export(spark, tmp_path):
    first_export_dir = export_csv(
        spark.range(5, numPartitions=2).selectExpr("id", "1 AS x"), str(tmp_path)
    )
    assert [
        path.read_text().split()[0] for path in Path(first_export_dir).glob("*.csv")
    ] == ["id,x", "id,x"]
    export_csv(spark.range(2).selectExpr("id", "2 AS x"), str(tmp_path), omit_key="id")
    Run(spark, "export", str(tmp_path)).write_csv("rows", spark.range(9))
    assert list(map(tuple, read_export(spark, str(tmp_path), "x int").collect())) == [
        (2,),
        (2,),
    ]


def test_loads_valid_records_and_quarantines_invalid_lines(spark, inbox, tmp_path):
    result = load_deliveries(spark, inbox, str(tmp_path / "out"), layout=EXAM_LAYOUT)
    loaded_rows = sorted(
        result.table.select(
            "file_name", "patient_no", "glucose", "blood_pressure", "age", "outcome"
        ).collect(),
        key=str,
    )
    assert [tuple(row)[1:] for row in loaded_rows] == [
        (1, 120, 70, 31, 1),
        (2, 100, 66, 40, None),
        (1, None, None, 55, 0),
        (3, None, None, 44, 1),
        (3, None, None, None, 1),
        (7, None, None, None, 1),
        (10**18 - 1, None, None, None, 0),
    ]
    assert result.report["lines_set_aside"] == {
        "file lacks Outcome": 2,
        "file lacks patient_no": 4,
        "invalid patient_no": 3,
        "wrong number of fields": 1,
    }
    assert urlparse(latest_run(spark, str(tmp_path / "out"))).path == result.folder


def test_split_file_reads_match_whole_file_reads(spark, inbox):
    def read_lines(**options):
        result = to_pandas(
            read_folder_lines(spark, inbox, **options), "file_name", "position"
        )
        return list(
            zip(
                result.file_name,
                map(list, result.header),
                result.position == 0,
                result.line,
            )
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert read_lines(whole_file_bytes=30) == read_lines()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
