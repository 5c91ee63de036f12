"""Ingest delivered CSV files whose headers vary between files.

Spark's CSV reader applies one header to a whole folder. This module attaches each file's header to its lines and
parses them with column expressions, in batch or streaming mode. Files are comma-separated and unquoted, with an
optional byte-order mark and LF or CRLF line endings.

Most functions take ``lines_df``: a DataFrame with the columns that identify a file, its ``header`` fields, the
same fields trimmed and lower-cased as ``names``, a ``position`` that increases through the file and is 0 for the
header line, and the raw ``line``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    struct,
    trim,
    url_decode,
    when,
)

from tabmine.functions import sql
from tabmine.functions.labels import label_by_rules
from tabmine.functions.numeric import DECIMAL_PATTERN, INTEGER_PATTERN, parse_decimal
from tabmine.operators.columns import with_expressions_once
from tabmine.operators.joins import lookup_join
from tabmine.operators.summaries import create_local_dataframe
from tabmine.session import materialize_checkpoint

WHOLE_FILE_BYTES = 32 * 2**20
_TASK_BYTES = 128 * 2**20
_TASK_FILES = 2_000
_LINE_COLUMNS = ("header", "names", "position", "line")
_SPLIT_FIELDS_EXPR = "split(line, ',')"
_KEY_PATTERN = r"\A[0-9]{1,18}\z"
_TYPES = ("empty", "integer", "double", "string")


@dataclass(frozen=True)
class Layout:
    """Expected columns of a delivered file. Headers match case-insensitively; the first of any duplicates is used.

    Attributes:
        columns: mapping from each expected header name to its output column name.
        key: header of the row key, whose values must be 1 to 18 digits.
        label: header of the 0/1 label. A file missing the key or label column is rejected.
    """

    columns: Mapping[str, str]
    key: str
    label: str


def explode_file_lines(files_df: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode a column of file contents into one row per line. Even an empty file yields a header row."""
    split_df = files_df.withColumn(
        body_col, split(regexp_replace(body_col, r"\A\ufeff", ""), r"\r?\n")
    )
    with_header_df = split_df.selectExpr(
        "*", *_header_columns(f"{sql.quoted(body_col)}[0]")
    )
    # A non-outer explode would make Spark split every body two more times to check that it has lines.
    lines_df = with_header_df.select(
        "*", posexplode_outer(body_col).alias("position", "line")
    ).drop(body_col)
    return lines_df.filter("position = 0 OR line != ''")


def read_folder_lines(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the lines of every file in a folder, along with their ``file_name``.

    Files up to ``whole_file_bytes`` are read whole, which avoids a shuffle. Larger files are split across tasks.
    """
    binary_df = spark.read.format("binaryFile").load(folder)
    files_df = binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "STRING(content) AS body",
        "length",
    )
    file_count, max_bytes, total_bytes = files_df.selectExpr(
        "count(*)", "max(length)", "coalesce(sum(length), 0)"
    ).first()
    # By default, Spark would create a task, and therefore an output file, for every few dozen small files.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // _TASK_BYTES,
        file_count // _TASK_FILES,
    )
    small_files_df = (
        files_df.filter(f"length <= {whole_file_bytes}")
        .drop("length")
        .coalesce(num_partitions)
    )
    # Spark skips zero-byte files, but they must still be reported.
    placeholder_rows = [
        (unquote(path.rsplit("/", 1)[-1]), "") for path in binary_df.inputFiles()
    ]
    if len(placeholder_rows) > file_count:
        small_files_df = small_files_df.union(
            create_local_dataframe(spark, placeholder_rows, small_files_df.schema).join(
                files_df, "file_name", "anti"
            )
        )
    lines_df = explode_file_lines(small_files_df)
    if not file_count or max_bytes <= whole_file_bytes:
        return lines_df
    large_files_df = spark.read.text(folder, lineSep="\n").filter(
        f"_metadata.file_size > {whole_file_bytes}"
    )
    return lines_df.unionByName(_explode_block_lines(large_files_df))


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse lines into the layout's typed columns and add a rejection ``reason``, which is null for valid lines.

    The header line of a rejected file is retained so that the file is reported even if it has no data lines.
    """
    field_cols = _expected_field_columns(layout)

    def parse_field(header: str) -> Column:
        value = field_cols[header]
        if header == layout.key:
            return when(value.rlike(_KEY_PATTERN), value).cast("bigint")
        if header == layout.label:
            return when(value.isin("0", "1"), value).cast("int")
        return parse_decimal(value)

    rejection_reason = label_by_rules(
        {
            f"file lacks {layout.key}": _missing_column_expr(layout.key),
            f"file lacks {layout.label}": _missing_column_expr(layout.label),
            "wrong number of fields": "size(cells) != size(header)",
            f"invalid {layout.key}": parse_field(layout.key).isNull(),
        }
    )
    fields_df = _with_expected_fields(
        lines_df.filter(
            f"position > 0 OR {_missing_column_expr(layout.key)} OR {_missing_column_expr(layout.label)}"
        ),
        layout,
    )
    typed_cols = (
        parse_field(header).alias(name) for header, name in layout.columns.items()
    )
    return fields_df.select(
        *_file_columns(lines_df),
        "position",
        "line",
        *typed_cols,
        rejection_reason.alias("reason"),
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``parse_lines``."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def rejected_lines(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the raw lines that ``parse_lines`` rejected, each with its rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop(*layout.columns.values())


def validate_files(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Report each file's missing columns, acceptance status and data quality counts."""
    field_cols = _expected_field_columns(layout).values()
    non_numeric_count = sum(
        when((value != "") & parse_decimal(value).isNull(), 1).otherwise(0)
        for value in field_cols
    )
    counts_df = (
        _with_expected_fields(lines_df, layout)
        .withColumn("junk", non_numeric_count)
        .groupBy(*_file_columns(lines_df), "names")
        .agg(
            expr("count_if(position > 0) AS data_lines"),
            expr(
                "count_if(position > 0 AND size(cells) != size(header)) AS malformed_lines"
            ),
            expr(
                "sum(IF(position > 0 AND size(cells) = size(header), junk, 0)) AS non_numeric_cells"
            ),
        )
    )
    return counts_df.selectExpr(
        *_file_columns(lines_df),
        f"{sql.names_where({header: _missing_column_expr(header) for header in layout.columns})} AS missing_columns",
        f"NOT ({_missing_column_expr(layout.key)} OR {_missing_column_expr(layout.label)}) AS is_accepted",
        "data_lines",
        "malformed_lines",
        "non_numeric_cells",
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, using only well-formed lines."""
    well_formed_df = with_expressions_once(
        lines_df, {"cells": _SPLIT_FIELDS_EXPR}
    ).filter("size(cells) = size(header) AND header != array('')")
    cells_df = well_formed_df.selectExpr(
        *_file_columns(lines_df),
        "position",
        "header",
        "posexplode(cells) AS (place, cell)",
    )
    value = trim("cell")
    type_index = (
        when(value == "", 0)
        .when(value.rlike(INTEGER_PATTERN), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
    return (
        cells_df.withColumn("kind", when(col("position") > 0, type_index))
        .groupBy(
            *_file_columns(lines_df),
            expr("place + 1 AS column_no"),
            expr("trim(header[place]) AS column_name"),
        )
        .agg(
            expr("count_if(kind > 0) AS filled_cells"),
            expr("count_if(kind = 0) AS empty_cells"),
            expr(
                f"{sql.array(map(sql.literal, _TYPES))}[coalesce(max(kind), 0)] AS inferred_type"
            ),
        )
    )


def _explode_block_lines(text_df: DataFrame) -> DataFrame:
    numbered_df = materialize_checkpoint(
        text_df.select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("number"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    first_lines_df = numbered_df.groupBy("file_name", "block").agg(
        F.min(struct("number", "line")).alias("first")
    )
    headers_df = first_lines_df.filter("block = 0").selectExpr(
        "file_name", *_header_columns("first.line")
    )
    blocks_df = first_lines_df.selectExpr(
        "file_name", "block", "first.number AS first_number"
    ).join(headers_df, "file_name")
    # A block never has more lines than bytes, so numbering lines from its byte offset preserves file order.
    lines_df = lookup_join(numbered_df, blocks_df, ["file_name", "block"]).selectExpr(
        "file_name",
        "header",
        "names",
        "block + INT(block > 0) + number - first_number AS position",
        "line",
    )
    return lines_df.filter("position = 0 OR line != ''")


def _header_columns(line_expr: str) -> tuple[str, str]:
    return (
        f"split({line_expr}, ',') AS header",
        f"transform(split({line_expr}, ','), name -> lower(trim(name))) AS names",
    )


def _file_columns(lines_df: DataFrame) -> Sequence[str]:
    return [sql.quoted(name) for name in lines_df.columns if name not in _LINE_COLUMNS]


def _missing_column_expr(header: str) -> str:
    return f"NOT array_contains(names, {sql.literal(header.lower())})"


def _expected_field_columns(layout: Layout) -> dict[str, Column]:
    return {header: col(f"_cell{i}") for i, header in enumerate(layout.columns)}


def _with_expected_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``cells`` array and one trimmed column per expected header, null if the file lacks that header."""
    lines_df = with_expressions_once(lines_df, {"cells": _SPLIT_FIELDS_EXPR})
    index_exprs = [
        f"array_position(names, {sql.literal(header.lower())}) - 1"
        for header in layout.columns
    ]
    field_exprs = [
        (f"_cell{i}", f"trim({sql.element('cells', index_expr)})")
        for i, index_expr in enumerate(index_exprs)
    ]
    # Add columns in small batches to keep each generated method short enough for the JVM to compile.
    for expr_batch in batched(field_exprs, 5):
        lines_df = with_expressions_once(lines_df, dict(expr_batch))
    return lines_df
