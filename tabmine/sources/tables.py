"""Read tables from CSV with headers, Parquet or the catalog, and write tables to CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, every, regexp_replace, to_json, trim, when
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructField, StructType

from tabmine.functions import sql
from tabmine.functions.numeric import DECIMAL_PATTERN
from tabmine.operators.columns import normalize_columns, text_columns
from tabmine.session import session_settings
from tabmine.sources.folders import first_data_file

Source = str | DataFrame
Schema = str | StructType | None

# Strings that spreadsheets, databases and statistics tools use to represent missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")
# RFC 4180 quoting, no whitespace trimming, and timestamps with microsecond precision.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_table(spark: SparkSession, source: Source, schema: Schema = None) -> DataFrame:
    """Read a CSV or Parquet file or folder, or a catalog table, and trim its column names.

    ``schema`` sets column types by name, ignoring order and case. If it is omitted, CSV types are inferred.
    """
    if isinstance(source, DataFrame):
        return _enforce_schema(source, schema)
    file_name = first_data_file(spark, source)
    if file_name is not None:
        return (
            read_csv(spark, source, schema)
            if ".csv" in file_name.lower()
            else _enforce_schema(spark.read.parquet(source), schema)
        )
    if all(
        part.isidentifier() for part in source.split(".")
    ) and spark.catalog.tableExists(source):
        return _enforce_schema(spark.table(source), schema)
    raise FileNotFoundError(f"There is no input at {source}.")


def read_csv(
    spark: SparkSession, path: str, schema: Schema = None, splittable: bool = False
) -> DataFrame:
    """Read CSV with a header row, handling byte-order marks, padded headers, CRLF and multiline quoted values.

    Empty fields become null. So do ``NULL_MARKERS``, except in columns that ``schema`` declares as strings.
    Records with the wrong number of fields and files with mismatched headers raise an error. Each file is read by a
    single task; if no value contains a line break, set ``splittable`` to split large files across tasks.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=not splittable, enforceSchema=False, mode="FAILFAST"
    )
    raw_df = reader.csv(path, inferSchema=schema is None)
    declared_cols = {name.lower() for name in _fields(schema).names}
    normalized_df = normalize_columns(raw_df)
    undeclared_cols = [
        name
        for name in text_columns(normalized_df)
        if name.lower() not in declared_cols
    ]
    return _enforce_schema(
        _nullify_markers_and_infer_types(normalized_df, undeclared_cols), schema
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast existing columns to their schema types. Invalid values become null, but ``30.0`` is a valid integer."""
    existing_cols = {name.lower() for name in df.columns}
    string_cols = {name.lower() for name in text_columns(df)}

    def cast_field(field: StructField) -> Column:
        value = sql.column(field.name)
        if field.name.lower() in string_cols and isinstance(
            field.dataType, IntegralType
        ):
            value = regexp_replace(value, r"(?<=[0-9])\.0*\s*\z", "")
        return value.try_cast(field.dataType)

    return df.withColumns(
        {
            field.name: cast_field(field)
            for field in schema
            if field.name.lower() in existing_cols
        }
    )


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 5_000_000) -> None:
    """Write UTF-8 CSV files with headers to a new folder. Arrays, maps and structs are serialized as JSON.

    The data round-trips through ``read_csv`` with the same schema, except that empty strings become null.
    """
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = df.withColumns(
        {name: to_json(sql.column(name)) for name in nested_cols}
    )
    # Without case sensitivity, one-hot columns for categories that differ only in case are rejected as duplicates.
    has_case_collision = len({name.lower() for name in df.columns}) < len(df.columns)
    with session_settings(
        df.sparkSession,
        {"spark.sql.caseSensitive": "true"} if has_case_collision else {},
    ):
        serialized_df.write.options(
            **_CSV_DIALECT, **_CSV_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
        ).csv(folder)


def _enforce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Require the schema's columns and apply its name casing and types. Invalid values become null."""
    return cast_columns(
        normalize_columns(df, required=_fields(schema).names), _fields(schema)
    )


def _fields(schema: Schema) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or StructType()
    )


def _nullify_markers_and_infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace null markers with null in the given string columns, then cast those that contain only numbers."""
    cleaned_df = df.withColumns(
        {
            name: when(~trim(sql.column(name)).isin(*NULL_MARKERS), sql.column(name))
            for name in columns
        }
    )

    def infer_numeric_type(name: str) -> Column:
        value = trim(sql.column(name))
        is_integral = count(value.try_cast("long")) == count(value)
        return when(
            every(value.rlike(DECIMAL_PATTERN)),
            when(is_integral, "long").otherwise("double"),
        )

    # Spark detects records with the wrong number of fields only when the scan reads every column.
    inferred_types = cleaned_df.agg(
        *map(infer_numeric_type, columns),
        *(count(sql.column(name)) for name in df.columns),
    ).first()
    return cleaned_df.withColumns(
        {
            name: trim(sql.column(name)).cast(dtype)
            for name, dtype in zip(columns, inferred_types)
            if dtype
        }
    )
