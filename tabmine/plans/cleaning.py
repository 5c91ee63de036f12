"""Jobs that clean and preprocess raw tables for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabmine.functions import sql
from tabmine.models.binning import EqualFrequencyBins
from tabmine.models.encoding import OneHotEncoder, OneHotModel
from tabmine.models.imputation import FILLED_COLUMNS
from tabmine.models.outliers import OutlierFences
from tabmine.models.scaling import MinMaxScaler, standardize
from tabmine.operators.columns import (
    coerce_numeric,
    drop_incomplete_rows,
    find_column,
    normalize_columns,
    numeric_columns,
    select_columns,
    text_columns,
    with_expressions,
    with_key,
)
from tabmine.operators.matching import impute_by_matching
from tabmine.operators.statistics import MAX_LEVELS, compare_stages, shape
from tabmine.session import cached, materialize_checkpoint
from tabmine.sources.deliveries import (
    Layout,
    accepted_rows,
    read_folder_lines,
    parse_lines,
    rejected_lines,
)
from tabmine.sources.runs import JobResult, Run
from tabmine.sources.tables import Schema, Source, read_table

PREVIEW_ROWS = 20


def clean_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    outlier_column: str,
    quartiles: str = "interpolated",
    smooth: Sequence[str] = (),
    sweeps: int = 10,
    trees: int = 0,
    max_levels: int = MAX_LEVELS,
    key: str | None = None,
    ignore: Sequence[str] = (),
    schema: Schema = None,
) -> JobResult:
    """Smooth noisy columns, null out one column's outliers, impute, scale to [0, 1] and one-hot encode categories.

    Missing values are filled by chained imputation from all other columns, which preserves relationships between
    columns. The key and ``ignore`` columns pass through unchanged. Writes ``cleaned`` as CSV, with one indicator
    column per category level. The returned table keeps the categorical columns instead, and lists each row's
    ``hot_columns`` and ``filled_columns``. Raises if there are more than ``max_levels`` category levels in total.
    Set ``trees`` (e.g. 30) to correct each imputation regression with that many boosted trees, which capture
    interactions.
    """
    run = Run(spark, "clean-table", output)
    raw_df = read_table(spark, source, schema)
    df, key = with_key(raw_df, key)
    outlier_column = find_column(df, outlier_column)
    df = coerce_numeric(df, [outlier_column])
    for name in smooth:
        df = (
            EqualFrequencyBins(find_column(df, name), allow_empty=True)
            .fit(df)
            .smooth(df)
        )
    outlier_model = OutlierFences([outlier_column], method=quartiles).fit(df)
    run.note(
        outlier_column=outlier_column, **outlier_model.fences[outlier_column]._asdict()
    )

    numeric_cols = numeric_columns(df, exclude=[key, *ignore])
    encoder = OneHotEncoder(text_columns(df, exclude=[key, *ignore]), max_levels).fit(
        df
    )
    imputed_df = materialize_checkpoint(
        _encode_and_impute(
            outlier_model.transform(df), numeric_cols, encoder, key, sweeps, trees
        )
    )
    cleaned_df = MinMaxScaler(numeric_cols).fit(imputed_df).transform(imputed_df)
    run.write_csv(
        "cleaned", encoder.transform(select_columns(cleaned_df, *raw_df.columns))
    )
    return run.finish(cleaned_df)


def _encode_and_impute(
    df: DataFrame,
    numeric_cols: Sequence[str],
    encoder: OneHotModel,
    key: str,
    sweeps: int,
    trees: int,
) -> DataFrame:
    """Impute numeric columns from each other and the categories; list each row's active one-hot and imputed columns."""
    max_cardinality_col = max(
        encoder.levels, key=lambda name: len(encoder.levels[name]), default=None
    )
    level_expr = (
        "0"
        if max_cardinality_col is None
        else encoder.level_number(max_cardinality_col)
    )
    reduced_encoder = OneHotModel(
        {
            name: levels
            for name, levels in encoder.levels.items()
            if name != max_cardinality_col
        }
    )
    indicators = [indicator for _, indicator in reduced_encoder.flags()]
    missing_cols_expr = sql.names_where(
        {name: f"{sql.finite(name)} IS NULL" for name in numeric_cols}
    )
    annotated_df = with_expressions(
        df, {"hot_columns": encoder.hot_columns(), FILLED_COLUMNS: missing_cols_expr}
    )
    imputed_df = impute_by_matching(
        annotated_df,
        numeric_cols,
        key,
        predictors=indicators,
        level=level_expr,
        sweeps=sweeps,
        trees=trees,
    )
    # A column with no observed values stays missing, so don't report it as imputed.
    return with_expressions(
        imputed_df,
        {FILLED_COLUMNS: f"array_except({FILLED_COLUMNS}, {missing_cols_expr})"},
    )


def audit_outlier_removal(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    columns: Sequence[str] = (),
    key: str | None = None,
    schema: Schema = None,
) -> JobResult:
    """Preview the effect of dropping rows with missing values or outliers.

    Reports the shape and first rows of both stages, and returns each column's statistics before and after.
    """
    run = Run(spark, "audit-outlier-removal", output)
    before_df, key = with_key(
        normalize_columns(read_table(spark, source, schema), numeric=columns), key
    )
    columns = columns or numeric_columns(before_df, exclude=[key])
    stages = {
        "before": before_df,
        "after": OutlierFences(columns).fit(before_df).drop_rows(before_df),
    }
    for stage, df in stages.items():
        preview_rows = df.orderBy(sql.quoted(key)).limit(PREVIEW_ROWS).collect()
        run.note(
            **{
                stage: {
                    **shape(df),
                    "first_rows": [row.asDict() for row in preview_rows],
                }
            }
        )
    return run.finish(compare_stages(stages, columns))


def prepare_labeled(df: DataFrame, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """Drop unlabelled, incomplete and outlier rows, and return the keys, standardised numeric features and label."""
    labelled_df = drop_incomplete_rows(
        normalize_columns(df, required=[*keys, label]), [label]
    )
    features = numeric_columns(labelled_df, exclude=[*keys, label])
    inliers_df = OutlierFences(features).fit(labelled_df).drop_rows(labelled_df)
    return standardize(select_columns(inliers_df, *keys, *features, label), features)


def load_deliveries(
    spark: SparkSession, source: str, output: str | None = None, *, layout: Layout
) -> JobResult:
    """Load a directory of CSV files with differing headers into one typed table.

    Writes valid rows to ``accepted``, and rejected files and lines to ``quarantine`` with a rejection reason.
    """
    run = Run(spark, "load-deliveries", output)
    with cached(parse_lines(read_folder_lines(spark, source), layout)) as parsed_df:
        accepted_df = run.write_table(
            "accepted", accepted_rows(parsed_df).drop("position")
        )
        quarantine_df = run.write_table("quarantine", rejected_lines(parsed_df, layout))
    run.note(
        lines_set_aside=dict(sorted(quarantine_df.groupBy("reason").count().collect()))
    )
    return run.finish(accepted_df)
