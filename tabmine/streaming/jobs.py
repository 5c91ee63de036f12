"""Streaming jobs that incrementally update prepared rows, scores, counts and models.

Each result matches the batch computation over all rows received so far, regardless of order or batching. No
watermark is set because late or duplicate rows can arrive at any time, so seen keys stay in state indefinitely.
See ``append_to_table`` for the ``folder`` and ``interval`` parameters.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabmine.functions import sql
from tabmine.functions.labels import map_observations, utc_week_start
from tabmine.models.bayes import class_statistics
from tabmine.operators.columns import select_columns
from tabmine.operators.cooccurrence import cooccurrence_chain, cooccurrence_totals
from tabmine.operators.decoding import final_states, summarize_spans
from tabmine.session import cached, materialize_checkpoint
from tabmine.sources.deliveries import (
    Layout,
    accepted_rows,
    explode_file_lines,
    parse_lines,
    rejected_lines,
)
from tabmine.streaming.runtime import StreamingJob, append_to_table, for_each_batch
from tabmine.streaming.tables import StoredTable, latest_per_key


def apply_model(
    stream_df: DataFrame,
    model: Transformer,
    output_exprs: Sequence[str],
    folder: str,
    *,
    once_per: str | None = None,
    interval: str | None = None,
) -> StreamingJob:
    """Apply a fitted model and append the SQL ``output_exprs`` to a table, deduplicating on ``once_per`` if given."""
    results_df = model.transform(stream_df).selectExpr(*output_exprs)
    return append_to_table(
        results_df.dropDuplicates([once_per]) if once_per else results_df,
        folder,
        interval,
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the groups of a streaming aggregate whenever they change."""
    table = StoredTable(aggregate_df.sparkSession, f"{folder}/table", keys)
    return for_each_batch(aggregate_df, "update", table.write, table, folder, interval)


def weekly_symbol_counts(
    events_df: DataFrame,
    key: str,
    group_cols: Sequence[str],
    time: str,
    symbol_columns: Mapping[str | None, str],
) -> DataFrame:
    """Count each ``symbol`` value per group and event-time UTC ``week_start``, deduplicating on ``key``."""
    count_cols = (
        expr(f"count_if(symbol <=> {sql.literal(symbol)})").alias(name)
        for symbol, name in symbol_columns.items()
    )
    deduplicated_df = select_columns(
        events_df, key, *group_cols, time, "symbol"
    ).dropDuplicates([key])
    return deduplicated_df.groupBy(
        *map(sql.column, group_cols),
        utc_week_start(sql.column(time)).alias("week_start"),
    ).agg(*count_cols)


def start_bayes_model_stream(
    stream_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Publish a Gaussian Bayes model's priors, means and variances by class and feature after each micro-batch."""
    table = StoredTable(stream_df.sparkSession, f"{folder}/table")
    feature_stats_expr = sql.rows(
        {
            "feature": sql.literal(name),
            "value_count": f"counts[{i}]",
            "mean": f"means[{i}]",
            "variance": f"variances[{i}]",
        }
        for i, name in enumerate(feature_cols)
    )

    def publish_model(class_stats_df: DataFrame, batch_id: int) -> None:
        with cached(class_stats_df):
            total_rows = class_stats_df.selectExpr("sum(class_rows)").first()[0]
            prior_expr = f"class_rows / {sql.number(total_rows)} AS prior"
            table.replace(
                class_stats_df.selectExpr(
                    sql.quoted(label_col), "class_rows", prior_expr, feature_stats_expr
                ),
                batch_id,
            )

    return for_each_batch(
        class_statistics(stream_df, feature_cols, label_col),
        "complete",
        publish_model,
        table,
        folder,
        interval,
    )


def start_cooccurrence_chains_stream(
    stream_df: DataFrame,
    key: str,
    flag_cols: Sequence[str],
    group_cols: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the state transitions of each group with new flag co-occurrences, deduplicating on ``key``."""
    table = StoredTable(
        stream_df.sparkSession,
        f"{folder}/table",
        [*group_cols, "from_state", "to_state"],
    )

    def upsert_batch(totals_df: DataFrame, batch_id: int) -> None:
        table.write(
            cooccurrence_chain(totals_df, flag_cols, group_cols).filter("together > 0"),
            batch_id,
        )

    deduplicated_df = select_columns(
        stream_df, key, *group_cols, *flag_cols
    ).dropDuplicates([key])
    return for_each_batch(
        cooccurrence_totals(deduplicated_df, flag_cols, group_cols),
        "update",
        upsert_batch,
        table,
        folder,
        interval,
    )


def start_hidden_states_stream(
    stream_df: DataFrame,
    model_df: DataFrame,
    phrases: Mapping[str, str],
    folder: str,
    *,
    key: str,
    sequence: str,
    time: str,
    text: str,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the most probable current state of every sequence that has new events.

    Symbols are stored in ``<folder>/observations``, and a compact summary per sequence and week in
    ``<folder>/weeks``. Each micro-batch recomputes only the weeks it has events for, including late or duplicate
    events, and then combines the weekly summaries of the affected sequences. Events whose text matches no phrase
    are written to ``<folder>/unmatched``.
    """
    spark = stream_df.sparkSession
    span_keys = [sequence, "week_start"]
    table = StoredTable(spark, f"{folder}/table", [sequence])
    weekly_table = StoredTable(spark, f"{folder}/weeks", span_keys, order=span_keys)
    observations_table = StoredTable(
        spark, f"{folder}/observations", order=span_keys[::-1]
    )
    unmatched_table = StoredTable(spark, f"{folder}/unmatched", [key])
    states = model_df.first()["states"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            matched_df = select_columns(
                batch_df.filter("symbol IS NOT NULL"), *span_keys, time, key, "symbol"
            )
            observations_table.write(matched_df, batch_id)
            unmatched_table.write(
                batch_df.filter("symbol IS NULL").drop("symbol", "week_start"), batch_id
            )
            affected_spans_df = materialize_checkpoint(
                select_columns(matched_df, *span_keys).distinct()
            )
        events_df = materialize_checkpoint(
            observations_table.read(affected_spans_df).distinct()
        )
        weekly_table.write(
            summarize_spans(events_df, model_df, span_keys, [time, key], list(phrases)),
            batch_id,
        )
        summaries_df = weekly_table.read(
            select_columns(affected_spans_df, sequence).distinct()
        )
        table.write(final_states(summaries_df, states, [sequence]).drop(key), batch_id)

    mapped_df = select_columns(stream_df, key, sequence, time, text).withColumns(
        {
            "symbol": map_observations(sql.column(text), phrases),
            "week_start": utc_week_start(sql.column(time)),
        }
    )
    return for_each_batch(mapped_df, "append", upsert_batch, table, folder, interval)


def start_latest_rows_stream(
    files_df: DataFrame,
    layout: Layout,
    precedence: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the latest valid record for each key from a stream of delivered files.

    Records are ordered by the file-level ``precedence`` columns and then by position in the file, so a late-arriving
    file never overwrites newer data. Rejected lines are written to ``<folder>/quarantine`` with their reason.
    """
    spark = files_df.sparkSession
    keys = [layout.columns[layout.key]]
    order_cols = [*precedence, "position"]
    table = StoredTable(spark, f"{folder}/table", keys, order_cols)
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")

    def upsert_batch(parsed_df: DataFrame, batch_id: int) -> None:
        with cached(parsed_df):
            quarantine_table.write(rejected_lines(parsed_df, layout), batch_id)
            table.write(
                latest_per_key(accepted_rows(parsed_df), keys, order_cols), batch_id
            )

    return for_each_batch(
        parse_lines(explode_file_lines(files_df), layout),
        "append",
        upsert_batch,
        table,
        folder,
        interval,
    )
