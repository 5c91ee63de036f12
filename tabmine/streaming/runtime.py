"""Read a growing table as a stream, and run streaming queries that resume from checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabmine.session import is_local_mode, session_settings
from tabmine.sources.tables import Schema
from tabmine.streaming.tables import StoredTable

# State grows with the number of keys, so default to on-disk RocksDB with changelog checkpointing; session settings override this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running streaming query and a callable that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, path: str, schema: Schema = None, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a Parquet file or folder, including files that arrive later.

    If ``schema`` is omitted, it is inferred from the existing files.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # Spark streams only directories and globs, so wrap the name in braces to get a glob matching just this path.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{parent or '.'}/{{{name}}}"
    )


def append_to_table(
    stream_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Append a stream to ``<folder>/table`` using Spark's built-in exactly-once file sink.

    Like every streaming job in this package, it checkpoints to ``<folder>/checkpoint`` and resumes from there.
    Without a trigger ``interval`` such as ``"1 minute"``, it processes all available data and stops.
    """
    spark = stream_df.sparkSession
    table_path = f"{folder}/table"
    query = _start_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        folder,
        interval,
    )
    return StreamingJob(
        query, lambda: spark.read.schema(stream_df.schema).parquet(table_path)
    )


def for_each_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a query in ``output_mode`` that passes each micro-batch to ``write_batch``, which updates ``table``."""
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return StreamingJob(
        _start_query(stream_df.sparkSession, writer, folder, interval), table.read
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Stateful streams never coalesce partitions, and Spark's default of 200 state stores overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with session_settings(
        spark, {key: spark.conf.get(key, default) for key, default in defaults.items()}
    ):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
