"""Bounded collects and block aggregations, the only ways in which data is collected to the driver."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabmine.kernels.arrow import BLOCK_ROWS, rebatch
from tabmine.session import cached

_DIRECT_MERGE_PARTITIONS = 256
_MIN_TASK_ROWS = 2_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small result as an Arrow table. Raises ``ValueError`` above ``limit`` rows to avoid a driver OOM."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def aggregate_blocks[S](
    df: DataFrame,
    summarize: Callable[[pa.Table], S],
    merge: Callable[[S, S], S],
    block_rows: int = BLOCK_ROWS,
) -> S | None:
    """Summarise each block of rows and merge the partial aggregates. Returns ``None`` if there are no rows.

    Runs in a single scan without shuffling rows. A summary must consist of plain containers and arrays, and its
    size must not depend on the row count. With many partitions, merging uses ``treeAggregate`` on the executors.
    """

    def summarize_partition(batches):
        summaries = map(summarize, rebatch(batches, block_rows))
        for initial in summaries:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, initial))]}
            )

    partials_df = df.mapInArrow(summarize_partition, "summary binary")
    if partials_df.rdd.getNumPartitions() <= _DIRECT_MERGE_PARTITIONS:
        summaries = [pickle.loads(row.summary) for row in partials_df.collect()]
        return reduce(merge, summaries) if summaries else None

    def merge_nullable(left, right):
        return right if left is None else left if right is None else merge(left, right)

    summaries = partials_df.rdd.map(lambda row: pickle.loads(row.summary))
    return summaries.treeAggregate(None, merge_nullable, merge_nullable, depth=3)


def merge_by_key[K, V](
    merge: Callable[[V, V], V],
) -> Callable[[dict[K, V], dict[K, V]], dict[K, V]]:
    """Return a function that merges two dictionaries, combining the values of shared keys with ``merge``."""

    def merge_dictionaries(left, right):
        return left | {
            key: merge(left[key], value) if key in left else value
            for key, value in right.items()
        }

    return merge_dictionaries


def task_count(
    spark: SparkSession, num_rows: int, min_task_rows: int = _MIN_TASK_ROWS
) -> int:
    """Return the task count for NumPy work on ``num_rows`` rows, using all cores unless tasks would be too small."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_task_rows)
    )
    return max(2, parallelism, math.ceil(num_rows / (8 * BLOCK_ROWS)))


@contextmanager
def resident(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for repeated ``aggregate_blocks`` passes, with a partition count suited to its size."""
    with cached(df) as cached_df:
        target_partitions = task_count(df.sparkSession, cached_df.count())
        current_partitions = cached_df.rdd.getNumPartitions()
        if 2 * current_partitions > target_partitions:
            yield cached_df.coalesce(target_partitions)
        else:
            with cached(cached_df.repartition(target_partitions)) as repartitioned_df:
                yield repartitioned_df
