"""Helpers for running NumPy kernels on text inside Spark tasks, in batches of bounded byte size."""

import gc
import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tabmine.llm.documents import with_struct_fields
from tabmine.llm.words import sizes_to_offsets

SLICE_BYTES = 2**20
_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Kernel = Callable[..., dict[str, np.ndarray | pa.Array | list]]


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: str | Column,
    slice_bytes: int = SLICE_BYTES,
    pin: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to Arrow arrays of the inputs, returning one value per row.

    Only the inputs are sent to Python. The first must be a text or list column; its size determines batch splits.
    ``pin`` marks the UDF as nondeterministic, which stops Spark from re-evaluating it for a filter on its result, but
    also from fusing it with adjacent UDF calls.
    """
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(kernel(*chunk), arrow_schema)
            for chunk in slice_by_bytes(arrays, slice_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    kernel_udf = arrow_udf(compute, spark_schema)
    return with_struct_fields(
        df, (kernel_udf.asNondeterministic() if pin else kernel_udf)(*inputs)
    )


def flat_map_batches(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: str | Column
) -> DataFrame:
    """Like ``with_kernel_columns``, but return only the output of ``kernel``, which may have any number of rows."""
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.columns, SLICE_BYTES):
                yield pa.record_batch(kernel(*chunk), arrow_schema)

    return df.select(*inputs).mapInArrow(compute, spark_schema)


def broadcast_per_worker[D, R](
    spark: SparkSession, model: D, build: Callable[[D], R]
) -> Callable[[], R]:
    """Broadcast a model of bounded size and return a getter that caches ``build(model)`` in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> R:
        cache = broadcast.value
        if "built" not in cache:
            _release_memory()
            cache["built"] = build(cache["model"])
        return cache["built"]

    return get_or_build


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, to avoid buffering several copies of 10,000 texts."""
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, str(_BATCH_BYTES))


def read_vocabulary_file(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def slice_by_bytes(
    arrays: list[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split equal-length arrays at row boundaries, roughly every ``slice_bytes`` of the first array."""
    first_array = arrays[0]
    sizes = (
        pc.list_value_length(first_array)
        if pa.types.is_list(first_array.type)
        else pc.binary_length(first_array)
    )
    starts = sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    split_points = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1),
        len(first_array),
    ]
    return (
        [array[start:end] for array in arrays] for start, end in pairwise(split_points)
    )


def _release_memory() -> None:
    """Release unused memory. Workers are reused across jobs and would otherwise retain old models and freed buffers."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
