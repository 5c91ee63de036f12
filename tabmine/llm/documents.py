"""DataFrame and Column helpers shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    lit,
    max_by,
    octet_length,
    to_json,
    transform,
    when,
)

from tabmine.functions import sql
from tabmine.operators.joins import get_broadcast_threshold
from tabmine.session import materialize_checkpoint

_BYTES_PER_BROADCAST_ID = 32


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter where or how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, overwriting any with the same names. The struct is evaluated once per row."""
    tmp_col = "_" * (1 + max(map(len, df.columns)))
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def binary_search_last(predicate: Callable[[Column], Column], limit: int) -> Column:
    """Find the largest positive integer satisfying ``predicate``, or 0. The predicate must be false above ``limit``."""
    steps = lit([1 << power for power in reversed(range(max(limit, 1).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(predicate(acc + step), acc + step).otherwise(acc),
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Semi-join or anti-join ``docs`` to ``ids`` on ``doc_id``, broadcasting ``ids`` if its row count is low enough."""
    ids = materialize_checkpoint(ids.select("doc_id"))
    can_broadcast = ids.count() * _BYTES_PER_BROADCAST_ID <= get_broadcast_threshold(
        docs
    )
    return docs.join(broadcast(ids) if can_broadcast else ids, "doc_id", how).select(
        *map(sql.quoted, docs.columns)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, keeping one row whose text sorts last. All rows with a null id are kept."""
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    row = F.struct("*")
    max_row = max_by(row, F.struct("text", to_json(row))).alias("chosen")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_row)
        .select("chosen.*")
    )
    return filter_by_ids(docs, duplicate_ids, "anti").union(deduplicated)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0
