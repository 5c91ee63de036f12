"""Parquet tables with exactly-once appends and upserts from micro-batches.

Each batch writes a new folder and then marks it complete. Writes are idempotent: a batch replayed after a failure
writes nothing if its completion marker exists, and folders left by failed attempts are never read.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, max_by, struct

from tabmine.functions import sql
from tabmine.operators.joins import lookup_join
from tabmine.sources.folders import list_complete_folders, mark_complete

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_MERGED_SINCE = "since"


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table stored as a folder of committed batches.

    Without ``keys``, batches are appended. With ``keys``, they are upserted: each key resolves to the row with
    the highest ``precedence``, with ties broken by the latest batch.

    Each batch writes only its own rows until there are ``merge_every`` active folders. Recent folders are then
    compacted, so readers never scan more folders than that. An older folder is included only once it is followed by at
    least as many batches as it contains, so each row is rewritten a logarithmic number of times. Compacted rows are
    sorted by ``order``, so a narrow range filter on its first column skips most of the data.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    merge_every: int = 32
    order: Sequence[str] = ()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append or upsert one batch's rows."""
        active_folders = self._live_folders()
        batch_df = rows.withColumn("_batch", lit(batch_id).cast("long"))
        if len(active_folders) >= self.merge_every:
            folders_to_compact = _select_folders_to_compact(active_folders, batch_id)
            commit_type = (
                _SNAPSHOT
                if folders_to_compact == active_folders
                else f"{_MERGED_SINCE}{_parse_last_batch_id(folders_to_compact[0])}"
            )
            compacted_df = self._current(
                self.spark.read.parquet(*folders_to_compact).unionByName(batch_df)
            )
            self._commit(
                (
                    compacted_df.orderBy(*map(sql.column, self.order))
                    if self.order
                    else compacted_df
                ),
                batch_id,
                commit_type,
            )
        else:
            self._commit(batch_df, batch_id, _CHANGES)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with one batch's rows."""
        self._commit(
            rows.withColumn("_batch", lit(batch_id).cast("long")), batch_id, _SNAPSHOT
        )

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last commit, optionally only rows matching ``filter_df``, which must be distinct."""
        active_folders = self._live_folders()
        if not active_folders:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet.")
        stored_df = self.spark.read.parquet(*active_folders)
        if filter_df is not None:
            stored_df = lookup_join(
                _filter_by_column_ranges(stored_df, filter_df),
                filter_df,
                filter_df.columns,
            )
        return self._current(stored_df).drop("_batch")

    def _commit(self, rows: DataFrame, batch_id: int, commit_type: str) -> None:
        if batch_id in map(_parse_last_batch_id, self._live_folders()):
            # The rows are already stored, but Spark commits a batch's state only if the batch is consumed.
            rows.write.format("noop").mode("append").save()
            return
        commit_path = f"{self.folder}/{batch_id:012d}-{uuid.uuid4().hex}-{commit_type}"
        rows.write.parquet(commit_path)
        mark_complete(self.spark, commit_path)

    def _live_folders(self) -> list[str]:
        """List the committed folders not superseded by a later snapshot or compaction, oldest first."""
        active_folders = []
        for path in list_complete_folders(self.spark, self.folder):
            commit_type = path.rsplit("-", 1)[-1]
            if commit_type != _CHANGES:
                since_batch_id = (
                    0
                    if commit_type == _SNAPSHOT
                    else int(commit_type.removeprefix(_MERGED_SINCE))
                )
                active_folders = [
                    folder
                    for folder in active_folders
                    if _parse_last_batch_id(folder) < since_batch_id
                ]
            active_folders.append(path)
        return active_folders

    def _current(self, versions_df: DataFrame) -> DataFrame:
        return (
            latest_per_key(versions_df, self.keys, [*self.precedence, "_batch"])
            if self.keys
            else versions_df
        )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` per key. Partial aggregation drops rows before the shuffle."""
    latest_row = max_by(
        struct(*map(sql.column, rows.columns)), struct(*map(sql.column, precedence))
    )
    return (
        rows.groupBy(*map(sql.column, keys))
        .agg(latest_row.alias("_latest"))
        .select("_latest.*")
    )


def _parse_last_batch_id(folder: str) -> int:
    return int(folder.rsplit("/", 1)[-1].partition("-")[0])


def _select_folders_to_compact(active_folders: list[str], batch_id: int) -> list[str]:
    """Select the newest folder, plus preceding folders as long as each contains no more batches than follow it."""
    last_batch_ids = [-1, *map(_parse_last_batch_id, active_folders)]
    start = len(active_folders) - 1
    while (
        start
        and last_batch_ids[start] - last_batch_ids[start - 1]
        <= batch_id - last_batch_ids[start]
    ):
        start -= 1
    return active_folders[start:]


def _filter_by_column_ranges(stored_df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Filter to the min/max range of each ``filter_df`` column so that the scan can skip files from older batches."""
    columns = [sql.column(name) for name in filter_df.columns]
    ranges = filter_df.agg(
        *(array(F.min(column), F.max(column)) for column in columns)
    ).first()
    for column, (min_value, max_value) in zip(columns, ranges):
        stored_df = stored_df.filter(
            column.between(min_value, max_value) | column.isNull()
        )
    return stored_df
