"""Store a tokenized corpus as binary shards of directly addressable codes, with random access to any token.

A store is a folder of ``.dac`` shards with a Parquet ``manifest`` that lists each shard's name, its ``start`` offset
in the corpus and its ``n_tokens``. Shard names are unique per task attempt and the manifest is written last, so
orphaned files from a lost executor are never read.

A shard is the 8-byte magic number ``TOKENDAC`` followed by arrays. Each array is stored as its byte length (a 64-bit
integer), its little-endian values, and zero padding to an 8-byte boundary.
"""

import uuid
from collections.abc import Iterator
from itertools import batched, chain, cycle
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tabmine.llm.direct_codes import DirectCodes, Level
from tabmine.llm.tasks import SLICE_BYTES, limit_arrow_batches, slice_by_bytes
from tabmine.llm.token_ids import broadcast_encoder
from tabmine.llm.words import sizes_to_offsets, pack_binary
from tabmine.operators.ranking import with_running_total
from tabmine.session import materialize_checkpoint
from tabmine.sources.folders import glob_paths, qualified_path

_MAGIC = b"TOKENDAC"
# Array order in a shard: document ids, null mask, token offsets, symbols; then chunks, bitmap and ranks per level.
_HEAD_TYPES = ["<i8", "?", "<i8", "<u4"]
_LEVEL_TYPES = ["u1", "<u8", "<u4"]


class Shard(NamedTuple):
    """A block of consecutive documents. Document ``i`` spans tokens ``[bounds[i], bounds[i + 1])`` of ``codes``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    codes: DirectCodes

    def write(self, uri: str) -> None:
        """Write the shard to ``uri``."""
        ids = self.doc_ids.fill_null(0).to_numpy()
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        arrays = chain(
            [ids, is_null, self.bounds, self.codes.symbols], *self.codes.levels
        )
        filesystem, path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as f:
            f.write(_MAGIC)
            for values, dtype in zip(arrays, chain(_HEAD_TYPES, cycle(_LEVEL_TYPES))):
                data = values.astype(dtype, copy=False).tobytes()
                f.writelines(
                    [len(data).to_bytes(8, "little"), data, bytes(-len(data) % 8)]
                )

    @classmethod
    def open(cls, uri: str) -> Self:
        """Open a shard. Local files are memory-mapped, so ``codes.at`` reads only the pages it needs."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as f:
            if f.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{uri} is not a token shard.")
            arrays = []
            dtypes = chain(_HEAD_TYPES, cycle(_LEVEL_TYPES))
            while header := f.read(8):
                size = int.from_bytes(header, "little")
                arrays.append(
                    np.frombuffer(f.read_buffer(size + -size % 8), np.uint8, size).view(
                        next(dtypes)
                    )
                )
        ids, is_null, offsets, symbols, *levels = arrays
        codes = DirectCodes(
            symbols, [Level(*parts) for parts in batched(levels, len(_LEVEL_TYPES))]
        )
        return cls(pa.array(ids, mask=is_null), offsets, codes)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**22,
) -> None:
    """Tokenize each row, append ``end_id`` and write a new store ordered by ``doc_id`` (nulls first), then text.

    Null or empty text yields only ``end_id``, and duplicate rows are kept. A shard is flushed once it reaches
    ``shard_tokens`` tokens, but documents are never split. ``folder`` must be accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{folder}/manifest"):
        raise FileExistsError(f"There is already a token store in {folder}.")
    root = qualified_path(spark, folder)
    limit_arrow_batches(spark)
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        pending = []
        for texts, doc_ids in chain.from_iterable(
            slice_by_bytes(batch.columns, SLICE_BYTES) for batch in batches
        ):
            pending.append((doc_ids, *get_encoder().encode(texts, end_id)))
            if sum(len(token_ids) for _, token_ids, _ in pending) >= shard_tokens:
                yield _build_shard(pending)
                pending = []
        if pending:
            yield _build_shard(pending)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(iter_shards(batches)):
            filename = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.dac"
            shard.write(f"{root}/{filename}")
            yield pa.record_batch({"shard": [filename], "n_tokens": shard.bounds[-1:]})

    # Range partitioning collects a sample of the keys on the driver, so text must not be a partition key.
    partitioned_df = docs.selectExpr(
        "text", "BIGINT(doc_id) AS doc_id"
    ).repartitionByRange("doc_id")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    shards_df = materialize_checkpoint(
        sorted_df.mapInArrow(write_partition, "shard string, n_tokens long")
    )
    manifest_df = with_running_total(shards_df, "n_tokens", ["shard"])
    manifest_df.selectExpr(
        "shard", "running_total - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as ``(doc_id, start, n_tokens, ids)`` rows; ``ids`` holds packed little-endian uint32 values."""
    root = qualified_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, offsets, codes = Shard.open(f"{root}/{entry['shard']}")
            token_ids = pack_binary(codes.decoded(), offsets).cast(pa.binary())
            starts = entry["start"] + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids,
                }
            )

    manifest_df = spark.read.parquet(f"{folder}/manifest").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def lookup_tokens(positions: DataFrame, folder: str, stride: int = 2**20) -> DataFrame:
    """Return ``(position, token_id)`` for each distinct in-range ``position``, decoding only those tokens.

    Positions are matched to shards with a range join, using bins of ``stride`` tokens as the join key.
    """
    spark = positions.sparkSession
    root = qualified_path(spark, folder)

    def lookup_group(group: pa.Table) -> pa.Table:
        codes = Shard.open(f"{root}/{group['shard'][0]}").codes
        token_ids = codes.at(group["position"].to_numpy() - group["start"].to_numpy())
        return pa.table(
            {"position": group["position"], "token_id": token_ids.astype(np.int64)}
        )

    shard_bins_df = spark.read.parquet(f"{folder}/manifest").selectExpr(
        "*",
        f"explode(sequence(start DIV {stride}, (start + n_tokens - 1) DIV {stride})) AS stretch",
    )
    requested_df = positions.selectExpr(
        "BIGINT(position) AS position", f"position DIV {stride} AS stretch"
    ).distinct()
    matched_df = requested_df.join(shard_bins_df, "stretch").filter(
        "position >= start AND position < start + n_tokens"
    )
    return matched_df.groupBy("shard", "stretch").applyInArrow(
        lookup_group, "position long, token_id long"
    )


def _build_shard(
    encoded_batches: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> Shard:
    doc_ids, token_ids, sizes = zip(*encoded_batches)
    return Shard(
        pa.concat_arrays(doc_ids),
        sizes_to_offsets(np.concatenate(sizes)),
        DirectCodes.of(np.concatenate(token_ids)),
    )
