"""Bloom filter cascades (Larisch et al., 2017): exact membership tests over a known universe in a few bits per key.

The first level stores the member keys. The second stores the first level's false positives from the universe, the
third stores the members that are false positives of the second, and so on until a level has no false positives.
A key is a member if it matches an odd number of levels before its first miss.
"""

import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tabmine.llm.tasks import flat_map_batches
from tabmine.llm.words import as_bytes, distinct
from tabmine.operators.joins import BROADCAST_BYTES_SETTING, get_broadcast_threshold
from tabmine.operators.summaries import aggregate_blocks
from tabmine.session import materialize_checkpoint

# Each level is a (bit array, hash probes per key) pair.
Cascade = list[tuple[np.ndarray, int]]

_LATER_PROBES = 5
_MIN_BYTES = 8


def build_cascade(
    members: DataFrame, universe: DataFrame, first_error_rate: float = 0.001
) -> Cascade:
    """Build a cascade that is exact for every ``key`` in either input. Keys may repeat, and null is treated as empty.

    The universe is scanned once, and only keys that pass the first level are shuffled. Bits are set on the executors.
    Raises ``ValueError`` if the cascade exceeds the broadcast threshold; the default fits about 15 million members.
    """
    included = materialize_checkpoint(
        members.selectExpr("coalesce(key, '') AS key").distinct()
    )
    excluded = universe
    cascade = []
    while count := included.count():
        probes = _LATER_PROBES if cascade else math.ceil(-math.log2(first_error_rate))
        size = max(math.ceil(count * probes / math.log(2) / 8), _MIN_BYTES)
        if size + sum(len(bits) for bits, _ in cascade) > get_broadcast_threshold(
            members
        ):
            raise ValueError(
                f"The filter for {count:,} keys is larger than {BROADCAST_BYTES_SETTING} allows."
            )
        build_filter = partial(
            _build_bloom_filter, size=size, probes=probes, depth=len(cascade)
        )
        cascade.append(
            (aggregate_blocks(included, build_filter, np.bitwise_or), probes)
        )
        false_positives = (
            _filter_by_bloom(excluded, *cascade[-1], len(cascade) - 1)
            .distinct()
            .join(included, "key", "anti")
        )
        included, excluded = materialize_checkpoint(false_positives), included
    return cascade


def contains(cascade: Cascade, keys: Sequence[bytes]) -> np.ndarray:
    """Test each key for membership. Keys outside the universe may give false positives."""
    candidates = np.arange(len(keys))
    is_member = np.zeros(len(keys), bool)
    for depth, (bits, probes) in enumerate(cascade):
        candidates = candidates[
            _might_contain(
                (keys[index] for index in candidates.tolist()), bits, probes, depth
            )
        ]
        is_member[candidates] = depth % 2 == 0
    return is_member


def _filter_by_bloom(
    keys: DataFrame, bits: np.ndarray, probes: int, depth: int
) -> DataFrame:
    def filter_batch(batch: pa.Array) -> dict:
        unique_keys, _ = distinct(as_bytes(batch))
        return {
            "key": pa.array(unique_keys, pa.binary()).filter(
                _might_contain(unique_keys, bits, probes, depth)
            )
        }

    return flat_map_batches(keys, filter_batch, "key binary", "key").selectExpr(
        "STRING(key) AS key"
    )


def _build_bloom_filter(
    block: pa.Table, size: int, probes: int, depth: int
) -> np.ndarray:
    positions = _bit_positions(
        as_bytes(block["key"]).to_pylist(), size, probes, depth
    ).ravel()
    bits = np.zeros(size, np.uint8)
    np.bitwise_or.at(bits, positions // 8, (1 << positions % 8).astype(np.uint8))
    return bits


def _might_contain(
    keys: Iterable[bytes], bits: np.ndarray, probes: int, depth: int
) -> np.ndarray:
    positions = _bit_positions(keys, len(bits), probes, depth)
    return (bits[positions // 8] >> positions % 8 & 1).all(axis=1)


def _bit_positions(
    keys: Iterable[bytes], size: int, probes: int, depth: int
) -> np.ndarray:
    """Compute each key's bit positions by double hashing. Each level has its own seed, so collisions do not persist."""
    hashes = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(key, depth) for key in keys), "<u8"
    ).reshape(-1, 2)
    return (
        (hashes[:, :1] + (hashes[:, 1:] | 1) * np.arange(probes, dtype=np.uint64))
        % (8 * size)
    ).astype(np.int64)
