"""Document fingerprints from prefix polynomial hashes.

A fingerprint has the format ``length:whole:prefixes:suffixes``. It holds the hash of the full text and the hashes of
prefixes and suffixes at geometrically spaced lengths, so its size is logarithmic in the text length. A binary search
over two fingerprints approximates the lengths of their texts' common prefix and suffix. This detects duplicates,
truncations, continuations and texts with a single edited span, without rereading the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    split,
    substring,
    when,
)

from tabmine.functions import sql
from tabmine.kernels.arrow import to_ragged_array
from tabmine.llm.documents import bind_once, binary_search_last
from tabmine.llm.prefix_hashes import PrefixHashes
from tabmine.llm.tasks import with_kernel_columns
from tabmine.llm.words import sizes_to_offsets, pack_binary, ranges

_HASH_HEX_DIGITS = 8
_SLICE_BYTES = 2**19


def _generate_affix_lengths() -> Iterator[int]:
    """Yield lengths that grow by a sixth (rounded down, at least 1), up to Spark's maximum string length."""
    length = 1
    while length < 2**31:
        yield length
        length += max(length // 6, 1)


_AFFIX_LENGTHS = np.array(list(_generate_affix_lengths()))


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column that depends only on each row's full text. Null text is treated as empty."""

    def fingerprint(texts: pa.Array) -> dict:
        hashes = PrefixHashes(texts)
        lengths = np.diff(hashes.bounds)
        counts = np.searchsorted(_AFFIX_LENGTHS, lengths, "right")
        affix_lengths = _AFFIX_LENGTHS[ranges(0, counts)]
        full_hashes = hashes.span_hashes(hashes.bounds[:-1], lengths)
        prefix_hashes = hashes.span_hashes(
            np.repeat(hashes.bounds[:-1], counts), affix_lengths
        )
        suffix_hashes = hashes.span_hashes(
            np.repeat(hashes.bounds[1:], counts) - affix_lengths, affix_lengths
        )
        parts = [
            pa.array(lengths),
            _hex_encode(full_hashes, ">u8", np.ones_like(counts)),
        ]
        parts += [
            _hex_encode(affix_hashes, ">u4", counts)
            for affix_hashes in (prefix_hashes, suffix_hashes)
        ]
        return {
            output_col: pc.binary_join_element_wise(
                *(part.cast(pa.string()) for part in parts), ":"
            )
        }

    return with_kernel_columns(
        docs,
        fingerprint,
        f"{sql.quoted(output_col)} string",
        sql.column(text_col),
        slice_bytes=_SLICE_BYTES,
    )


def affix_similarity(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    Each is rounded down to a hashed length, losing under a seventh. Only equal texts score 1; null input returns null.
    """
    affix_lengths = expr(sql.number_array([0, *_AFFIX_LENGTHS], "bigint"))

    def compare(parts: Column) -> Column:
        def common_length(field: int) -> Column:
            def hashes_match(index: Column) -> Column:
                a, b = (
                    substring(
                        parts[side][field],
                        (index - 1) * _HASH_HEX_DIGITS + 1,
                        _HASH_HEX_DIGITS,
                    )
                    for side in (0, 1)
                )
                return (a == b) & (a != "")

            return affix_lengths[binary_search_last(hashes_match, len(_AFFIX_LENGTHS))]

        text_lengths = [parts[side][0].cast("long") for side in (0, 1)]
        shared_length = least(common_length(2) + common_length(3), *text_lengths)
        return when(parts[0] == parts[1], 1.0).when(
            parts[0] != parts[1], shared_length / greatest(*text_lengths)
        )

    return bind_once(array(split(left, ":"), split(right, ":")), compare)


def with_exact_affix_similarity(
    pairs: DataFrame, left_col: str, right_col: str, output_col: str = "likeness"
) -> DataFrame:
    """Add the unrounded ``affix_similarity``, which requires both full texts. Null text is treated as empty."""

    def compare(concatenated: pa.Array, left_lengths: pa.Array) -> dict:
        hashes = PrefixHashes(concatenated)
        left_starts = hashes.bounds[:-1]
        ends = hashes.bounds[1:]
        right_starts = left_starts + left_lengths.to_numpy()
        min_lengths, max_lengths = np.sort(
            [right_starts - left_starts, ends - right_starts], axis=0
        )
        prefix_lens = hashes.common_extensions(left_starts, right_starts, min_lengths)
        suffix_lens = hashes.common_extensions(
            right_starts, ends, min_lengths - prefix_lens, backwards=True
        )
        return {
            output_col: np.where(
                max_lengths > 0,
                (prefix_lens + suffix_lens) / np.maximum(max_lengths, 1),
                1.0,
            )
        }

    inputs = _concat_with_offset(left_col, right_col)
    return with_kernel_columns(
        pairs,
        compare,
        f"{sql.quoted(output_col)} double",
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )


def with_common_extensions(
    pairs: DataFrame, left_col: str, right_col: str, starts_col: str
) -> DataFrame:
    """Add ``extensions``: the longest common extension of two texts, in code points, for each pair of start positions.

    ``starts_col`` is an array of structs with a zero-based position in each text. Two spans are equal if the extension
    at their starts is at least their length. The texts are hashed once, then each pair takes one binary search. Null
    texts and null arrays are treated as empty, and a null or out-of-bounds position gives 0.
    """

    def compute_extensions(
        concatenated: pa.Array, left_lengths: pa.Array, positions: pa.ListArray
    ) -> dict:
        hashes = PrefixHashes(concatenated)
        counts = positions.value_lengths().fill_null(0).to_numpy()
        left_starts = hashes.bounds[:-1]
        ends = hashes.bounds[1:]
        bounds = [
            np.repeat(bound, counts)
            for bound in (left_starts, left_starts + left_lengths.to_numpy(), ends)
        ]
        offsets = [
            side.fill_null(-1).to_numpy() for side in positions.flatten().flatten()
        ]
        a, b = (
            np.where((offset >= 0) & (offset < end - start), start + offset, end)
            for offset, start, end in zip(offsets, bounds, bounds[1:])
        )
        return {
            "extensions": to_ragged_array(
                hashes.common_extensions(
                    a, b, np.minimum(bounds[1] - a, bounds[2] - b)
                ),
                counts,
            )
        }

    inputs = [*_concat_with_offset(left_col, right_col), sql.column(starts_col)]
    return with_kernel_columns(
        pairs,
        compute_extensions,
        "extensions array<long>",
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )


def _concat_with_offset(left_col: str, right_col: str) -> list[Column]:
    """Return the concatenation of two text columns and the offset at which the second begins."""
    left, right = (
        make_valid_utf8(coalesce(sql.column(name), lit("")))
        for name in (left_col, right_col)
    )
    return [concat(left, right), F.length(left)]


def _hex_encode(hashes: np.ndarray, dtype: str, counts: np.ndarray) -> pa.Array:
    digits = np.frombuffer(hashes.astype(dtype).tobytes().hex().encode(), np.uint8)
    return pack_binary(digits, sizes_to_offsets(counts) * 2 * np.dtype(dtype).itemsize)
