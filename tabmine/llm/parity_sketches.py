"""Shingle sets and their parity sketches for a batch of texts.

A set's parity sketch has one bit per hash value, flipped by each shingle with that hash. Shared shingles cancel out,
so the Hamming distance between two sketches is at most the size of the sets' symmetric difference. The sketch is far
too wide to store, so it is XOR-folded in two ways:

* Into segments with a 64-bit key each, using more segments than the maximum symmetric difference of matching sets. By
  the pigeonhole principle matching sets share a key, while unrelated sets do not collide, even in a large corpus.
* Into a short bitmap, whose Hamming distances are still lower bounds.
"""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmine.llm.repeated_keys import build_records
from tabmine.llm.words import (
    Words,
    sizes_to_offsets,
    mix64,
    pack_binary,
    ranges,
    window_hashes,
)

# ``needed`` is the minimum number of segments that the set shares with any match in this band.
SEGMENT = np.dtype(
    [("key", "i8"), ("doc_id", "i8"), ("needed", "i4"), ("is_guest", "?")]
)

_BAND_GROWTH = Fraction(3, 2)
# Segments beyond the pigeonhole minimum let a set drop its most frequent keys, such as those from boilerplate.
_SEGMENT_SLACK = 1.3
_SPARE_SEGMENTS = 3
_BITS_PER_SHINGLE = 4


class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles. A text shorter than a shingle yields one shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = Words(pc.ascii_lower(texts))
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 1
        )
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = words.bounds[:-1] + np.arange(len(counts)) * (shingle_words - 1)
        hashes = window_hashes(padded, shingle_words)[ranges(starts, counts)]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        self.hashes = hashes[is_new[:-1]]
        self.bounds = sizes_to_offsets(is_new)[offsets]
        self.sizes = np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        sums = [
            np.append(np.uint64(0), values).cumsum()[self.bounds]
            for values in (self.hashes, mix64(self.hashes))
        ]
        return pack_binary(np.diff(sums).T.ravel(), 2 * np.arange(len(self.bounds)))

    def bitmaps(self) -> pa.Array:
        """Fold each sketch into a few bits per shingle. Widths are powers of two so they can be folded further."""
        widths = 1 << np.ceil(
            np.log2(np.maximum(self.sizes * _BITS_PER_SHINGLE, 64))
        ).astype(np.int64)
        offsets = sizes_to_offsets(widths)
        bit_indices = np.repeat(offsets[:-1], self.sizes) + (
            self.hashes.view(np.int64) & np.repeat(widths - 1, self.sizes)
        )
        flipped_bits, flip_counts = np.unique(bit_indices, return_counts=True)
        parities = np.zeros(offsets[-1], bool)
        parities[flipped_bits] = flip_counts % 2
        return pack_binary(np.packbits(parities), offsets // 8)


class SizeBands:
    """Ranges of set sizes, wide enough that a set's larger matches fall in its own band or the next.

    Two sets are compared in the band of the larger one. A set from the band below is flagged ``is_guest``.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / threshold))
            )
        self.tops = np.array(upper_bounds)
        self.segments = (self.most_different(2 * self.tops) * _SEGMENT_SLACK).astype(
            np.int64
        ) + _SPARE_SEGMENTS

    def most_different(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which two sets of a given total size still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_sizes * (denominator - numerator) // (denominator + numerator)

    def segment_records(self, sets: ShingleSets, doc_ids: np.ndarray) -> np.ndarray:
        """Return one ``SEGMENT`` record per sketch segment, for each band where the set may match a different set."""
        max_match_sizes = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        own_bands = np.searchsorted(self.tops, sets.sizes)
        prefix_xors = np.bitwise_xor.accumulate(np.append(np.uint64(0), sets.hashes))
        high_bits = (sets.hashes >> 32).view(np.int64)
        parts = []
        for is_guest, is_eligible in (
            (False, sets.sizes > 0),
            (True, max_match_sizes > self.tops[own_bands]),
        ):
            bands = own_bands + is_guest
            counts = self.segments[bands]
            max_differences = self.most_different(
                sets.sizes + np.minimum(max_match_sizes, self.tops[bands])
            )
            offsets = sizes_to_offsets(counts)
            segment_ids = np.repeat(offsets[:-1], sets.sizes) + (
                high_bits * np.repeat(counts, sets.sizes) >> 32
            )
            boundary_xors = prefix_xors[
                sizes_to_offsets(np.bincount(segment_ids, minlength=offsets[-1]))
            ]
            records = build_records(
                SEGMENT,
                key=boundary_xors[1:]
                ^ boundary_xors[:-1]
                ^ mix64(ranges(bands << 32, counts)),
                doc_id=np.repeat(doc_ids, counts),
                needed=np.repeat(counts - max_differences, counts),
                is_guest=is_guest,
            )
            parts.append(
                records.compress(
                    np.repeat(is_eligible & (max_differences > 0), counts)
                ).view(np.uint8)
            )
        return np.concatenate(parts).view(SEGMENT)


def fold_to_common_width(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the width of the narrowest and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
            for bitmap in bitmaps
        ]
    )
