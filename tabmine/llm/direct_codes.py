"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): compressed integers with random access.

Each value is replaced by its frequency rank, which is split into byte-sized chunks. Level ``k`` stores the ``k``-th
chunk of every rank that has one, and a bitmap of continuation bits. The number of set bits before a position, which
a rank directory gives in constant time, is the position of the next chunk in the next level.
"""

from typing import NamedTuple, Self

import numpy as np

from tabmine.llm.words import sizes_to_offsets

_CHUNK_BITS = 8
_WORDS_PER_DIRECTORY_ENTRY = 8


class Level(NamedTuple):
    """Chunks, their continuation bits in 64-bit words, and the number of set bits before every eighth word."""

    chunks: np.ndarray
    continues: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray) -> Self:
        """Build a level from chunks and continuation flags. The last level has no flags set, so its bitmap is empty."""
        bits = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        words = np.pad(bits, (0, -len(bits) % (8 * _WORDS_PER_DIRECTORY_ENTRY))).view(
            "<u8"
        )
        counts = (
            np.bitwise_count(words).reshape(-1, _WORDS_PER_DIRECTORY_ENTRY).sum(axis=1)
        )
        return cls(chunks, words, sizes_to_offsets(counts)[:-1].astype("<u4"))

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the continuation bit is set at each position."""
        return (
            self.continues[positions // 64] >> (positions % 64).astype(np.uint64) & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        entries, offsets = np.divmod(positions // 64, _WORDS_PER_DIRECTORY_ENTRY)
        counts = np.bitwise_count(
            self.continues.reshape(-1, _WORDS_PER_DIRECTORY_ENTRY)[entries]
        )
        word_ranks = (
            counts * (np.arange(_WORDS_PER_DIRECTORY_ENTRY) < offsets[:, None])
        ).sum(axis=1, dtype=np.int64)
        low_mask = (np.uint64(1) << (positions % 64).astype(np.uint64)) - np.uint64(1)
        return (
            self.directory[entries]
            + word_ranks
            + np.bitwise_count(self.continues[positions // 64] & low_mask)
        )


class DirectCodes(NamedTuple):
    """A compressed sequence of token ids. ``symbols`` lists the distinct ids by descending frequency."""

    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Encode non-negative vocabulary ids."""
        counts = np.bincount(ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
            "<u4"
        )
        ranks = np.zeros(len(counts), np.uint32)
        ranks[symbols] = np.arange(len(symbols))
        remaining = ranks[ids]
        levels = []
        while len(remaining) or not levels:
            has_next = remaining >= 1 << _CHUNK_BITS
            levels.append(Level.of(remaining.astype(np.uint8), has_next))
            remaining = remaining[has_next] >> _CHUNK_BITS
        return cls(symbols, levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the ids at the given positions. Each lookup takes a few reads per level."""
        positions = np.asarray(positions, np.int64)
        ranks = np.zeros(len(positions), np.uint32)
        pending = np.arange(len(positions))
        for depth, level in enumerate(self.levels):
            ranks[pending] |= (
                level.chunks[positions].astype(np.uint32) << _CHUNK_BITS * depth
            )
            if len(level.continues):
                has_next = level.goes_on(positions)
                pending = pending[has_next]
                positions = level.rank(positions[has_next])
        return self.symbols[ranks]

    def decoded(self) -> np.ndarray:
        """Decode all ids, without using the rank directory."""
        ranks = self.levels[-1].chunks.astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            has_next = np.unpackbits(
                level.continues.view(np.uint8),
                count=len(level.chunks),
                bitorder="little",
            )
            high_bits = ranks
            ranks = level.chunks.astype(np.uint32)
            ranks[np.flatnonzero(has_next.view(bool))] |= high_bits << _CHUNK_BITS
        return self.symbols[ranks]
