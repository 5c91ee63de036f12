"""Vectorized word splitting and n-gram hashing for batches of text, backed by flat NumPy arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MEMO_SLOT_BITS = 20
_MEMO_BYTES = 32 * 2**20
_SHORT_BYTES = 15
_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in as_bytes(texts).to_numpy(zero_copy_only=False)
    ]


def unpack_binary(
    values: pa.LargeBinaryArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and the offsets that delimit each value."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the slices of a flat array between consecutive offsets into binary values."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def distinct(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct binary values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = values.astype(np.uint64, copy=False)
    values = values ^ values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two shorter, possibly overlapping ones."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` word hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * np.uint64(3) + right)
    )


class Spans:
    """Ordered, non-empty, non-overlapping slices of a byte array."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data = data
        self.starts = starts
        self.ends = ends

    def values(self, chosen: np.ndarray | slice = slice(None)) -> pa.LargeBinaryArray:
        """Return the bytes of all spans, or of those at the ``chosen`` indices, which must be ascending."""
        offsets = np.append(
            0, np.column_stack([self.starts[chosen], self.ends[chosen]])
        )
        return pack_binary(self.data, offsets).take(np.arange(1, len(offsets), 2))

    def spellings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack each span's bytes and length into two 64-bit integers, and flag spans that are too long to fit."""
        padded = np.append(self.data, np.zeros(16, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = np.minimum(self.ends - self.starts, _SHORT_BYTES + 1)
        low = uint64_view[self.starts] & _BYTE_MASKS.take(sizes, mode="clip")
        high = sizes.view(np.uint64) << 56
        overflow = np.flatnonzero(sizes > 8)
        high[overflow] |= (
            uint64_view[self.starts[overflow] + 8]
            & _BYTE_MASKS[np.minimum(sizes[overflow] - 8, 7)]
        )
        return low, high, sizes > _SHORT_BYTES

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        low, high, is_long = self.spellings()
        hashes = mix64(mix64(low) + high)
        long_idx = np.flatnonzero(is_long)
        hashes[long_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.values(long_idx).to_pylist()), np.uint64
        )
        return hashes


class Words(Spans):
    """Word spans for a batch of texts. Text ``i`` contains words ``[bounds[i], bounds[i + 1])``.

    ``data`` holds the concatenated text bytes, with each text padded by a space on both sides. ``starts``, ``ends``
    and ``text_bounds`` are byte offsets into it.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        data, self.text_bounds = unpack_binary(
            pc.binary_join_element_wise(empty, as_bytes(texts), empty, space)
        )
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        super().__init__(data, boundaries[0::2], boundaries[1::2])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)


class WordCache:
    """A memory-bounded, direct-mapped cache for an expensive per-word function.

    Each short word hashes to one slot, which other words may share. The slot stores the packed bytes of the most
    recently inserted word and the index of its result.
    """

    def __init__(self, compute: Callable[[list[str]], pa.LargeBinaryArray]):
        self._compute = compute
        self._forget()

    def __call__(self, words: Spans) -> pa.LargeBinaryArray:
        if len(self._answers) + len(self._bounds) > _MEMO_BYTES:
            self._forget()
        low, high, is_long = words.spellings()
        slots = (mix64(mix64(low) + high) >> 64 - _MEMO_SLOT_BITS).view(np.int64)
        cached_low, cached_high, result_idx = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero((cached_low != low) | (cached_high != high) | is_long)
        if len(misses):
            vocabulary, inverse = distinct(words.values(misses))
            results, offsets = unpack_binary(
                self._compute([word.decode(errors="replace") for word in vocabulary])
            )
            result_idx[misses] = inverse + (len(self._bounds) // 8 - 1)
            self._slots[slots[misses]] = np.column_stack(
                [low[misses], high[misses], result_idx[misses]]
            )
            self._bounds += (offsets[1:] + len(self._answers)).tobytes()
            self._answers += results.tobytes()
        return pack_binary(
            np.frombuffer(self._answers, np.uint8),
            np.frombuffer(self._bounds, np.int64),
        ).take(result_idx)

    def _forget(self) -> None:
        self._slots = np.zeros((2**_MEMO_SLOT_BITS, 3), np.uint64)
        self._answers, self._bounds = bytearray(), bytearray(8)
