"""SentencePiece encoding and decoding for BPE vocabularies.

Normalised text is split into segments that no piece can span. Each segment starts as single characters, and a priority
queue ordered by score merges adjacent symbols until no pair is in the vocabulary. In every Arrow batch, segments that
the worker has not cached are also encoded by the sentencepiece library, and any mismatch fails the job.
"""

import heapq
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tabmine.kernels.arrow import to_ragged_array
from tabmine.llm.tasks import (
    broadcast_per_worker,
    read_vocabulary_file,
    with_kernel_columns,
)
from tabmine.llm.words import Spans, WordCache, as_strings, unpack_binary

# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"
_INNER_MARK = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, followed by the EOS id if ``add_end`` is set.

    Rows are encoded independently, regardless of document id. Null or empty text produces no pieces.
    """
    get_codec = _broadcast_codec(docs, model_file)
    return with_kernel_columns(
        docs,
        lambda texts: {"ids": get_codec().encode(texts, add_end)},
        "ids array<int>",
        "text",
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Nulls and control ids produce no text; out-of-range ids fail."""
    get_codec = _broadcast_codec(df, model_file)
    return with_kernel_columns(
        df, lambda ids: {"decoded": get_codec().decode(ids)}, "decoded string", "ids"
    )


def round_trip(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python UDF."""
    get_codec = _broadcast_codec(docs, model_file)

    def encode_and_decode(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts, add_end)
        return {"ids": ids, "decoded": get_codec().decode(ids)}

    return with_kernel_columns(
        docs, encode_and_decode, "ids array<int>, decoded string", "text"
    )


def merged_symbols(segment: str, costs: dict[str, float]) -> list[str]:
    """Apply BPE merges to a segment, lowest cost first and leftmost on ties. Costs are negated piece scores."""
    size = len(segment)
    # The symbol that starts at i ends at ends[i]; the one that ends at j starts at starts[j].
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (costs[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := segment[i : i + 2]) in costs
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, None, start
        if start and (pair := segment[starts[start] : end]) in costs:
            heapq.heappush(heap, (costs[pair], starts[start], start, end))
        if end < size and (pair := segment[start : ends[end]]) in costs:
            heapq.heappush(heap, (costs[pair], start, end, ends[end]))
    return [segment[start:end] for start, end in enumerate(ends[:size]) if end]


class PieceCodec:
    """Encodes and decodes Arrow arrays. The vocabulary must use word-start markers and byte fallback."""

    def __init__(self, model: bytes):
        processor = self._library = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        marks_word_starts = processor.normalize("a") == f"{SPACE_MARK}a" and not any(
            map(_INNER_MARK.search, vocab)
        )
        if not marks_word_starts or not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(
                "The vocabulary must mark only the starts of words, and fall back on bytes."
            )
        self._ids = vocab
        self._costs = {
            piece: -processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        self._segment_ids = WordCache(self._checked_ids)

        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in vocab.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._surfaces = pa.array(
            [
                surfaces.get(piece_id) or processor.decode([piece_id]).encode()
                for piece_id in range(len(pieces))
            ],
            pa.large_binary(),
        )
        self._starts_word = np.array([piece.startswith(SPACE_MARK) for piece in pieces])

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = pa.array(
            [self._library.normalize(text) for text in as_strings(texts)],
            pa.large_binary(),
        )
        data, text_offsets = unpack_binary(normalized)
        segment_offsets = _segment_bounds(data, text_offsets)
        ids, id_offsets = unpack_binary(
            self._segment_ids(Spans(data, segment_offsets[:-1], segment_offsets[1:])),
            "i4",
        )
        row_offsets = id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        if add_end:
            ids = np.insert(ids, row_offsets[1:], self._library.eos_id())
        return to_ragged_array(ids, np.diff(row_offsets) + add_end)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. As in sentencepiece, each invalid UTF-8 byte is replaced with U+FFFD."""
        ids = id_lists.flatten().fill_null(self._library.eos_id()).to_numpy()
        data, byte_offsets = unpack_binary(self._surfaces.take(ids))
        # A control id produces no text, but it terminates any byte-fallback sequence in progress.
        breaks = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        texts = []
        start = 0
        for end in byte_offsets[
            np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist():
            if start < end:
                start += int(
                    self._starts_word[
                        ids[byte_offsets.searchsorted(start, "right") - 1]
                    ]
                )
            splits = breaks[
                breaks.searchsorted(start, "right") : breaks.searchsorted(end)
            ].tolist()
            texts.append(
                "".join(
                    _decode_utf8(data[a:b].tobytes())
                    for a, b in zip([start, *splits], [*splits, end])
                )
            )
            start = end
        return pa.array(texts, pa.string())

    def _checked_ids(self, segments: list[str]) -> pa.LargeBinaryArray:
        encoded = []
        # Strip the leading space marker, since sentencepiece adds it back.
        expected = self._library.encode(
            [segment[1:] for segment in segments], num_threads=1
        )
        for segment, expected_ids in zip(segments, expected):
            ids = []
            for symbol in merged_symbols(segment, self._costs):
                ids += (
                    [self._ids[symbol]]
                    if symbol in self._ids
                    else [self._byte_ids[b] for b in symbol.encode()]
                )
            if ids != expected_ids and segment != SPACE_MARK:
                raise ValueError(
                    f"Merging gives {ids} for {segment!r}, but the sentencepiece library {expected_ids}."
                )
            encoded.append(array("i", ids).tobytes())
        return pa.array(encoded, pa.large_binary())


def _broadcast_codec(df: DataFrame, model_file: str) -> Callable[[], PieceCodec]:
    return broadcast_per_worker(
        df.sparkSession, read_vocabulary_file(model_file), PieceCodec
    )


def _segment_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return segment byte offsets. Each text and each run of space markers starts a new segment."""
    first, second, third = SPACE_MARK.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("�", data.decode(errors="surrogateescape"))
