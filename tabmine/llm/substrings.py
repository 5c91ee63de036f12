"""Exact substring deduplication using seed-and-extend.

1. *Seed.* In each window of ``min_words`` words, the n-gram with the smallest hash is the anchor (winnowing;
   Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually share one.
2. *Join.* Each duplicate anchor is paired with a single earlier occurrence rather than all of them. Adjacent seeds
   that point to adjacent positions in the same document are chained.
3. *Extend.* The words around both occurrences are compared in both directions, and matches of at least
   ``min_words`` words are marked as duplicates.
4. A window that fails to extend may still match at another occurrence of its anchor. These unmatched windows are
   compared with each other, which makes the result exact.
5. For each document, cross-document and within-document duplicates are merged into maximal spans and removed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
)

from tabmine.kernels.arrow import to_ragged_array
from tabmine.llm.documents import bind_once, deduplicate_by_id, total_text_bytes
from tabmine.llm.repeated_keys import (
    SHARDED_SCHEMA,
    build_records,
    find_duplicate_records,
    shard_records,
    shard_count,
)
from tabmine.llm.tasks import flat_map_batches, with_kernel_columns
from tabmine.llm.words import (
    Words,
    sizes_to_offsets,
    mix64,
    pack_binary,
    ranges,
    sliding_reduce,
    window_hashes,
)

# The anchor at word ``position`` is shared by ``windows`` windows, the first of which starts ``lead`` words before it.
# The byte range covers all words that share a window with the anchor.
_SEED = np.dtype(
    [
        ("key", "i8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("lead", "i2"),
        ("windows", "i2"),
        ("first_byte", "i4"),
        ("end_byte", "i4"),
    ]
)
_SPAN = np.dtype([("key", "i8"), ("doc_id", "i8"), ("start", "i4"), ("end", "i4")])
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"
_BYTES_PER_WORD = 5
_PAGE_BYTES = 4096


def remove_repeats(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document; windows are matched on the input.
    Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``, the maximal removed spans as end-exclusive word
    positions. Words are removed with their trailing whitespace; everything else, including null text, is preserved.
    Rows are deduplicated by id, keeping the greatest text. A row with a null id is only compared with itself.
    Words are compared by 64-bit hashes. ``anchor_words`` affects performance but not the result.
    """
    if not 1 <= anchor_words <= min_words < 2**15:
        raise ValueError(
            "An anchor needs a word and must fit into a window, which has fewer than 32,768 words."
        )
    matcher = _Matcher(min_words, anchor_words)
    paged_docs = deduplicate_by_id(docs.drop("repeats")).withColumn(
        "text", _split_into_pages(F.col("text"))
    )
    docs_with_id = paged_docs.where("doc_id IS NOT NULL")
    expected_seeds = 2 * total_text_bytes(docs) / _BYTES_PER_WORD / (matcher.reach + 2)
    shards = shard_count(docs.sparkSession, expected_seeds)

    def generate_seeds(texts: pa.Array, doc_ids: pa.Array) -> dict:
        return shard_records(matcher.seeds(texts, doc_ids.to_numpy()), shards)

    def extend_chains(
        own_passages: pa.Array, other_passages: pa.Array, *chain_cols: pa.Array
    ) -> dict:
        matched, unmatched = matcher.extend(
            own_passages, other_passages, *(col.to_numpy() for col in chain_cols)
        )
        return shard_records(unmatched, shards, settled=matched)

    text = _concat_pages(F.col("text")).alias("text")
    seeds = find_duplicate_records(
        flat_map_batches(docs_with_id, generate_seeds, SHARDED_SCHEMA, text, "doc_id"),
        _SEED,
        shards,
    )
    chains = _with_passages(
        _chain_seeds(seeds, matcher.reach), docs_with_id.select("doc_id", "text")
    )
    spans = find_duplicate_records(
        flat_map_batches(chains, extend_chains, SHARDED_SCHEMA, *chains.columns),
        _SPAN,
        shards,
    )
    dup_spans = (
        spans.where("NOT is_first")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("repeats"))
    )
    annotated = docs_with_id.join(dup_spans, "doc_id", "left").unionByName(
        paged_docs.where("doc_id IS NULL"), allowMissingColumns=True
    )
    return with_kernel_columns(
        annotated, matcher.cut, _RESULT_SCHEMA, text, "repeats", pin=True
    )


def _split_into_pages(text: Column) -> Column:
    """Split a text into fixed-size byte pages, ignoring character boundaries.

    Spark copies a binary value on every read and scans a string from its start. With pages, the cost of extracting a
    passage depends on the passage's length rather than the full text's.
    """

    def split_bytes(data: Column) -> Column:
        starts = sequence(lit(0), octet_length(data), lit(_PAGE_BYTES))
        return transform(
            starts, lambda start: substring(data, start + 1, _PAGE_BYTES).cast("string")
        )

    return bind_once(text.cast("binary"), split_bytes)


def _concat_pages(pages: Column) -> Column:
    return array_join(pages, "").cast("binary")


def _extract_passage(side: str) -> Column:
    """Extract ``<side>_size`` bytes from the paged text, starting at offset ``<side>_byte``."""
    page_offset = f"{side}_byte % {_PAGE_BYTES}"
    first_page = f"{side}_byte DIV {_PAGE_BYTES} + 1"
    n_pages = f"({page_offset} + {side}_size) DIV {_PAGE_BYTES} + 1"
    page_data = _concat_pages(expr(f"slice(text, INT({first_page}), INT({n_pages}))"))
    return substring(
        page_data, expr(f"{page_offset} + 1"), F.col(f"{side}_size")
    ).alias(side)


def _chain_seeds(seeds: DataFrame, context_words: int) -> DataFrame:
    """Merge seeds that cover consecutive windows and have the same offset from their earlier occurrences."""
    aligned = seeds.selectExpr(
        "*", "position - earlier_position AS shift", "position - lead AS first_window"
    )
    diagonal_cols = ["doc_id", "earlier_doc_id", "shift", "is_first"]
    running_window = (
        Window.partitionBy(*diagonal_cols)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    skipped_windows = (
        F.col("first_window") + F.col("windows") - F.sum("windows").over(running_window)
    )
    return (
        aligned.withColumn("skipped", skipped_windows)
        .groupBy(*diagonal_cols, "skipped")
        .agg(
            expr("min(first_window) AS first_window"),
            expr("sum(windows) AS windows"),
            expr(f"greatest(min(position) - {context_words}, 0) AS own_word"),
            expr("min(first_byte) AS own_byte"),
            expr("max(end_byte) - min(first_byte) AS own_size"),
            expr(
                f"greatest(min(earlier_position) - {context_words}, 0) + shift AS other_word"
            ),
            expr("min(earlier_first_byte) AS other_byte"),
            expr(
                "IF(is_first, 0, max(earlier_end_byte) - min(earlier_first_byte)) AS other_size"
            ),
        )
    )


def _with_passages(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join chains to their texts to build the inputs of ``_Matcher.extend``, keeping only the surrounding passages."""
    with_source = chains.alias("chain").join(
        texts.alias("source"), expr("earlier_doc_id = source.doc_id")
    )
    joined = with_source.select("chain.*", _extract_passage("other")).join(
        texts, "doc_id"
    )
    return joined.select(
        _extract_passage("own"),
        "other",
        "doc_id",
        "first_window",
        "windows",
        "own_word",
        "other_word",
    )


@dataclass(frozen=True)
class _Matcher:
    """Per-batch kernels for the seed, extend and removal steps."""

    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words in a window on either side of its anchor."""
        return self.min_words - self.anchor_words

    def seeds(self, texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return seed records for the anchors of all windows, skipping within-document duplicate windows."""
        words = Words(texts)
        hashes = words.hashes()
        windows, is_duplicate = self._windows(words, hashes)
        windows = windows[~is_duplicate]
        keys = window_hashes(hashes, self.anchor_words)
        # Pack the position into the low 32 bits so that the minimum is the leftmost anchor with the smallest hash.
        packed_keys = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
        window_anchors = (
            sliding_reduce(packed_keys, self.reach + 1, np.minimum)[windows]
            .astype(np.uint32)
            .astype(np.int64)
        )
        first_idx = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        last_idx = np.flatnonzero(np.diff(window_anchors, append=-1))
        anchors = window_anchors[first_idx]
        rows = np.searchsorted(words.bounds, anchors, "right") - 1
        text_offsets = words.text_bounds[rows] + 1
        return build_records(
            _SEED,
            key=keys[anchors],
            doc_id=doc_ids[rows],
            position=anchors - words.bounds[rows],
            lead=anchors - windows[first_idx],
            windows=windows[last_idx] - windows[first_idx] + 1,
            first_byte=words.starts[
                np.maximum(anchors - self.reach, words.bounds[rows])
            ]
            - text_offsets,
            end_byte=words.ends[
                np.minimum(anchors + self.min_words, words.bounds[rows + 1]) - 1
            ]
            - text_offsets,
        )

    def extend(
        self,
        own_passages: pa.Array,
        other_passages: pa.Array,
        doc_ids: np.ndarray,
        first_windows: np.ndarray,
        window_counts: np.ndarray,
        own_starts: np.ndarray,
        other_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare chains with their earlier occurrences and return the matched spans and unmatched windows.

        ``own_starts`` and ``other_starts`` are the passages' starting word positions, aligned to the chain's document.
        """
        sizes = window_counts + self.min_words - 1
        chain_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = ranges(first_windows, sizes)
        own_words = Words(own_passages)
        other_words = Words(other_passages)
        hashes = own_words.hashes()[
            own_words.bounds[chain_ids] + positions - own_starts[chain_ids]
        ]
        other_positions = positions - other_starts[chain_ids]
        is_match = (other_positions >= 0) & (
            other_positions < other_words.counts[chain_ids]
        )
        is_match[is_match] = (
            other_words.hashes()[
                (other_words.bounds[chain_ids] + other_positions)[is_match]
            ]
            == hashes[is_match]
        )

        starts, ends = _find_runs(is_match, chain_ids)
        starts, ends = (
            starts[ends - starts >= self.min_words],
            ends[ends - starts >= self.min_words],
        )
        matched = build_records(
            _SPAN,
            doc_id=doc_ids[chain_ids[starts]],
            start=positions[starts],
            end=positions[ends - 1] + 1,
        )
        windows = ranges(sizes_to_offsets(sizes)[:-1], window_counts)
        unmatched = windows[
            ~_coverage_mask(starts, ends - self.min_words + 1, len(is_match))[windows]
        ]
        return matched, build_records(
            _SPAN,
            key=window_hashes(hashes, self.min_words)[unmatched],
            doc_id=doc_ids[chain_ids[unmatched]],
            start=positions[unmatched],
            end=positions[unmatched] + self.min_words,
        )

    def cut(self, texts: pa.Array, dup_spans: pa.ListArray) -> dict:
        """Remove the cross-document ``dup_spans`` and any within-document duplicate windows from each text."""
        words = Words(texts)
        windows, is_duplicate = self._windows(words, words.hashes())
        word_offsets = np.repeat(
            words.bounds[:-1], dup_spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            side.to_numpy() + word_offsets for side in dup_spans.flatten().flatten()
        )
        local_dups = windows[is_duplicate]
        is_removed = _coverage_mask(
            np.append(starts, local_dups),
            np.append(ends, local_dups + self.min_words),
            words.bounds[-1],
        )

        word_rows = np.repeat(np.arange(len(texts)), words.counts)
        starts, ends = _find_runs(is_removed, word_rows)
        rows = word_rows[starts]
        byte_starts = words.starts[starts]
        sizes = (
            np.minimum(
                np.append(words.starts, len(words.data))[ends],
                words.text_bounds[rows + 1] - 1,
            )
            - byte_starts
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[
            np.concatenate(
                [
                    ranges(byte_starts, sizes),
                    words.text_bounds[:-1],
                    words.text_bounds[1:] - 1,
                ]
            )
        ] = False
        output_sizes = (
            np.diff(words.text_bounds)
            - 2
            - np.bincount(rows, sizes, len(texts)).astype(np.int64)
        )
        output_texts = pack_binary(
            words.data[keep_mask], sizes_to_offsets(output_sizes)
        )
        spans = [
            (side - words.bounds[rows]).astype(np.int32) for side in (starts, ends)
        ]
        return {
            "text": pc.if_else(texts.is_valid(), output_texts, None).view(
                pa.large_string()
            ),
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(is_removed)[words.bounds]),
            "repeats": to_ragged_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]),
                np.bincount(rows, None, len(texts)),
            ),
        }

    def _windows(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's starting word index and whether it duplicates an earlier window in the same text."""
        counts = np.maximum(words.counts - self.min_words + 1, 0)
        windows = ranges(words.bounds[:-1], counts)
        keys = window_hashes(hashes, self.min_words)[windows] ^ np.repeat(
            mix64(np.arange(len(counts))), counts
        )
        return windows, pd.Series(keys).duplicated().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by at least one span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _find_runs(
    flags: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true flags within each group."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1] & (group_ids[1:] == group_ids[:-1])
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )
