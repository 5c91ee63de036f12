"""Best-fit bin packing of documents into training sequences, planned from a histogram of their lengths.

Only documents longer than a sequence are split (Ding et al., 2024). The plan handles all pieces of the same length
together, so its size depends on the sequence capacity rather than the corpus size. Pieces are then assigned to slots
by their rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tabmine.llm.tasks import flat_map_batches
from tabmine.llm.token_ids import broadcast_encoder
from tabmine.llm.words import sizes_to_offsets, pack_binary, ranges
from tabmine.operators.ranking import with_rank
from tabmine.operators.summaries import create_local_dataframe
from tabmine.session import materialize_checkpoint


class Slots(NamedTuple):
    """Slots allocated to pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers. A null
    or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are processed
    like any other. Other columns are dropped.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(texts: pa.Array, doc_ids: pa.Array) -> dict:
        token_ids, sizes = get_encoder().encode(texts, end_id)
        piece_counts = -(-sizes // capacity)
        rows = np.repeat(np.arange(len(sizes)), piece_counts)
        pieces = ranges(0, piece_counts)
        lengths = np.minimum(sizes[rows] - pieces * capacity, capacity)
        return {
            "doc_id": doc_ids.take(rows),
            "piece": pieces,
            "start": pieces * capacity,
            "length": lengths,
            "ids": pack_binary(token_ids, sizes_to_offsets(lengths)),
        }

    return flat_map_batches(
        docs,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
        "text",
        "doc_id",
    )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Sequences are numbered and filled from 0 without gaps. Pieces of equal length are assigned slots in ``doc_id`` and
    ``piece`` order, and duplicate rows each get a slot. Raises ``ValueError`` if a length is null or out of range.
    """
    rows = materialize_checkpoint(pieces.select("length", struct("*").alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    schema = ", ".join(f"{name} long" for name in Slots._fields)
    slots = create_local_dataframe(
        pieces.sparkSession, plan_slots(histogram, capacity), schema
    )
    ranked = with_rank(rows, [col("row.doc_id"), col("row.piece")], by=["length"])
    placed_pieces = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return placed_pieces.select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def build_packed_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, doc_ids, offsets)``, with each piece's document and start offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on ``{length: count}``, using as many sequences as packing one piece at a time would.

    Identically filled sequences form a run. Each length splits at most one run in three, and a run's free space at
    least halves whenever the whole run is used, so there are O(capacity log capacity) slots.
    """
    # Runs are (free space, first sequence, sequence count), sorted ascending. Start with one empty sequence per piece.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_filled = min(num_sequences, (count - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + num_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_filled * per_sequence
            insort(
                runs, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan
