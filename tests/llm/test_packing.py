import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmine.llm.packing import (
    build_packed_sequences,
    place_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tabmine.llm.queries import WORD_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_contiguous_packing,
    collect_sorted_by_id,
    create_documents_df,
    reference_token_ids,
    random_words,
    with_conflicting_columns,
)
from tests.support import create_df_from_rows


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=150))
def test_slot_plan_matches_best_fit_decreasing_sequence_count(lengths):
    pieces = [
        {
            "length": slots.length,
            "sequence_id": slots.first_sequence + index // slots.per_sequence,
            "offset": slots.first_offset + index % slots.per_sequence * slots.length,
        }
        for slots in plan_slots(Counter(lengths), 20)
        for index in range(slots.end_rank - slots.first_rank)
    ]
    assert Counter(piece["length"] for piece in pieces) == Counter(lengths)
    assert_contiguous_packing(pieces, 20)


def test_slot_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 2048)) < 20_000


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_rows(spark, at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(random.Random(0), 5_000)),
        "again",
        "again",
        "without an id",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "ids", "piece"
    )
    placed_df = place_pieces(
        tokenize_into_pieces(docs, WORD_TOKENIZER, end_id=0, capacity=32), capacity=32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_packed_sequences(placed_df).collect()
    }
    pieces = collect_sorted_by_id(placed_df)
    assert_contiguous_packing(pieces, 32)
    actual = Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            *sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in pieces
    )
    encoded = zip(doc_ids, (reference_token_ids(text, 0) for text in texts))
    assert actual == Counter(
        (doc_id, start // 32, start, *tokens[start : start + 32])
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 32)
    )


def test_place_pieces_preserves_extra_columns(spark):
    pieces_df = create_df_from_rows(
        spark, "doc_id long, piece int, length int", (1, 0, 5), (2, 0, 5)
    )
    placed_df = place_pieces(with_conflicting_columns(pieces_df, "offset"))
    assert_conflicting_columns_preserved(placed_df)
    assert [row["offset"] for row in collect_sorted_by_id(placed_df)] == [0, 5]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        place_pieces(
            create_df_from_rows(
                spark, "doc_id long, piece int, length long", (1, 0, length)
            ),
            capacity=8,
        )


def test_empty_input_has_no_pieces(spark):
    assert not collect_sorted_by_id(
        place_pieces(
            tokenize_into_pieces(
                create_documents_df(spark, []), WORD_TOKENIZER, end_id=0
            )
        )
    )
