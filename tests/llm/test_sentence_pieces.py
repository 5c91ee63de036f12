import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmine.llm.queries import PIECE_MODEL
from tabmine.llm.sentence_pieces import (
    PieceCodec,
    decode,
    encode,
    merged_symbols,
    round_trip,
)
from tabmine.llm.tasks import read_vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    piece_library,
    random_words,
    with_conflicting_columns,
)
from tests.support import create_df_from_rows


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary_file(PIECE_MODEL))


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merged_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merged_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merged_symbols("abcd", {"bc": 1, "abc": 3, "bcd": 2}) == ["a", "bcd"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("▁ \nthe.é"), max_size=4))
def test_encode_matches_sentencepiece(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()), add_end=False)
    assert ids.to_pylist() == [piece_library().encode(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_decode_matches_sentencepiece(codec, data):
    edge_case_ids = [
        piece_library().piece_to_id(piece)
        for piece in ("<unk>", "<s>", "▁", "▁▁", "<0x20>", "<0xC3>", "<0xA9>")
    ]
    id_lists = data.draw(
        st.lists(
            st.lists(st.integers(0, 31_999) | st.sampled_from(edge_case_ids)),
            max_size=4,
        )
    )
    texts = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        piece_library().decode(ids) if ids else "" for ids in id_lists
    ]


def test_mismatch_with_sentencepiece_raises(monkeypatch):
    monkeypatch.setattr(
        "tabmine.llm.sentence_pieces.merged_symbols",
        lambda segment, costs: list(segment),
    )
    with pytest.raises(ValueError, match="sentencepiece library"):
        PieceCodec(read_vocabulary_file(PIECE_MODEL)).encode(
            pa.array(["the"]), add_end=True
        )


def test_round_trips_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(0), 30_000))]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ids", "decoded"
    )
    rows = collect_sorted_by_id(round_trip(docs_df, PIECE_MODEL))
    assert [row["ids"] for row in rows] == [
        piece_library().encode(text or "", add_eos=True) for text in texts
    ]
    assert [row["decoded"] for row in rows] == [
        piece_library().decode(row["ids"]) for row in rows
    ]
    assert (
        collect_sorted_by_id(decode(encode(docs_df, PIECE_MODEL), PIECE_MODEL)) == rows
    )
    assert_conflicting_columns_preserved(encode(docs_df, PIECE_MODEL))


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    rows = collect_sorted_by_id(
        round_trip(
            create_documents_df(spark, ["a", "b", "b"], ids=[None, 1, 1]), PIECE_MODEL
        )
    )
    assert [(row["doc_id"], row["decoded"]) for row in rows] == [
        (None, "a"),
        (1, "b"),
        (1, "b"),
    ]
    encoded_df = create_df_from_rows(
        spark,
        "doc_id long, ids array<int>",
        (0, None),
        (1, [None, *piece_library().encode("a")]),
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(decode(encoded_df, PIECE_MODEL))
    ] == ["", "a"]
    assert not collect_sorted_by_id(
        round_trip(create_documents_df(spark, []), PIECE_MODEL)
    )
