import random

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tabmine.llm.packing import build_packed_sequences
from tabmine.llm.text_measures import STOP_WORDS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_contiguous_packing,
    collect_sorted_by_id,
    create_documents_df,
    reference_token_ids,
    mutate_words,
    random_words,
    get_test_data_dir,
    with_conflicting_columns,
    words_in,
)
from tests.support import create_df_from_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Three synthetic languages, each with its own alphabet and stop word.
LANGUAGES = dict(
    zip(("aa", "bb", "cc"), zip(("abcdefgh", "ijklmnop", "qrstuvwx"), STOP_WORDS))
)


@pytest.fixture(scope="module")
def planted():
    """Return clean documents followed by one for each cleaning stage to drop or trim."""
    rng = random.Random(0)

    def generate_words(language, count):
        alphabet, stop_word = LANGUAGES[language]
        words = random_words(rng, count, alphabet)
        return [
            word if position % 5 else stop_word
            for position, word in enumerate(words, 1)
        ]

    clean = [(generate_words(language, 200), language) for language in [*LANGUAGES] * 5]
    dirty = {
        100: (["spam"] * 200, "aa"),
        101: (
            [word for language in LANGUAGES for word in generate_words(language, 60)],
            None,
        ),
        102: (mutate_words(rng, clean[0][0], 1), "aa"),
        103: (clean[1][0][50:120], "bb"),
        104: (
            generate_words("cc", 101) + clean[2][0][100:160] + generate_words("cc", 30),
            "cc",
        ),
    }
    return {
        doc_id: (" ".join(words), lang)
        for doc_id, (words, lang) in (dict(enumerate(clean)) | dirty).items()
    }


def test_each_stage_handles_its_dirty_document_and_preserves_clean_documents(
    spark, planted, tmp_path
):
    rows = [
        (doc_id, text, lang, None, len(text))
        for doc_id, (text, lang) in planted.items()
    ]
    edge_case_rows = [(None, text, None, "odd", None) for text in EDGE_CASE_TEXTS]
    docs = source_df = with_conflicting_columns(
        create_df_from_rows(spark, SCHEMA, *rows, rows[3], *edge_case_rows),
        "n_words",
        "score",
        "kept",
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source_df.columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(collect_sorted_by_id(docs))

    for first_remaining_id, result in enumerate(results[:4], 101):
        assert {row["doc_id"] for row in result} == {
            *range(15),
            *range(first_remaining_id, 105),
        }
    *clean_rows, trimmed = results[3]
    assert [row["text"] for row in clean_rows] == [
        planted[doc_id][0] for doc_id in range(15)
    ]
    assert (len(words_in(trimmed["text"])), trimmed["n_chars"], trimmed["n_words"]) == (
        131,
        len(trimmed["text"]),
        "n_words",
    )
    assert [row["length"] for row in results[4]] == [
        len(reference_token_ids(row["text"], 0)) for row in results[3]
    ]
    assert_contiguous_packing(results[4], 2048)


def test_removes_repeated_passages_of_at_least_twenty_words(spark):
    words = [f"word{i}" for i in range(300)]
    passages = [words, words[10:29], words[100:120], words[200:249]]
    texts = [
        " ".join([f"start{i}", *passage, f"end{i}"])
        for i, passage in enumerate(passages)
    ]
    rows = collect_sorted_by_id(
        corpus_pipeline.remove_repeated_passages(
            spark, create_documents_df(spark, texts, [0, 1, 2, 3]), ""
        )
    )
    expected = [*map(words_in, texts[:2]), ["start2", "end2"], ["start3", "end3"]]
    assert [words_in(row["text"]) for row in rows] == expected


def test_pipeline_retains_and_packs_most_documents(spark):
    pieces = collect_sorted_by_id(
        corpus_pipeline.run(spark, str(get_test_data_dir("sf0.001")))
    )
    n_docs = len(pd.read_parquet(get_test_data_dir("sf0.001") / "documents.parquet"))
    assert n_docs / 2 < len({piece["doc_id"] for piece in pieces}) < n_docs
    assert_contiguous_packing(pieces, 2048)


def test_packed_sequences_preserve_all_tokens(spark):
    texts = [
        " ".join(random_words(random.Random(count), count)) for count in (5, 300, 3_000)
    ]
    placed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, texts, [0, 1, 2]), ""
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_packed_sequences(placed_df).collect()
    }
    actual = [[] for _ in texts]
    for piece in placed_df.orderBy("piece").collect():
        actual[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert actual == [reference_token_ids(text, 0) for text in texts]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    create_df_from_rows(spark, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
