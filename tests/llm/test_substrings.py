import random
from collections import Counter

import numpy as np
import pytest

from tabmine.llm import substrings
from tabmine.llm.repeated_keys import build_records, shard_records
from tabmine.llm.substrings import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    mutate_words,
    random_words,
    duplicate_word_positions,
    with_conflicting_columns,
    words_in,
)


def generate_overlapping_texts(seed):
    """Generate texts from mutated slices of earlier ones, plus periodic texts and texts with a two-word vocabulary."""
    rng = random.Random(seed)
    word_lists = [random_words(rng, 5_000), ["la"] * 90, ["la", "di"] * 40, ["la"] * 21]
    for _ in range(120):
        words = []
        for source in rng.choices(word_lists, k=rng.randint(1, 4)):
            passage = source[rng.randrange(len(source)) :][: rng.randint(10, 80)]
            words += mutate_words(rng, passage, rng.randint(0, 1))
            words += random_words(rng, rng.randint(0, 2))
        word_lists.append(words)
    word_lists += [random_words(rng, 400, "ab", 1) for _ in range(10)]
    texts = [
        *(rng.choice([" ", " \n", "é\t"]).join(words) for words in word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts + texts[:10]


@pytest.mark.parametrize(
    ("min_words", "anchor_words"), [(20, 8), (20, 20), (7, 1), (50, 8)]
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, at_scale, min_words, anchor_words
):
    texts = generate_overlapping_texts(min_words + anchor_words)
    rows = collect_sorted_by_id(
        remove_repeats(
            create_documents_df(spark, texts).repartition(5), min_words, anchor_words
        )
    )
    for text, row, removed in zip(
        texts, rows, duplicate_word_positions(texts, min_words), strict=True
    ):
        words = words_in(text)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert words_in(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert [
            pos for span in row["repeats"] for pos in range(span["start"], span["end"])
        ] == sorted(removed)
        assert not any(span["end"] in removed for span in row["repeats"])
        assert removed or row["text"] == text


def test_handles_page_boundaries_inside_words_and_characters(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_PAGE_BYTES", 3)
    texts = generate_overlapping_texts(1)
    rows = collect_sorted_by_id(
        remove_repeats(create_documents_df(spark, texts), min_words=4, anchor_words=2)
    )
    for text, row, removed in zip(
        texts, rows, duplicate_word_positions(texts, 4), strict=True
    ):
        assert words_in(row["text"]) == [
            word for pos, word in enumerate(words_in(text)) if pos not in removed
        ]
        assert removed or row["text"] == text


def test_deduplicates_large_texts_with_many_shared_passages(spark):
    words = [f"wörd{i}" for i in range(400_000)]
    edited = ["edit" if pos % 40 == 0 else word for pos, word in enumerate(words)]
    first, second = collect_sorted_by_id(
        remove_repeats(create_documents_df(spark, [" ".join(words), " ".join(edited)]))
    )
    assert first["text"] == " ".join(words)
    assert (
        words_in(second["text"]) == ["edit"] * 10_000
        and len(second["repeats"]) == 10_000
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    texts = ["a b c a b c", "a b c", "a b c", "a b c", "x\na  b c\n\ny "]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 1, 2, 2]), "repeats", "n_words"
    )
    deduped_df = remove_repeats(docs_df, min_words=3, anchor_words=2)
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduped_df)
    ] == [(None, "a b c "), (1, "a b c"), (2, "x\ny ")]
    assert_conflicting_columns_preserved(deduped_df)


def test_texts_are_shuffled_only_once(spark, at_scale, tmp_path):
    create_documents_df(spark, generate_overlapping_texts(0)).write.parquet(
        str(tmp_path / "docs")
    )
    deduped_df = remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_hot_key_is_routed_to_its_shard_once_per_batch():
    record_dtype = np.dtype([("key", "i8"), ("doc_id", "i8")])
    sharded = shard_records(
        build_records(record_dtype, key=np.full(8_000, 7), doc_id=np.arange(8_000)),
        shards=8,
    )
    record_counts = {
        name: [
            len(payload) // record_dtype.itemsize
            for payload in sharded[name].to_pylist()
        ]
        for name in ("repeated", "later")
    }
    assert Counter(record_counts["repeated"]) == {0: 7, 1: 1}
    assert sum(record_counts["later"]) == 7_999 and max(record_counts["later"]) < 1_200


def test_empty_input_returns_no_rows(spark):
    assert not collect_sorted_by_id(remove_repeats(create_documents_df(spark, [])))
