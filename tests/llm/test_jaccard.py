import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest

from tabmine.llm import jaccard
from tabmine.llm.jaccard import drop_near_duplicates, similar_groups, similar_pairs
from tabmine.llm.parity_sketches import ShingleSets, SizeBands, fold_to_common_width
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    jaccard_groups,
    mutate_words,
    random_words,
    shingle_sets,
    with_conflicting_columns,
)


def generate_near_duplicate_texts(seed):
    """Generate texts with similarities near the thresholds: variants, chained mutations, truncations and boilerplate."""
    rng = random.Random(seed)
    word_lists = []
    for size in (3, 9, 14, 40, 100, 3_000):
        base = random_words(rng, size)
        n_variants = 6 if size > 100 else 30
        word_lists += [
            mutate_words(rng, base, rng.randint(0, 1 + size // 35))
            for _ in range(n_variants)
        ]
        word_lists += [base[: size * percent // 100] for percent in (60, 75, 88, 95)]
    mutated = random_words(rng, 120)
    word_lists += [
        mutated := mutate_words(rng, mutated, rng.randint(1, 3)) for _ in range(40)
    ]
    boilerplate = random_words(rng, 80)
    word_lists += [
        boilerplate + random_words(rng, rng.randint(4, 25)) for _ in range(40)
    ]
    word_lists += [random_words(rng, 60, "ab", 1) for _ in range(20)]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A\tB c",
        "a b C",
        "É b c",
        "é b c",
    ]
    rng.shuffle(texts)
    return texts


def collect_similar_groups(docs, *args):
    return [
        (row["n_shingles"], row["component_id"])
        for row in collect_sorted_by_id(similar_groups(docs, *args))
    ]


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(4, "0.85"), (5, "0.8"), (2, "0.6"), (3, "1")]
)
def test_groups_match_brute_force(spark, shingle_words, threshold):
    texts = generate_near_duplicate_texts(shingle_words)
    actual = collect_similar_groups(
        create_documents_df(spark, texts), shingle_words, float(threshold)
    )
    assert actual == jaccard_groups(texts, shingle_words, threshold)


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 12)
    monkeypatch.setattr(jaccard, "_PROPOSAL_GROWTH", 2)
    texts = generate_near_duplicate_texts(0)
    assert collect_similar_groups(create_documents_df(spark, texts)) == jaccard_groups(
        texts, 5, "0.8"
    )


def test_sketch_distances_never_exceed_symmetric_difference():
    rng = random.Random(0)
    bands = SizeBands(Fraction(4, 5))
    for size in range(12, 400, 3):
        base = random_words(rng, size)
        variant = mutate_words(rng, base, size // 150)[
            : size - rng.randint(0, size // 12)
        ]
        shingles = ShingleSets(pa.array([" ".join(base), " ".join(variant)]), 3)
        symmetric_diff_size = len(
            np.setxor1d(*np.split(shingles.hashes, [shingles.sizes[0]]))
        )
        assert (
            np.bitwise_count(
                np.bitwise_xor(*fold_to_common_width(shingles.bitmaps().to_pylist()))
            ).sum()
            <= symmetric_diff_size
        )
        records = bands.segment_records(shingles, np.arange(2))
        left, right = (records[records["doc_id"] == doc_id] for doc_id in (0, 1))
        assert (
            np.isin(left["key"], right["key"])[~left["is_guest"]].sum()
            >= left["needed"][0]
        )


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(1)
    base = random_words(rng, 200)
    texts = [" ".join(mutate_words(rng, base, 1)) for _ in range(600)] + [
        " ".join(base)
    ] * 600
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert {
        component
        for _, component in collect_similar_groups(create_documents_df(spark, texts))
    } == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_group_regardless_of_ids_and_columns(spark):
    texts = [
        "same text",
        "same text",
        "same text",
        "same text",
        "another",
        "zebra",
        "zebra",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 2, 2, 3, 4, 4, 5, 6, 7]),
        "component_id",
    )
    assert collect_similar_groups(docs) == [
        (1, None),
        (1, 2),
        (1, 2),
        (1, 4),
        (1, 4),
        (0, 6),
        (0, 7),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        2,
        4,
        6,
        7,
    ]
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_has_no_groups(spark):
    assert collect_similar_groups(create_documents_df(spark, [])) == []


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicate_texts(7)
    shingles = shingle_sets(texts, 5)
    overlapping = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in overlapping
    }
    edges = {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(4, 5)
    }
    representatives = [
        shingles.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingles)
    ]
    degrees = Counter(chain(*edges))

    actual = similar_pairs(
        with_conflicting_columns(
            create_documents_df(spark, ["one", *texts], [None, *range(len(texts))])
        )
    )
    expected_pairs = [
        (a, b, value)
        for (a, b), value in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(map(tuple, actual.pairs.collect())) == expected_pairs
    assert [
        row["representative"] for row in collect_sorted_by_id(actual.membership)
    ] == [None, *representatives]
    expected_counts = [
        (doc_id, *group, degrees[doc_id])
        for doc_id, group in enumerate(jaccard_groups(texts, 5, "0.8"))
    ]
    assert [
        tuple(row.values()) for row in collect_sorted_by_id(actual.link_counts())
    ] == [(None, 1, None, 0), *expected_counts]


def test_empty_input_has_no_links(spark):
    assert similar_pairs(create_documents_df(spark, [])).link_counts().isEmpty()
