import random
from itertools import pairwise, product

import numpy as np
import pytest

from tabmine.llm import crf
from tabmine.llm.crf import Lattice
from tabmine.llm.languages import fit_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_close, create_df_from_rows

SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnoä"}


def generate_text(rng, language, n_words):
    return " ".join(random_words(rng, n_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, lang, 150), lang)
        for doc_id, lang in enumerate([*ALPHABETS, "aa", "aa"] * 20)
    ]
    return create_df_from_rows(
        spark,
        SCHEMA,
        *rows,
        *rows[:3],
        (None, None, "dd"),
        (7, "12 34", "ee"),
        (8, "abc", None),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_languages(with_conflicting_columns(labelled, "place"), max_documents=45)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for indices in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(indices))]
        transition_scores = [
            sum(transitions[label_pair] for label_pair in pairwise(path))
            for path in paths
        ]
        weights = np.exp(
            np.add(transition_scores, [scores[indices, path].sum() for path in paths])
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    lattice = Lattice(scores, lengths, transitions)
    assert_close(lattice.marginals(), marginals)
    assert_close(lattice.expected_transitions(), transition_counts)


@pytest.mark.parametrize(
    ("evidence", "stickiness"), [(3, 2), (0.01, 30)], ids=["forgetful", "sticky"]
)
def test_chunked_lattice_matches_unchunked(monkeypatch, evidence, stickiness):
    rng = np.random.default_rng(0)
    lengths = np.array([7, 0, 700, 8, 1, 303])
    scores = evidence * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    unchunked = Lattice(scores, lengths, transitions)
    monkeypatch.setattr(crf, "_LANE_ITEMS", 7)
    chunked = Lattice(scores, lengths, transitions)
    assert_close(chunked.marginals(), unchunked.marginals(), 1e-10)
    assert_close(
        chunked.expected_transitions(), unchunked.expected_transitions(), 1e-10
    )


def test_detects_language_switches_and_predicts_dominant_language(spark, model):
    rng = random.Random(1)
    text = " ".join(
        generate_text(rng, *segment)
        for segment in [("bb", 3_000), ("aa", 40), ("cc", 6_960)]
    )
    [row] = collect_sorted_by_id(model.identify(create_documents_df(spark, [text])))
    labels = np.concatenate(
        [[run["lang"]] * (run["end"] - run["start"]) for run in row["language_runs"]]
    )
    assert np.mean(labels == np.repeat(["bb", "aa", "cc"], [3_000, 40, 6_960])) > 0.99
    assert set(labels[3_003:3_037]) == {"aa"}
    assert (row["lang_pred"], row["score"]) == ("cc", pytest.approx(0.696, abs=0.01))


def test_ambiguous_word_is_classified_from_context(spark, model):
    rows = collect_sorted_by_id(
        model.identify(
            create_documents_df(
                spark, ["abcd dcab fg abd cab", "eijk fkle fg hjie lgik"]
            )
        )
    )
    assert [row["language_runs"] for row in rows] == [
        [{"start": 0, "end": 5, "lang": lang}] for lang in ("aa", "bb")
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = EDGE_CASE_TEXTS * 2
    predictions_df = model.identify(
        with_conflicting_columns(
            create_documents_df(spark, texts, [None] * len(texts)), "score"
        )
    )
    assert model.languages == list(ALPHABETS) and predictions_df.count() == len(texts)
    for row in collect_sorted_by_id(predictions_df):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 1 / 3 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert_conflicting_columns_preserved(predictions_df)


def test_filter_drops_unwanted_mixed_and_undetermined_languages(spark, model):
    rng = random.Random(2)
    texts = [generate_text(rng, language, 50) for language in ALPHABETS]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, " ".join(texts), "123", None]), "score"
    )
    assert collect_sorted_by_id(model.keep(docs)) == collect_sorted_by_id(docs)[:3]
    assert (
        collect_sorted_by_id(model.keep(docs, wanted=["bb"]))
        == collect_sorted_by_id(docs)[1:2]
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_languages(labelled.repartition(3), max_documents=45).weights, model.weights
    )


def test_fit_and_identify_handle_empty_input(spark, model):
    empty_model = fit_languages(create_df_from_rows(spark, SCHEMA))
    [row] = collect_sorted_by_id(
        empty_model.identify(create_documents_df(spark, ["a"]))
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert not collect_sorted_by_id(model.identify(create_documents_df(spark, [])))
