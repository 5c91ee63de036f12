import random

import pytest

from tabmine.llm.quality_rules import Threshold, evaluate_quality, filter_by_thresholds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    create_documents_df,
    quality_counts,
    random_words,
    with_conflicting_columns,
)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab#😀   \n\r", k=size)) for size in range(150)]
    # Include enough n-grams to cause collisions among their short hashes.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "la " * 50_000,
        " ".join(random_words(rng, 200_000)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(evaluate_quality(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert quality_counts(text).items() <= row.items()


def test_each_low_quality_text_fails_expected_rule(spark):
    content_words = [f"{word}xy" for word in random_words(random.Random(0), 120)]
    clean_words = [
        word if position % 4 else "the" for position, word in enumerate(content_words)
    ]
    # Synthetic texts, each built to violate one rule.
    failing_texts = {
        "n_words": " ".join(clean_words[:49]),
        "repeat_word_share": " ".join(clean_words * 2),
        "mean_word_length": " ".join(
            word * 4 if word != "the" else word for word in clean_words
        ),
        "symbols_per_word": " | ".join(clean_words),
        "exclamations_per_word": " !! ".join(clean_words),
        "stop_word_share": " ".join(content_words),
        "dup_line_share": " ".join(clean_words) + "\nmenu" * 30,
        "bullet_line_share": "".join(f" - {word}\n" for word in clean_words),
        "ellipsis_line_share": " ... \r\n".join(clean_words),
    }
    docs = create_documents_df(
        spark, [" ".join(clean_words[:50]), *failing_texts.values()]
    )
    rows = collect_sorted_by_id(evaluate_quality(docs))
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        ([], True),
        *(([rule], False) for rule in failing_texts),
    ]
    assert (
        collect_sorted_by_id(filter_by_thresholds(docs))
        == collect_sorted_by_id(docs)[:1]
    )


def test_plan_has_no_python_udf_or_shuffle_and_splits_words_once(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "STRING(id) AS text")
    for result_df in (evaluate_quality(docs), filter_by_thresholds(docs)):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "Exchange", "Generate")
        )
        assert plan.count("words, regexp_extract_all") == 1


def test_evaluates_every_row_regardless_of_ids_and_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a b", "a b", None], [1, 1, None]),
        "kept",
        "N_WORDS",
    )
    evaluated_df = evaluate_quality(docs, [Threshold("n_words", least=2, most=2)])
    assert [
        (row["n_words"], row["kept"]) for row in collect_sorted_by_id(evaluated_df)
    ] == [(0, False), (2, True), (2, True)]
    assert_conflicting_columns_preserved(evaluated_df)
    assert filter_by_thresholds(docs, []).count() == 3
    assert not collect_sorted_by_id(evaluate_quality(create_documents_df(spark, [])))


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="n_typos"):
        evaluate_quality(create_documents_df(spark, []), [Threshold("n_typos", most=0)])
