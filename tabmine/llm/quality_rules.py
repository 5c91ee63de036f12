"""Rule-based quality filtering: a table of thresholds compiled into a single projection without UDFs.

The default rules follow the heuristics of Rae et al. (2021), relaxed to suit multiple languages.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from tabmine.llm.documents import bind_once, with_struct_fields
from tabmine.llm.text_measures import STOP_WORDS, compute_text_counts, measure


class Threshold(NamedTuple):
    """Inclusive bounds that the named count or ratio must satisfy for a text to pass."""

    measure: str
    least: float = 0
    most: float = float("inf")


DEFAULT_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_share", most=0.5),
    Threshold("mean_word_length", least=2, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("exclamations_per_word", most=0.5),
    Threshold("stop_word_share", least=0.01),
    Threshold("dup_line_share", most=0.9),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts the thresholds require, ``failed_rules`` (the out-of-bounds measures), and a ``kept`` flag.

    Each row is evaluated on its own text only. Null or empty texts have counts and ratios of 0. The default stop words
    cover English, French, German and Spanish; for other languages, supply a list or omit the stop word threshold.
    """

    def build_report(counts: Column) -> Column:
        failed = _failed_rules(counts, thresholds)
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, bind_once(_required_counts(thresholds, stop_words), build_report)
    )


def filter_by_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    failed = bind_once(
        _required_counts(thresholds, stop_words),
        lambda counts: _failed_rules(counts, thresholds),
    )
    return docs.filter(size(failed) == 0)


def _required_counts(
    thresholds: Sequence[Threshold], stop_words: Sequence[str]
) -> Column:
    return compute_text_counts(
        col("text"), ["n_words", *(rule.measure for rule in thresholds)], stop_words
    )


def _failed_rules(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    failures = (
        when(~measure(counts, name).between(lower, upper), name)
        for name, lower, upper in thresholds
    )
    return array_compact(array(*failures).cast("array<string>"))
