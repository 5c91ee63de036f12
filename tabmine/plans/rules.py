"""Jobs that mine association rules from categorical attributes and binary flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabmine.models.binning import EqualWidthBins
from tabmine.operators.columns import normalize_columns, text_columns
from tabmine.operators.rules import (
    Thresholds,
    association_rules,
    search_thresholds,
    threshold_grid,
    to_baskets,
)
from tabmine.session import materialize_checkpoint
from tabmine.sources.runs import JobResult, Run
from tabmine.sources.tables import Schema, Source, read_table

# Defaults: labels for three equal-width age bins, the threshold grid, and a rule count suitable for manual review.
AGE_BANDS = ("Young", "Middle-aged", "Old")
SUPPORTS = (0.05, 0.1, 0.4)
CONFIDENCES = (0.7, 0.85, 0.95)
LIFTS = (1.1, 1.5, 4.0)
TARGET_RULE_COUNT_RANGE = (20, 50)


def build_attribute_baskets(
    df: DataFrame,
    banded: str | None,
    categories: Sequence[str] = (),
    flags: Sequence[str] = (),
    bin_labels: Sequence[str] = AGE_BANDS,
) -> DataFrame:
    """Build one basket per row from its categories, its flags and the equal-width bin of its ``banded`` column.

    If neither ``categories`` nor ``flags`` is given, string columns are treated as categories and all
    remaining columns except ``banded`` as flags.
    """
    df = normalize_columns(df, [*categories, *flags], [banded] if banded else [])
    if not categories and not flags:
        categories = text_columns(df)
        flags = [name for name in df.columns if name not in [banded, *categories]]
    if banded:
        df = EqualWidthBins(banded, len(bin_labels)).fit(df).label(df, bin_labels)
        categories = [banded, *categories]
    return to_baskets(df, categories, flags)


def mine_readable_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    banded: str | None = None,
    categories: Sequence[str] = (),
    flags: Sequence[str] = (),
    supports: Sequence[float] = SUPPORTS,
    confidences: Sequence[float] = CONFIDENCES,
    lifts: Sequence[float] = LIFTS,
    wanted_rules: Sequence[int] = TARGET_RULE_COUNT_RANGE,
    schema: Schema = None,
) -> JobResult:
    """Mine association rules using the first thresholds that yield a rule count in the ``wanted_rules`` range.

    Reports the rule count for every threshold combination. Writes the ``rules`` with all their metrics as CSV,
    unless no combination qualifies.
    """
    run = Run(spark, "mine-readable-rules", output)
    baskets_df = build_attribute_baskets(
        read_table(spark, source, schema), banded, categories, flags
    )
    search = search_thresholds(
        baskets_df, threshold_grid(supports, confidences, lifts), tuple(wanted_rules)
    )
    run.note(
        rule_counts=[
            {**thresholds._asdict(), "rules": count}
            for thresholds, count in search.counts.items()
        ],
        chosen=(
            search.chosen._asdict()
            if search.chosen
            else "no setting gives the wanted number of rules"
        ),
    )
    if search.chosen:
        run.write_csv("rules", search.rules)
    return run.finish(search.rules)


def mine_strong_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    banded: str | None = None,
    categories: Sequence[str] = (),
    flags: Sequence[str] = (),
    support: float = 0.1,
    confidence: float = 0.9,
    lift: float = 1.5,
    schema: Schema = None,
) -> JobResult:
    """Mine association rules that meet fixed thresholds, and write the ``rules`` with all their metrics as CSV."""
    run = Run(spark, "mine-strong-rules", output)
    baskets_df = build_attribute_baskets(
        read_table(spark, source, schema), banded, categories, flags
    )
    rules_df = materialize_checkpoint(
        association_rules(baskets_df, Thresholds(support, confidence, lift))
    )
    run.write_csv("rules", rules_df)
    return run.finish(rules_df)
