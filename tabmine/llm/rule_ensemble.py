"""An interpretable quality classifier: a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are fitted on random subsamples of the labelled texts' features. The path to each node is a candidate
rule. Lasso logistic regression selects and weights a few rules, which are compiled into one Spark column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    lit,
    when,
    xxhash64,
)

from tabmine.kernels import gini
from tabmine.kernels.arrow import to_matrix
from tabmine.llm.documents import bind_once, deduplicate_by_id
from tabmine.llm.lasso import fit_lasso_logistic
from tabmine.llm.text_measures import compute_text_counts, measure

DEFAULT_MEASURES = (
    "n_words",
    "mean_word_length",
    "distinct_word_share",
    "stop_word_share",
    "symbols_per_word",
    "exclamations_per_word",
    "periods_per_word",
    "commas_per_word",
    "capitals_share",
    "words_per_line",
    "dup_line_share",
)
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A split predicate: ``measure > threshold`` if ``is_above``, otherwise ``measure <= threshold``."""

    measure: str
    is_above: bool
    threshold: float

    def holds[V: (np.ndarray, Column)](self, values: V) -> V:
        """Evaluate the condition on the given feature values."""
        return values > self.threshold if self.is_above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model. The log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the text alone. Null text is treated as empty."""
        feature_names = dict.fromkeys(
            [
                "n_words",
                *(condition.measure for rule in self.weights for condition in rule),
            ]
        )

        def predict_probability(counts: Column) -> Column:
            features = {name: measure(counts, name) for name in feature_names}
            terms = (
                when(_evaluate_rule(rule, features), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            log_odds = aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda acc, term: acc + term,
            )
            return 1 / (1 + exp(-log_odds))

        return bind_once(compute_text_counts(text, feature_names), predict_probability)

    def describe(self) -> list[str]:
        """Format the rules as strings, in descending order of absolute weight."""
        return [
            f"{weight:+.3f} if "
            + " and ".join(
                f"{name} {'>' if is_above else '<='} {threshold:g}"
                for name, is_above, threshold in rule
            )
            for rule, weight in sorted(
                self.weights.items(), key=lambda entry: -abs(entry[1])
            )
        ]


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    feature_names: Sequence[str] = DEFAULT_MEASURES,
    max_rows: int = 20_000,
    trees: int = 60,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts the 0/1 column ``label_col`` of ``labels`` from the texts, joined on ``doc_id``.

    The model is fitted on a bounded sample: the ``max_rows`` labelled documents with the smallest id hashes. Null ids
    and non-binary labels are dropped. Duplicate labels count once, conflicting labels once each, and documents are
    deduplicated by id. If either class is missing, the model has no rules and predicts the smoothed positive rate.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "label"
    ).limit(max_rows)
    feature_vector = bind_once(
        compute_text_counts(col("text"), feature_names),
        lambda counts: array(
            *(measure(counts, name).cast("double") for name in feature_names)
        ),
    )
    labelled_docs = deduplicate_by_id(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = labelled_docs.select(
        "doc_id", "label", feature_vector.alias("point")
    ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    feature_matrix = to_matrix(sample["point"])
    targets = sample["label"].to_numpy().astype(int)
    if len(np.unique(targets)) < 2:
        return RuleEnsemble(
            math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1)), {}
        )

    features = dict(zip(feature_names, feature_matrix.T))
    candidates = set(
        _tree_paths(features, targets, trees, depth, np.random.default_rng(seed))
    )
    # Deduplicate rules that cover the same rows, keeping the shortest.
    rules_by_coverage = {}
    for rule in sorted(candidates, key=lambda rule: (len(rule), rule)):
        rules_by_coverage.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    coverage = (
        np.frombuffer(b"".join(rules_by_coverage), bool).reshape(-1, len(targets)).T
    )
    _, first_idx, pattern_ids = np.unique(
        np.packbits(coverage, axis=1), axis=0, return_index=True, return_inverse=True
    )
    positives = np.bincount(pattern_ids, targets)
    totals = np.bincount(pattern_ids)
    intercept, weights = fit_lasso_logistic(
        coverage[first_idx], positives, totals, penalty
    )
    weighted_rules = zip(rules_by_coverage.values(), weights.tolist())
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def _evaluate_rule[V: (np.ndarray, Column)](rule: Rule, features: dict[str, V]) -> V:
    return reduce(
        and_, (condition.holds(features[condition.measure]) for condition in rule)
    )


def _tree_paths(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit each tree on a row subsample and about half of the features, and yield the path to every non-root node."""
    sample_size = min(len(targets), round(100 + 6 * math.sqrt(len(targets))))
    for _ in range(trees):
        rows = rng.choice(len(targets), sample_size, replace=False)
        feature_names = rng.choice(
            list(features), math.ceil(len(features) / 2), replace=False
        ).tolist()
        feature_matrix = np.column_stack(
            [features[name][rows] for name in feature_names]
        )
        rules = {"": ()}
        nodes = gini.grow_tree(
            feature_matrix,
            targets[rows],
            np.ones(sample_size, bool),
            2,
            "",
            depth,
            _MIN_LEAF_ROWS,
        )
        for path, feature, threshold, *_ in nodes:
            for is_above in (False, True) if feature is not None else ():
                rules[f"{path}{is_above:d}"] = rule = (
                    *rules[path],
                    Condition(feature_names[feature], is_above, threshold),
                )
                yield rule
