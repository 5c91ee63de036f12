"""Classifier base classes and helpers, including batched fitting across folds and hyperparameters."""

from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabmine.functions import sql
from tabmine.limits import CLASSES
from tabmine.models.base import Fitted, Learner
from tabmine.operators.columns import drop_incomplete_rows, with_expressions
from tabmine.operators.statistics import distinct_labels
from tabmine.session import run_concurrently


def class_index(label: str, classes: Sequence) -> str:
    """Return SQL for the zero-based index of a row's label in ``classes``, or null for an unknown label."""
    cases = " ".join(
        f"WHEN {sql.literal(name)} THEN {index}" for index, name in enumerate(classes)
    )
    return f"CASE {sql.quoted(label)} {cases} END" if classes else "INT(NULL)"


def most_probable_class(probabilities: str, classes: Sequence) -> str:
    """Return SQL for the class with the highest probability, breaking ties by the smallest class."""
    return sql.choice(
        classes, f"array_position({probabilities}, array_max({probabilities})) - 1"
    )


def probability_of(label, probabilities: str, classes: Sequence) -> str:
    """Return SQL for one class's probability, or 0 for a class not seen in training."""
    return f"{probabilities}[{classes.index(label)}]" if label in classes else "0D"


@dataclass(frozen=True)
class Trials:
    """A batch of related fits, defined by two DataFrames with integer columns ``trial`` and ``fold``.

    Each ``scored`` row is predicted by a model fitted on the ``train`` rows from the other folds of the same
    trial. ``fits`` lists the ``(trial, fold)`` pairs that may appear in ``scored``.
    """

    train: DataFrame
    scored: DataFrame
    fits: Sequence[tuple[int, int]]
    classes: Sequence

    def fit_number(self) -> str:
        """Return SQL for the index of a scored row's ``(trial, fold)`` pair in ``fits``."""
        num_folds = max(fold for _, fold in self.fits) + 1
        fit_indices = [None] * (num_folds * (max(trial for trial, _ in self.fits) + 1))
        for index, (trial, fold) in enumerate(self.fits):
            fit_indices[trial * num_folds + fold] = index
        return f"{sql.number_array(fit_indices, 'int')}[trial * {num_folds} + fold]"


@dataclass(eq=False)
class Classifier(Learner):
    """Base estimator for predicting ``label`` from numeric ``features``. Unlabelled rows are ignored."""

    features: Sequence[str]
    label: str

    def classes(self, df: DataFrame) -> list:
        """Return the sorted distinct labels in ``df``."""
        return self.known_classes(distinct_labels(df, self.label, CLASSES))

    def known_classes(self, labels: Iterable) -> list:
        """Deduplicate and sort ``labels``, raising ``ValueError`` if there are none."""
        classes = sorted(set(labels))
        if not classes:
            raise ValueError(
                f"There are no rows to learn from in which {self.label} is known."
            )
        return classes

    @classmethod
    def cross_fit(cls, variants: Mapping[str, Self], trials: Trials) -> DataFrame:
        """Return the scored rows with one column of class probabilities per variant of this classifier.

        All variants must use the same features and label. This default implementation fits each model
        separately; subclasses override it to batch all fits into a few Spark jobs.
        """

        def score_fold(trial_fold: tuple[int, int]) -> DataFrame:
            train_df = trials.train.filter(
                "trial = {} AND fold != {}".format(*trial_fold)
            )
            scored_df = trials.scored.filter(
                "trial = {} AND fold = {}".format(*trial_fold)
            )
            for name, variant in variants.items():
                model = variant.fit(train_df)
                probability_exprs = {
                    label: f"{name}[{index}]"
                    for index, label in enumerate(model.classes)
                }
                aligned_expr = sql.array(
                    probability_exprs.get(label, "0D") for label in trials.classes
                )
                scored_df = with_expressions(
                    model.with_probabilities(scored_df, name), {name: aligned_expr}
                )
            return scored_df

        return reduce(
            DataFrame.union,
            run_concurrently(trials.train.sparkSession, score_fold, trials.fits),
        )


def cross_fit(classifiers: Mapping[str, Classifier], trials: Trials) -> DataFrame:
    """Run ``Classifier.cross_fit`` on each group of classifiers with the same type, features and label."""
    groups = {}
    for name, classifier in classifiers.items():
        groups.setdefault(
            (type(classifier), tuple(classifier.features), classifier.label), {}
        )[name] = classifier
    for (classifier_cls, _, _), variants in groups.items():
        trials = replace(trials, scored=classifier_cls.cross_fit(variants, trials))
    return trials.scored


@dataclass(eq=False)
class ClassifierModel(Fitted):
    """``transform`` adds ``probabilities`` in the order of ``classes``, the ``prediction``, and its ``probability``."""

    features: Sequence[str]
    classes: list

    @abstractmethod
    def with_probabilities(self, df: DataFrame, output: str) -> DataFrame:
        """Add the class probabilities as the array column ``output``."""

    def probability_of(self, label) -> str:
        """Return SQL for one class's probability in the output of ``transform``."""
        return probability_of(label, "probabilities", self.classes)

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_expressions(
            self.with_probabilities(df, "probabilities"),
            {
                "prediction": most_probable_class("probabilities", self.classes),
                "probability": "array_max(probabilities)",
            },
        )


@dataclass(eq=False)
class MLlibClassifier(Classifier):
    """Adapts any probabilistic ``pyspark.ml`` classifier for use in selection, stacking and searches."""

    estimator: Estimator

    def _fit(self, df: DataFrame) -> "MLlibClassifierModel":
        classes = self.classes(df)
        train_df = drop_incomplete_rows(df, [*self.features, self.label]).select(
            array_to_vector(expr(sql.feature_array(self.features))).alias("_features"),
            expr(class_index(self.label, classes)).alias("_label"),
        )
        params = {
            role + "Col": "_" + role
            for role in (
                "features",
                "label",
                "prediction",
                "rawPrediction",
                "probability",
            )
        }
        model = self.estimator.fit(
            train_df,
            {self.estimator.getParam(name): column for name, column in params.items()},
        )
        return MLlibClassifierModel(list(self.features), classes, model)


@dataclass(eq=False)
class MLlibClassifierModel(ClassifierModel):
    """Wraps a fitted ``pyspark.ml`` classifier to accept named feature columns and predict the original labels."""

    model: Transformer

    def with_probabilities(self, df: DataFrame, output: str) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumn(
                "_features", array_to_vector(expr(sql.feature_array(self.features)))
            )
        )
        scored_df = scored_df.withColumn(output, vector_to_array("_probability"))
        return scored_df.drop(
            "_features", "_prediction", "_rawPrediction", "_probability"
        )
