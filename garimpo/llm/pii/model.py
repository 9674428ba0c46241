"""Gradient-boosted trees for candidate PII spans, trained with MLlib and compiled to SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from garimpo.errors import ConfigurationError
from garimpo.functions.sql import exprs, literal, format_literals
from garimpo.llm.arrays import let
from garimpo.llm.pii.examples import generate_synthetic_examples
from garimpo.llm.pii.features import extract_features
from garimpo.llm.pii.patterns import (
    CANDIDATE_PATTERNS,
    PII_KINDS,
    kind_name,
    find_matches,
)
from garimpo.sources.scratch import staged

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class Detector(NamedTuple):
    """A trained model: ``margin`` SQL over the feature array ``x``, and a threshold per PII kind.

    Both fields are plain values, so a detector can be serialized to JSON and reused.
    """

    margin: str
    thresholds: tuple[float, ...]

    def accepts(self, candidate: str) -> str:
        """Return a SQL predicate that is true if the candidate should be redacted."""
        margin = let(self.margin, x=extract_features(candidate))
        return (
            f"{margin} >= array({format_literals(self.thresholds)})[{candidate}.kind]"
        )


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Train a detector on the synthetic examples. Cached per session, as they never change."""
    return fit_detector(generate_synthetic_examples(spark))


def fit_detector(
    examples: DataFrame,
    max_examples: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 6,
    false_negative_cost: float = 2.0,
) -> Detector:
    """Train on up to ``max_examples`` rows of ``text`` and labeled ``spans``, sampled by hash.

    Each span has a ``start``, a ``kind`` name and an ``end``. A candidate is labeled positive if it
    covers a span of the same kind. A quarter of the texts is held out to calibrate the thresholds:
    a candidate is accepted when the expected cost of a false negative, weighted by
    ``false_negative_cost``, exceeds that of a false positive.
    """
    is_positive = f"""exists(spans, span ->
        span.kind = {kind_name("found")} AND found.start <= span.start AND span.end <= found.end
    )"""
    candidates = (
        examples.select("text", "spans")
        .orderBy(*exprs("xxhash64(text)"))
        .limit(max_examples)
        .selectExpr(
            "*", f"explode({find_matches('text', CANDIDATE_PATTERNS)}) AS found"
        )
        .selectExpr(
            f"{extract_features('found')} AS x",
            f"double({is_positive} IS TRUE) AS label",
            "pmod(xxhash64(text), 4) = 0 AS held_out",
        )
    )
    with staged(candidates) as candidates:
        training = candidates.where("NOT held_out").withColumn(
            "features", array_to_vector("x")
        )
        if training.isEmpty():
            raise ConfigurationError("The examples hold no candidate to learn from")
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, seed=0
        )
        margin = build_margin_sql(classifier.setCheckpointInterval(-1).fit(training))
        outcomes = (
            candidates.where("held_out")
            .groupBy(
                *exprs(
                    "array_position(x, 1d) - 1 AS kind",
                    f"{let(margin, x='x')} AS margin",
                )
            )
            .agg(*exprs("count_if(label = 1)", "count_if(label = 0)"))
            .collect()
        )
    outcomes_by_kind = defaultdict(list)
    for kind, *outcome in sorted(outcomes):
        outcomes_by_kind[kind].append(outcome)
    return Detector(
        margin,
        tuple(
            select_threshold(outcomes_by_kind[kind], false_negative_cost)
            for kind in range(len(PII_KINDS))
        ),
    )


def build_margin_sql(model: GBTClassificationModel) -> str:
    """Return SQL for the weighted sum of the trees' predictions on the feature array ``x``."""
    return " + ".join(
        f"{literal(weight)} * {_subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(model.treeWeights, model.trees)
    )


def select_threshold(
    outcomes: list[tuple[float, int, int]], false_negative_cost: float
) -> float:
    """Return the margin threshold with the lowest misclassification cost.

    ``outcomes`` holds (margin, positive count, negative count) tuples in ascending margin order.
    The optimum is where an isotonic calibration of the margins crosses
    ``1 / (1 + false_negative_cost)``. Ties go to the threshold closest to the model's default
    decision boundary of 0.
    """
    cost_deltas = (
        false_negative_cost * positives - negatives
        for _, positives, negatives in outcomes
    )
    margins = [-1e9, *(margin for margin, _, _ in outcomes), 1e9]
    thresholds = [
        min(max(0.0, lower + 1e-9), upper) for lower, upper in pairwise(margins)
    ]
    return min(
        zip(accumulate(cost_deltas, initial=0), map(abs, thresholds), thresholds)
    )[2]


def _subtree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's debug string to SQL.

    An internal node is printed as its split, the left subtree, an "Else" line and the right subtree.
    """
    line = next(lines)
    if not (split := _SPLIT_PATTERN.search(line)):
        return f"{float(line.rpartition(':')[2])!r}d"
    left = _subtree_to_sql(lines)
    _ = next(lines)
    right = _subtree_to_sql(lines)
    return f"IF(x[{split[1]}] <= {split[2]}d, {left}, {right})"
