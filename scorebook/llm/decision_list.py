"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a single feature."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on either pandas or Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first matching rule rejects a row; unmatched rows are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_rule(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        case_expr = F
        for rule in self.rules:
            columns = {
                condition.statistic: col(condition.statistic) for condition in rule
            }
            case_expr = case_expr.when(
                _covers(rule, columns), " AND ".join(map(str, rule))
            )
        return case_expr if self.rules else lit(None).cast("string")


def learn_decision_list(
    features: pd.DataFrame, rejected: Sequence[bool], min_covered: int = 2
) -> DecisionList:
    """Learn rules that predict the `rejected` rows. Input rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Training stops at the first rule with precision of at most 50% or fewer than `min_covered`
    true positives. Single-class input produces no rules.

    For a given feature and direction, ties in gain go to the split that covers fewer rows. Across features and
    directions, they go to the wider margin, measured in standard deviations, and then to the earlier column.
    """
    df = features.reset_index(drop=True)
    labels = pd.Series(np.asarray(rejected, bool))
    rules = []
    while labels.any() and not labels.all():
        is_holdout = labels.groupby(labels).cumcount() % 3 == 2
        rule = _prune_rule(
            _grow_rule(df[~is_holdout], labels[~is_holdout]),
            df[is_holdout],
            labels[is_holdout],
        )
        covered = _covers(rule, df) if rule else labels & False
        if labels[covered].sum() < min_covered or labels[covered].mean() <= 0.5:
            break
        rules.append(rule)
        df, labels = df[~covered], labels[~covered]
    return DecisionList(tuple(rules))


def _covers(rule: Rule, features: Mapping):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _grow_rule(features: pd.DataFrame, labels: pd.Series) -> Rule:
    """Greedily add conditions by FOIL gain until only rejected rows are covered or no split has positive gain."""
    rule = ()
    while not labels.all():
        candidates = itertools.product(features, (True, False))
        splits = (
            _find_best_split(name, features[name].to_numpy(), labels.to_numpy(), above)
            for name, above in candidates
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule = (*rule, condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return rule


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return (gain, standardised margin, condition) for a feature's best split in the given direction."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(
        (values[1:] != values[:-1]) & (true_positives[:-1] > 0)
    )
    if not len(split_indices):
        return 0.0, 0.0, None
    gains = true_positives[split_indices] * np.log2(
        true_positives[split_indices] / (split_indices + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    return (
        gains.max(),
        abs(last_covered - first_uncovered) / values.std(),
        Condition(name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(rule: Rule, features: pd.DataFrame, labels: pd.Series) -> Rule:
    """Drop trailing conditions when doing so improves the rule on the holdout set."""

    def score_prefix(length: int) -> tuple[int, int]:
        covered_labels = labels[_covers(rule[:length], features)]
        return 2 * covered_labels.sum() - len(covered_labels), (
            -length if covered_labels.any() else length
        )

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
