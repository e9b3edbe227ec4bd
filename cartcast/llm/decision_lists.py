"""Decision lists of threshold rules, learnt by sequential covering with incremental pruning.

Each rule is grown on two thirds of the rows not covered by earlier rules, adding one condition at a
time by information gain, then pruned to the best prefix on the holdout third (Fürnkranz and
Widmer, 1994; Cohen, 1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.columns import first_true_name

Values = TypeVar("Values", Column, np.ndarray)

# Margins, in interquartile ranges, by which negatives are shifted towards the threshold during the
# split search. A small sample misses their tail, and a threshold there would cause false positives.
# One rule is grown per margin; a narrower one needs better holdout recall with no more errors.
_SAFETY_MARGINS = (2, 1, 0)


class Condition(NamedTuple):
    """A threshold test: ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that classify a row as positive. A row that matches none is negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        return first_true_name(
            {str(rule): rule.holds(statistics) for rule in self.rules}
        )


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_precision: float,
    min_support: int,
) -> DecisionList:
    """Learn rules that predict the boolean ``labels``. Each new rule must cover at least
    ``min_support`` positives and reach ``min_precision`` on the rows not yet covered.
    """

    def is_acceptable(rule: Rule) -> bool:
        covered = rule.holds(statistics)
        return labels[covered].sum() >= max(min_support, min_precision * covered.sum())

    rules: list[Rule] = []
    while labels.any():
        rank_in_class = np.where(labels, labels.cumsum(), (~labels).cumsum())
        is_holdout = rank_in_class % 3 == 0
        grow_set = _select_rows(statistics, ~is_holdout), labels[~is_holdout]
        prefix_lists = (
            _beginnings(grow_rule(*grow_set, margin)) for margin in _SAFETY_MARGINS
        )
        pruned = [
            _prune_rule(
                acceptable, _select_rows(statistics, is_holdout), labels[is_holdout]
            )
            for prefixes in prefix_lists
            if (acceptable := list(filter(is_acceptable, prefixes)))
        ]
        if not pruned:
            break
        rules.append(_select_best_rule(pruned, statistics, labels, is_holdout))
        uncovered = ~rules[-1].holds(statistics)
        statistics, labels = _select_rows(statistics, uncovered), labels[uncovered]
    return DecisionList(tuple(rules))


def grow_rule(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, margin: float = 0
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positives remain or there is no gain."""
    conditions: list[Condition] = []
    while not labels.all():
        candidates = [
            _find_best_split(name, values, above, labels)
            for name in statistics
            for above in (True, False)
            if np.ptp(values := _apply_margin(statistics[name], above, labels, margin))
        ]
        gain, _, condition = max(candidates, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, labels = _select_rows(statistics, covered), labels[covered]
    return tuple(conditions)


def _select_rows(
    statistics: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in statistics.items()}


def _apply_margin(
    values: np.ndarray, above: bool, labels: np.ndarray, margin: float
) -> np.ndarray:
    shift = margin * np.ptp(np.quantile(values[~labels], [0.25, 0.75]))
    return values + ~labels * (shift if above else -shift)


def _find_best_split(
    name: str, values: np.ndarray, above: bool, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's gain, the normalised width of the gap around its threshold, and its
    condition. The gap width breaks ties in gain, since a wider gap generalises better.
    """
    order = np.argsort(-values if above else values)
    sorted_values = values[order]
    split_indices = np.flatnonzero(sorted_values[:-1] != sorted_values[1:])
    true_positives = labels[order].cumsum()[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    best_index = split_indices[gains.argmax()]
    low, high = sorted(sorted_values[best_index : best_index + 2].tolist())
    midpoints = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(3, 18))
    threshold = next((midpoint for midpoint in midpoints if low < midpoint < high), low)
    return gains.max(), (high - low) / values.std(), Condition(name, above, threshold)


def _beginnings(conditions: tuple[Condition, ...]) -> list[Rule]:
    return [Rule(conditions[: end + 1]) for end in range(len(conditions))]


def _select_best_rule(
    rules: list[Rule],
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    is_holdout: np.ndarray,
) -> Rule:
    """Return the first rule with the fewest false positives, then holdout false negatives."""

    def count_errors(rule: Rule) -> tuple[int, int]:
        covered = rule.holds(statistics)
        return (covered & ~labels).sum(), (~covered & labels & is_holdout).sum()

    return min(rules, key=count_errors)


def _prune_rule(
    prefixes: list[Rule], statistics: Mapping[str, np.ndarray], labels: np.ndarray
) -> Rule:
    """Return the rule prefix with the highest accuracy on these rows, preferring the shortest."""
    return max(prefixes, key=lambda rule: (rule.holds(statistics) == labels).sum())
