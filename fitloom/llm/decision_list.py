"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.state import read_state, write_state

# Every n-th row is held out for pruning.
PRUNING_PERIOD = 3

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays, or build the equivalent expression for Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that keeps or rejects the rows it matches."""

    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self, features: Features) -> np.ndarray | Column:
        """Return whether all conditions hold."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return f"{'keep' if self.keep else 'reject'} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules in which the first matching rule classifies a row."""

    rules: tuple[Rule, ...]
    keep_otherwise: bool

    @classmethod
    def learn(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        min_support: int = 2,
    ) -> "DecisionList":
        """Learn rules for the minority class until none has ``min_support`` more true positives than false positives.

        A true label means keep. Rows must be in random order. With no training rows, the result keeps everything.
        """
        rules, uncovered = [], np.ones(len(labels), bool)
        is_holdout = np.arange(len(labels)) % PRUNING_PERIOD == PRUNING_PERIOD - 1
        while True:
            majority_label = bool(2 * labels[uncovered].sum() >= uncovered.sum())
            is_positive = labels != majority_label
            # Fall back to all uncovered rows, since the last few positives may all be in the holdout set.
            conditions = _grow_rule(
                features, is_positive, uncovered & ~is_holdout
            ) or _grow_rule(features, is_positive, uncovered)
            candidates = [
                Rule(conditions[:length], not majority_label)
                for length in range(1, len(conditions) + 1)
            ]

            def net_gain(rule: Rule, rows: np.ndarray = uncovered & is_holdout) -> int:
                return int(
                    np.where(is_positive, 1, -1)[rule.covers(features) & rows].sum()
                )

            supported = [
                rule for rule in candidates if net_gain(rule, uncovered) >= min_support
            ]
            if not supported:
                return cls(tuple(rules), majority_label)
            rules.append(max(supported, key=net_gain))
            uncovered &= ~rules[-1].covers(features)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DecisionList":
        """Load a decision list written by :meth:`save`."""
        state = read_state(spark, path)
        rules = (
            Rule(
                tuple(Condition(**fields) for fields in rule["conditions"]),
                rule["keep"],
            )
            for rule in state["rules"]
        )
        return cls(tuple(rules), state["keep_otherwise"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules as JSON to a new directory."""
        write_state(spark, asdict(self), path)

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return whether each row is kept, as a single ordered ``CASE WHEN`` expression."""
        return self._case(
            features, [rule.keep for rule in self.rules], self.keep_otherwise
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return a description of the first matching rule, or null if no rule matches."""
        return self._case(features, list(map(str, self.rules)), None).cast("string")

    def _case(
        self, features: Mapping[str, Column], results: list, default: bool | None
    ) -> Column:
        case_expr = F.when(F.lit(False), default)
        for rule, result in zip(self.rules, results):
            case_expr = case_expr.when(rule.covers(features), result)
        return case_expr.otherwise(default)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, rows: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positive rows remain or no condition has a positive gain."""
    conditions = []
    while is_positive[rows].any() and not is_positive[rows].all():
        splits = [
            split
            for name in features
            for split in _best_splits(name, features[name][rows], is_positive[rows])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        rows = rows & condition.holds(features)
    return tuple(conditions)


def _best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL information gain, normalized margin, condition)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, is_positive))[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (is_positive.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (true_positives, n_covered) in counts_by_side.items():
        gains = true_positives * np.log(
            np.maximum(true_positives, 1) / n_covered / is_positive.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                round(gains.max(), 9),
                (high - low) / values.std(),
                Condition(name, above, _pick_threshold(low, high)),
            )
        )
    return splits


def _pick_threshold(low: float, high: float) -> float:
    """Return a threshold near the midpoint of ``low`` and ``high`` with as few significant digits as possible."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )
