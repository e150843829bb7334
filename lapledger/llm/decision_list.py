"""Learn a decision list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule
is grown on two thirds of the examples, one condition at a time, until it covers no negatives. The
held-out third is used to prune conditions and to accept or reject the rule. Covered examples are
then removed, and the next rule is learned from the remainder.

All aggregation runs in Spark. Only histograms with a fixed bin count are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    struct,
    when,
)

Features = Mapping[str, Column]

# Bins are log-spaced (about 6% wide), and linear for magnitudes below _SMALL_VALUE.
_BINS_PER_E_FOLD, _SMALL_VALUE = 16, 1e-3


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, features: Features) -> Column:
        """Return whether a row satisfies the condition. Null values evaluate to false."""
        value = features[self.feature]
        predicate = value > self.threshold if self.above else value <= self.threshold
        return coalesce(predicate, lit(False))


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def covers(self, features: Features) -> Column:
        """Return whether a row satisfies every condition."""
        return reduce(
            and_, (cond.holds(features) for cond in self.conditions), lit(True)
        )


def first_match(rules: Sequence[Rule], features: Features) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def _compute_histograms(
    examples: DataFrame, features: Features, is_positive: Column
) -> list[Row]:
    feature_map = create_map(
        *(
            expr
            for name, value in features.items()
            for expr in (lit(name), value.cast("double"))
        )
    )
    value = col("value")
    exploded_df = examples.select(
        is_positive.alias("positive"), explode(feature_map).alias("feature", "value")
    )
    bin_index = floor(asinh(value / _SMALL_VALUE) * _BINS_PER_E_FOLD).alias("place")
    bins = exploded_df.filter(value.isNotNull()).groupBy("feature", bin_index)
    histograms_df = bins.agg(
        count_if("positive").alias("positives"),
        count("*").alias("rows"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    return sorted(histograms_df.collect())


def _candidate_splits(bins: Sequence[Row]) -> Iterator[tuple[float, int, Condition]]:
    """Yield (FOIL gain, gap width, condition) for positive-gain splits between a feature's bins."""
    num_positives = sum(bin_.positives for bin_ in bins)
    num_rows = sum(bin_.rows for bin_ in bins)
    positives_below = rows_below = 0
    for lower, upper in zip(bins, bins[1:]):
        positives_below += lower.positives
        rows_below += lower.rows
        threshold = (lower.highest + upper.lowest) / 2
        counts_by_side = {
            False: (positives_below, rows_below),
            True: (num_positives - positives_below, num_rows - rows_below),
        }
        for above, (true_positives, num_covered) in counts_by_side.items():
            if true_positives * num_rows > num_positives * num_covered:
                gain = true_positives * math.log2(
                    true_positives * num_rows / (num_positives * num_covered)
                )
                yield gain, upper.place - lower.place, Condition(
                    lower.feature, above, threshold
                )


def _grow_rule(
    examples: DataFrame, features: Features, is_positive: Column, max_conditions: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        histograms = _compute_histograms(
            examples.filter(rule.covers(features)), features, is_positive
        )
        by_feature = groupby(histograms, attrgetter("feature"))
        splits = [
            split for _, bins in by_feature for split in _candidate_splits(list(bins))
        ]
        if not splits:
            break
        *_, best_condition = max(splits, key=lambda split: split[:2])
        rule = Rule((*rule.conditions, best_condition))
    return rule


def _prune_rule(
    rule: Rule,
    examples: DataFrame,
    features: Features,
    is_positive: Column,
    is_held_out: Column,
) -> tuple[Rule, Row]:
    """Return the rule prefix with the fewest held-out errors, along with its margins.

    A margin is the number of covered positive examples minus the number of covered negatives.
    """
    prefixes = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
    signed_label = when(is_positive, 1).otherwise(-1)

    def compute_margins(is_covered: Column) -> Column:
        return struct(
            F.sum(when(is_covered & is_held_out, signed_label).otherwise(0)).alias(
                "held_out"
            ),
            F.sum(when(is_covered, signed_label).otherwise(0)).alias("overall"),
        )

    margins = examples.agg(
        *(compute_margins(prefix.covers(features)) for prefix in prefixes)
    ).first()
    return max(zip(prefixes, margins), key=lambda candidate: candidate[1])


def learn_rules(
    examples: DataFrame,
    features: Features,
    is_positive: Column,
    is_held_out: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_margin: int = 2,
) -> list[Rule]:
    """Learn rules that identify positive examples, most informative first.

    Args:
        examples: Scanned once per condition, so they should be materialized.
        is_held_out: Whether an example belongs to the pruning set rather than the growing set.
        max_rules, max_conditions: Size limits that keep the decision list interpretable.
        min_margin: Minimum number of covered positives minus covered negatives for a rule.

    Training stops at the first rule whose overall margin is below ``min_margin`` or whose held-out
    margin is negative. No rules are returned unless both classes are present. Ties between
    thresholds are broken by the widest gap between feature values.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter(~is_held_out), features, is_positive, max_conditions
        )
        if not unpruned_rule.conditions:
            break
        rule, margin = _prune_rule(
            unpruned_rule, examples, features, is_positive, is_held_out
        )
        if margin.held_out < 0 or margin.overall < min_margin:
            break
        rules.append(rule)
        examples = examples.filter(~rule.covers(features))
    return rules
