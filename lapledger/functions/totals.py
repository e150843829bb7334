"""Sums that differ from ``sum`` in what they make of nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def coalesce_zero(value: Column | str) -> Column:
    """The value, or 0 in place of null."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Aggregate: the exact sum of amounts of money, 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def strict_sum(value: Column | str) -> Column:
    """Aggregate: the sum, which is unknown as soon as one of its terms is."""
    return when(count(value) == count("*"), F.sum(value))


def add_ignore_nulls(left: Column, right: Column) -> Column:
    """The sum of those terms that aren't null; null only if both are."""
    return coalesce(left + right, left, right)
