"""Sector and lap times."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit, when

from lapledger.functions.totals import coalesce_zero

SECTORS = ("sector_1", "sector_2", "sector_3")


def sector_time(seconds: Column) -> Column:
    """Cast seconds to storage precision, rounding half away from zero. Return null on overflow."""
    return seconds.try_cast("decimal(6,3)")


def lap_time(lap: Column | None = None) -> Column:
    """Sum the sectors of a lap struct or the current row. Return null unless all are positive."""
    first, second, third = (col(name) if lap is None else lap[name] for name in SECTORS)
    return when((first > 0) & (second > 0) & (third > 0), first + second + third)


def total_seconds(laps: Column | str, result_type: str) -> Column:
    """Sum all non-null sector times in an array of laps, returning 0 if there are none."""

    def add_lap(total: Column, lap: Column) -> Column:
        first, second, third = (coalesce_zero(lap[name]) for name in SECTORS)
        return (total + (first + second + third)).cast(result_type)

    return coalesce_zero(aggregate(laps, lit(0).cast(result_type), add_lap))
