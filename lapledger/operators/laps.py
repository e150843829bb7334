"""Validation and lookups for flat lap records. A *run* is one driver's laps in one session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, when

from lapledger.functions.laps import SECTORS, lap_time, sector_time
from lapledger.operators.frames import filter_valid
from lapledger.operators.skew import (
    distinct_keys,
    last_per_key,
    last_per_high_cardinality_key,
)

RUN_KEY = ["session_id", "driver_id"]
LAP_KEY = [*RUN_KEY, "lap_number"]
TIMING_COLUMNS = [*SECTORS, "tyre_compound"]

LAP_TIME_TYPE = "decimal(12,4)"
RACE_TIME_TYPE = "decimal(22,4)"


def validate_laps(feed: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to laps with a null key or a sector time that overflows."""
    has_null_key = greatest(*(isnull(name) for name in LAP_KEY))
    overflows = (isnotnull(name) & sector_time(col(name)).isNull() for name in SECTORS)
    reason = when(has_null_key, "missing_key").when(greatest(*overflows), "overflow")
    return feed.withColumn("reason", reason)


def prepare_valid_laps(validated: DataFrame) -> DataFrame:
    """Return the valid laps with sector times cast to the storage precision."""
    return filter_valid(validated).withColumns(
        {name: sector_time(col(name)) for name in SECTORS}
    )


def drop_null_key_laps(feed: DataFrame) -> DataFrame:
    """Drop laps with a null session, driver or lap number."""
    return feed.dropna(subset=LAP_KEY)


def current_laps(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest record for each lap, with ``lap_time`` if its timing is valid.

    ``tasks`` sets the number of partitions used for deduplication.
    """
    if tasks is None:
        latest = last_per_key(drop_null_key_laps(feed), LAP_KEY, "id")
    else:
        latest = last_per_high_cardinality_key(
            drop_null_key_laps(feed), LAP_KEY, "id", tasks
        )
    return latest.withColumn("lap_time", lap_time().cast(LAP_TIME_TYPE))


def matches_run(session_id: int | None, driver_id: int | None) -> Column:
    """Build a predicate on session and driver, where None matches any value."""
    session_filter = (
        lit(True) if session_id is None else col("session_id") == session_id
    )
    return (
        session_filter
        if driver_id is None
        else session_filter & (col("driver_id") == driver_id)
    )


def filter_by_run(df: DataFrame, session_id: int, driver_id: int) -> DataFrame:
    """Filter laps or documents to one run. On clustered files this reads a single row group."""
    return df.filter(
        (col("session_id") == session_id) & (col("driver_id") == driver_id)
    )


def lookup_laps(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the laps of its run, deduplicating only the requested laps."""
    run_laps = feed.join(
        distinct_keys(requests, RUN_KEY), RUN_KEY, "left_semi"
    ).dropDuplicates(["id"])
    joined = requests.distinct().join(run_laps, RUN_KEY)
    return joined.select("seq", col("id").alias("lap_id"), *LAP_KEY, *TIMING_COLUMNS)


def race_history(feed: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Enrich distinct laps with session and driver details, dropping unmatched laps."""
    session_columns = ["session_id", "session_type", "session_datetime"]
    driver_columns = ["driver_id", "full_name"]
    return (
        feed.distinct()
        .join(
            sessions.withColumnRenamed("id", "session_id").select(*session_columns),
            "session_id",
        )
        .join(
            drivers.withColumnRenamed("id", "driver_id").select(*driver_columns),
            "driver_id",
        )
        .select(
            col("id").alias("lap_id"),
            *session_columns,
            *driver_columns,
            "lap_number",
            *TIMING_COLUMNS
        )
    )


def exclude_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Drop laps or documents whose ``session_id`` is in ``sessions``."""
    return df.join(sessions, "session_id", "left_anti").select(*df.columns)
