"""Session results and season standings.

Recording a result again *corrects* it: the position and points are overwritten, while its id and
team are preserved. The running standings, by contrast, accumulate every call without reversing
earlier ones, so they drift from the results until they are rebuilt.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from lapledger.functions.scoring import race_points, win_flag
from lapledger.functions.totals import coalesce_zero, strict_sum
from lapledger.operators.calendar import sessions_with_attributes
from lapledger.operators.frames import union_all, with_parent_exists_flag
from lapledger.operators.ordering import cumulative_frame, with_rank
from lapledger.operators.skew import salted_join
from lapledger.scratch import checkpoint

RESULT_KEY = ["session_id", "driver_id"]
STANDING_KEY = ["season_year", "driver_id"]


def _count_wins() -> Column:
    return count_if(col("finish_position") == 1)


def validate_results(
    calls: DataFrame, drivers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add ``season_year``, and a rejection ``reason`` if the driver or season is unknown."""
    reason = when(~col("known_driver"), "unknown_driver").when(
        col("season_year").isNull(), "no_season"
    )
    return (
        with_parent_exists_flag(calls, "driver_id", drivers, "known_driver")
        .join(sessions_with_attributes(calendar, "season_year"), "session_id", "left")
        .select(*calls.columns, "season_year", reason.alias("reason"))
    )


def upsert_results(results: DataFrame, valid_calls: DataFrame) -> DataFrame:
    """Upsert the calls into ``results``. A new result's id is the ``seq`` of its first call."""
    updates = valid_calls.withColumns(
        {"first_seq": col("seq"), "last_seq": col("seq"), "calls": lit(1)}
    )
    return (
        union_all([results, updates])
        .groupBy(*RESULT_KEY)
        .agg(
            coalesce(F.max("id"), F.min("first_seq")).alias("id"),
            max_by("season_year", "last_seq").alias("season_year"),
            min_by("constructor_id", "first_seq").alias("constructor_id"),
            max_by("finish_position", "last_seq").alias("finish_position"),
            F.sum("calls").alias("calls"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .withColumn("points", race_points(col("finish_position")))
    )


def accumulate_standings(standings: DataFrame, valid_calls: DataFrame) -> DataFrame:
    """Add the calls' points and wins to ``standings``. A new row's id is its first call's ``seq``.

    A call with a null position makes the driver's wins null for the rest of the season.
    """
    position = col("finish_position")
    increments = valid_calls.select(
        *STANDING_KEY,
        "seq",
        race_points(position).alias("points"),
        win_flag(position).alias("wins"),
    )
    return (
        union_all([standings, increments])
        .groupBy(*STANDING_KEY)
        .agg(
            coalesce(F.max("id"), F.min("seq")).alias("id"),
            F.sum("points").alias("points"),
            strict_sum("wins").alias("wins"),
        )
    )


def current_results(
    calls: DataFrame, drivers: DataFrame, calendar: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Reduce a full call log to the current valid results, with season, round number and points.

    Duplicate calls have no effect. Validity depends only on session and driver, so the calls are
    aggregated before any join. ``extra_aggs`` are additional aggregates over each result's calls.
    """
    season_sessions = calendar.filter(col("season_year").isNotNull())
    return (
        calls.groupBy(*RESULT_KEY)
        .agg(
            F.min("seq").alias("id"),
            min_by("constructor_id", "seq").alias("constructor_id"),
            max_by("finish_position", "seq").alias("finish_position"),
            *extra_aggs,
        )
        .join(drivers.select(col("id").alias("driver_id")), "driver_id", "left_semi")
        .join(
            season_sessions.select("session_id", "season_year", "round_number"),
            "session_id",
        )
        .withColumn("points", race_points(col("finish_position")))
    )


def season_totals(results: DataFrame, competitor_col: str) -> DataFrame:
    """Total results, points and wins by season and non-null ``driver_id`` or ``constructor_id``."""
    return (
        results.filter(col(competitor_col).isNotNull())
        .groupBy("season_year", competitor_col)
        .agg(
            F.min("id").alias("id"),
            count("*").alias("results"),
            F.sum("points").alias("points"),
            _count_wins().alias("wins"),
        )
    )


def rank_standings(standings: DataFrame) -> DataFrame:
    """Add each driver's ``position`` in the season, ranked by points and then wins."""
    return with_rank(
        standings,
        ["season_year"],
        ["points", "wins"],
        descending=True,
        spread_by="driver_id",
    )


def standings_with_driver_names(standings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return standings by year and driver name. Drivers who share a name remain separate rows."""
    names = drivers.select(col("id").alias("driver_id"), "full_name")
    return standings.join(names, "driver_id").select(
        col("season_year").alias("year"), "full_name", "points", "wins"
    )


def running_and_recomputed_totals(
    calls: DataFrame, drivers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return running and recomputed season totals from already deduplicated calls.

    The ``kept_*`` columns count every call; the ``true_*`` columns count only the current results.
    """
    position = col("finish_position")
    results = current_results(
        calls,
        drivers,
        calendar,
        count("*").alias("calls"),
        F.sum(race_points(position)).alias("kept_points"),
        strict_sum(win_flag(position)).alias("kept_wins"),
    )
    return results.groupBy(*STANDING_KEY).agg(
        F.sum("kept_points").alias("kept_points"),
        strict_sum("kept_wins").alias("kept_wins"),
        F.sum("points").alias("true_points"),
        _count_wins().alias("true_wins"),
        F.sum(col("calls") - 1).alias("corrections"),
    )


def filter_drifted_totals(totals: DataFrame) -> DataFrame:
    """Filter :func:`running_and_recomputed_totals` to mismatched totals or null running wins."""
    points_match = col("kept_points") == col("true_points")
    return totals.filter(
        ~(points_match & col("kept_wins").eqNullSafe(col("true_wins")))
    )


def championship_progression(results: DataFrame) -> DataFrame:
    """Return points and position after each round, from a driver's first round of the season."""
    round_points = checkpoint(
        results.filter(col("round_number").isNotNull())
        .groupBy(*STANDING_KEY, "round_number")
        .agg(F.sum("points").alias("round_points"))
    )
    debuts = round_points.groupBy(*STANDING_KEY).agg(
        F.min("round_number").alias("debut")
    )
    rounds = round_points.select("season_year", "round_number").distinct()
    driver_rounds = salted_join(
        debuts, rounds, ["season_year"], spread_by="driver_id"
    ).filter(col("round_number") >= col("debut"))
    # Each window partition has one row per round number, so its size is bounded by the calendar.
    season_window = Window.partitionBy(*STANDING_KEY).orderBy("round_number")
    totals = driver_rounds.join(
        round_points, [*STANDING_KEY, "round_number"], "left"
    ).select(
        "season_year",
        "round_number",
        "driver_id",
        coalesce_zero("round_points").alias("round_points"),
        F.sum("round_points")
        .over(cumulative_frame(season_window))
        .alias("total_points"),
    )
    return with_rank(
        totals,
        ["season_year", "round_number"],
        ["total_points"],
        descending=True,
        spread_by="driver_id",
    )


def career_history(
    drivers: DataFrame, results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return every driver's totals over all seasons, with the number of distinct laps driven."""
    position = col("finish_position")
    result_totals = results.groupBy("driver_id").agg(
        count_distinct("season_year").alias("seasons"),
        count("*").alias("results"),
        F.sum("points").alias("points"),
        _count_wins().alias("wins"),
        count_if(position.between(1, 3)).alias("podiums"),
        F.min(when(position > 0, position)).alias("best_position"),
    )
    lap_counts = (
        laps.select("driver_id", "session_id", "lap_number")
        .dropna()
        .distinct()
        .groupBy("driver_id")
        .agg(count("*").alias("laps"))
    )
    return (
        drivers.select(col("id").alias("driver_id"), "full_name")
        .join(result_totals, "driver_id", "left")
        .join(lap_counts, "driver_id", "left")
        .fillna(0, ["seasons", "results", "points", "wins", "podiums", "laps"])
    )
