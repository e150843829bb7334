"""Lap lookups and pace analysis on the timing feed."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators import laps, pace
from lapledger.operators.calls import filter_calls_by_name
from lapledger.plans.steps import calendar_of
from lapledger.sources.inputs import Inputs


def driver_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    session_id: int | None = None,
    driver_id: int | None = None,
) -> DataFrame:
    """Return the laps for each ``get_laps`` request, optionally filtered by session and driver."""
    inputs = Inputs(spark, data_dir)
    run_filter = laps.matches_run(session_id, driver_id)
    requests = filter_calls_by_name(inputs.calls, "get_laps")
    return laps.lookup_laps(inputs.laps.filter(run_filter), requests.filter(run_filter))


def race_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lap joined to its session and driver."""
    inputs = Inputs(spark, data_dir)
    return laps.race_history(inputs.laps, inputs.sessions, inputs.drivers)


def driver_pace_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pace chart series: lap time, delta, moving average and running best."""
    return pace.pace_chart(laps.current_laps(Inputs(spark, data_dir).laps))


def session_best_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each session by fastest lap."""
    return pace.best_laps(laps.current_laps(Inputs(spark, data_dir).laps))


def race_lap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's position and gap to the leader after every race lap."""
    inputs = Inputs(spark, data_dir)
    return pace.lap_positions(laps.current_laps(inputs.laps), inputs.sessions)


def tyre_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each driver's laps in a session into tyre stints."""
    return pace.tyre_stints(laps.current_laps(Inputs(spark, data_dir).laps))


def tyre_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tyre degradation in seconds per lap for each track and compound."""
    inputs = Inputs(spark, data_dir)
    return pace.tyre_wear(laps.current_laps(inputs.laps), calendar_of(inputs))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quantiles per track and compound."""
    inputs = Inputs(spark, data_dir)
    return pace.lap_quantiles(laps.current_laps(inputs.laps), calendar_of(inputs))
