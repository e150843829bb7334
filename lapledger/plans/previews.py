"""Dry runs that preview individual steps of the write jobs without persisting anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lapledger.functions import auditing, dates, laps, scoring
from lapledger.operators import mutations, ordering, results
from lapledger.operators.accounts import validate_registrations
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import filter_valid
from lapledger.plans.steps import calendar_of
from lapledger.sources.inputs import APP_USERS, Inputs
from lapledger.sources.stored import SESSION_RESULTS
from lapledger.sources.table import create_empty_df


def _validate_result_calls(inputs: Inputs) -> DataFrame:
    calls = filter_calls_by_name(inputs.calls, "record_result").distinct()
    return results.validate_results(calls, inputs.drivers, calendar_of(inputs))


def race_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the points each result call would add. Rejected calls score zero."""
    points = when(
        isnull("reason"), scoring.race_points(col("finish_position"))
    ).otherwise(0)
    return _validate_result_calls(Inputs(spark, data_dir)).withColumn("points", points)


def win_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how each result call would affect the driver's win count.

    ``win`` is 1 for a win, null if the count would become unknown, and 0 otherwise. Rejected calls
    (non-null ``reason``) always get 0.
    """
    win = when(isnull("reason"), scoring.win_flag(col("finish_position"))).otherwise(0)
    return _validate_result_calls(Inputs(spark, data_dir)).withColumn("win", win)


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the results table after upserting valid calls, with call lineage for each row."""
    valid_calls = filter_valid(_validate_result_calls(Inputs(spark, data_dir)))
    upserted = results.upsert_results(
        create_empty_df(spark, SESSION_RESULTS.schema), valid_calls
    )
    return SESSION_RESULTS.conform(upserted)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the user id that each valid registration would be assigned."""
    inputs = Inputs(spark, data_dir)
    requests = filter_calls_by_name(inputs.calls, "add_user").withColumnRenamed(
        "arg_text", "email"
    )
    valid_requests = filter_valid(
        validate_registrations(requests.distinct(), inputs.users)
    )
    return ordering.assign_ids(
        valid_requests, ["seq"], *ordering.get_max_ids(inputs.users)
    )


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the accounts that the registrations would insert, with defaults applied."""
    return mutations.build_insert_rows(APP_USERS, assign_ids(spark, data_dir)).drop(
        "user_roles"
    )


def touch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the new status and audit columns of sessions that status calls would update."""
    inputs = Inputs(spark, data_dir)
    calls = filter_calls_by_name(inputs.calls, "set_status")
    updated = mutations.update_rows(
        inputs.sessions, calls, "session_id", status=col("arg_text")
    )
    return updated.select("id", "status", "updated_at", "updated_by")


def session_date(spark: SparkSession, data_dir: str, *, zone: str = "UTC") -> DataFrame:
    """Preview each session's local date in the given time zone."""
    local_date = dates.to_local_date("session_datetime", zone).alias("session_date")
    return Inputs(spark, data_dir).sessions.select("id", "session_datetime", local_date)


def audit_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the affected row id of each change feed event, including for unaudited tables."""
    row_id = auditing.audit_row_id("new_id", "old_id").alias("row_id")
    return (
        Inputs(spark, data_dir)
        .row_changes.select("seq", "table_name", row_id)
        .distinct()
    )


def sector_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each lap's sector times cast to the stored precision, with null on overflow."""
    sector_cols = (laps.sector_time(col(name)).alias(name) for name in laps.SECTORS)
    return Inputs(spark, data_dir).laps.select("id", *sector_cols).distinct()
