"""Jobs that load, update and query the race calendar."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from lapledger.functions.auditing import SYSTEM_USER_ID
from lapledger.functions.totals import coalesce_zero
from lapledger.operators import calendar
from lapledger.operators.audit import build_audit_entries, count_entries_per_row
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import filter_valid, labelled_union, rejected
from lapledger.operators.mutations import (
    with_call_metadata,
    build_insert_rows,
    matching_calls,
    update_rows,
)
from lapledger.plans.reports import open_reports
from lapledger.plans.steps import DEFAULT_RUN_TIME, audited, calendar_of
from lapledger.scratch import checkpoint
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import Journal, build_idempotent_append, unseen
from lapledger.sources.stored import (
    AUDIT_LOG,
    ROUNDS,
    SEASONS,
    SESSIONS,
    STATUS_CALLS,
    TRACKS,
    quarantine_of,
)
from lapledger.sources.warehouse import Warehouse, append, upsert

VIEWER_ZONES = {
    "date_utc": "UTC",
    "date_tokyo": "Asia/Tokyo",
    "date_los_angeles": "America/Los_Angeles",
}


def sessions_extended(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List the sessions with their round, track and country.

    If ``warehouse`` (an output directory) is given, read the sessions stored there.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse:
        return open_reports(warehouse, inputs).sessions_extended()
    return calendar.sessions_extended(calendar_of(inputs))


def session_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session that is eligible for results to its season."""
    return calendar.sessions_with_attributes(
        calendar_of(Inputs(spark, data_dir)), "season_year"
    )


def sessions_of_grand_prix(
    spark: SparkSession,
    data_dir: str,
    *,
    grand_prix_id: int | None = None,
    zones: Mapping[str, str] = VIEWER_ZONES,
) -> DataFrame:
    """Return the session schedule for one or all rounds, with dates in each viewer time zone."""
    sessions = calendar_of(Inputs(spark, data_dir))
    if grand_prix_id is not None:
        sessions = sessions.filter(col("grand_prix_id") == grand_prix_id)
    return calendar.build_session_schedule(sessions, zones)


def session_official_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session's officials and their roles."""
    inputs = Inputs(spark, data_dir)
    sessions = calendar.session_calendar(inputs.sessions, inputs.rounds, "left")
    session_columns = ("session_id", "session_type", "session_datetime", "gp_name")
    return calendar.with_officials(sessions, *session_columns)


def load_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
    actor: int = SYSTEM_USER_ID,
) -> DataFrame:
    """Load seasons, tracks, rounds and sessions into separate tables, and list the stored rows.

    New sessions are inserted as scheduled and audited; those that reference an unknown round are
    quarantined. Existing rows are left unchanged, so the load is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    rows_by_table = {
        SEASONS: calendar.extract_seasons(inputs.rounds),
        TRACKS: calendar.extract_tracks(inputs.rounds),
        ROUNDS: inputs.rounds.withColumnsRenamed(
            {"season_year": "season_id", "gp_name": "name"}
        ),
    }
    sessions = inputs.sessions.select(
        "id", "grand_prix_id", "session_type", "session_datetime"
    )
    round_ids = inputs.rounds.select("id").union(warehouse.read(ROUNDS).select("id"))
    validated = checkpoint(
        calendar.validate_sessions(sessions, checkpoint(round_ids.distinct()))
    )
    new_sessions = with_call_metadata(
        unseen(warehouse, SESSIONS, filter_valid(validated)), actor, now
    )
    warehouse.commit(
        *(
            build_idempotent_append(
                warehouse,
                table,
                build_insert_rows(table, with_call_metadata(rows, actor, now)),
            )
            for table, rows in rows_by_table.items()
        ),
        append(SESSIONS, build_insert_rows(SESSIONS, new_sessions)),
        build_idempotent_append(
            warehouse, quarantine_of(SESSIONS), rejected(validated)
        ),
        audited(warehouse, build_audit_entries(new_sessions, "sessions", "INSERT")),
    )
    return _calendar_inventory(warehouse)


def _calendar_inventory(warehouse: Warehouse) -> DataFrame:
    tables = {
        table.name: warehouse.read(table)
        for table in (SEASONS, TRACKS, ROUNDS, SESSIONS)
    }
    insert_counts = count_entries_per_row(
        warehouse.read(AUDIT_LOG), "sessions", "INSERT"
    )
    tables[SESSIONS.name] = tables[SESSIONS.name].join(insert_counts, "id", "left")
    return labelled_union(tables, "table_name").select(
        "table_name",
        col("id").alias("row_id"),
        coalesce("track_id", "grand_prix_id").alias("parent_id"),
        coalesce("name", "session_type").alias("label"),
        "status",
        "created_at",
        coalesce_zero("audit_entries").alias("audit_entries"),
    )


def update_session_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Apply status updates to the stored sessions, and return all sessions.

    Every call that matches a session is audited, even if the status is unchanged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(append(SESSIONS, inputs.sessions))
    journal = Journal(warehouse, STATUS_CALLS)
    for batch in journal.pending(
        filter_calls_by_name(inputs.calls, "set_status"), batches
    ):
        sessions = warehouse.read(SESSIONS)
        entry = journal.entry(batch)
        calls = journal.with_overtaking(entry, "session_id")
        matched = matching_calls(sessions, entry.rows, "session_id")
        warehouse.commit(
            entry,
            upsert(
                SESSIONS,
                update_rows(sessions, calls, "session_id", status=col("arg_text")),
            ),
            audited(
                warehouse,
                build_audit_entries(matched, "sessions", "UPDATE", "session_id"),
            ),
        )
    update_counts = count_entries_per_row(
        warehouse.read(AUDIT_LOG), "sessions", "UPDATE"
    )
    sessions = warehouse.read(SESSIONS).select(
        "id", "status", "updated_at", "updated_by"
    )
    return sessions.join(update_counts, "id", "left").fillna(0, ["audit_entries"])
