"""Streaming jobs for the five feeds. Each returns its output table after the stream terminates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from lapledger.operators import documents, leaderboards, sales, samples
from lapledger.operators.audit import audit_entries
from lapledger.operators.calendar import session_calendar
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import filter_valid, rejected
from lapledger.operators.laps import LAP_KEY, RUN_KEY
from lapledger.plans.championship import commit_result_calls
from lapledger.plans.lap_stores import build_lap_writes
from lapledger.plans.leaderboards import build_leaderboard_writes, leaders_write
from lapledger.plans.sales import validate_sale_calls
from lapledger.scratch import checkpoint
from lapledger.sources import stored
from lapledger.sources.inputs import (
    APP_CALLS,
    LAP_TIMES,
    ROW_CHANGES,
    SCORE_EVENTS,
    SENSOR_SAMPLES,
    Inputs,
)
from lapledger.sources.journal import Journal, read_from_min_value
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import quarantine_of
from lapledger.sources.warehouse import Warehouse, upsert
from lapledger.streaming.feeds import CATCH_UP, Feed, Pacing

PUBLISHED_LEADERS = 3


def stream_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Append row changes to an audit log as they arrive, using each change's ``seq`` as its ID."""
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, stored.LIVE_AUDIT_LOG)

    def commit_batch(entries_df: DataFrame) -> None:
        warehouse.commit(journal.entry(journal.unseen(entries_df)))

    feed = Feed(Inputs(spark, data_dir), ROW_CHANGES, warehouse, pacing)
    feed.run(
        audit_entries(feed.rows).withColumnRenamed("seq", "id"), "audit", commit_batch
    )
    return warehouse.read(journal.table)


def stream_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Validate laps as they arrive and store each exactly once."""
    warehouse = Warehouse(spark, output_dir)
    feed = Feed(Inputs(spark, data_dir), LAP_TIMES, warehouse, pacing)
    feed.run(
        feed.rows,
        "laps",
        lambda laps_df: warehouse.commit(*build_lap_writes(warehouse, laps_df)),
    )
    return warehouse.read(stored.LAPS)


def stream_lap_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Upsert one document per run as laps and corrections arrive, and return each run's status."""
    warehouse = Warehouse(spark, output_dir)

    def commit_batch(laps_df: DataFrame) -> None:
        updates_df = documents.merge_laps(
            warehouse.lookup(stored.MERGED_DOCUMENTS, laps_df), laps_df
        )
        warehouse.commit(upsert(stored.MERGED_DOCUMENTS, updates_df))

    feed = Feed(Inputs(spark, data_dir), LAP_TIMES, warehouse, pacing)
    feed.run(feed.rows, "lap_documents", commit_batch)
    return documents.run_status(warehouse.read(stored.MERGED_DOCUMENTS))


def stream_sensor_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Store sensor samples as they arrive, and merge them into each run's document.

    Returns the aggregates per lap and sensor, which each document stores with the uploaded setup.
    Duplicates and corrections are detected against the lap's stored samples, however late they are.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    journal, quarantine_journal = (
        Journal(warehouse, t) for t in (SENSOR_SAMPLES, quarantine_of(SENSOR_SAMPLES))
    )

    def commit_batch(validated_df: DataFrame) -> None:
        entry = journal.entry(journal.unseen(filter_valid(validated_df)))
        lap_keys_df = checkpoint(entry.rows.select(*LAP_KEY).distinct())
        lap_lookup = KeyLookup(lap_keys_df)
        run_lookup = KeyLookup(lap_keys_df.select(*RUN_KEY))
        lap_samples_df = lap_lookup(warehouse.read(journal.table)).unionByName(
            entry.rows
        )
        readings_df = samples.merge_samples_into_documents(
            warehouse.read(stored.SAMPLED_DOCUMENTS, run_lookup), lap_samples_df
        )
        uploads_df = documents.first_documents(run_lookup(inputs.documents))
        warehouse.commit(
            entry,
            upsert(
                stored.SAMPLED_DOCUMENTS, readings_df.join(uploads_df, RUN_KEY, "left")
            ),
            lambda: quarantine_journal.entry(
                quarantine_journal.unseen(rejected(validated_df))
            ),
        )

    feed = Feed(inputs, SENSOR_SAMPLES, warehouse, pacing)
    feed.run(samples.validate_samples(feed.rows), "sensor_samples", commit_batch)
    return warehouse.read(stored.SAMPLED_DOCUMENTS).select(
        *RUN_KEY, "doc_id", inline("readings")
    )


def _stream_results(inputs: Inputs, warehouse: Warehouse, pacing: Pacing) -> None:
    journal = Journal(warehouse, stored.RESULT_CALLS)

    def commit_batch(calls_df: DataFrame) -> None:
        drivers_df = KeyLookup(calls_df.select("driver_id").toDF("id"))(inputs.drivers)
        sessions_df = KeyLookup(calls_df.select("session_id").toDF("id"))(
            inputs.sessions
        )
        rounds_df = KeyLookup(sessions_df.select("grand_prix_id").toDF("id"))(
            inputs.rounds
        )
        calendar_df = session_calendar(sessions_df, rounds_df)
        commit_result_calls(journal, journal.unseen(calls_df), drivers_df, calendar_df)

    feed = Feed(inputs, APP_CALLS, warehouse, pacing)
    feed.run(filter_calls_by_name(feed.rows, "record_result"), "results", commit_batch)


def stream_session_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Record results and late corrections as they arrive, and return the results."""
    warehouse = Warehouse(spark, output_dir)
    _stream_results(Inputs(spark, data_dir), warehouse, pacing)
    return warehouse.read(stored.SESSION_RESULTS).select(
        "session_id",
        "driver_id",
        "constructor_id",
        "finish_position",
        "points",
        "last_seq",
    )


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Record results as they arrive, and return the running season standings."""
    warehouse = Warehouse(spark, output_dir)
    _stream_results(Inputs(spark, data_dir), warehouse, pacing)
    return warehouse.read(stored.DRIVER_STANDINGS).drop("id")


def stream_ticket_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Assign each ticket only to the valid request with the lowest ``seq``, even if it arrives late."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, stored.LIVE_SALE_CALLS)

    def commit_batch(calls_df: DataFrame) -> None:
        entry = journal.entry(
            validate_sale_calls(journal.unseen(calls_df), warehouse, inputs)
        )
        valid_df = filter_valid(entry.rows)
        updates_df = sales.merge_sales(
            warehouse.lookup(stored.LIVE_SALES, valid_df), valid_df
        )
        warehouse.commit(
            entry,
            upsert(stored.LIVE_SALES, updates_df),
            journal.quarantine(rejected(entry.rows)),
        )

    feed = Feed(inputs, APP_CALLS, warehouse, pacing)
    feed.run(
        filter_calls_by_name(feed.rows, "sell_ticket"), "ticket_sales", commit_batch
    )
    return warehouse.read(stored.LIVE_SALES)


def stream_sale_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Maintain exact hourly ticket demand metrics per session, to detect spikes.

    Distinct counts are not additive, so the hours affected by a batch are recomputed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, stored.SALE_ATTEMPTS)

    def commit_batch(calls_df: DataFrame) -> None:
        entry = journal.entry(
            sales.sale_attempts(journal.unseen(calls_df), inputs.tickets)
        )
        stored_attempts_df = read_from_min_value(
            warehouse, stored.SALE_ATTEMPTS, entry.rows, "hour_start"
        )
        demand_df = sales.hourly_demand(entry.rows, stored_attempts_df)
        warehouse.commit(entry, upsert(stored.HOURLY_DEMAND, demand_df))

    feed = Feed(inputs, APP_CALLS, warehouse, pacing)
    feed.run(
        filter_calls_by_name(feed.rows, "sell_ticket"), "sale_demand", commit_batch
    )
    return warehouse.read(stored.HOURLY_DEMAND)


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = CATCH_UP
) -> DataFrame:
    """Update live scores and each leaderboard's top three in the same commit."""
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, stored.BOARD_COMMANDS)

    def commit_batch(commands_df: DataFrame) -> None:
        writes, updates_df = build_leaderboard_writes(
            journal, journal.unseen(commands_df)
        )
        warehouse.commit(
            *writes, partial(leaders_write, warehouse, updates_df, PUBLISHED_LEADERS)
        )

    feed = Feed(Inputs(spark, data_dir), SCORE_EVENTS, warehouse, pacing)
    feed.run(leaderboards.validate_commands(feed.rows), "boards", commit_batch)
    top_positions_df = warehouse.read(stored.BOARD_LEADERS).select(
        *leaderboards.MEMBER_KEY, col("position").cast("int").alias("top_position")
    )
    return warehouse.read(stored.BOARDS).join(
        top_positions_df, leaderboards.MEMBER_KEY, "left"
    )
