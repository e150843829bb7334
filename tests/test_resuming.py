"""Tests that interrupted and restarted jobs apply every record exactly once."""

import inspect
from pathlib import Path

import pytest

from lapledger import Warehouse
from lapledger.jobs import JOBS
from lapledger.sources.files import Location
from tests.support import sequential
from tests.support.compare import assert_matches_sql, rows, get_reference_sql
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import make_call, append_input_file, write_inputs

pytestmark = pytest.mark.usefixtures("side_by_side")

FEEDS = ("app_calls", "lap_times", "score_events", "row_changes", "sensor_samples")

# Maps each job to the commit number before which a failure is injected.
BATCH_JOBS = {
    "replay_call_log": 3,
    "live_reports": 3,
    "load_calendar": 1,
    "load_directory": 1,
    "update_session_status": 3,
    "record_race_results": 2,
    "accumulate_standings": 2,
    "sell_tickets": 3,
    "cancel_orders": 3,
    "refresh_dashboard": 3,
    "apply_batch": 3,
    "race_day_run": 4,
    "register_users": 3,
    "soft_delete": 2,
    "audit_changes": 2,
    "append_laps": 2,
    "telemetry_store_run": 2,
    "purge_sessions": 1,
    "write_documents": 1,
    "merge_telemetry_batches": 1,
    "upsert_document_laps": 2,
    "lookup_run": 1,
}
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
# Batch jobs whose result doesn't depend on which feed rows an earlier run processed.
ORDER_INDEPENDENT_JOBS = [
    "update_session_status",
    "record_race_results",
    "cancel_orders",
    "soft_delete",
    "leaderboard_replay",
]


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture(scope="module")
def stops():
    """Yield failure injection points as {output directory: (commit number, "before" or "after")}."""
    failure_points = {}
    original_publish = Location.publish_text

    def publish_with_injected_failure(path: Location, text: str) -> None:
        commit_path = Path(str(path))
        output_dir = commit_path.parents[1]
        commit_number = int(commit_path.stem)
        if failure_points.get(output_dir) != (commit_number, "before"):
            original_publish(path, text)
        if (
            output_dir in failure_points
            and failure_points[output_dir][0] == commit_number
        ):
            del failure_points[output_dir]
            raise Stopped("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_with_injected_failure)
        yield failure_points


def _assert_matches_reference(job_name: str, result_df, data_dir: str) -> None:
    if sql := get_reference_sql(JOBS[job_name]):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert rows(result_df) == getattr(sequential, job_name)(data_dir)


def _contents(spark, output_dir: Path) -> dict[str, list[tuple]]:
    warehouse = Warehouse(spark, output_dir)
    return {name: rows(warehouse.read(name)) for name in warehouse.table_names()}


def _split_feeds(input_dir: Path, files: int) -> tuple[str, dict[str, list[dict]]]:
    """Write edge-case tables with `files` files per out-of-order feed.

    Return the data directory and each feed's late-arriving rows, which include duplicates.
    """
    tables = generate_edge_case_tables(seed=2)
    chunks = {
        name: [tables[name][n :: files + 1] for n in range(files + 1)] for name in FEEDS
    }
    data_dir = write_inputs(
        input_dir, **tables | {name: chunks[name][0] for name in FEEDS}
    )
    for name in FEEDS:
        for chunk in chunks[name][1:-1]:
            append_input_file(data_dir, name, chunk)
    return data_dir, {name: chunks[name][-1] + tables[name][:9] for name in FEEDS}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_resumes_and_rerun_is_idempotent(
    spark, odd_dir, stops, tmp_path, name
):
    job, output_dir = JOBS[name], tmp_path / "output"
    options = {"batches": 2} if "batches" in inspect.signature(job).parameters else {}
    stops[output_dir] = (BATCH_JOBS[name], "before")
    with pytest.raises(Stopped):
        job(spark, odd_dir, output_dir, **options)

    _assert_matches_reference(name, job(spark, odd_dir, output_dir), odd_dir)
    snapshot = _contents(spark, output_dir)
    audit_log = snapshot.get("audit_log", [])
    assert [entry[0] for entry in audit_log] == list(range(1, len(audit_log) + 1))
    assert len({entry[1:] for entry in audit_log}) == len(audit_log)

    _assert_matches_reference(name, job(spark, odd_dir, output_dir), odd_dir)
    assert _contents(spark, output_dir) == snapshot


@pytest.mark.parametrize(
    ("name", "files"), [*((name, 3) for name in STREAMING_JOBS), (STREAMING_JOBS[0], 2)]
)
def test_stream_handles_out_of_order_rows_duplicates_and_restart(
    spark, stops, tmp_path, name, files
):
    """Three input files are read in place. Two are split initially, then read in place on restart."""
    job, output_dir = JOBS[name], tmp_path / "output"
    data_dir, late_rows_by_feed = _split_feeds(tmp_path / "input", files)
    # Fail after the second micro-batch is committed to the tables but before the checkpoint advances.
    stops[output_dir] = (2, "after")
    with pytest.raises(Exception, match="stopped on purpose"):
        job(spark, data_dir, output_dir)
    for feed, late_rows in late_rows_by_feed.items():
        append_input_file(data_dir, feed, late_rows)
    _assert_matches_reference(name, job(spark, data_dir, output_dir), data_dir)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_next_run_processes_late_arriving_rows(spark, tmp_path, output_dir, name):
    data_dir, late_rows_by_feed = _split_feeds(tmp_path / "input", files=2)
    JOBS[name](spark, data_dir, output_dir)
    for feed, late_rows in late_rows_by_feed.items():
        append_input_file(data_dir, feed, late_rows)
    _assert_matches_reference(name, JOBS[name](spark, data_dir, output_dir), data_dir)


@pytest.mark.parametrize(
    "name", ["telemetry_store_run", "upsert_document_laps", "purge_sessions"]
)
def test_incremental_run_matches_full_run(spark, inputs_of, tmp_path, name):
    tables = generate_edge_case_tables(seed=3)
    job = JOBS[name]
    tables["app_calls"] = [make_call(n, "purge_session", session_id=n) for n in (2, 3)]
    incremental_tables = ("lap_times", "telemetry_docs", "app_calls")
    data_dir = inputs_of(
        **tables | {table: tables[table][::2] for table in incremental_tables}
    )
    job(spark, data_dir, tmp_path / "twice")
    for table in incremental_tables:
        append_input_file(data_dir, table, tables[table][1::2])
    _assert_matches_reference(name, job(spark, data_dir, tmp_path / "twice"), data_dir)
    job(spark, data_dir, tmp_path / "once")
    assert _contents(spark, tmp_path / "twice") == _contents(spark, tmp_path / "once")
