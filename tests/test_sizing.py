"""Tests that the row count per task is bounded, even when the data is small in bytes."""

import pytest
from pyspark.sql.functions import spark_partition_id

from lapledger import Inputs
from lapledger.operators import ordering, samples, sizing, skew
from lapledger.plans import sales, ticket_reports, traces
from tests.support.compare import assert_matches_sql, rows, get_reference_sql
from tests.support.metrics import collect_row_metrics
from tests.support.tables import create_df, make_records

ROWS_PER_TASK = 50
NUM_ROWS = 1200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Lower ROWS_PER_TASK and let AQE coalesce shuffles into one partition by default."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )


def assert_partition_sizes_bounded(df) -> None:
    sizes = rows(df.localCheckpoint().groupBy(spark_partition_id()).count(), "count")
    assert max(sizes)[0] <= 4 * ROWS_PER_TASK


def test_ledger_bounds_partition_sizes_with_skewed_session_and_ticket_keys(
    spark, inputs_of
):
    data_dir = inputs_of(
        race_sessions=[{"id": session_id} for session_id in range(400)],
        tickets=make_records(
            "id session_id", *((n, 1 if n % 9 else n) for n in range(NUM_ROWS))
        ),
        order_items=make_records(
            "id ticket_id", *((n, 2 if n % 2 else 3 * n) for n in range(NUM_ROWS))
        ),
    )
    ledger = ticket_reports.session_ticket_ledger(spark, data_dir)
    assert_matches_sql(
        ledger, get_reference_sql(ticket_reports.session_ticket_ledger), data_dir
    )
    assert_partition_sizes_bounded(ledger)


def test_skewed_left_join_adds_no_unmatched_rows_for_empty_salt_buckets(spark):
    parents = create_df(spark, "key int", [(1,), (2,), (None,)])
    children = create_df(spark, "key int, value int", [(1, None), (None, 5)] * 200)
    joined = skew.skewed_left_join(parents, children, "key")
    assert rows(joined) == rows(parents.join(children, "key", "left"))


@pytest.fixture
def sampled_laps(inputs_of) -> str:
    """Write laps with three speed samples each, plus many corrections to the first sample."""
    readings = [
        (n, 1, n % 2, n // 6, "speed", 500 * (n % 3 + 1), 300) for n in range(NUM_ROWS)
    ]
    corrections = [
        (NUM_ROWS + n, 1, 0, 0, "speed", 500, n) for n in range(3 * NUM_ROWS)
    ]
    laps = [(n, 1, n % 2, n // 2, 0.75, 0.5, 0.5) for n in range(NUM_ROWS // 3)]
    return inputs_of(
        sensor_samples=make_records(
            "id session_id driver_id lap_number sensor offset_ms reading",
            *readings,
            *corrections
        ),
        lap_times=make_records(
            "id session_id driver_id lap_number sector_1 sector_2 sector_3", *laps
        ),
    )


def test_sample_deduplication_bounds_partition_sizes_and_shuffled_rows(
    spark, sampled_laps
):
    latest = samples.latest_samples(Inputs(spark, sampled_laps).samples)
    metrics = collect_row_metrics(latest)
    assert metrics["returned"] == NUM_ROWS and metrics["shuffled"] < 2 * NUM_ROWS
    assert_partition_sizes_bounded(latest)
    sectors = traces.sector_telemetry(spark, sampled_laps)
    assert_matches_sql(
        sectors, get_reference_sql(traces.sector_telemetry), sampled_laps
    )


def capture_checkpoints(module, monkeypatch) -> list:
    """Patch `module.checkpoint` and return a list that collects each checkpointed DataFrame."""
    checkpoints = []
    original_checkpoint = module.checkpoint

    def record_checkpoint(df):
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(module, "checkpoint", record_checkpoint)
    return checkpoints


def test_sensor_dropouts_bounds_partition_sizes(spark, sampled_laps, monkeypatch):
    checkpoints = capture_checkpoints(samples, monkeypatch)
    dropouts = traces.sensor_dropouts(spark, sampled_laps)
    assert_matches_sql(
        dropouts, get_reference_sql(traces.sensor_dropouts), sampled_laps
    )
    assert_partition_sizes_bounded(checkpoints[0])


def test_lap_distance_gaps_bounds_partition_sizes(spark, sampled_laps, monkeypatch):
    checkpoints = capture_checkpoints(ordering, monkeypatch)
    gaps = traces.lap_distance_gaps(spark, sampled_laps)
    assert_matches_sql(gaps, get_reference_sql(traces.lap_distance_gaps), sampled_laps)
    assert_partition_sizes_bounded(checkpoints[0])


def test_reset_sales_bounds_partition_sizes_when_diffing_tickets(
    spark, inputs_of, output_dir
):
    data_dir = inputs_of(
        tickets=make_records("id is_sold", *((n, n % 2 == 0) for n in range(NUM_ROWS))),
        order_items=make_records(
            "id order_id", *((n, n // 2) for n in range(NUM_ROWS))
        ),
    )
    changes = sales.reset_sales(spark, data_dir, output_dir)
    assert_matches_sql(changes, get_reference_sql(sales.reset_sales), data_dir)
    assert_partition_sizes_bounded(changes.filter("table_name != 'order_items'"))
