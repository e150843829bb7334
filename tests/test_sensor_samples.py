"""Tests that sensor samples are deduplicated and aggregated into each run's document."""

import pytest

from lapledger import Warehouse
from lapledger.plans import traces
from lapledger.sources.stored import SAMPLED_DOCUMENTS
from lapledger.streaming.feeds import Pacing
from lapledger.streaming.jobs import stream_sensor_samples
from tests.support.compare import assert_matches_sql, rows, get_reference_sql
from tests.support.tables import append_input_file, make_records

pytestmark = pytest.mark.usefixtures("side_by_side")


def samples(*values: tuple) -> list[dict]:
    sample_rows = ((1, 2, *sample) for sample in values)
    return make_records(
        "session_id driver_id id lap_number sensor offset_ms reading", *sample_rows
    )


def test_applies_late_samples_and_corrections_and_drops_duplicates(
    spark, inputs_of, output_dir
):
    initial = samples(
        (2, 1, "speed", 10, 200), (3, 1, "speed", 20, 999), (4, 2, "rpm", 0, 9000)
    )
    upload = {"doc_id": 8, "session_id": 1, "driver_id": 2, "car_setup": "{}"}
    data_dir = inputs_of(sensor_samples=initial, telemetry_docs=[upload])
    trigger_config = Pacing(batches=1, max_folders=1)
    stream_sensor_samples(spark, data_dir, output_dir, pacing=trigger_config)
    late = samples(
        (1, 1, "speed", 0, 300), (5, 1, "speed", 20, 100), (6, None, "speed", 0, 1)
    )
    append_input_file(data_dir, "sensor_samples", late * 2 + initial[:2])
    sensor_stats = stream_sensor_samples(
        spark, data_dir, output_dir, pacing=trigger_config
    )

    columns = (
        "lap_number sensor samples min_reading max_reading mean_reading last_reading"
    )
    assert rows(sensor_stats, columns) == [
        (1, "speed", 3, 100, 300, 200, 100),
        (2, "rpm", 1, 9000, 9000, 9000, 9000),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.read("sensor_samples").count() == 5
    assert rows(warehouse.read(SAMPLED_DOCUMENTS), "doc_id car_setup") == [(8, "{}")]
    assert rows(warehouse.read("rejected_sensor_samples"), "id reason") == [
        (6, "missing_key")
    ]
    assert len(warehouse.folders(SAMPLED_DOCUMENTS)) == 1


def test_trace_jobs_match_sql_when_long_lap_spans_tasks(spark, inputs_of):
    readings = [
        (3 * tick + sensor_index, 1, sensor, 37 * tick + sensor_index, 100 + tick % 211)
        for tick in range(3000)
        for sensor_index, sensor in enumerate(["speed", "rpm", "tyre_temp"])
        if sensor == "speed" or tick % 700 < 100
    ]
    data_dir = inputs_of(sensor_samples=samples(*readings))
    for job in (
        traces.align_sensor_frames,
        traces.lap_distance_gaps,
        traces.sensor_dropouts,
    ):
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
