"""Tests that laps and documents round-trip unchanged through nesting, files and databases."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapledger import Inputs, Warehouse
from lapledger.operators import documents as nested
from lapledger.operators.laps import drop_null_key_laps, filter_by_run
from lapledger.plans import documents, lap_stores
from lapledger.sources.json_lines import export_documents, import_documents
from lapledger.sources.stored import SENSOR_DOCUMENTS
from lapledger.sources.table import Table
from tests.support.compare import rows
from tests.support.tables import make_call, append_input_file, create_df, at_minute

TIMING = {"sector_1": 24.5, "sector_2": 30.2, "sector_3": 19.8, "tyre_compound": "SOFT"}


def make_race_laps(session_id: int, first_id: int) -> list[dict]:
    """Build lap records for 20 drivers with 50 identically timed laps each."""
    driver_laps = [(driver, lap) for driver in range(1, 21) for lap in range(1, 51)]
    return [
        {
            "id": lap_id,
            "session_id": session_id,
            "driver_id": driver,
            "lap_number": lap,
            **TIMING,
        }
        for lap_id, (driver, lap) in enumerate(driver_laps, first_id)
    ]


def test_race_is_written_to_and_purged_from_flat_and_nested_tables(
    spark, inputs_of, output_dir
):
    data_dir = inputs_of(
        lap_times=[
            *make_race_laps(1, 1),
            *make_race_laps(2, 2000),
            {"id": 0, "sector_1": 1234.5678},
        ],
        app_calls=[make_call(1, "purge_session", session_id=2)],
    )
    report = lap_stores.telemetry_store_run(spark, data_dir, output_dir)
    assert rows(report.drop("driver_id").distinct()) == [
        (1, 50, 50, 3725, 3725, 50, 1),
        (2, 50, 50, 3725, 3725, 0, 0),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert filter_by_run(warehouse.read("laps"), 1, 7).count() == 50
    (document,) = filter_by_run(warehouse.read("lap_documents"), 1, 7).collect()
    assert [lap.lap_number for lap in document.laps] == list(range(1, 51))
    (rejected,) = warehouse.read("rejected_laps").collect()
    assert (rejected.reason, str(rejected.sector_1)) == ("missing_key", "1234.5678")


def test_unnesting_stored_documents_restores_laps(spark, odd_dir, output_dir):
    lap_stores.nest_laps(spark, odd_dir, output_dir)
    timing_docs = Warehouse(spark, output_dir).read("timing_documents")
    laps = drop_null_key_laps(Inputs(spark, odd_dir).laps).distinct()
    flattened = nested.unnest_laps(timing_docs, "session_id", "driver_id").select(
        *laps.columns
    )
    assert rows(flattened) == rows(laps)


def test_get_run_document_selects_lowest_doc_id(spark):
    uploads = [(9, 1, 2), (4, 1, 2), (3, 1, 3)]
    uploads_df = create_df(spark, "doc_id int, session_id int, driver_id int", uploads)
    assert rows(nested.get_run_document(uploads_df, 1, 2)) == [(4, 1, 2)]


def test_json_lines_round_trip_is_lossless(spark, inputs_of, tmp_path):
    document = {
        "doc_id": 2**62 + 1,
        "car_setup": '{"engine":"5","notes":"дощ 😀\\n","wing":5}',
        "laps": [
            {"lap_number": 2, **TIMING, "sensors": "{"},
            None,
            {"sector_1": -0.001},
        ],
        "uploaded_at": at_minute(0).replace(microsecond=123_456),
    }
    original = Inputs(
        spark, inputs_of(telemetry_docs=[document, {"doc_id": 1}])
    ).documents
    export_dir = tmp_path / "lines"
    assert export_documents(original, str(export_dir)).isEmpty()

    lines = [
        line
        for file in export_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    setups = [json.loads(line).get("car_setup") for line in lines]
    assert {"engine": "5", "notes": "дощ 😀\n", "wing": 5} in setups
    assert rows(
        import_documents(spark, str(export_dir)).drop("malformed_line")
    ) == rows(original)


def test_malformed_lines_do_not_fail_import(spark, tmp_path):
    # The last two lines are intentionally malformed.
    lines = ['{"doc_id": 1}', '{"doc_id": "one"}', '{"doc_id": ']
    (tmp_path / "part.json").write_text("\n".join(lines))
    imported = rows(import_documents(spark, str(tmp_path)), "doc_id malformed_line")
    assert imported == [(1, None), (None, lines[2]), (None, lines[1])]


def test_every_document_is_loaded_or_quarantined(spark, odd_dir, output_dir):
    loaded = documents.read_documents(spark, odd_dir, output_dir)
    rejected = Warehouse(spark, output_dir).read("rejected_imported_documents")
    all_doc_ids = sorted(rows(loaded, "doc_id") + rows(rejected, "doc_id"))
    assert all_doc_ids == rows(Inputs(spark, odd_dir).documents, "doc_id")
    assert set(rows(rejected, "reason")) == {("invalid_setup",), ("missing_key",)}


def test_yearly_batches_are_retained_with_their_own_sensor_schemas(
    spark, inputs_of, output_dir
):
    sensors = ["speed", "rpm", "tyre_temp", "fuel"]
    expected_sensors = {2025 + offset: sensors[: offset // 3] for offset in range(12)}
    uploads = [
        {
            "doc_id": year,
            "uploaded_at": at_minute(0).replace(year=year),
            "laps": [{"sensors": json.dumps(dict.fromkeys(names, 1))}],
        }
        for year, names in expected_sensors.items()
    ]
    documents.merge_telemetry_batches(
        spark, inputs_of(telemetry_docs=uploads), output_dir
    )

    actual_sensors = {}
    for batch_dir in Warehouse(spark, output_dir).folders(SENSOR_DOCUMENTS):
        batch = pq.read_table(f"{output_dir}/{batch_dir}")
        fields = [field.name for field in batch.schema.field("laps").type.value_type]
        (year,) = batch["batch_year"].to_pylist()
        actual_sensors[year] = [name for name in fields if name in sensors]
    assert actual_sensors == expected_sensors


def test_new_sensor_evolves_schema_without_rewriting_existing_files(
    spark, inputs_of, output_dir
):
    def make_upload(doc_id: int, days: int, sensors: str) -> dict:
        laps = [{"lap_number": 1, "sensors": sensors}]
        return {
            "doc_id": doc_id,
            "uploaded_at": at_minute(days * 24 * 60),
            "laps": laps,
        }

    def read_parquet_bytes() -> dict[Path, bytes]:
        return {path: path.read_bytes() for path in Path(output_dir).rglob("*.parquet")}

    data_dir = inputs_of(telemetry_docs=[make_upload(1, 0, '{"speed": 300}')])
    documents.merge_telemetry_batches(spark, data_dir, output_dir)
    first_batch_files = read_parquet_bytes()
    append_input_file(
        data_dir, "telemetry_docs", [make_upload(2, 400, '{"speed": 310, "fuel": 9.5}')]
    )
    merged = documents.merge_telemetry_batches(spark, data_dir, output_dir)

    assert rows(merged, "batch_year speed rpm fuel") == [
        (2025, 300, None, None),
        (2026, 310, None, 9.5),
    ]
    assert first_batch_files.items() < read_parquet_bytes().items()
    for path in first_batch_files:
        lap_fields = {
            field.name for field in pq.read_schema(path).field("laps").type.value_type
        }
        assert lap_fields & {"speed", "rpm", "fuel"} == {"speed"}
