"""Tests for importing external JSON Lines. All lines, including malformed ones, are synthetic."""

import gzip

import pytest

from lapledger import Warehouse
from lapledger.plans.imports import import_documents
from tests.support.compare import rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def line(extra_fields: str = "", session: str = "1") -> str:
    return f'{{"session_id": {session}, "driver_id": 2{extra_fields}}}'


REJECTION_REASON_BY_LINE = {
    "": "malformed",
    "[1]": "malformed",
    "null": "malformed",
    line() + line(): "malformed",
    line(', "car_setup": {"wing": 5'): "malformed",
    "{'session_id': 1, 'driver_id': 2}": "malformed",
    "{}": "missing_key",
    line(', "laps": 7', session="null"): "missing_key",
    '{"Session_id": 1, "driver_id": 2}': "missing_key",
    **{
        line(session=invalid_id): "bad_value"
        for invalid_id in ("1.5", "true", '"x"', '""', "[1]", "1e19")
    },
    line(', "laps": {}'): "bad_value",
    line(', "laps": [3]'): "bad_value",
    line(', "laps": [{}, {"sector_1": 1000}]'): "bad_value",
    line(', "laps": [{"lap_number": 2147483648}]'): "bad_value",
    line(', "laps": [{"tyre_compound": {}}]'): "bad_value",
}
LAPS_JSON = '[{"lap_number":"2", "sector_1":"24.5", "pit":true}, null, {"lap_number":1, "sector_2":1e1}]'
VALID_LINES = [
    line(
        f', "laps": {LAPS_JSON}, "car_setup": {{"engine": "push", "wing": "5"}}, "doc_id": 99',
        '"7"',
    ),
    line(', "laps": null, "car_setup": {"engine": 3}', session="8.0"),
    line(', "car_setup": [1, "1"]', session=str(2**62 + 1)),
]


def test_each_line_is_stored_or_rejected_independently(spark, tmp_path, output_dir):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b.jsonl").write_text(
        "\n".join([*REJECTION_REASON_BY_LINE, *VALID_LINES])
    )
    outcomes_df = import_documents(spark, tmp_path / "in", output_dir)

    assert rows(outcomes_df.filter("outcome = 'stored'").drop("outcome")) == [
        (7, 2, "push", 3, 34.5),
        (8, 2, None, 0, 0),
        (2**62 + 1, 2, None, 0, 0),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert (
        dict(rows(warehouse.read("rejected_lines"), "line reason"))
        == REJECTION_REASON_BY_LINE
    )
    documents_df = warehouse.read("telemetry_docs").select(
        "doc_id", "car_setup", "laps.lap_number"
    )
    assert rows(documents_df) == [
        (1, '{"engine":"push","wing":"5"}', [2, None, 1]),
        (2, '{"engine":3}', []),
        (3, '[1,"1"]', []),
    ]


def test_only_new_files_are_loaded(spark, tmp_path, output_dir):
    input_dir = tmp_path / "in"
    (input_dir / "later").mkdir(parents=True)
    assert rows(import_documents(spark, input_dir, output_dir)) == []
    (input_dir / "first.jsonl").write_text(f"{line()}\n{line()}\noops\n")
    for _ in range(2):
        outcomes = rows(import_documents(spark, input_dir, output_dir), "outcome")
        assert outcomes == [("malformed",), ("stored",), ("stored",)]
    (input_dir / "later/second.jsonl.gz").write_bytes(
        gzip.compress(line(session="5").encode())
    )
    import_documents(spark, input_dir, output_dir)
    documents_df = Warehouse(spark, output_dir).read("telemetry_docs")
    assert rows(documents_df, "doc_id session_id") == [(1, 1), (2, 1), (3, 5)]
