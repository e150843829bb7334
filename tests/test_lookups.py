"""Tests that small key lookups scan and shuffle few rows regardless of table size."""

from functools import partial

import pytest

from lapledger import Warehouse
from lapledger.operators import leaderboards, results
from lapledger.plans import documents, lap_stores
from lapledger.sources import layout
from lapledger.sources.journal import unseen
from lapledger.sources.stored import BOARD_LEADERS, BOARDS, SESSION_RESULTS
from lapledger.sources.table import Table
from lapledger.sources.warehouse import append, upsert
from tests.support.compare import rows
from tests.support.metrics import collect_row_metrics
from tests.support.tables import create_df, make_records

NUM_STORED_ROWS = 100_000


def large(spark, *exprs: str):
    return spark.range(0, NUM_STORED_ROWS, numPartitions=20).selectExpr(*exprs)


def test_small_batch_upsert_scans_and_shuffles_few_rows(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    existing_df = large(
        spark, "id", "id div 20 session_id", "id % 20 driver_id", "1 calls"
    )
    for patch_df in (existing_df, existing_df.filter("driver_id = 3")):
        warehouse.commit(upsert(SESSION_RESULTS, patch_df.to(SESSION_RESULTS.schema)))
    schema = "seq bigint, session_id bigint, driver_id bigint"
    batch_df = create_df(spark, schema, [(n, 4990 if n else 7, n) for n in range(10)])

    upserted_df = results.upsert_results(
        warehouse.lookup(SESSION_RESULTS, batch_df), batch_df
    )
    metrics = collect_row_metrics(upserted_df)
    assert metrics["scanned"] < NUM_STORED_ROWS / 8 and metrics["shuffled"] < 50
    assert rows(upserted_df, "calls") == [(2,)] * 10


@pytest.mark.parametrize(("score", "reads_the_board"), [(10**6, False), (0, True)])
def test_board_is_scanned_only_when_leader_score_decreases(
    spark, output_dir, score, reads_the_board
):
    warehouse = Warehouse(spark, output_dir)
    members_df = large(spark, "'fans' board", "string(id) member_name", "id score")
    warehouse.commit(upsert(BOARDS, members_df))
    leaders_df = create_df(spark, BOARD_LEADERS.columns, [("fans", 1, "99999", 99_999)])
    updates_df = create_df(
        spark, BOARDS.columns, [("fans", "99999", score), ("fans", "5", 6)]
    )
    refreshed_df = leaderboards.refresh_leaders(
        leaders_df, partial(warehouse.lookup, BOARDS), updates_df, 1
    )
    assert bool(collect_row_metrics(refreshed_df)["scanned"]) == reads_the_board
    assert rows(refreshed_df, "member_name") == [
        ("99998" if reads_the_board else "99999",)
    ]


def test_old_duplicate_does_not_trigger_full_journal_scan(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    journal = Table("journal", "id bigint")
    warehouse.commit(append(journal, large(spark, "id")))
    incoming_df = spark.range(NUM_STORED_ROWS - 5, NUM_STORED_ROWS + 500).union(
        spark.range(3, 4)
    )
    metrics = collect_row_metrics(unseen(warehouse, journal, incoming_df))
    assert metrics["returned"] == 500 and metrics["scanned"] <= NUM_STORED_ROWS / 10


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_key_lookup_handles_edge_case_keys(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(layout, "BROADCAST_KEY_BYTES", broadcast_bytes)
    ids = [-(2**63), 0, 2**63 - 1, *(3**power for power in range(39)), 2**60, 2**60 + 1]
    all_keys = [
        (row_id, name) for row_id in ids for name in ("", "é", "😀", "ｚ", str(row_id))
    ]
    table_df = create_df(
        spark, "id bigint, name string", [*all_keys, (None, ""), (0, None)]
    )
    expected_keys = all_keys[::3]
    keys_df = create_df(
        spark,
        "id bigint, name string",
        [*expected_keys, *expected_keys, (None, ""), (5, "absent")],
    )
    assert sorted(rows(layout.KeyLookup(keys_df)(table_df))) == sorted(expected_keys)
    assert rows(layout.KeyLookup(keys_df.limit(0))(table_df)) == []


@pytest.fixture
def many_runs(inputs_of) -> str:
    laps = make_records(
        "id session_id driver_id", *((n, n % 100, n % 7) for n in range(7000))
    )
    docs = make_records(
        "doc_id session_id driver_id", *((n, n % 100, n % 7) for n in range(1400))
    )
    return inputs_of(lap_times=laps, telemetry_docs=docs)


def test_lookup_run_reuses_stored_tables(spark, many_runs, output_dir):
    latest_run_df = lap_stores.lookup_run(spark, many_runs, output_dir)
    assert set(rows(latest_run_df, "session_id driver_id")) == {(99, 6)}
    run_df = lap_stores.lookup_run(
        spark, "no such input", output_dir, session_id=10, driver_id=3
    )
    metrics = collect_row_metrics(run_df)
    assert metrics["returned"] == 11 and metrics["scanned"] < 8400 / 3
    assert rows(run_df, "source row_id")[0] == ("document", 10)
    with pytest.raises(ValueError, match="both"):
        lap_stores.lookup_run(spark, many_runs, output_dir, session_id=10)
