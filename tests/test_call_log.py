"""Tests that all call types update one stored database and show up in reports and checks."""

import json

import pytest

from lapledger import Warehouse, cli
from lapledger.operators import mutations
from lapledger.plans import (
    audit,
    calendar,
    call_log,
    championship,
    race_day,
    sales,
    ticket_reports,
)
from lapledger.plans.database_check import check_stored_database
from lapledger.plans.reports import REPORT_NAMES
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import ORDERS, SESSION_RESULTS
from lapledger.sources.table import Table
from lapledger.sources.warehouse import append, upsert
from tests.support.compare import rows
from tests.support.scenario import TICKETING_TABLES
from tests.support.tables import make_call, append_input_file, create_df, at_minute

pytestmark = pytest.mark.usefixtures("side_by_side")

CALLS = [
    make_call(1, "sell_ticket", ticket_id=3, user_id=1, actor_id=7),
    make_call(2, "cancel_order", order_id=3),
    make_call(3, "record_result", session_id=1, driver_id=2, finish_position=1),
    make_call(6, "set_status", session_id=4, arg_text="Cancelled"),
]
# Expected dashboard rows after the sale and the refund.
REPORT_COLUMNS = "grand_prix_id sold_tickets total_revenue"
EXPECTED_AFTER_CALLS = [(1, 2, 300), (2, 0, 0), (2, 0, 250.5)]


def test_replay_persists_all_change_types(spark, inputs_of, output_dir):
    # The email address is synthetic test data.
    extra_calls = [
        make_call(7, "add_user", arg_text="new@x.example"),
        make_call(8, "delete_ticket", ticket_id=3),
        make_call(9, "delete_driver", driver_id=2),
        make_call(10, "delete_user", user_id=1),
    ]
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=CALLS + extra_calls)
    call_log.replay_call_log(spark, data_dir, output_dir)
    late_calls = [
        make_call(5, "set_status", session_id=4, arg_text="Postponed"),
        make_call(11, "cancel_order", order_id=4),
        make_call(12, "sell_ticket", ticket_id=6, user_id=2),
        make_call(13, "sell_ticket", ticket_id=3),
        make_call(14, "add_user", arg_text="NEW@x.example"),
    ]
    append_input_file(data_dir, "app_calls", late_calls + CALLS)
    audit_log_df = call_log.replay_call_log(spark, data_dir, output_dir)

    assert rows(audit_log_df, "id seq table_name row_id action changed_by_name") == [
        (1, 1, "orders", "4", "INSERT", None),
        (2, 2, "orders", "3", "UPDATE", "System"),
        (3, 6, "sessions", "4", "UPDATE", "System"),
        (4, 7, "users", "2", "INSERT", "System"),
        (5, 10, "users", "1", "DELETE", "System"),
        (6, 5, "sessions", "4", "UPDATE", "System"),
    ]
    warehouse = Warehouse(spark, output_dir)
    sold_ticket_df = warehouse.read("tickets").filter("id = 3")
    assert rows(sold_ticket_df, "is_sold updated_by deleted_at") == [
        (True, 7, at_minute(8))
    ]
    assert rows(warehouse.read("orders"), "id status")[2:] == [
        (3, "REFUNDED"),
        (4, "PAID"),
    ]
    assert rows(warehouse.read("sessions"), "id status updated_at")[3] == (
        4,
        "Cancelled",
        at_minute(6),
    )
    assert rows(warehouse.read("drivers"), "id deleted_at")[1] == (2, at_minute(9))
    assert rows(warehouse.read("app_users"), "id deleted_at") == [
        (1, at_minute(10)),
        (2, None),
    ]
    assert rows(warehouse.read("driver_standings"), "driver_id points wins") == [
        (2, 25, 1)
    ]
    assert rows(warehouse.read("rejected_write_calls"), "seq reason") == [
        (11, "unknown_order"),
        (12, "unknown_user"),
        (13, "already_ordered"),
        (14, "duplicate_email"),
    ]


def test_live_reports_are_persisted_and_queryable_with_sql(
    spark, inputs_of, output_dir
):
    session = spark.newSession()
    call_log.live_reports(
        session, inputs_of(**TICKETING_TABLES, app_calls=CALLS), output_dir, batches=1
    )
    assert set(REPORT_NAMES) < set(Warehouse(spark, output_dir).table_names())
    assert (
        rows(session.table("dashboard_summary"), REPORT_COLUMNS) == EXPECTED_AFTER_CALLS
    )
    assert ("Cancelled",) in rows(session.table("dashboard_summary"), "status")
    assert rows(session.table("driver_standings_full")) == [(2024, "Bo Varn", 25, 1)]
    assert rows(session.table("ticket_sales"), "sold") == [(0,), (0,), (2,)]
    assert session.table("audit_recent_changes").count() == 3


def test_batch_joins_only_affected_rows(spark, inputs_of, output_dir, monkeypatch):
    joined_ticket_ids = set()
    original_with_last_call = mutations.with_last_call

    def spy_with_last_call(df, *args):
        if "is_sold" in df.columns:
            joined_ticket_ids.update(rows(df, "id"))
        return original_with_last_call(df, *args)

    monkeypatch.setattr(mutations, "with_last_call", spy_with_last_call)
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=CALLS)
    live_reports_df = call_log.live_reports(
        spark.newSession(), data_dir, output_dir, batches=1
    )
    assert joined_ticket_ids == {(3,), (5,)}
    assert not any("/tables/tickets/" in path for path in live_reports_df.inputFiles())


def test_lookup_by_non_key_column_reflects_upserts_and_deletes(spark, output_dir):
    table = Table("lines", "id bigint, order_id bigint")
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        append(table, create_df(spark, table.columns, [(1, 7), (2, 7), (3, 7), (4, 8)]))
    )
    warehouse.commit(upsert(table, create_df(spark, table.columns, [(2, 7), (4, 7)])))
    warehouse.commit(
        upsert(
            table, create_df(spark, table.columns, [(2, 8)]), removed=spark.range(3, 4)
        )
    )
    order_lookup = KeyLookup(create_df(spark, "order_id bigint", [(7,)]))
    assert rows(warehouse.read(table, order_lookup)) == [(1, 7), (4, 7)]


def test_reports_reflect_writes_from_separate_jobs(spark, inputs_of, output_dir):
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=CALLS)
    options = {"warehouse": output_dir}
    with pytest.raises(ValueError, match="No job"):
        ticket_reports.dashboard_summary(spark, data_dir, **options)
    jobs = calendar.load_calendar, sales.sell_tickets, sales.cancel_orders
    for job in (*jobs, championship.record_race_results):
        job(spark, data_dir, output_dir)

    assert (
        rows(
            ticket_reports.dashboard_summary(spark, data_dir, **options), REPORT_COLUMNS
        )
        == EXPECTED_AFTER_CALLS
    )
    standings_df = championship.driver_standings_full(spark, data_dir, **options)
    assert rows(standings_df) == [(2024, "Bo Varn", 25, 1)]
    changes_df = audit.audit_recent_changes(spark, data_dir, **options).filter(
        "table_name = 'orders'"
    )
    assert rows(changes_df, "row_id action") == [("3", "UPDATE"), ("4", "INSERT")]
    sessions_df = calendar.sessions_extended(spark, data_dir, **options)
    assert rows(sessions_df) == rows(calendar.sessions_extended(spark, data_dir))
    sql_result_df = cli.sql(
        spark.newSession(), data_dir, "FROM dashboard_summary SELECT *", [], output_dir
    )
    assert rows(sql_result_df, REPORT_COLUMNS) == EXPECTED_AFTER_CALLS
    live_reports_df = call_log.live_reports(spark.newSession(), data_dir, output_dir)
    dashboard_df = live_reports_df.filter("report = 'dashboard'").withColumnRenamed(
        "row_id", "grand_prix_id"
    )
    assert rows(dashboard_df, REPORT_COLUMNS) == EXPECTED_AFTER_CALLS


def test_database_check_passes_clean_run_and_detects_injected_violations(
    spark, inputs_of, tmp_path
):
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=CALLS)
    database_dir = str(tmp_path / "database")
    calendar.load_calendar(spark, data_dir, database_dir)
    race_day.race_day_run(spark, data_dir, database_dir)
    checks_df = check_stored_database(
        spark, data_dir, tmp_path / "clean", warehouse=database_dir
    )
    assert set(rows(checks_df, "violations")) == {(0,), (None,)}
    stored_checks_df = Warehouse(spark, tmp_path / "clean").read("constraint_checks")
    assert ("orders", "app_users", None, None, "app_users") in rows(stored_checks_df)

    warehouse = Warehouse(spark, database_dir)
    warehouse.compact(SESSION_RESULTS)
    orders_df = warehouse.read(ORDERS)
    results_df = warehouse.read(SESSION_RESULTS)
    warehouse.commit(
        upsert(ORDERS, orders_df.limit(0), removed=orders_df),
        append(SESSION_RESULTS, results_df),
    )
    files_before = set((tmp_path / "database").rglob("*"))
    checks_df = check_stored_database(
        spark, data_dir, tmp_path / "faulty", warehouse=database_dir
    )
    assert rows(checks_df.filter("violations > 0")) == [
        ("order_items", "orders", 1, 1),
        ("session_results", "unique", 2, 2),
    ]
    violations = rows(
        Warehouse(spark, tmp_path / "faulty").read("constraint_violations")
    )
    expected_key_violations = [*[("key", "3")] * 2, *[("unique", "1:2")] * 2]
    assert [row[1:3] for row in violations] == [
        ("orders", "4"),
        *expected_key_violations,
    ]
    assert json.loads(violations[0][3])["ticket_id"] == 3
    assert set((tmp_path / "database").rglob("*")) == files_before
