"""Tests for audit columns, audit log entries and quarantined rows on insert, update and delete."""

import pytest

from lapledger import Warehouse
from lapledger.operators.mutations import with_call_metadata, build_insert_rows
from lapledger.plans import accounts, audit, calendar
from lapledger.sources.stored import SESSIONS
from tests.support.compare import rows
from tests.support.scenario import TICKETING_TABLES, CALENDAR_TABLES
from tests.support.tables import make_call, create_df, at_minute, make_records

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_explicit_null_overrides_column_default(spark):
    input_df = with_call_metadata(
        create_df(spark, "id bigint, status string", [(1, None)]), 1, at_minute(5)
    )
    assert rows(build_insert_rows(SESSIONS, input_df), "status created_at") == [
        (None, at_minute(5))
    ]
    assert rows(build_insert_rows(SESSIONS, input_df.drop("status")), "status") == [
        ("Scheduled",)
    ]


def test_loads_calendar_and_updates_session_status(spark, inputs_of, output_dir):
    data_dir = inputs_of(
        grand_prix=CALENDAR_TABLES["grand_prix"],
        race_sessions=make_records(
            "id grand_prix_id status", (1, 1, "x"), (2, None, "x"), (3, 9, "x")
        ),
        app_calls=[
            make_call(1, "set_status", session_id=1, arg_text="Scheduled", actor_id=5),
            make_call(2, "set_status", session_id=3, arg_text="Finished"),
        ],
    )
    calendar.load_calendar(spark, data_dir, output_dir, now=at_minute(0), actor=7)
    calendar.update_session_status(spark, data_dir, output_dir)

    warehouse = Warehouse(spark, output_dir)
    assert rows(warehouse.read("seasons"), "id year is_active") == [(2024, 2024, False)]
    assert rows(warehouse.read("rejected_sessions"), "id reason") == [
        (3, "missing_round")
    ]
    assert rows(
        warehouse.read("sessions"), "id status created_at updated_at updated_by"
    ) == [
        (1, "Scheduled", at_minute(0), at_minute(1), 5),
        (2, "Scheduled", at_minute(0), None, None),
    ]
    assert rows(warehouse.read("audit_log"), "id row_id action changed_by") == [
        (1, "1", "INSERT", 7),
        (2, "2", "INSERT", 7),
        (3, "1", "UPDATE", 5),
    ]


def test_registers_and_soft_deletes_user(spark, inputs_of, output_dir):
    # These email addresses are synthetic test data.
    calls = [
        make_call(1, "add_user", arg_text="SYSTEM@x.example"),
        make_call(2, "add_user", arg_text="Ïna@x.example"),
        make_call(3, "add_user", arg_text="ïNA@x.example"),
        make_call(4, "add_user"),
        make_call(5, "delete_user", user_id=2, actor_id=2),
        make_call(6, "delete_ticket", ticket_id=1),
        make_call(7, "delete_user", user_id=99),
    ]
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=calls)
    accounts.register_users(spark, data_dir, output_dir)
    deleted_df = accounts.soft_delete(spark, data_dir, output_dir)

    assert rows(deleted_df) == [
        ("app_users", 2, at_minute(5), 2, 1),
        ("tickets", 1, at_minute(6), 1, 1),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert [
        warehouse.read(name).count() for name in ("app_users", "drivers", "tickets")
    ] == [2, 3, 7]
    assert rows(warehouse.read("rejected_registrations"), "seq reason") == [
        (1, "duplicate_email"),
        (3, "duplicate_email"),
        (4, "missing_email"),
    ]
    assert rows(warehouse.read("audit_log"), "id table_name row_id action") == [
        (1, "users", "2", "INSERT"),
        (2, "users", "2", "DELETE"),
    ]


def test_recent_changes_sort_by_timestamp_desc_nulls_first(spark, inputs_of):
    changed_at_by_seq = {
        1: at_minute(600),
        2: None,
        3: at_minute(0),
        4: at_minute(600),
        5: at_minute(200),
        6: at_minute(100),
    }
    changes = [
        {
            "seq": seq,
            "changed_at": changed_at,
            "table_name": "users",
            "change_action": "UPDATE",
        }
        for seq, changed_at in changed_at_by_seq.items()
    ]
    recent_df = audit.audit_recent_changes(
        spark, inputs_of(row_changes=changes * 3), limit=4
    )
    assert [entry.id for entry in recent_df.collect()] == [2, 4, 1, 5]
