"""Tests for ticket reports, sales and refunds against hand-calculated expected results."""

from datetime import date

import pytest

from lapledger import Inputs, Warehouse
from lapledger.operators.ticket_reports import adjacent_free_seats
from lapledger.plans import sales, ticket_reports, ticket_reports_sql
from tests.support.compare import assert_matches_sql, rows
from tests.support.scenario import TICKETING_TABLES
from tests.support.tables import make_call, append_input_file, at_minute

pytestmark = pytest.mark.usefixtures("side_by_side")

SALES = [
    make_call(seq, "sell_ticket", ticket_id=ticket, user_id=user)
    for seq, (ticket, user) in enumerate(
        [(3, 99), (3, 1), (3, 1), (2, 1), (4, 1), (7, 1), (99, 1), (6, None)], start=1
    )
]


def test_dashboard_counts_refunds_and_merges_simultaneous_sessions(spark, inputs_of):
    dashboard = ticket_reports.dashboard_summary(spark, inputs_of(**TICKETING_TABLES))
    metric_columns = "total_tickets sold_tickets available_tickets total_revenue"
    assert rows(dashboard, f"grand_prix_id session_date {metric_columns}") == [
        (1, date(2025, 3, 30), 4, 1, 2, 200),
        (2, date(2025, 4, 6), 0, 0, 0, 0),
        (2, date(2025, 4, 6), 3, 1, 2, 250.5),
    ]


def test_dashboard_sorts_latest_season_first(spark, sample_dir):
    dashboard = ticket_reports.dashboard_summary(spark, sample_dir).collect()
    sort_keys = [(-row.season_year, row.grand_prix_id) for row in dashboard]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_ticket_sales_omit_sessions_without_tickets(spark, inputs_of):
    assert rows(ticket_reports.ticket_sales(spark, inputs_of(**TICKETING_TABLES))) == [
        ("RACE", "Bahrain International Circuit", 1, 4),
        ("RACE", "Suzuka Circuit", 1, 1),
        ("SPRINT", "Suzuka Circuit", 0, 2),
    ]


@pytest.mark.parametrize("stretch", [1, 4])
def test_seat_blocks_are_merged_across_bucket_boundaries(spark, sample_dir, stretch):
    blocks = adjacent_free_seats(Inputs(spark, sample_dir).tickets, stretch=stretch)
    assert_matches_sql(blocks, ticket_reports_sql.ADJACENT_FREE_SEATS, sample_dir)


def test_tickets_are_sold_and_then_refunded(spark, inputs_of, output_dir):
    cancel_calls = [
        make_call(seq, "cancel_order", order_id=order_id, actor_id=8)
        for seq, order_id in [(9, 4), (10, 2), (11, 99), (12, 4)]
    ]
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=SALES + cancel_calls)

    outcomes = sales.sell_tickets(spark, data_dir, output_dir)
    assert rows(outcomes, "seq outcome price order_id") == [
        (1, "unknown_user", None, None),
        (2, "sold", 100, 4),
        (3, "already_ordered", None, None),
        (4, "already_ordered", None, None),
        (5, "not_available", None, None),
        (6, "no_price", None, None),
        (7, "unknown_ticket", None, None),
        (8, "sold", 250.5, 5),
    ]

    sales.cancel_orders(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert rows(warehouse.read("orders"), "id user_id status total updated_at") == [
        (1, None, "PAID", 100, None),
        (2, None, "REFUNDED", 100, at_minute(10)),
        (3, None, "PAID", 250.5, None),
        (4, 1, "REFUNDED", 100, at_minute(12)),
        (5, None, "PAID", 250.5, None),
    ]
    assert rows(warehouse.read("order_items"), "id order_id ticket_id")[3:] == [
        (14, 4, 3),
        (15, 5, 6),
    ]
    updated_tickets = warehouse.read("tickets").filter("updated_at IS NOT NULL")
    assert rows(updated_tickets, "id is_sold updated_at updated_by") == [
        (2, False, at_minute(10), 8),
        (3, False, at_minute(12), 8),
        (6, True, at_minute(8), 1),
    ]
    assert rows(warehouse.read("audit_log"), "id row_id action") == [
        (1, "4", "INSERT"),
        (2, "5", "INSERT"),
        (3, "4", "UPDATE"),
        (4, "2", "UPDATE"),
        (5, "4", "UPDATE"),
    ]


def test_late_call_does_not_replay_unmatched_cancellation(spark, inputs_of, output_dir):
    calls = [
        make_call(5, "cancel_order", order_id=4),
        make_call(6, "sell_ticket", ticket_id=3),
    ]
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=calls)
    sales.cancel_orders(spark, data_dir, output_dir)
    sales.sell_tickets(spark, data_dir, output_dir)
    append_input_file(data_dir, "app_calls", [make_call(1, "cancel_order", order_id=1)])
    statuses = dict(
        rows(sales.cancel_orders(spark, data_dir, output_dir), "order_id status")
    )
    assert (statuses[1], statuses[4]) == ("REFUNDED", "PAID")


def test_reset_releases_tickets_without_reusing_order_ids(spark, inputs_of, output_dir):
    data_dir = inputs_of(
        **TICKETING_TABLES, app_calls=[make_call(1, "sell_ticket", ticket_id=1)]
    )
    sales.reset_sales(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert (
        rows(warehouse.read("orders"), "id total")
        == rows(warehouse.read("order_items"))
        == []
    )

    outcomes = sales.sell_tickets(spark, data_dir, output_dir)
    assert rows(outcomes, "outcome order_id") == [("sold", 4)]
