"""Reports on tickets, orders and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.operators import sales
from lapledger.operators import ticket_reports as reports
from lapledger.operators.calls import filter_calls_by_name
from lapledger.plans.reports import open_reports
from lapledger.plans.steps import calendar_of
from lapledger.sources.inputs import Inputs


def dashboard_summary(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report ticket counts, availability and gross revenue per round and session time slot.

    If ``warehouse`` (an output directory) is set, report on the tables stored there.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse:
        return open_reports(warehouse, inputs).dashboard_summary()
    metrics = reports.session_figures(inputs.tickets, inputs.items)
    return reports.dashboard_summary(
        reports.time_slot_metrics(calendar_of(inputs), metrics)
    )


def ticket_sales(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Report sold and issued tickets per session type and track, across all seasons.

    If ``warehouse`` (an output directory) is set, report on the tickets stored there.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse:
        return open_reports(warehouse, inputs).ticket_sales()
    return reports.ticket_sales(inputs.tickets, calendar_of(inputs))


def session_ticket_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every session with its tickets and their order items, for accounting."""
    inputs = Inputs(spark, data_dir)
    return reports.session_ticket_ledger(inputs.sessions, inputs.tickets, inputs.items)


def net_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gross, paid, refunded and net revenue per round, per season and overall."""
    inputs = Inputs(spark, data_dir)
    return reports.net_revenue_rollup(inputs.items, inputs.tickets, calendar_of(inputs))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per track and season, per season and overall."""
    inputs = Inputs(spark, data_dir)
    return reports.distinct_buyers(inputs.items, inputs.tickets, calendar_of(inputs))


def tier_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sell-through rate and unsold inventory value per price tier and season."""
    inputs = Inputs(spark, data_dir)
    return reports.tier_sell_through(inputs.tickets, inputs.tiers, calendar_of(inputs))


def available_tickets(
    spark: SparkSession, data_dir: str, *, session_id: int | None = None
) -> DataFrame:
    """List unsold tickets with their seats and tiers, optionally filtered to one session."""
    inputs = Inputs(spark, data_dir)
    available = reports.available_tickets(inputs.tickets, inputs.tiers)
    return (
        available
        if session_id is None
        else available.filter(col("session_id") == session_id)
    )


def ticket_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base price of each unsold ticket that has a matching price tier."""
    inputs = Inputs(spark, data_dir)
    tickets_with_tier = reports.available_tickets(inputs.tickets, inputs.tiers, "inner")
    return tickets_with_tier.select("ticket_id", "base_price")


def tickets_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tickets that the requested cancellations would release."""
    inputs = Inputs(spark, data_dir)
    cancel_calls = filter_calls_by_name(inputs.calls, "cancel_order")
    return sales.tickets_of_orders(inputs.tickets, inputs.items, cancel_calls)


def adjacent_free_seats(
    spark: SparkSession, data_dir: str, *, min_seats: int = 2
) -> DataFrame:
    """Find contiguous blocks of available seats for group bookings."""
    return reports.adjacent_free_seats(Inputs(spark, data_dir).tickets, min_seats)


def buyer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by the total amount paid for tickets."""
    inputs = Inputs(spark, data_dir)
    return reports.buyer_spend(inputs.users, inputs.items)


def ticket_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose sold flag contradicts the orders, or that are blocked from resale."""
    inputs = Inputs(spark, data_dir)
    return reports.ticket_state_conflicts(inputs.tickets, inputs.items)


def order_total_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total is null or differs from the sum of their item prices."""
    return reports.order_total_conflicts(Inputs(spark, data_dir).items)
