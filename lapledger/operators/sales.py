"""Bulk ticket sales and refunds.

A ticket sells at most once: a refund clears its sold flag but keeps its order item, and any item
blocks a new sale. A full call log can therefore be resolved with joins, without sequential replay.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, when

from lapledger.functions.dates import hour_start
from lapledger.functions.totals import coalesce_zero
from lapledger.operators.frames import union_all, with_parent_exists_flag
from lapledger.operators.mutations import build_insert_rows, apply_updates, update_rows
from lapledger.operators.ordering import assign_ids
from lapledger.operators.skew import (
    first_per_key,
    distinct_keys,
    last_per_key,
    salted_join,
    filter_by_keys,
)
from lapledger.operators.ticket_reports import sum_session_metrics
from lapledger.scratch import scratch_table
from lapledger.sources.inputs import ORDER_ITEMS
from lapledger.sources.stored import ORDERS

_CALL_COLUMNS = ("seq", "called_at", "actor_id")


@dataclass(frozen=True)
class SalesTables:
    """Tickets, order headers and order items: either whole tables or their changed rows."""

    tickets: DataFrame
    orders: DataFrame
    items: DataFrame


def extract_order_headers(items: DataFrame) -> DataFrame:
    """Extract order headers from denormalized items, using each order's first item."""
    headers = first_per_key(
        items.filter(col("order_id").isNotNull()), ["order_id"], "id"
    )
    return build_insert_rows(
        ORDERS,
        headers.drop("id").withColumnsRenamed(
            {"order_id": "id", "order_total": "total"}
        ),
    )


def tickets_of_orders(
    tickets: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the tickets referenced by the items of any ``order_id`` in ``orders``."""
    order_items = items.join(
        distinct_keys(orders, ["order_id"]), "order_id", "left_semi"
    )
    return filter_by_keys(
        tickets, order_items.select(col("ticket_id").alias("id")), ["id"]
    )


def validate_sales(
    calls: DataFrame,
    tickets: DataFrame,
    tiers: DataFrame,
    users: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Add the ticket's ``session_id`` and ``price``, and a rejection ``reason`` to invalid calls.

    Each call is validated independently against the tables; :func:`first_sale_per_ticket` resolves
    conflicts between calls. ``user_id`` is optional, but must reference an existing user if set.
    """
    calls = calls.drop("session_id")
    ordered_ids = items.select("ticket_id").distinct()
    prices = tiers.select(
        col("id").alias("price_tier_id"), col("base_price").alias("price")
    )
    unavailable_reason = (
        when(col("ordered"), "already_ordered")
        .when(~col("is_sold").eqNullSafe(False), "not_available")
        .when(col("price").isNull(), "no_price")
    )
    inventory = (
        tickets.withColumnRenamed("id", "ticket_id")
        .join(ordered_ids.withColumn("ordered", lit(True)), "ticket_id", "left")
        .join(prices, "price_tier_id", "left")
        .withColumns({"obstacle": unavailable_reason, "issued": lit(True)})
        .select("ticket_id", "session_id", "price", "obstacle", "issued")
    )
    reason = (
        when(col("issued").isNull(), "unknown_ticket")
        .when(col("user_id").isNotNull() & ~col("known_user"), "unknown_user")
        .otherwise(col("obstacle"))
    )
    enriched_calls = salted_join(
        calls, inventory, ["ticket_id"], "left", spread_by="seq"
    )
    return with_parent_exists_flag(
        enriched_calls, "user_id", users, "known_user"
    ).select(*calls.columns, "session_id", "price", reason.alias("reason"))


def first_sale_per_ticket(valid_calls: DataFrame) -> DataFrame:
    """Return the valid call with the lowest ``seq`` for each ticket."""
    return first_per_key(valid_calls, ["ticket_id"], "seq")


def rejected_sales(validated_calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the calls that made no sale, marking otherwise valid ones as 'already_ordered'."""
    return validated_calls.join(sales, "seq", "left_anti").fillna(
        "already_ordered", ["reason"]
    )


def assign_sale_ids(
    sales: DataFrame, last_order_id: int, last_item_id: int
) -> DataFrame:
    """Assign each sale the next ``order_id`` and ``item_id``, in ``seq`` order."""
    row_number = col("number")
    return assign_ids(sales, ["seq"], name="number").withColumns(
        {"order_id": row_number + last_order_id, "item_id": row_number + last_item_id}
    )


def build_sale_changes(sales: DataFrame, tables: SalesTables) -> SalesTables:
    """Build the sold ticket, PAID order and item rows for each sale in :func:`assign_sale_ids`."""
    paid = sales.withColumn("status", lit("PAID"))
    price = col("price")
    return SalesTables(
        tickets=update_rows(
            tables.tickets,
            sales.select("ticket_id", *_CALL_COLUMNS),
            "ticket_id",
            is_sold=lit(True),
        ),
        orders=build_insert_rows(
            ORDERS, paid.withColumns({"id": col("order_id"), "total": price})
        ),
        items=build_insert_rows(
            ORDER_ITEMS, paid.withColumns({"id": col("item_id"), "order_total": price})
        ),
    )


def refund_orders(calls: DataFrame, tables: SalesTables) -> SalesTables:
    """Return refunded orders and items and released tickets, with their last call's audit fields.

    An order is refunded regardless of its status, and a ticket is released even if another order
    also contains it.
    """
    refunded = lit("REFUNDED")
    last_calls = scratch_table(
        last_per_key(calls.select("order_id", *_CALL_COLUMNS), ["order_id"], "seq")
    )
    items = scratch_table(tables.items.join(last_calls, "order_id"))
    return SalesTables(
        tickets=update_rows(
            tables.tickets,
            items.select("ticket_id", *_CALL_COLUMNS),
            "ticket_id",
            is_sold=lit(False),
        ),
        orders=update_rows(tables.orders, last_calls, "order_id", status=refunded),
        items=apply_updates(items, status=refunded).to(tables.items.schema),
    )


def ticket_moves(valid_sales: DataFrame, released_tickets: DataFrame) -> DataFrame:
    """Return the session metric deltas for each sold or released ticket.

    Conflicting sales of the same ticket produce duplicate rows.
    """
    sale_deltas = valid_sales.select(
        "ticket_id",
        "session_id",
        lit(1).alias("sold_tickets"),
        lit(-1).alias("available_tickets"),
        col("price").alias("total_revenue"),
    )
    was_sold = col("is_sold")
    release_deltas = released_tickets.select(
        col("id").alias("ticket_id"),
        "session_id",
        when(was_sold, -1).otherwise(0).alias("sold_tickets"),
        when(~was_sold, 0).otherwise(1).alias("available_tickets"),
    )
    return union_all([sale_deltas, release_deltas])


def apply_ticket_deltas(metrics: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return updated metrics for the stored sessions affected by :func:`ticket_moves` deltas."""
    return (
        union_all([filter_by_keys(metrics, deltas, ["session_id"]), deltas])
        .groupBy("session_id")
        .agg(*sum_session_metrics(), count("total_tickets").alias("stored"))
        .filter(col("stored") > 0)
        .drop("stored")
    )


def merge_sales(sales: DataFrame, valid_calls: DataFrame) -> DataFrame:
    """Merge new calls into ``sales``. A ticket's lowest ``seq`` wins, even if it arrives late."""
    candidates = union_all([sales, valid_calls])
    sale_columns = ("session_id", "seq", "user_id", "price")
    first_sale_aggs = (min_by(name, "seq").alias(name) for name in sale_columns)
    refused_count = F.sum(coalesce_zero("refused") + 1) - 1
    return candidates.groupBy("ticket_id").agg(
        *first_sale_aggs, refused_count.alias("refused")
    )


def sale_attempts(calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the calls for tickets that have a session, with ``session_id`` and ``hour_start``."""
    ticket_sessions = tickets.filter(col("session_id").isNotNull()).select(
        col("id").alias("ticket_id"), "session_id"
    )
    return calls.join(ticket_sessions, "ticket_id").select(
        "seq",
        "session_id",
        hour_start("called_at").alias("hour_start"),
        "ticket_id",
        "user_id",
    )


def hourly_demand(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Count attempts, distinct tickets and distinct buyers per session and hour in ``attempts``.

    Earlier attempts in ``history`` are included if they fall in the same session and hour.
    """
    keys = ["session_id", "hour_start"]
    affected_hours = attempts.select(*keys).distinct()
    return (
        attempts.unionByName(
            salted_join(history, affected_hours, keys, "left_semi", spread_by="seq")
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("attempts"),
            count_distinct("ticket_id").alias("tickets_wanted"),
            count_distinct("user_id").alias("buyers"),
        )
    )
