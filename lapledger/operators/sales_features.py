"""Ticket and order features for the sales models.

Order statuses, sold flags and audit fields would cause target leakage. They serve only as labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log, min_by, when

from lapledger.functions.text import normalize_label

TICKET_FEATURES = (
    "log_price",
    "pricing",
    "tier",
    "row",
    "session_kind",
    "session_status",
)
ORDER_FEATURES = ("log_price", "pricing", "log_items", "session_kind", "session_status")

# Log prices are centred on this value, so a missing price, which contributes zero, acts as typical.
_TYPICAL_PRICE = 100.0


def _price_features(price: Column) -> list[Column]:
    log_price = F.round(log(price.cast("double") / _TYPICAL_PRICE), 1)
    return [
        log_price.alias("log_price"),
        when(log_price.isNull(), "unpriced").alias("pricing"),
    ]


def _session_features(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        col("id").alias("session_id"),
        normalize_label("session_type").alias("session_kind"),
        normalize_label("status").alias("session_status"),
    )


def build_ticket_features(
    tickets: DataFrame, tiers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each ticket's features and its ``is_sold`` label."""
    tier_prices = tiers.select(
        col("id").alias("price_tier_id"),
        "base_price",
        normalize_label("tier_name").alias("tier"),
    )
    return (
        tickets.join(tier_prices, "price_tier_id", "left")
        .join(_session_features(sessions), "session_id", "left")
        .select(
            col("id").alias("ticket_id"),
            "session_id",
            "is_sold",
            *_price_features(col("base_price")),
            "tier",
            coalesce(normalize_label("seat_row"), lit("standing")).alias("row"),
            "session_kind",
            "session_status",
        )
    )


def build_order_features(
    items: DataFrame, tickets: DataFrame, tiers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each order's features and its ``refunded`` label (null unless paid or refunded).

    An order takes its status from its first item, and its session from the first item that has one.
    """
    ticket_details = tickets.select(
        col("id").alias("ticket_id"), "session_id", "price_tier_id"
    ).join(
        tiers.select(col("id").alias("price_tier_id"), "base_price"),
        "price_tier_id",
        "left",
    )
    status = normalize_label("status")
    is_refunded = when(status.isin("PAID", "REFUNDED"), status == "REFUNDED")
    item_id_with_session = when(col("session_id").isNotNull(), col("id"))
    return (
        items.filter(col("order_id").isNotNull())
        .join(ticket_details, "ticket_id", "left")
        .groupBy("order_id")
        .agg(
            min_by(is_refunded, "id").alias("refunded"),
            min_by("session_id", item_id_with_session).alias("session_id"),
            F.round(log(count("*")), 1).alias("log_items"),
            *_price_features(avg(coalesce("price", "base_price"))),
        )
        .join(_session_features(sessions), "session_id", "left")
        .select("order_id", "refunded", *ORDER_FEATURES)
    )
