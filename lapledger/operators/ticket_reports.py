"""Reports on tickets, orders and revenue.

Refunded orders keep their items, so *revenue* and *gross* include refunded amounts. A ticket whose
``is_sold`` is null counts as issued, but neither as sold nor as available. Tickets are aggregated
per session before the calendar join, which avoids skew when one session has most of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from lapledger.functions.dates import to_local_date
from lapledger.functions.text import normalize_label
from lapledger.functions.totals import MONEY_TOTAL_TYPE, sum_money, coalesce_zero
from lapledger.operators.calendar import sessions_with_attributes
from lapledger.operators.frames import roll_up
from lapledger.operators.ordering import with_rank
from lapledger.operators.sizing import estimate_num_partitions
from lapledger.operators.skew import skewed_left_join

TICKET_COUNTS = ("total_tickets", "sold_tickets", "available_tickets")

# 2**14 registers give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# Seat numbers are bucketed into ranges of this size, so that no seat row is too long for one task.
SEATS_PER_BUCKET = 4096

_ROUND_COLUMNS = ("grand_prix_id", "grand_prix", "season_year", "track_name", "country")


def _ticket_counts() -> list[Column]:
    counts = (F.count("*"), count_if("is_sold"), count_if(~col("is_sold")))
    return [count.alias(name) for count, name in zip(counts, TICKET_COUNTS)]


def _revenue_by_status() -> list[Column]:
    return [
        sum_money(when(normalize_label("status") == status, col("price"))).alias(
            status.lower()
        )
        for status in ("PAID", "REFUNDED")
    ]


def _ticket_lookup(tickets: DataFrame, *columns: str) -> DataFrame:
    return tickets.select(col("id").alias("ticket_id"), *columns)


def _tier_lookup(tiers: DataFrame) -> DataFrame:
    return tiers.select(col("id").alias("price_tier_id"), "tier_name", "base_price")


def sum_session_metrics() -> list[Column]:
    """Return aggregate expressions that sum :func:`session_figures` metrics, defaulting to 0."""
    counts = [coalesce_zero(F.sum(name)).alias(name) for name in TICKET_COUNTS]
    return [*counts, sum_money("total_revenue").alias("total_revenue")]


def session_figures(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ticket counts and gross revenue for each session with tickets."""
    ticket_revenue = items.groupBy("ticket_id").agg(F.sum("price").alias("takings"))
    return (
        _ticket_lookup(tickets, "session_id", "is_sold")
        .join(ticket_revenue, "ticket_id", "left")
        .groupBy("session_id")
        .agg(*_ticket_counts(), sum_money("takings").alias("total_revenue"))
    )


def time_slot_metrics(calendar: DataFrame, session_metrics: DataFrame) -> DataFrame:
    """Sum :func:`session_figures` by round, start time and status. Simultaneous sessions merge."""
    return (
        calendar.filter(col("season_year").isNotNull() & col("track_id").isNotNull())
        .withColumnRenamed("gp_name", "grand_prix")
        .join(session_metrics, "session_id", "left")
        .groupBy(*_ROUND_COLUMNS, "session_datetime", "status")
        .agg(*sum_session_metrics())
    )


def dashboard_summary(slot_metrics: DataFrame) -> DataFrame:
    """Return :func:`time_slot_metrics` with dates in place of timestamps, latest season first."""
    session_date = to_local_date("session_datetime").alias("session_date")
    summary = slot_metrics.select(
        *_ROUND_COLUMNS, session_date, "status", *TICKET_COUNTS, "total_revenue"
    )
    return summary.orderBy(desc("season_year"), "grand_prix_id")


def ticket_sales(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count sold and issued tickets per session type and track name. Same-named tracks merge."""
    return (
        tickets.groupBy("session_id")
        .agg(*_ticket_counts())
        .join(calendar.filter(col("track_id").isNotNull()), "session_id")
        .groupBy("session_type", col("track_name").alias("track"))
        .agg(F.sum("sold_tickets").alias("sold"), F.sum("total_tickets").alias("total"))
    )


def session_ticket_ledger(
    sessions: DataFrame, tickets: DataFrame, items: DataFrame
) -> DataFrame:
    """Left join sessions to their tickets and order items, leaving nulls where there are none."""
    order_items = items.select(
        "ticket_id",
        col("id").alias("item_id"),
        "order_id",
        col("status").alias("order_status"),
        "price",
    )
    session_lookup = sessions.select(col("id").alias("session_id"), "session_type")
    issued_tickets = _ticket_lookup(tickets, "session_id", "is_sold")
    num_partitions = estimate_num_partitions(sessions, tickets, items)
    session_tickets = skewed_left_join(
        session_lookup, issued_tickets, "session_id", num_partitions
    )
    ledger = skewed_left_join(session_tickets, order_items, "ticket_id", num_partitions)
    return ledger.select(
        *session_tickets.columns, *order_items.drop("ticket_id").columns
    )


def net_revenue_rollup(
    items: DataFrame, tickets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Roll up gross, paid, refunded and net revenue per round, per season and overall."""
    totals = [
        coalesce_zero(F.sum("item_count")).alias("item_count"),
        *(sum_money(name).alias(name) for name in ("gross", "paid", "refunded")),
    ]
    per_session = (
        items.join(_ticket_lookup(tickets, "session_id"), "ticket_id")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("price").alias("gross"),
            *_revenue_by_status(),
        )
        .join(
            sessions_with_attributes(calendar, "season_year", "grand_prix_id"),
            "session_id",
        )
    )
    levels = {
        "round": ["season_year", "grand_prix_id"],
        "season": ["season_year"],
        "all": [],
    }
    net = (col("gross") - col("refunded")).cast(MONEY_TOTAL_TYPE)
    return roll_up(per_session, levels, *totals).withColumn("net", net)


def distinct_buyers(
    items: DataFrame, tickets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count items and estimate distinct buyers per track and season, per season and overall.

    Items are read once into HyperLogLog sketches, which are merged for the coarser rollup levels.
    """
    sketches = (
        items.filter(col("user_id").isNotNull())
        .join(_ticket_lookup(tickets, "session_id"), "ticket_id")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("item_count"),
            hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyers"),
        )
        .join(
            sessions_with_attributes(calendar, "season_year", "track_id"), "session_id"
        )
    )
    return roll_up(
        sketches,
        {"track": ["season_year", "track_id"], "season": ["season_year"], "all": []},
        coalesce_zero(F.sum("item_count")).alias("item_count"),
        hll_union_agg("buyers").alias("buyers"),
    ).withColumn("buyers", coalesce_zero(hll_sketch_estimate("buyers")))


def tier_sell_through(
    tickets: DataFrame, tiers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the sell-through rate and unsold ticket value per season and price tier."""
    count_aliases = dict(zip(TICKET_COUNTS, ("total", "sold", "available")))
    return (
        tickets.groupBy("session_id", "price_tier_id")
        .agg(*_ticket_counts())
        .join(sessions_with_attributes(calendar, "season_year"), "session_id")
        .groupBy("season_year", "price_tier_id")
        .agg(*(F.sum(column).alias(alias) for column, alias in count_aliases.items()))
        .join(_tier_lookup(tiers), "price_tier_id")
        .select(
            "season_year",
            "price_tier_id",
            "tier_name",
            "base_price",
            *count_aliases.values(),
            (col("sold") / col("total")).alias("sell_through"),
            (col("available") * col("base_price"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("unsold_value"),
        )
    )


def available_tickets(
    tickets: DataFrame, tiers: DataFrame, how: str = "left"
) -> DataFrame:
    """Return unsold tickets with their price tier; ``how="inner"`` drops those without one."""
    seat_columns = ["session_id", "seat_section", "seat_row", "seat"]
    return (
        _ticket_lookup(tickets.filter(~col("is_sold")), *seat_columns, "price_tier_id")
        .join(_tier_lookup(tiers), "price_tier_id", how)
        .select("ticket_id", *seat_columns, "tier_name", "base_price")
    )


def _merge_adjacent_blocks(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Merge contiguous seat blocks that have the same keys."""
    # Gaps and islands: all blocks in a run are preceded by the same number of unavailable seats.
    cumulative_free = F.sum("seats").over(
        Window.partitionBy(*keys).orderBy("last_seat")
    )
    return (
        blocks.withColumn("taken_before", col("last_seat") - cumulative_free)
        .groupBy(*keys, "taken_before")
        .agg(
            F.max("last_seat").alias("last_seat"),
            F.sum("seats").cast("int").alias("seats"),
        )
        .withColumn("first_seat", col("last_seat") - col("seats") + 1)
    )


def adjacent_free_seats(
    tickets: DataFrame, min_seats: int = 2, stretch: int = SEATS_PER_BUCKET
) -> DataFrame:
    """Find maximal runs of available seats with numeric labels, per session and seat row."""
    row_keys = ["session_id", "seat_section", "seat_row"]
    is_eligible = (
        ~col("is_sold")
        & col("deleted_at").isNull()
        & col("seat").rlike(r"^[0-9]{1,9}\z")
    )
    seats = (
        tickets.filter(is_eligible)
        .select(*row_keys, col("seat").try_cast("int").alias("last_seat"))
        .dropna(subset=row_keys)
        .distinct()
        .withColumns({"seats": lit(1), "stretch": floor(col("last_seat") / stretch)})
    )
    # Only runs at a bucket boundary can continue in another bucket, so only those are regrouped.
    is_interior = (col("first_seat") % stretch > 0) & (
        col("last_seat") % stretch < stretch - 1
    )
    partial_runs = _merge_adjacent_blocks(seats, [*row_keys, "stretch"])
    partial_runs = partial_runs.withColumn("stretch", when(is_interior, col("stretch")))
    return (
        _merge_adjacent_blocks(partial_runs, [*row_keys, "stretch"])
        .filter(col("seats") >= min_seats)
        .select(*row_keys, "first_seat", "last_seat", "seats")
    )


def buyer_spend(users: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, payments and refunds for every user, ranked by amount paid."""
    metric_columns = ["item_count", "paid", "refunded"]
    spend = (
        items.groupBy("user_id", "order_id")
        .agg(F.count("*").alias("item_count"), *_revenue_by_status())
        .groupBy("user_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("item_count").alias("item_count"),
            *(sum_money(name).alias(name) for name in ("paid", "refunded")),
        )
    )
    buyers = users.select(col("id").alias("user_id")).join(spend, "user_id", "left")
    buyers = buyers.fillna(0, ["order_count", *metric_columns])
    ranked = with_rank(buyers, [], ["paid"], descending=True, spread_by="user_id")
    return ranked.withColumnRenamed("position", "spend_rank")


def ticket_state_conflicts(tickets: DataFrame, items: DataFrame) -> DataFrame:
    """Find tickets whose sold flag contradicts their order items. Items are live until refunded."""
    item_counts = items.groupBy("ticket_id").agg(
        F.count("*").alias("item_count"),
        count_if(~normalize_label("status").eqNullSafe("REFUNDED")).alias("live_items"),
    )
    is_sold = col("is_sold")
    live_items = col("live_items")
    conflict = (
        when(live_items > 1, "sold_twice")
        .when(is_sold.isNull(), "unknown_state")
        .when(is_sold & (live_items == 0), "sold_without_order")
        .when(~is_sold & (live_items == 1), "ordered_but_unsold")
        .when(~is_sold & (col("item_count") > 0), "blocked_resale")
    )
    return (
        _ticket_lookup(tickets, "session_id", "is_sold")
        .join(item_counts, "ticket_id", "left")
        .fillna(0, ["item_count", "live_items"])
        .select(
            "ticket_id",
            "session_id",
            conflict.alias("conflict"),
            "item_count",
            "live_items",
        )
        .filter(col("conflict").isNotNull())
    )


def order_total_conflicts(items: DataFrame) -> DataFrame:
    """Find orders whose stated total is missing, unverifiable or not the sum of their items."""
    stated_total = F.max("order_total")
    item_total = sum_money("price")
    conflict = (
        when(stated_total.isNull(), "no_total")
        .when(F.count("price") < F.count("*"), "unpriced_item")
        .when(stated_total != item_total, "wrong_total")
    )
    return (
        items.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            conflict.alias("conflict"),
            stated_total.alias("stated_total"),
            item_total.alias("item_total"),
            F.count("*").alias("item_count"),
        )
        .filter(col("conflict").isNotNull())
    )
