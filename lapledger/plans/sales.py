"""Jobs that update tickets and orders. Each commit publishes all of its tables atomically."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from lapledger.functions.auditing import SYSTEM_USER_ID
from lapledger.functions.totals import coalesce_zero
from lapledger.operators import sales
from lapledger.operators.audit import build_audit_entries, count_entries_per_row
from lapledger.operators.calls import filter_calls_by_name, transactional_calls
from lapledger.operators.frames import filter_valid, labelled_union, union_all
from lapledger.operators.mutations import (
    with_call_metadata,
    matching_calls,
    apply_updates,
)
from lapledger.operators.ordering import get_max_ids
from lapledger.operators.sales import SalesTables
from lapledger.operators.sizing import join_in_tasks, estimate_num_partitions
from lapledger.operators.skew import salted_join
from lapledger.operators.ticket_reports import session_figures
from lapledger.plans.steps import DEFAULT_RUN_TIME, audited, read_current_table
from lapledger.scratch import checkpoint
from lapledger.sources.inputs import APP_USERS, ORDER_ITEMS, TICKETS, Inputs
from lapledger.sources.journal import Journal, build_batch_filters
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import (
    AUDIT_LOG,
    CANCEL_CALLS,
    ORDERS,
    RECEIPTS,
    REJECTED_SALE_CALLS,
    SALE_CALLS,
    SESSION_FIGURES,
    TICKET_MOVES,
)
from lapledger.sources.warehouse import Warehouse, Write, append, replace, upsert

# Name of the warehouse counter that tracks the number of sales resets.
RESETS = "sales_resets"


def read_sales_tables(warehouse: Warehouse) -> SalesTables:
    """Read the tickets, orders and order items from the warehouse."""
    return SalesTables(
        *(warehouse.read(table) for table in (TICKETS, ORDERS, ORDER_ITEMS))
    )


def build_sales_seed_writes(inputs: Inputs) -> list[Write]:
    """Build the writes that seed tickets, orders and order items from the source exports."""
    return [
        append(TICKETS, inputs.tickets),
        append(ORDERS, sales.extract_order_headers(inputs.items)),
        append(ORDER_ITEMS, inputs.items),
    ]


def build_sale_writes(changes: SalesTables) -> list[Write]:
    """Build the writes that upsert sold tickets and append their new orders and items."""
    return [
        upsert(TICKETS, changes.tickets),
        append(ORDERS, changes.orders),
        append(ORDER_ITEMS, changes.items),
    ]


def build_refund_writes(changes: SalesTables) -> list[Write]:
    """Build the writes that upsert refunded orders, their items and the released tickets."""
    return [
        upsert(TICKETS, changes.tickets),
        upsert(ORDERS, changes.orders),
        upsert(ORDER_ITEMS, changes.items),
    ]


def validate_sale_calls(
    calls: DataFrame,
    warehouse: Warehouse,
    inputs: Inputs,
    buyers: DataFrame | None = None,
) -> DataFrame:
    """Validate sale calls against the current tickets, users and order items they reference.

    If provided, ``buyers`` is used instead of the users table.
    """
    calls = checkpoint(calls)
    ticket_lookup = KeyLookup(calls.select("ticket_id").toDF("id"))
    tickets = read_current_table(warehouse, inputs, TICKETS, ticket_lookup)
    items = ticket_lookup(
        read_current_table(warehouse, inputs, ORDER_ITEMS)
        .select("ticket_id")
        .toDF("id")
    )
    if buyers is None:
        user_lookup = KeyLookup(calls.select("user_id").toDF("id"))
        buyers = read_current_table(warehouse, inputs, APP_USERS, user_lookup)
    return sales.validate_sales(
        calls, tickets, inputs.tiers, buyers, items.toDF("ticket_id")
    )


def _id_high_water_marks(warehouse: Warehouse, tables: SalesTables) -> dict[str, int]:
    """Return the highest order and item ids ever used, including rows deleted by a reset."""
    max_ids = zip(
        (ORDERS.name, ORDER_ITEMS.name), get_max_ids(tables.orders, tables.items)
    )
    return {name: max(max_id, warehouse.counter(name)) for name, max_id in max_ids}


def allocate_sale_ids(
    calls: DataFrame, warehouse: Warehouse, tables: SalesTables
) -> DataFrame:
    """Assign previously unused order and item ids to successful sale calls."""
    return sales.assign_sale_ids(
        calls, *_id_high_water_marks(warehouse, tables).values()
    )


def commit_reset(
    warehouse: Warehouse, inputs: Inputs, now: datetime, actor: int
) -> SalesTables:
    """Clear all current sales and return the tables as they were before the reset."""
    tickets = read_current_table(warehouse, inputs, TICKETS)
    items = read_current_table(warehouse, inputs, ORDER_ITEMS)
    orders = (
        warehouse.read(ORDERS)
        if ORDERS in warehouse
        else sales.extract_order_headers(items)
    )
    previous = SalesTables(tickets, orders, items)
    warehouse.commit(
        replace(
            TICKETS,
            apply_updates(with_call_metadata(tickets, actor, now), is_sold=lit(False)),
        ),
        replace(ORDERS, orders.limit(0)),
        replace(ORDER_ITEMS, items.limit(0)),
        audited(
            warehouse,
            build_audit_entries(
                with_call_metadata(orders, actor, now), "orders", "DELETE"
            ),
        ),
        counters={
            RESETS: warehouse.counter(RESETS) + 1,
            **_id_high_water_marks(warehouse, previous),
        },
    )
    return previous


def sell_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Sell each ticket to its first valid request and return the outcome of every request."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(*build_sales_seed_writes(inputs))
    journal = Journal(warehouse, SALE_CALLS)
    for batch in journal.pending(
        filter_calls_by_name(inputs.calls, "sell_ticket"), batches
    ):
        tables = read_sales_tables(warehouse)
        entry = journal.entry(validate_sale_calls(batch, warehouse, inputs))
        new_sales = allocate_sale_ids(
            sales.first_sale_per_ticket(filter_valid(entry.rows)), warehouse, tables
        )
        warehouse.commit(
            entry,
            *build_sale_writes(sales.build_sale_changes(new_sales, tables)),
            append(RECEIPTS, new_sales),
            append(REJECTED_SALE_CALLS, sales.rejected_sales(entry.rows, new_sales)),
            audited(
                warehouse,
                build_audit_entries(new_sales, "orders", "INSERT", "order_id"),
            ),
        )
    outcome = coalesce("reason", lit("sold")).alias("outcome")
    processed_calls = union_all(
        [warehouse.read(RECEIPTS), warehouse.read(REJECTED_SALE_CALLS)]
    )
    return processed_calls.select(
        "seq", "ticket_id", "user_id", outcome, "price", "order_id"
    )


def cancel_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Refund orders, release their tickets and return the final state of all order items."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(*build_sales_seed_writes(inputs))
    journal = Journal(warehouse, CANCEL_CALLS)
    for batch in journal.pending(
        filter_calls_by_name(inputs.calls, "cancel_order"), batches
    ):
        tables = read_sales_tables(warehouse)
        entry = journal.entry(batch)
        calls_to_apply = journal.with_overtaking(entry, "order_id")
        matched_calls = matching_calls(tables.orders, entry.rows, "order_id")
        warehouse.commit(
            entry,
            *build_refund_writes(sales.refund_orders(calls_to_apply, tables)),
            audited(
                warehouse,
                build_audit_entries(matched_calls, "orders", "UPDATE", "order_id"),
            ),
        )

    tables = read_sales_tables(warehouse)
    sold_flags = tables.tickets.select(col("id").alias("ticket_id"), "is_sold")
    cancel_counts = count_entries_per_row(warehouse.read(AUDIT_LOG), "orders", "UPDATE")
    # Materialize the counts so that Spark can split skewed partitions in the join on order_id.
    cancel_counts = checkpoint(cancel_counts.withColumnRenamed("id", "order_id"))
    items = salted_join(tables.items, sold_flags, ["ticket_id"], "left", spread_by="id")
    return items.join(cancel_counts, "order_id", "left").select(
        col("id").alias("item_id"),
        *(
            "order_id",
            "ticket_id",
            "price",
            "order_total",
            "status",
            "updated_at",
            "updated_by",
        ),
        "is_sold",
        coalesce_zero("audit_entries").alias("cancels"),
    )


def reset_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
    actor: int = SYSTEM_USER_ID,
) -> DataFrame:
    """Delete all orders and items, mark every ticket unsold and return the changed rows."""
    warehouse = Warehouse(spark, output_dir)
    previous = commit_reset(warehouse, Inputs(spark, data_dir), now, actor)
    tickets = warehouse.read(TICKETS)
    audit_log = warehouse.read(AUDIT_LOG)
    join_by_id = partial(
        join_in_tasks, keys=["id"], tasks=estimate_num_partitions(tickets, audit_log)
    )
    audit_counts = count_entries_per_row(audit_log, "orders", "DELETE")
    sold_flags = previous.tickets.select("id", col("is_sold").alias("was_sold"))
    changes_by_table = {
        ORDER_ITEMS.name: previous.items.select("id"),
        ORDERS.name: join_by_id(previous.orders.select("id"), audit_counts, how="left"),
        TICKETS.name: join_by_id(sold_flags, tickets, how="inner"),
    }
    return labelled_union(changes_by_table, "table_name").select(
        "table_name",
        col("id").alias("row_id"),
        when(col("table_name") == TICKETS.name, "UPDATE")
        .otherwise("DELETE")
        .alias("action"),
        *("was_sold", "is_sold", "updated_at", "updated_by"),
        col("audit_entries").isNotNull().alias("audited"),
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Incrementally update each session's stored ticket metrics without a full recount.

    A ticket without order items can only be sold, and one with items can only be released, at most
    once in either case. The journal therefore tracks tickets rather than calls, and call order
    does not matter.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    sessions = inputs.sessions.select(col("id").alias("session_id"))
    initial_metrics = sessions.join(
        session_figures(inputs.tickets, inputs.items), "session_id", "left"
    )
    warehouse.seed(append(SESSION_FIGURES, initial_metrics.fillna(0)))

    journal = Journal(warehouse, TICKET_MOVES)
    calls = transactional_calls(inputs.calls, "sell_ticket", "cancel_order")
    for batch_filter in build_batch_filters(calls, "seq", batches):
        sale_calls = checkpoint(
            filter_calls_by_name(calls.filter(batch_filter), "sell_ticket").distinct()
        )
        cancel_calls = filter_calls_by_name(calls.filter(batch_filter), "cancel_order")
        validated_sales = sales.validate_sales(
            sale_calls, inputs.tickets, inputs.tiers, inputs.users, inputs.items
        )
        released_tickets = sales.tickets_of_orders(
            inputs.tickets, inputs.items, cancel_calls
        )
        deltas = checkpoint(
            sales.ticket_moves(filter_valid(validated_sales), released_tickets)
        )
        entry = journal.entry(journal.unseen(deltas))
        updated_metrics = sales.apply_ticket_deltas(
            warehouse.read(SESSION_FIGURES), entry.rows
        )
        warehouse.commit(entry, upsert(SESSION_FIGURES, updated_metrics))
    return warehouse.read(SESSION_FIGURES)
