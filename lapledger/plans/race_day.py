"""Jobs that apply calls in transactions, each of which commits or rolls back atomically.

A transaction never spans batches. A call that arrives after its transaction was resolved in an
earlier run is quarantined and does not change the transaction's outcome.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from lapledger.functions.auditing import SYSTEM_USER_ID
from lapledger.functions.totals import sum_money
from lapledger.operators import sales, units
from lapledger.operators.audit import build_audit_entries
from lapledger.operators.calendar import sessions_extended
from lapledger.operators.calls import is_call, transactional_calls
from lapledger.operators.frames import union_all, with_parent_exists_flag
from lapledger.operators.results import validate_results
from lapledger.operators.skew import distinct_keys
from lapledger.operators.units import is_committed_call
from lapledger.plans.championship import build_result_writes
from lapledger.plans.sales import (
    RESETS,
    commit_reset,
    allocate_sale_ids,
    build_refund_writes,
    build_sale_writes,
    build_sales_seed_writes,
    read_sales_tables,
    validate_sale_calls,
)
from lapledger.plans.steps import DEFAULT_RUN_TIME, audited, calendar_of
from lapledger.scratch import scratch_table
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import Journal, build_batch_filters
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import BASKET_CALLS, RACE_DAY_CALLS, SESSION_LIST
from lapledger.sources.warehouse import Warehouse, replace


def _pending_transaction_batches(
    journal: Journal, calls: DataFrame, batches: int
) -> list[DataFrame]:
    """Quarantine late calls for resolved transactions, then batch pending transactions in order."""
    warehouse = journal.warehouse
    calls = journal.unseen(calls)
    if journal.table in warehouse:
        in_txn_range = KeyLookup(calls.select("txn_id")).in_range
        calls, late_calls = units.split_late_calls(
            calls, warehouse.read(journal.table).filter(in_txn_range)
        )
        if not late_calls.isEmpty():
            entry = journal.entry(late_calls.to(journal.table.schema))
            warehouse.commit(entry, journal.quarantine(entry.rows))
    keyed_calls = scratch_table(units.with_transaction_key(calls))
    return [
        keyed_calls.filter(batch_filter)
        for batch_filter in build_batch_filters(keyed_calls, units.UNIT, batches)
    ]


def _aggregate_per_transaction(journal: Journal, *agg_exprs: Column) -> DataFrame:
    is_committed = F.max("failed_seq").isNull().alias("committed")
    calls = journal.warehouse.read(journal.table)
    on_time_calls = calls.filter(~col("reason").eqNullSafe(units.LATE_CALL))
    return on_time_calls.groupBy(units.UNIT, "txn_id").agg(is_committed, *agg_exprs)


def apply_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Apply baskets and ticket exchanges to the sales tables and return each transaction's outcome.

    A cancellation never fails. It can only reference an order from the source export, because the
    caller could not have known the ids that this job assigns.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(*build_sales_seed_writes(inputs))
    journal = Journal(warehouse, BASKET_CALLS)
    exported_orders = distinct_keys(inputs.items, ["order_id"]).toDF("id")
    calls = transactional_calls(inputs.calls, "sell_ticket", "cancel_order")
    for batch in _pending_transaction_batches(journal, calls, batches):
        tables = read_sales_tables(warehouse)
        cancel_calls = batch.filter(is_call("cancel_order"))
        cancel_calls = with_parent_exists_flag(
            cancel_calls, "order_id", exported_orders, "known_order"
        )
        sale_calls = validate_sale_calls(
            batch.filter(is_call("sell_ticket")), warehouse, inputs
        )
        entry = journal.entry(
            units.resolve_transactions(union_all([sale_calls, cancel_calls]))
        )

        new_sales = allocate_sale_ids(
            entry.rows.filter(is_committed_call("sell_ticket")), warehouse, tables
        )
        refunds = entry.rows.filter(is_committed_call("cancel_order")).filter(
            "known_order"
        )
        warehouse.commit(
            entry,
            *build_sale_writes(sales.build_sale_changes(new_sales, tables)),
            *build_refund_writes(sales.refund_orders(refunds, tables)),
            journal.quarantine(units.rolled_back_calls(entry.rows)),
            audited(
                warehouse,
                build_audit_entries(new_sales, "orders", "INSERT", "order_id"),
                build_audit_entries(refunds, "orders", "UPDATE", "order_id"),
            ),
        )
    refunded_order_id = when(
        is_committed_call("cancel_order") & col("known_order"), col("order_id")
    )
    return _aggregate_per_transaction(
        journal,
        F.max("failed_seq").alias("failed_seq"),
        count_if(is_committed_call("sell_ticket")).alias("tickets_sold"),
        count_distinct(refunded_order_id).alias("orders_refunded"),
    )


def race_day_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
    now: datetime = DEFAULT_RUN_TIME,
    actor: int = SYSTEM_USER_ID,
) -> DataFrame:
    """Reset sales, write the session list, then record results and sell tickets transactionally.

    The reset is committed separately, and only once per output directory. Returns the outcome of
    each transaction.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    calendar = calendar_of(inputs)
    journal = Journal(warehouse, RACE_DAY_CALLS)
    if not warehouse.counter(RESETS):
        commit_reset(warehouse, inputs, now, actor)
    warehouse.commit(replace(SESSION_LIST, sessions_extended(calendar)))

    calls = transactional_calls(inputs.calls, "record_result", "sell_ticket")
    for batch in _pending_transaction_batches(journal, calls, batches):
        tables = read_sales_tables(warehouse)
        result_calls = validate_results(
            batch.filter(is_call("record_result")), inputs.drivers, calendar
        )
        sale_calls = validate_sale_calls(
            batch.filter(is_call("sell_ticket")), warehouse, inputs
        )
        entry = journal.entry(
            units.resolve_transactions(union_all([sale_calls, result_calls]))
        )

        new_results = entry.rows.filter(is_committed_call("record_result"))
        new_sales = allocate_sale_ids(
            entry.rows.filter(is_committed_call("sell_ticket")), warehouse, tables
        )
        warehouse.commit(
            entry,
            *build_result_writes(warehouse, new_results),
            *build_sale_writes(sales.build_sale_changes(new_sales, tables)),
            journal.quarantine(units.rolled_back_calls(entry.rows)),
            audited(
                warehouse,
                build_audit_entries(new_sales, "orders", "INSERT", "order_id"),
            ),
        )
    return _aggregate_per_transaction(
        journal,
        count_if(is_committed_call("record_result")).alias("results"),
        count_if(is_committed_call("sell_ticket")).alias("tickets_sold"),
        sum_money(when(is_committed_call("sell_ticket"), col("price"))).alias(
            "revenue"
        ),
    )
