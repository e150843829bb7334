"""Jobs that replay several types of write call, in order, against a single stored database.

An id in a call can only reference an exported row, since the caller could not have known the ids
that these jobs assign. Call types are therefore independent, and each is resolved by its own joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapledger.operators import accounts, mutations, results, sales
from lapledger.operators.audit import build_audit_entries
from lapledger.operators.calls import filter_calls_by_name, transactional_calls
from lapledger.operators.frames import (
    filter_valid,
    labelled_union,
    rejected,
    union_all,
    with_parent_exists_flag,
)
from lapledger.operators.ordering import assign_ids, get_max_ids
from lapledger.operators.skew import distinct_keys
from lapledger.parallel import run_concurrently
from lapledger.plans.championship import build_result_writes
from lapledger.plans.reports import REPORT_NAMES, StoredReports
from lapledger.plans.sales import (
    allocate_sale_ids,
    build_sales_seed_writes,
    read_sales_tables,
    validate_sale_calls,
)
from lapledger.plans.steps import audited, calendar_of
from lapledger.scratch import checkpoint, scratch_table
from lapledger.sources.inputs import (
    APP_USERS,
    DRIVERS,
    GRAND_PRIX,
    ORDER_ITEMS,
    TICKETS,
    Inputs,
)
from lapledger.sources.journal import Journal, find_conflicting_journals
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import (
    AUDIT_LOG,
    DRIVER_STANDINGS,
    ORDERS,
    SESSIONS,
    WRITE_CALLS,
)
from lapledger.sources.warehouse import DeferredWrite, Warehouse, Write, append, upsert

REPORTED_CALLS = ("sell_ticket", "cancel_order", "set_status", "record_result")
ALL_WRITE_CALLS = (
    *REPORTED_CALLS,
    "add_user",
    "delete_user",
    "delete_driver",
    "delete_ticket",
)


@dataclass(frozen=True)
class _CallEffects:
    """The writes, rejected calls and audit entries produced by part of a batch."""

    writes: Sequence[Write | DeferredWrite]
    refused: Sequence[DataFrame]
    entries: Sequence[DataFrame] = field(default_factory=list)


def _upsert_by_id(rows: DataFrame, updates: DataFrame) -> DataFrame:
    return rows.join(updates, "id", "left_anti").unionByName(updates)


def _ids(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(id_column).toDF("id")


class _CallBatch:
    """A staged batch of calls, with a handler for each call type."""

    def __init__(self, journal: Journal, inputs: Inputs, calls: DataFrame):
        self._journal = journal
        self._warehouse = journal.warehouse
        self._inputs = inputs
        self.entry = journal.entry(calls.to(journal.table.schema))

    def _calls(self, name: str) -> DataFrame:
        return filter_calls_by_name(self.entry.rows, name)

    def _naming(
        self, name: str, id_column: str, exported_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the validated calls of one type, and the calls to apply.

        Calls that reference no exported row get a rejection ``reason``. The calls to apply include
        any newer call for the same row, so that a late-arriving call cannot overwrite it.
        """
        calls = with_parent_exists_flag(
            self._calls(name), id_column, exported_rows, "known"
        )
        reason = when(~col("known"), f"unknown_{id_column.removesuffix('_id')}")
        validated = checkpoint(calls.withColumn("reason", reason).drop("known"))
        newer = filter_calls_by_name(self._journal.overtaking(self.entry), name)
        valid = filter_valid(validated)
        newer = newer.join(valid.select(id_column).distinct(), id_column, "left_semi")
        return validated, valid.unionByName(newer)

    def _sales(self) -> tuple[DataFrame, DataFrame]:
        """Return the validated sale requests and the resulting sales."""
        warehouse, inputs = self._warehouse, self._inputs
        requests = validate_sale_calls(
            self._calls("sell_ticket"), warehouse, inputs, inputs.users
        )
        requests = checkpoint(requests)
        first_sales = sales.first_sale_per_ticket(filter_valid(requests))
        return requests, allocate_sale_ids(
            first_sales, warehouse, read_sales_tables(warehouse)
        )

    def _refunds(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the validated cancellations, the calls to apply and the order items to refund."""
        exported_orders = distinct_keys(self._inputs.items, ["order_id"]).toDF("id")
        cancellations, to_refund = self._naming(
            "cancel_order", "order_id", exported_orders
        )
        items = self._warehouse.read(
            ORDER_ITEMS, KeyLookup(to_refund.select("order_id"))
        )
        return cancellations, to_refund, scratch_table(items)

    def _ticket_deletions(self) -> tuple[DataFrame, DataFrame]:
        lookup = KeyLookup(_ids(self._calls("delete_ticket"), "ticket_id"))
        tickets_in_range = self._inputs.tickets.filter(lookup.in_range)
        return self._naming("delete_ticket", "ticket_id", tickets_in_range)

    def on_tickets(self) -> _CallEffects:
        """Compute the effects of ticket sales, refunds and soft deletes."""
        warehouse = self._warehouse
        checks = (self._sales, self._refunds, self._ticket_deletions)
        validated = run_concurrently(warehouse.spark, lambda check: check(), checks)
        (requests, sold), (cancellations, to_refund, items), (deletions, to_delete) = (
            validated
        )

        # Fetch the affected rows once, so no step below joins against a full stored table.
        ticket_ids = union_all(
            _ids(rows, "ticket_id") for rows in (sold, items, to_delete)
        )
        affected = sales.SalesTables(
            tickets=scratch_table(warehouse.lookup(TICKETS, ticket_ids)),
            orders=warehouse.lookup(ORDERS, _ids(to_refund, "order_id")),
            items=items,
        )

        # Sales and refunds are disjoint: only tickets without order items can be sold, and only
        # those with order items can be refunded. Any ticket can be deleted.
        booked = sales.build_sale_changes(sold, affected)
        refunded = sales.refund_orders(to_refund, affected)
        updated = checkpoint(booked.tickets.unionByName(refunded.tickets))
        deleted = mutations.soft_delete(
            _upsert_by_id(affected.tickets, updated), to_delete, "ticket_id"
        )
        return _CallEffects(
            writes=[
                upsert(TICKETS, _upsert_by_id(updated, checkpoint(deleted))),
                append(ORDERS, booked.orders),
                upsert(ORDERS, refunded.orders),
                append(ORDER_ITEMS, booked.items),
                upsert(ORDER_ITEMS, refunded.items),
            ],
            refused=[
                sales.rejected_sales(requests, sold),
                rejected(cancellations),
                rejected(deletions),
            ],
            entries=[
                build_audit_entries(sold, "orders", "INSERT", "order_id"),
                build_audit_entries(
                    filter_valid(cancellations), "orders", "UPDATE", "order_id"
                ),
            ],
        )

    def on_results(self) -> _CallEffects:
        """Compute the effects of result calls on session results and standings."""
        calls = self._calls("record_result")
        inputs = self._inputs
        validated = checkpoint(
            results.validate_results(calls, inputs.drivers, calendar_of(inputs))
        )
        return _CallEffects(
            build_result_writes(self._warehouse, filter_valid(validated)),
            [rejected(validated)],
        )

    def on_sessions(self) -> _CallEffects:
        """Compute the effects of session status updates."""
        calls, to_apply = self._naming(
            "set_status", "session_id", self._inputs.sessions
        )
        sessions = self._warehouse.read(SESSIONS)
        status = col("arg_text")
        updated = mutations.update_rows(sessions, to_apply, "session_id", status=status)
        entries = build_audit_entries(
            filter_valid(calls), "sessions", "UPDATE", "session_id"
        )
        return _CallEffects([upsert(SESSIONS, updated)], [rejected(calls)], [entries])

    def on_users(self) -> _CallEffects:
        """Compute the effects of user registrations and soft deletes."""
        users = self._warehouse.read(APP_USERS)
        requests = self._calls("add_user").withColumnRenamed("arg_text", "email")
        requests = checkpoint(accounts.validate_registrations(requests, users))
        new_users = assign_ids(filter_valid(requests), ["seq"], *get_max_ids(users))
        deletions, to_delete = self._naming(
            "delete_user", "user_id", self._inputs.users
        )
        return _CallEffects(
            writes=[
                append(APP_USERS, mutations.build_insert_rows(APP_USERS, new_users)),
                upsert(APP_USERS, mutations.soft_delete(users, to_delete, "user_id")),
            ],
            refused=[rejected(requests), rejected(deletions)],
            entries=[
                build_audit_entries(new_users, "users", "INSERT"),
                build_audit_entries(
                    filter_valid(deletions), "users", "DELETE", "user_id"
                ),
            ],
        )

    def on_drivers(self) -> _CallEffects:
        """Compute the effects of driver soft deletes."""
        calls, to_delete = self._naming(
            "delete_driver", "driver_id", self._inputs.drivers
        )
        deleted = mutations.soft_delete(
            self._warehouse.read(DRIVERS), to_delete, "driver_id"
        )
        return _CallEffects([upsert(DRIVERS, deleted)], [rejected(calls)])

    def commit(self, *steps: Callable[[], _CallEffects]) -> None:
        """Run the steps concurrently, and write their effects and the batch in one commit."""
        effects = run_concurrently(self._inputs.spark, lambda step: step(), steps)
        rejections = union_all(
            rows.select("seq", "reason") for e in effects for rows in e.refused
        )
        self._warehouse.commit(
            self.entry,
            audited(
                self._warehouse, *(entries for e in effects for entries in e.entries)
            ),
            *(write for e in effects for write in e.writes),
            self._journal.quarantine(self.entry.rows.join(rejections, "seq")),
        )


def _open_database(warehouse: Warehouse, inputs: Inputs) -> Journal:
    """Seed missing warehouse tables from the exports, and return the call journal."""
    journal = Journal(warehouse, WRITE_CALLS)
    seed_writes = (
        append(table, inputs.read(table)) for table in (GRAND_PRIX, APP_USERS, DRIVERS)
    )
    warehouse.seed(
        *build_sales_seed_writes(inputs),
        append(SESSIONS, inputs.sessions),
        *seed_writes,
    )
    return journal


def replay_call_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1,
) -> DataFrame:
    """Apply all the application's write calls to one database, and return its audit log.

    Each batch's sales, refunds, results, status updates, registrations and soft deletes are
    committed together with their audit entries. Rejected calls are quarantined with a reason.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    journal = _open_database(warehouse, inputs)
    for calls in journal.pending(
        transactional_calls(inputs.calls, *ALL_WRITE_CALLS), batches
    ):
        batch = _CallBatch(journal, inputs, calls)
        batch.commit(
            batch.on_tickets,
            batch.on_results,
            batch.on_sessions,
            batch.on_users,
            batch.on_drivers,
        )
    audit_log = warehouse.read(AUDIT_LOG)
    users = warehouse.read(APP_USERS)
    user_names = users.select("id", "full_name").toDF("changed_by", "changed_by_name")
    columns = (
        "table_name",
        "row_id",
        "action",
        "changed_at",
        "changed_by",
        "changed_by_name",
    )
    return audit_log.join(user_names, "changed_by", "left").select(
        "seq", "id", *columns
    )


def live_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Apply sales, refunds, status updates and results, refreshing the five reports per batch.

    After each batch the reports are committed together, each to a table of the same name. At the
    end they are also registered as temporary views. If other jobs apply the calls in the output
    directory, this job applies none and reports on their stored data. Returns the key dashboard
    and standings metrics.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    pending = []
    if not find_conflicting_journals(warehouse, WRITE_CALLS):
        journal = _open_database(warehouse, inputs)
        pending = journal.pending(
            transactional_calls(inputs.calls, *REPORTED_CALLS), batches
        )
    reports = StoredReports(warehouse, inputs)
    for calls in pending:
        batch = _CallBatch(journal, inputs, calls)
        batch.commit(batch.on_tickets, batch.on_results, batch.on_sessions)
        dashboard = reports.publish()
    if not pending:
        dashboard = reports.publish()
    for name in REPORT_NAMES:
        warehouse.read(name).createOrReplaceTempView(name)

    metrics_by_report = {
        "dashboard": dashboard.withColumnRenamed("grand_prix_id", "row_id"),
        "standings": warehouse.read(DRIVER_STANDINGS).withColumnRenamed(
            "driver_id", "row_id"
        ),
    }
    return labelled_union(metrics_by_report, "report").select(
        *("report", "season_year", "row_id", "session_datetime", "status"),
        *("total_tickets", "sold_tickets", "total_revenue", "points"),
    )
