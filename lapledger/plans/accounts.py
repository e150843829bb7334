"""Jobs for account registration and lookup, and for soft-deleting users, drivers and tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from lapledger.operators import accounts, mutations
from lapledger.operators.audit import build_audit_entries
from lapledger.operators.calls import filter_calls_by_name, deletion_calls
from lapledger.operators.frames import filter_valid, labelled_union, rejected, union_all
from lapledger.operators.ordering import assign_ids, get_max_ids
from lapledger.plans.steps import audited
from lapledger.scratch import checkpoint
from lapledger.sources.inputs import APP_USERS, DRIVERS, TICKETS, Inputs
from lapledger.sources.journal import Journal
from lapledger.sources.stored import DELETION_CALLS, REGISTRATIONS
from lapledger.sources.warehouse import Warehouse, append, upsert

# Tables that support soft deletes, each mapped to its human-readable label column.
SOFT_DELETED = {APP_USERS: "email", DRIVERS: "full_name", TICKETS: "seat_section"}


def users_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account for each ``find_user`` call by case-insensitive email match."""
    inputs = Inputs(spark, data_dir)
    requests = filter_calls_by_name(inputs.calls, "find_user").distinct()
    return accounts.lookup_users_by_email(
        inputs.users, requests.withColumnRenamed("arg_text", "asked")
    )


def user_role_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user's roles with the time each was first assigned."""
    users = Inputs(spark, data_dir).users.withColumnRenamed("id", "user_id")
    return accounts.with_roles(users, "user_id", "email", "full_name", "is_active")


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users, drivers and tickets that aren't soft-deleted."""
    inputs = Inputs(spark, data_dir)
    active_by_table = {
        table.name: mutations.active_rows(inputs.read(table)).select(
            col("id").alias("row_id"), col(label_column).alias("label"), "updated_at"
        )
        for table, label_column in SOFT_DELETED.items()
    }
    return labelled_union(active_by_table, "table_name")


def register_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 1
) -> DataFrame:
    """Create an account for every new email and return the outcome of each request."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(append(APP_USERS, inputs.users))
    journal = Journal(warehouse, REGISTRATIONS)
    requests = filter_calls_by_name(inputs.calls, "add_user").withColumnRenamed(
        "arg_text", "email"
    )
    for batch in journal.pending(requests, batches):
        users = warehouse.read(APP_USERS)
        validated = checkpoint(accounts.validate_registrations(batch, users))
        new_users = assign_ids(
            filter_valid(validated), ["seq"], after=get_max_ids(users)[0]
        )
        warehouse.commit(
            append(REGISTRATIONS, union_all([new_users, rejected(validated)])),
            append(APP_USERS, mutations.build_insert_rows(APP_USERS, new_users)),
            audited(warehouse, build_audit_entries(new_users, "users", "INSERT")),
            journal.quarantine(rejected(validated)),
        )
    user_details = warehouse.read(APP_USERS).select("id", "is_active", "created_at")
    registrations = warehouse.read(REGISTRATIONS)
    return union_all(
        [filter_valid(registrations).join(user_details, "id"), rejected(registrations)]
    ).select(
        "seq",
        "email",
        coalesce("reason", lit("added")).alias("outcome"),
        col("id").alias("user_id"),
        "is_active",
        "created_at",
    )


def soft_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Soft-delete users, drivers and tickets, then return all rows marked as deleted.

    The rows remain in their tables. Only user deletions are audited.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.seed(*(append(table, inputs.read(table)) for table in SOFT_DELETED))
    journal = Journal(warehouse, DELETION_CALLS)
    calls = deletion_calls(inputs.calls, *(table.name for table in SOFT_DELETED))
    entry = journal.entry(journal.unseen(calls))
    recent_calls = journal.with_overtaking(entry, "table_name", "row_id")

    upserts = []
    for table in SOFT_DELETED:
        table_calls = recent_calls.filter(col("table_name") == table.name)
        deleted = mutations.soft_delete(warehouse.read(table), table_calls, "row_id")
        upserts.append(upsert(table, deleted))
    user_calls = entry.rows.filter(col("table_name") == APP_USERS.name)
    matched_calls = mutations.matching_calls(
        warehouse.read(APP_USERS), user_calls, "row_id"
    )
    audit_entries = build_audit_entries(matched_calls, "users", "DELETE", "row_id")
    warehouse.commit(entry, *upserts, audited(warehouse, audit_entries))

    deleted_by_table = {
        table.name: warehouse.read(table)
        .filter(col("deleted_at").isNotNull())
        .select(col("id").alias("row_id"), "deleted_at", "deleted_by")
        for table in SOFT_DELETED
    }
    join_keys = ["table_name", "row_id"]
    call_counts = (
        warehouse.read(journal.table).groupBy(*join_keys).agg(count("*").alias("calls"))
    )
    return (
        labelled_union(deleted_by_table, "table_name")
        .join(call_counts, join_keys, "left")
        .fillna(0, ["calls"])
    )
