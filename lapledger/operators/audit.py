"""The audit log and its reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    max_by,
    trunc,
)

from lapledger.functions.auditing import user_id_or_system, audit_row_id
from lapledger.functions.dates import to_local_date, hour_start

AUDITED_TABLES = ("orders", "sessions", "users")
ACTIONS = ("INSERT", "UPDATE", "DELETE")

RECENT_ENTRIES = 50
MAX_RECENT_ENTRIES = 10_000


def audit_entries(row_changes: DataFrame) -> DataFrame:
    """Build one entry per change to an audited table, without assigning ids or deduplicating."""
    is_audited = col("table_name").isin(*AUDITED_TABLES) & col("change_action").isin(
        *ACTIONS
    )
    return row_changes.filter(is_audited).select(
        "seq",
        "table_name",
        audit_row_id("new_id", "old_id").alias("row_id"),
        col("change_action").alias("action"),
        "changed_at",
        user_id_or_system("changed_by").alias("changed_by"),
    )


def build_audit_entries(
    calls: DataFrame, table_name: str, action: str, id_column: str = "id"
) -> DataFrame:
    """Build one entry per call that applied ``action`` to a table row, without assigning ids."""
    return calls.select(
        "seq",
        lit(table_name).alias("table_name"),
        col(id_column).cast("string").alias("row_id"),
        lit(action).alias("action"),
        col("called_at").alias("changed_at"),
        user_id_or_system("actor_id").alias("changed_by"),
    )


def count_entries_per_row(log: DataFrame, table_name: str, action: str) -> DataFrame:
    """Count the log entries for a table and action per row ``id``, as ``audit_entries``."""
    return (
        log.filter((col("table_name") == table_name) & (col("action") == action))
        .groupBy(col("row_id").try_cast("bigint").alias("id"))
        .agg(count("*").alias("audit_entries"))
    )


def recent_changes(
    log: DataFrame, users: DataFrame, limit: int = RECENT_ENTRIES
) -> DataFrame:
    """Return the latest entries with the acting user's name.

    Entries are sorted by descending timestamp and id, with null timestamps first.

    The log may contain duplicates. Only its last ``limit`` non-empty hours can appear in the
    report, so older entries are filtered out before the deduplication shuffle.
    """
    if not 0 < limit <= MAX_RECENT_ENTRIES:
        raise ValueError(f"The report shows 1 to {MAX_RECENT_ENTRIES} entries.")
    newest_first = [desc_nulls_first("changed_at"), desc("id")]
    hours = log.select(hour_start("changed_at").alias("hour")).distinct()
    cutoff = (
        hours.orderBy(desc_nulls_last("hour")).limit(limit).agg(F.min("hour")).scalar()
    )
    candidates = log.filter(col("changed_at").isNull() | (col("changed_at") >= cutoff))
    latest_entries = candidates.distinct().orderBy(*newest_first).limit(limit)

    # Both broadcast sides have at most ``limit`` rows.
    user_names = users.select(
        col("id").alias("changed_by"), col("full_name").alias("changed_by_name")
    ).join(broadcast(latest_entries), "changed_by", "left_semi")
    return (
        latest_entries.join(broadcast(user_names), "changed_by", "left")
        .select("id", "table_name", "row_id", "action", "changed_at", "changed_by_name")
        .orderBy(*newest_first)
        .limit(limit)
    )


def row_history(log: DataFrame) -> DataFrame:
    """Summarize each changed row: counts by action, time range and latest change by ``seq``."""
    return (
        log.filter(col("row_id").isNotNull())
        .groupBy("table_name", "row_id")
        .agg(
            *(
                count_if(col("action") == name).alias(f"{name.lower()}s")
                for name in ACTIONS
            ),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
            max_by("action", "seq").alias("last_action"),
            max_by("changed_by", "seq").alias("last_changed_by"),
        )
    )


def actor_activity(log: DataFrame, users: DataFrame) -> DataFrame:
    """Count changes, deletions and distinct changed rows per UTC month, user and table."""
    activity = log.groupBy(
        trunc(to_local_date("changed_at"), "month").alias("month"),
        col("changed_by").alias("actor_id"),
        "table_name",
    ).agg(
        count("*").alias("changes"),
        count_if(col("action") == "DELETE").alias("deletes"),
        count_distinct("row_id").alias("rows_changed"),
    )
    user_names = users.select(col("id").alias("actor_id"), "full_name")
    return activity.join(user_names, "actor_id", "left").select(
        "month",
        "actor_id",
        "table_name",
        "full_name",
        "changes",
        "deletes",
        "rows_changed",
    )
