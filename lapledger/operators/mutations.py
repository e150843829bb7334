"""Bulk inserts, updates and soft deletes.

Each change is attributed to a call, which supplies its timestamp in ``called_at`` and its author
in ``actor_id``. Updates return only the affected rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lapledger.functions.auditing import user_id_or_system
from lapledger.operators.skew import last_per_key, salted_join
from lapledger.sources.table import Table


def with_call_metadata(rows: DataFrame, actor: int, now: datetime) -> DataFrame:
    """Add an actor and a timestamp to changes that don't originate from a call in the feed."""
    return rows.withColumns(
        {"seq": lit(None).cast("bigint"), "called_at": lit(now), "actor_id": lit(actor)}
    )


def build_insert_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Conform new rows to a table's schema, filling in defaults.

    Missing columns use the table default if there is one. Otherwise ``created_at`` is set to the
    call timestamp and the rest to null. Explicit nulls are preserved.
    """
    missing_columns = set(table.schema.names) - set(rows.columns)
    defaults = {"created_at": col("called_at"), **table.defaults}
    fill_values = {
        name: lit(value) for name, value in defaults.items() if name in missing_columns
    }
    return rows.withColumns(fill_values).to(table.schema)


def apply_updates(rows: DataFrame, **values: Column) -> DataFrame:
    """Set the given columns and update the audit columns, even if the values are unchanged."""
    audit_columns = {
        "updated_at": col("called_at"),
        "updated_by": user_id_or_system("actor_id"),
    }
    return rows.withColumns({**values, **audit_columns})


def with_last_call(table: DataFrame, calls: DataFrame, id_column: str) -> DataFrame:
    """Inner join each row to the latest call that references it in ``id_column``."""
    latest_calls = last_per_key(calls, [id_column], "seq").withColumnRenamed(
        id_column, "id"
    )
    return table.join(latest_calls, "id")


def matching_calls(table: DataFrame, calls: DataFrame, id_column: str) -> DataFrame:
    """Return the calls whose ``id_column`` references an existing row."""
    ids = table.select(col("id").alias(id_column))
    return salted_join(calls, ids, [id_column], "left_semi", spread_by="seq")


def update_rows(
    table: DataFrame, calls: DataFrame, id_column: str, **values: Column
) -> DataFrame:
    """Update the referenced rows with ``values``, which may use columns of their latest call."""
    return apply_updates(with_last_call(table, calls, id_column), **values).to(
        table.schema
    )


def soft_delete(table: DataFrame, calls: DataFrame, id_column: str) -> DataFrame:
    """Mark the referenced rows as deleted by their latest call, leaving other columns unchanged."""
    audit_columns = {
        "deleted_at": col("called_at"),
        "deleted_by": user_id_or_system("actor_id"),
    }
    return (
        with_last_call(table, calls, id_column)
        .withColumns(audit_columns)
        .to(table.schema)
    )


def active_rows(table: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return table.filter(col("deleted_at").isNull())
