"""Validate the inputs against the data model's constraints and restore a clean copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit, lower

from lapledger.operators import integrity
from lapledger.operators.calls import (
    DELETE_CALLS_BY_TABLE,
    filter_calls_by_name,
    deletion_calls,
)
from lapledger.operators.frames import labelled_union, union_all
from lapledger.operators.integrity import ForeignKey, UniqueKey
from lapledger.parallel import run_concurrently
from lapledger.scratch import scratch_table
from lapledger.sources.inputs import INPUT_TABLES, Inputs
from lapledger.sources.stored import quarantine_of
from lapledger.sources.warehouse import Warehouse, replace

# The foreign keys on app_calls apply only to record_result calls.
FOREIGN_KEYS = (
    ForeignKey("race_sessions", "grand_prix_id", "grand_prix", "missing_round"),
    ForeignKey("tickets", "session_id", "race_sessions", "missing_session"),
    ForeignKey("tickets", "price_tier_id", "price_tiers", "missing_tier"),
    ForeignKey("order_items", "ticket_id", "tickets", "missing_ticket"),
    ForeignKey("order_items", "user_id", "app_users", "missing_user"),
    ForeignKey("app_calls", "session_id", "race_sessions", "missing_session"),
    ForeignKey("app_calls", "driver_id", "drivers", "missing_driver"),
)

# Unique constraints enforced during a restore, by table.
UNIQUE_KEYS = {
    "app_users": UniqueKey("lower(email)", "duplicate_email"),
    "order_items": UniqueKey("ticket_id", "duplicate_ticket"),
}

# In dependency order: parent tables come before their children.
RESTORED = (
    "grand_prix",
    "price_tiers",
    "app_users",
    "race_sessions",
    "tickets",
    "order_items",
)


def _rows(inputs: Inputs, name: str) -> DataFrame:
    """Read a table keyed by ``id``. For ``app_calls``, return distinct ``record_result`` calls."""
    if name == "app_calls":
        return (
            filter_calls_by_name(inputs.calls, "record_result")
            .withColumnRenamed("seq", "id")
            .distinct()
        )
    return inputs.read(INPUT_TABLES[name])


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with missing required values, including fields nested in arrays."""
    inputs = Inputs(spark, data_dir)
    score_updates = inputs.score_events.filter(col("op").isin("set", "incr"))
    officials = inputs.sessions.select("id", inline("officials"))
    grants = inputs.users.select("id", inline("user_roles"))
    checks = {
        "lap_times": (inputs.laps, "id", ["session_id", "driver_id", "lap_number"]),
        "telemetry_docs": (inputs.documents, "doc_id", ["session_id", "driver_id"]),
        "race_sessions": (officials, "id", ["official_id"]),
        "app_users": (grants, "id", ["role_name"]),
        "score_events": (score_updates, "seq", ["member_name", "amount"]),
    }
    violations = {
        name: integrity.find_missing_values(*check) for name, check in checks.items()
    }
    return labelled_union(violations, "table_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values that violate a primary key or unique constraint."""
    inputs = Inputs(spark, data_dir)
    keys = {
        "lap_id": inputs.laps.select("id"),
        "user_email": inputs.users.select(lower("email").alias("email")),
        "item_ticket": inputs.items.select("ticket_id"),
        "user_role": inputs.users.select("id", explode("user_roles.role_name")),
        "session_official": inputs.sessions.select(
            "id", explode("officials.official_id")
        ),
    }
    violations = {
        name: integrity.find_duplicate_keys(values) for name, values in keys.items()
    }
    return labelled_union(violations, "constraint_name")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching parent row."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        integrity.find_orphans(
            _rows(inputs, fk.child), fk.column, _rows(inputs, fk.parent)
        ).select(
            lit(fk.child).alias("table_name"),
            "row_id",
            lit(fk.column).alias("column_name"),
            lit(fk.parent).alias("parent_table"),
            "missing_id",
        )
        for fk in FOREIGN_KEYS
    )


def check_delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delete targets that can't be hard-deleted because child rows still reference them."""
    inputs = Inputs(spark, data_dir)

    def find_blocked_deletes(fk: ForeignKey) -> DataFrame:
        delete_ids = deletion_calls(inputs.calls, fk.parent).select(
            col("row_id").alias("id")
        )
        candidates = _rows(inputs, fk.parent).join(
            delete_ids.distinct(), "id", "left_semi"
        )
        return integrity.count_children(
            _rows(inputs, fk.child), fk.column, candidates
        ).select(
            lit(fk.parent).alias("table_name"),
            "row_id",
            lit(fk.child).alias("child_table"),
            "children",
        )

    return union_all(
        find_blocked_deletes(fk)
        for fk in FOREIGN_KEYS
        if fk.parent in DELETE_CALLS_BY_TABLE
    )


def restore_with_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the exports, quarantine rows that violate key constraints, and return the violations.

    Quarantining a parent cascades to its children. The checks read only key columns. Full rows are
    then split by joining to the violations, which Spark broadcasts when they are small enough.
    """
    inputs = Inputs(spark, data_dir, strict=True)
    warehouse = Warehouse(spark, output_dir)
    exports = dict(
        zip(
            RESTORED,
            run_concurrently(spark, lambda name: _rows(inputs, name), RESTORED),
        )
    )
    valid_by_table = {}
    violations_by_table = {}
    writes = []
    for name, df in exports.items():
        table = INPUT_TABLES[name]
        parents = {
            fk: valid_by_table[fk.parent] for fk in FOREIGN_KEYS if fk.child == name
        }
        valid_by_table[name] = df
        if parents or name in UNIQUE_KEYS:
            violations = scratch_table(
                integrity.violations(df, parents, UNIQUE_KEYS.get(name))
            )
            violations_by_table[name] = violations.withColumnRenamed("id", "row_id")
            valid_by_table[name] = df.join(violations, "id", "left_anti")
            writes.append(replace(quarantine_of(table), df.join(violations, "id")))
        writes.append(replace(table, valid_by_table[name]))
    warehouse.commit(*writes)
    return labelled_union(violations_by_table, "table_name")
