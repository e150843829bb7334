"""Normalize the officials and roles nested in the exports into separate tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.functions.auditing import SYSTEM_USER_ID
from lapledger.operators.accounts import with_roles
from lapledger.operators.calendar import extract_officials, with_officials
from lapledger.operators.frames import labelled_union
from lapledger.operators.mutations import with_call_metadata, build_insert_rows
from lapledger.operators.ordering import assign_ids, get_max_ids
from lapledger.plans.steps import DEFAULT_RUN_TIME
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import build_idempotent_append, unseen
from lapledger.sources.stored import OFFICIALS, ROLES, SESSION_OFFICIALS, USER_ROLES
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, Write, append


def _build_official_writes(warehouse: Warehouse, sessions: DataFrame) -> list[Write]:
    assignments = with_officials(
        sessions.withColumnRenamed("id", "session_id"), "session_id"
    )
    links = assignments.withColumnRenamed("session_role", "role")
    return [
        build_idempotent_append(
            warehouse,
            OFFICIALS,
            build_insert_rows(OFFICIALS, extract_officials(assignments)),
        ),
        build_idempotent_append(warehouse, SESSION_OFFICIALS, links),
    ]


def _build_role_writes(
    warehouse: Warehouse, users: DataFrame, now: datetime
) -> list[Write]:
    grants = with_roles(users, "id").toDF("user_id", "name", "assigned_at")
    existing_roles = warehouse.read(ROLES)
    new_names = unseen(warehouse, ROLES, grants.select("name").distinct())
    new_roles = assign_ids(
        with_call_metadata(new_names, SYSTEM_USER_ID, now),
        ["name"],
        *get_max_ids(existing_roles),
    )
    roles_write = warehouse.stage(append(ROLES, build_insert_rows(ROLES, new_roles)))
    roles = existing_roles.union(roles_write.rows).withColumnRenamed("id", "role_id")
    return [
        roles_write,
        build_idempotent_append(warehouse, USER_ROLES, grants.join(roles, "name")),
    ]


def _link_counts(
    warehouse: Warehouse, table: Table, label: str, bridge_table: Table
) -> DataFrame:
    link_counts = (
        warehouse.read(bridge_table)
        .groupBy(col(bridge_table.key[-1]).alias("id"))
        .count()
    )
    labelled_counts = (
        warehouse.read(table).join(link_counts, "id").select("id", label, "count")
    )
    return labelled_counts.toDF("row_id", "label", "links")


def load_directory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write officials, roles and their session and user bridge tables, and return link counts.

    New roles are assigned ids in name order. Existing rows keep their ids and values.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.commit(
        *_build_official_writes(warehouse, inputs.sessions),
        *_build_role_writes(warehouse, inputs.users, now),
    )
    counts_by_table = {
        OFFICIALS.name: _link_counts(
            warehouse, OFFICIALS, "full_name", SESSION_OFFICIALS
        ),
        ROLES.name: _link_counts(warehouse, ROLES, "name", USER_ROLES),
    }
    return labelled_union(counts_by_table, "table_name")
