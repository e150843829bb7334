"""Integrity checks. Parquet enforces no constraints, so each check queries for violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from lapledger.operators.frames import rejected, with_parent_exists_flag
from lapledger.scratch import checkpoint


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from ``column`` of table ``child`` to ``id`` of table ``parent``.

    ``reason`` is the rejection reason for rows that violate it.
    """

    child: str
    column: str
    parent: str
    reason: str


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint on the SQL expression ``value``, ignoring nulls, with its ``reason``."""

    value: str
    reason: str


def find_missing_values(
    df: DataFrame, id_column: str, required: Sequence[str]
) -> DataFrame:
    """Return distinct ``row_id`` and ``column_name`` pairs for nulls in required columns."""
    null_columns = array(*(when(isnull(name), name) for name in required))
    return (
        df.filter(greatest(lit(False), *(isnull(name) for name in required)))
        .select(
            col(id_column).alias("row_id"), explode(null_columns).alias("column_name")
        )
        .filter(col("column_name").isNotNull())
        .distinct()
    )


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return each duplicated row of ``keys`` as ``key_text``, with its ``occurrences`` count.

    Keys that contain a null are ignored.
    """
    return (
        keys.dropna()
        .groupBy(*keys.columns)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(concat_ws(":", *keys.columns).alias("key_text"), "occurrences")
    )


def find_orphans(children: DataFrame, fk_column: str, parents: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``missing_id`` for rows whose non-null foreign key has no parent."""
    return (
        children.select(col("id").alias("row_id"), col(fk_column).alias("missing_id"))
        .filter(col("missing_id").isNotNull())
        .join(parents.select(col("id").alias("missing_id")), "missing_id", "left_anti")
    )


def count_children(
    children: DataFrame, fk_column: str, parents: DataFrame
) -> DataFrame:
    """Return ``row_id`` and a ``children`` count for each parent that has child rows."""
    return (
        children.groupBy(col(fk_column).alias("row_id"))
        .agg(count("*").alias("children"))
        .join(parents.select(col("id").alias("row_id")), "row_id", "left_semi")
    )


def _add_rejection_reason(
    df: DataFrame, is_violation: Column, reason: str
) -> DataFrame:
    return df.withColumn("reason", coalesce("reason", when(is_violation, reason)))


def violations(
    df: DataFrame,
    parents: Mapping[ForeignKey, DataFrame],
    unique_key: UniqueKey | None = None,
) -> DataFrame:
    """Return the ``id`` and first ``reason`` of each row that violates a foreign or unique key.

    Among duplicates that pass the foreign key checks, only the lowest id is accepted.
    """
    validated = df.withColumn("reason", lit(None).cast("string"))
    for fk, parent in parents.items():
        is_orphan = col(fk.column).isNotNull() & ~col("known")
        # Checkpoint the ids into a plain table so that Spark can split the join on a skewed key.
        validated = with_parent_exists_flag(
            validated, fk.column, checkpoint(parent.select("id")), "known"
        )
        validated = _add_rejection_reason(validated, is_orphan, fk.reason).drop("known")
    if unique_key:
        value = when(isnull("reason"), expr(unique_key.value)).alias("value")
        validated = checkpoint(validated.select("id", "reason", value))
        min_ids = validated.groupBy("value").agg(F.min("id").alias("id"))
        is_duplicate = col("value").isNotNull() & ~col("keeps")
        validated = _add_rejection_reason(
            with_parent_exists_flag(validated, "id", min_ids, "keeps"),
            is_duplicate,
            unique_key.reason,
        )
    return rejected(validated).select("id", "reason")
