"""Batch validation of foreign key and unique constraints.

The key values of all constraints share one aggregation and one join, so each table is scanned once
for the counts, and skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from lapledger.operators.frames import union_all
from lapledger.scratch import scratch_table
from lapledger.sources.table import create_empty_df

_CONSTRAINT_KEY = ["table_name", "target"]
_VALUES_SCHEMA = "table_name string, target string, is_reference boolean, value string"


@dataclass(frozen=True)
class Constraint:
    """A unique or foreign key constraint on a table, defined by the SQL expressions in ``values``.

    For a foreign key, ``target`` is the table whose ``id`` is referenced; otherwise it is a label.
    Rows with a null in any key value aren't checked.
    """

    table: str
    target: str
    values: tuple[str, ...]
    is_reference: bool = False

    def lacking(self, tables: Mapping[str, DataFrame]) -> list[str]:
        """Return the names of the required tables that are missing from ``tables``."""
        required = [self.table, self.target] if self.is_reference else [self.table]
        return [name for name in required if name not in tables]


def _concat_key(*values: Column) -> Column:
    all_non_null = least(lit(True), *(value.isNotNull() for value in values))
    return when(
        all_non_null, concat_ws(":", *(value.cast("string") for value in values))
    )


def _explode_constraint_values(
    df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Explode each ``row`` into one record per applicable constraint, with its key ``value``."""
    entries = (
        struct(
            *map(lit, (constraint.table, constraint.target, constraint.is_reference)),
            _concat_key(*map(expr, constraint.values)),
        ).cast(StructType.fromDDL(_VALUES_SCHEMA))
        for constraint in constraints
    )
    exploded = df.select(struct("*").alias("row"), inline(array(*entries)))
    return exploded.filter(isnotnull("value"))


def check_constraints(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    constraints: Sequence[Constraint],
) -> tuple[DataFrame, DataFrame]:
    """Return a per-constraint summary, and each violating ``row`` as JSON with its constraint.

    The summary counts the rows ``checked`` and the ``violations``: rows with a missing parent or a
    duplicate key. Both counts are null if required tables are missing; ``lacking`` lists them.
    """
    empty_df = create_empty_df(
        spark, StructType.fromDDL(f"{_VALUES_SCHEMA}, row string")
    )
    checkable = [c for c in constraints if not c.lacking(tables)]
    values_by_table = {
        name: _explode_constraint_values(
            tables[name], [c for c in checkable if c.table == name]
        )
        for name in dict.fromkeys(c.table for c in checkable)
    }
    parent_ids = (
        tables[name].select(
            lit(name).alias("target"), _concat_key(col("id")).alias("value")
        )
        for name in dict.fromkeys(c.target for c in checkable if c.is_reference)
    )
    parents = (
        union_all([empty_df, *parent_ids])
        .groupBy("target", "value")
        .agg(lit(True).alias("found"))
    )
    key_counts = union_all(
        df.drop("row") for df in [empty_df, *values_by_table.values()]
    )
    key_counts = (
        key_counts.groupBy(*key_counts.columns)
        .count()
        .join(parents, ["target", "value"], "left")
    )
    is_violation = when(col("is_reference"), isnull("found")).otherwise(
        col("count") > 1
    )
    checked_keys = scratch_table(
        key_counts.withColumn("breaks", is_violation), "breaks"
    )

    def find_violating_rows(name: str) -> DataFrame:
        invalid_keys = checked_keys.filter(col("breaks") & (col("table_name") == name))
        rows = values_by_table[name].join(
            invalid_keys, ["target", "value"], "left_semi"
        )
        return rows.withColumn("row", to_json("row", {"timeZone": "UTC"}))

    constraints_df = spark.createDataFrame(
        [
            (c.table, c.target, ", ".join(c.lacking(tables)) or None)
            for c in constraints
        ],
        "table_name string, target string, lacking string",
    )

    def sum_counts(row_count: Column) -> Column:
        return when(F.max("lacking").isNull(), coalesce(F.sum(row_count), lit(0)))

    summary = (
        union_all([constraints_df, checked_keys])
        .groupBy(*_CONSTRAINT_KEY)
        .agg(
            sum_counts(col("count")).alias("checked"),
            sum_counts(when(col("breaks"), col("count"))).alias("violations"),
            F.max("lacking").alias("lacking"),
        )
    )
    return summary, union_all(
        [empty_df, *map(find_violating_rows, values_by_table)]
    ).drop("is_reference")
