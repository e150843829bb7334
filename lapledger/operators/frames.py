"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from lapledger.scratch import checkpoint


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def roll_up(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several named levels, listed finest first, and label each row with ``level``.

    The input is read once, so the aggregates must be able to merge their own results. Unlike
    ``DataFrame.rollup``, a level without keys returns one row even if the input is empty.
    """
    base_agg = checkpoint(df.groupBy(*next(iter(levels.values()))).agg(*aggregates))
    totals = {
        name: base_agg.groupBy(*keys).agg(*aggregates) for name, keys in levels.items()
    }
    return labelled_union(totals, "level")


def with_parent_exists_flag(
    df: DataFrame, fk_column: str, parents: DataFrame, flag: str
) -> DataFrame:
    """Add ``flag``, true where ``fk_column`` matches a parent ``id``. Parent ids must be unique."""
    parent_ids = parents.select(col("id").alias(fk_column), lit(True).alias(flag))
    return df.join(parent_ids, fk_column, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, dropping the ``reason`` column."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection ``reason``."""
    return validated.filter(col("reason").isNotNull())
