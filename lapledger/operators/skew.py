"""Joins and per-key deduplication that stay parallel on skewed data.

Adaptive query execution (AQE) splits a skewed join when both sides come directly from a shuffle, as
with a fact table and a plain dimension. It can't when one side is an aggregate or another join on
the same key, or when the skew is on the nullable side of an outer join. This module covers those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lapledger.operators.sizing import (
    SHARES,
    find_hot_keys,
    repartition_by_keys,
    join_in_tasks,
    estimate_num_partitions,
)
from lapledger.scratch import scratch_table

SALT_COLUMN = "_salt"
# One salt per bit of a long. Salted sides come directly from a shuffle, so AQE can split a salt
# bucket further if 1/64 of a key is still too large for one task.
NUM_SALTS = 64
# Number of consecutive key values kept together in a shuffle so that their rows compress well.
BLOCK_LENGTH = 10_000

_USED_SALTS_COLUMN = "_used_salts"
_MATCHED_COLUMN = "_matched"
_BLOCK_COLUMN = "_block"


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add :data:`SALT_COLUMN` by hashing a column that varies within a key. Stable on retries."""
    return df.withColumn(SALT_COLUMN, pmod(F.hash(spread_by), lit(NUM_SALTS)))


def _used_salts() -> Column:
    return bit_or(expr(f"shiftleft(1L, {SALT_COLUMN})")).alias(_USED_SALTS_COLUMN)


def _explode_used_salts(df: DataFrame) -> DataFrame:
    # Fast path: most keys have a single salt, given by the position of the only set bit.
    single_salt = when(
        bit_count(_USED_SALTS_COLUMN) == 1, array(length(F.bin(_USED_SALTS_COLUMN)) - 1)
    )
    all_salts = sequence(lit(0), lit(NUM_SALTS - 1))
    used_salts = single_salt.otherwise(
        F.filter(all_salts, lambda salt: bit_get(_USED_SALTS_COLUMN, salt) == 1)
    )
    return df.withColumn(SALT_COLUMN, explode(used_salts)).drop(_USED_SALTS_COLUMN)


def salted_aggregate(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and replicate each result for every salt that the key uses."""
    return _explode_used_salts(salted.groupBy(*keys).agg(*aggregates, _used_salts()))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add per-key aggregates to every row, like a window but without forcing a key into one task.

    Rows with a null in their key get null aggregates.
    """
    salted = with_salt(df, spread_by)
    aggregated = salted_aggregate(salted, keys, *aggregates)
    return salted.join(aggregated, [*keys, SALT_COLUMN], "left").drop(SALT_COLUMN)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join in which ``left`` may have hot keys.

    Each ``right`` row is replicated only to the salts its key uses in ``left``, so a rare key costs
    one copy and there are never more copies than matches. ``tasks`` sets the number of partitions.
    """
    salted = with_salt(left, spread_by)
    salt_masks = salted.groupBy(*keys).agg(_used_salts())
    matched_right = repartition_by_keys(right, keys, tasks).join(
        repartition_by_keys(salt_masks, keys, tasks), list(keys)
    )
    replicated = repartition_by_keys(
        _explode_used_salts(matched_right), [*keys, SALT_COLUMN], tasks
    )
    return (
        repartition_by_keys(salted, [*keys, SALT_COLUMN], tasks)
        .join(replicated, [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def filter_by_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df``, which is unique by key, to ``other``, which may have duplicate keys."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the distinct non-null keys, for filtering a large, skewed table with a join.

    Materializing gives Spark accurate size statistics. Below the broadcast threshold, the large
    table isn't shuffled at all; above it, AQE splits the hot keys.
    """
    return scratch_table(df.select(*keys).dropna().distinct())


def skewed_left_join(
    parents: DataFrame, children: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Left join with bounded task sizes, even when one parent has most of the children.

    A hot key's children are salted and its parent is replicated per salt. Parents are read once.
    """
    tasks = tasks or estimate_num_partitions(parents, children)
    children = children.filter(isnotnull(key))
    hot_keys = find_hot_keys(children, [key])
    num_splits = coalesce(SHARES, lit(1))
    salted_children = children.join(hot_keys, key, "left").select(
        *children.columns,
        pmod(xxhash64(*children.columns), num_splits).alias(SALT_COLUMN),
        lit(True).alias(_MATCHED_COLUMN),
    )
    # Parents with a null key never match, so they can go to any partition.
    null_key_salt = when(isnull(key), array(xxhash64(*parents.columns)))
    salts = null_key_salt.otherwise(sequence(lit(0), num_splits - 1))
    replicated_parents = parents.join(hot_keys, key, "left").withColumn(
        SALT_COLUMN, explode(salts)
    )
    joined = join_in_tasks(
        replicated_parents, salted_children, [key, SALT_COLUMN], "left", tasks
    )
    # A hot key always has children, so drop the unmatched rows from its empty salt buckets.
    return joined.filter(col(_MATCHED_COLUMN) | isnull(SHARES)).drop(
        SALT_COLUMN, SHARES, _MATCHED_COLUMN
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, using map-side aggregation.

    Rows with the same key and ``order_by`` value must be exact duplicates.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(min_by(name, order_by).alias(name) for name in value_columns)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key; see :func:`first_per_key`."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(max_by(name, order_by).alias(name) for name in value_columns)
    )


def last_per_high_cardinality_key(
    df: DataFrame, keys: Sequence[str], order_by: str, tasks: int
) -> DataFrame:
    """Apply :func:`last_per_key` to mostly distinct, non-null keys whose last column is numeric.

    Map-side aggregation of such keys would hold a whole input split in memory for no benefit. Only
    key ranges that are skewed by duplicates or corrections are pre-aggregated.
    """
    block_keys = [*keys[:-1], _BLOCK_COLUMN]
    with_block = df.withColumn(_BLOCK_COLUMN, floor(col(keys[-1]) / BLOCK_LENGTH))
    hot_blocks = find_hot_keys(with_block, block_keys)
    pre_aggregated = last_per_key(
        with_block.join(hot_blocks, block_keys, "left_semi"),
        [*keys, _BLOCK_COLUMN],
        order_by,
    )
    balanced = with_block.join(hot_blocks, block_keys, "left_anti").unionByName(
        pre_aggregated
    )
    return last_per_key(
        repartition_by_keys(balanced, block_keys, tasks),
        [*keys, _BLOCK_COLUMN],
        order_by,
    ).drop(_BLOCK_COLUMN)
