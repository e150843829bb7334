"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. Narrow rows compress to a few bytes each, so one task can get
millions of them to sort or hash. Spark does not coalesce an explicit partition count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count

ROWS_PER_TASK = 500_000
SHARES = "_shares"


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Count every table and return enough partitions for the largest, at least one per core."""
    num_partitions = max(table.count() for table in tables) // ROWS_PER_TASK + 1
    return max(num_partitions, tables[0].sparkSession.sparkContext.defaultParallelism)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by key into ``tasks`` partitions. None defers to the next operator's shuffle."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def join_in_tasks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Sort-merge join two large tables in at least ``tasks`` tasks.

    The merge hint prevents either side from being broadcast just because its files are small.
    """
    hinted_right = repartition_by_keys(right, keys, tasks).hint("merge")
    return repartition_by_keys(left, keys, tasks).join(hinted_right, list(keys), how)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with too many rows for one task, and the splits each needs in :data:`SHARES`.

    There are fewer hot keys than tasks, so the result is broadcast.
    """
    num_splits = ceil(count("*") / ROWS_PER_TASK).alias(SHARES)
    return broadcast(rows.groupBy(*keys).agg(num_splits).filter(col(SHARES) > 1))
