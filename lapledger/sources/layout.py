"""Parquet clustering and data skipping for efficient key lookups."""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    concat_ws,
    floor,
    lit,
    octet_length,
    spark_partition_id,
)

# Maximum number of range predicates that a lookup pushes down to Parquet per key column.
RANGES_PER_COLUMN = 16
# Broadcast threshold for lookup keys. Above it, the keys and the range-filtered rows are shuffled.
BROADCAST_KEY_BYTES = 16 << 20

_BYTES_PER_KEY = 32
_SMALLEST_GAP = 0.01


def partition_by_range(rows: DataFrame, range_columns: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``range_columns`` into partitions of similar size."""
    # Break ties on the source partition ID, so even identical rows are spread across partitions.
    tagged_df = rows.withColumn("_source", spark_partition_id())
    return tagged_df.repartitionByRange(*range_columns, "_source").drop("_source")


def write_clustered(
    rows: DataFrame,
    folder: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the rows to a new directory, sorted across files, and return a DataFrame that reads it.

    Each file and row group covers a narrow range of ``sort_by``, which enables data skipping for
    filters on its leading columns. Ranges have similar row counts, so a hot key spans more files.
    """
    sort_columns = [*partition_by, *sort_by]
    sorted_df = partition_by_range(rows, sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_df.write.parquet(folder, partitionBy=[*partition_by] or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def _bucket_id(column: str, kind: str) -> Column:
    """Map a value to one of a few thousand buckets. Numeric buckets are contiguous and under 1% wide."""
    return F.hash(column) % 1024 if kind == "string" else floor(asinh(column) * 128)


def _build_range_filter(column: str, intervals: list[tuple]) -> Column:
    """Build a filter that covers all intervals with a few ranges, excluding the widest gaps."""
    merged: list[list] = []
    for low, high in sorted(intervals):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])

    def get_gap_ratio(index: int) -> float:
        """Return the gap before an interval as a fraction of the total range, or 1 for strings."""
        prev_end = merged[index - 1][1]
        start = merged[index][0]
        return (
            1
            if isinstance(start, str)
            else (start - prev_end - 1) / (merged[-1][1] - merged[0][0])
        )

    split_candidates = (
        i for i in range(1, len(merged)) if get_gap_ratio(i) >= _SMALLEST_GAP
    )
    split_indices = sorted(
        nlargest(RANGES_PER_COLUMN - 1, split_candidates, key=get_gap_ratio)
    )
    groups = (
        merged[start:end]
        for start, end in zip([0, *split_indices], [*split_indices, len(merged)])
    )
    range_filters = (
        col(column).between(group[0][0], group[-1][1]) for group in groups if group
    )
    return reduce(or_, range_filters, lit(False))


class KeyLookup:
    """Filters stored tables to a set of keys, at a cost that scales with the number of keys.

    Range predicates covering the keys are pushed down, so the scan skips other files and row
    groups. Outlier keys get their own ranges. Keys containing a null never match.
    """

    def __init__(self, keys: DataFrame):
        keys, self.columns = keys.dropna(), keys.columns
        bucket_exprs = [
            _bucket_id(*column).alias(f"cell_{i}")
            for i, column in enumerate(keys.dtypes)
        ]
        bucket_columns = [f"cell_{i}" for i in range(len(bucket_exprs))]
        size_expr = F.sum(
            octet_length(concat_ws("", *keys.columns)) + _BYTES_PER_KEY
        ).alias("size")
        min_max_exprs = (
            array(F.min(name), F.max(name)).alias(name) for name in keys.columns
        )
        grouped_keys = keys.select("*", *bucket_exprs).groupingSets(
            [[name] for name in bucket_columns], *bucket_columns
        )
        bucket_stats = grouped_keys.agg(size_expr, *min_max_exprs).collect()

        range_filters = (
            _build_range_filter(
                column,
                [
                    tuple(row[column])
                    for row in bucket_stats
                    if row[bucket_column] is not None
                ],
            )
            for column, bucket_column in zip(keys.columns, bucket_columns)
        )
        self.in_range: Column = reduce(and_, range_filters)
        can_broadcast = sum(
            row.size for row in bucket_stats
        ) <= BROADCAST_KEY_BYTES * len(bucket_columns)
        self._keys = broadcast(keys) if can_broadcast else keys.distinct()

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a lookup key."""
        matched_df = rows.filter(self.in_range).join(
            self._keys, self.columns, "left_semi"
        )
        return matched_df.select(*rows.columns)
