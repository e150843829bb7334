"""Ids, ranks and running totals over groups that are too large for one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into *slices* of
similar size, so that a large group spans several. Each slice is evaluated independently, and the
state carried between a group's slices is computed from only the last row of each.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from lapledger.functions.totals import coalesce_zero
from lapledger.operators.sizing import repartition_by_keys
from lapledger.scratch import checkpoint

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

_SLICE = "_slice"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def apply_two_phase_window(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    inside: WindowStep,
    across: WindowStep,
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Evaluate an ordered window in two phases, neither of which needs a whole group in one task.

    Args:
        inside: Adds columns over the window of a group's rows within one slice.
        across: Adds columns over the window of a group's last row in each slice. These are joined
            back to all the group's rows in that slice, and are null in its first slice.
        spread_by: Tiebreaker columns that let rows tied on ``order_by`` be split across slices.
        tasks: The number of slices. By default Spark chooses it based on data size.
    """
    group_key = struct(*group) if group else lit(0)
    window = Window.partitionBy(_SLICE, *group).orderBy(*order_by)
    partition_args = [] if tasks is None else [tasks]
    sliced = rows.repartitionByRange(*partition_args, *group, *order_by, *spread_by)
    sliced = repartition_by_keys(
        sliced.withColumn(_SLICE, spark_partition_id()), [_SLICE, *group], tasks
    )
    local_df = checkpoint(
        inside(sliced.withColumn("_next", lead(_SLICE).over(window)), window)
    )

    last_rows = local_df.filter(col("_next").isNull())
    # One row per slice. ``_next`` is always null here and is the partition key if there is no group.
    cross_slice_window = Window.partitionBy("_next", *group).orderBy(_SLICE)
    carryover = across(last_rows, cross_slice_window)
    added_columns = [
        name for name in carryover.columns if name not in last_rows.columns
    ]
    carryover = (
        carryover.withColumn("_previous", lag(_SLICE).over(cross_slice_window))
        .filter(col("_previous").isNotNull())
        .select(struct(_SLICE, group_key).alias("_target"), *added_columns)
    )
    # The broadcast has at most one row per slice: only its first group can start in an earlier one.
    joined = local_df.join(
        broadcast(carryover), struct(_SLICE, group_key) == col("_target"), "left"
    )
    return joined.drop(_SLICE, "_next", "_target")


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    spread_by: Sequence[str] = (),
    **exprs: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression."""

    def add_local_totals(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {n: F.sum(expr).over(cumulative_frame(window)) for n, expr in exprs.items()}
        )

    def add_offsets(last_rows: DataFrame, window: WindowSpec) -> DataFrame:
        return last_rows.withColumns(
            {f"_carried_{n}": F.sum(n).over(before(window)) for n in exprs}
        )

    return (
        apply_two_phase_window(
            rows, group, order_by, add_local_totals, add_offsets, spread_by
        )
        .withColumns(
            {
                name: coalesce_zero(name) + coalesce_zero(f"_carried_{name}")
                for name in exprs
            }
        )
        .drop(*(f"_carried_{name}" for name in exprs))
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return with_running_totals(rows, group, order_by, **{name: lit(1)})


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    rank_by: Sequence[str],
    *,
    descending: bool = False,
    spread_by: str,
    leader: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based rank within the group. Ties share a rank, as in SQL ``RANK``.

    Args:
        spread_by: A column that differs between tied rows.
        leader: Optional output column for the group's top-ranked value of ``rank_by[0]``.
    """
    sort_key = struct(*rank_by)

    def add_local_ranks(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "_rank": rank().over(window).cast("bigint"),
                "_rows": row_number().over(window),
                "_head": first(sort_key).over(cumulative_frame(window)),
            }
        )

    def add_offsets(last_rows: DataFrame, window: WindowSpec) -> DataFrame:
        row_offset = F.sum("_rows").over(before(window))
        continues_tie = lag(sort_key).over(window).eqNullSafe(col("_head"))
        # A slice that only continues an earlier tie can't determine where that tie started.
        starts_tie = ~col("_continues_tie") | (col("_rank") > 1)
        tie_position = when(starts_tie, coalesce_zero("_ahead") + col("_rank"))
        return (
            last_rows.withColumn("_ahead", row_offset)
            .withColumn("_continues_tie", continues_tie)
            .withColumn("_group_head", first("_head").over(cumulative_frame(window)))
            .withColumn("_tie_position", F.max(tie_position).over(before(window)))
        )

    order_by = [desc(name) if descending else asc(name) for name in rank_by]
    in_earlier_tie = col("_continues_tie") & (col("_rank") == 1)
    position = when(in_earlier_tie, col("_tie_position"))
    added_columns = [
        position.otherwise(coalesce_zero("_ahead") + col("_rank")).alias("position")
    ]
    if leader:
        added_columns.append(coalesce("_group_head", "_head")[rank_by[0]].alias(leader))
    ranked = apply_two_phase_window(
        rows, group, order_by, add_local_ranks, add_offsets, [spread_by]
    )
    return ranked.select(*rows.columns, *added_columns)


def get_max_ids(*tables: DataFrame) -> tuple[int, ...]:
    """Return the maximum ``id`` of each table, or 0 for an empty table."""
    max_ids = [coalesce_zero(table.agg(F.max("id")).scalar()) for table in tables]
    return tuple(
        tables[0].sparkSession.range(1, numPartitions=1).select(*max_ids).first()
    )


def assign_ids(
    rows: DataFrame, order_by: Sequence[str], after: int = 0, name: str = "id"
) -> DataFrame:
    """Assign sequential ids starting at ``after + 1``. ``order_by`` must have no ties.

    The ids depend only on the sort order, not on how the rows are partitioned. The result is
    checkpointed, so every table derived from it sees the same ids.
    """
    # monotonically_increasing_id has the partition id in its upper bits and a 33-bit row index below.
    indexed = checkpoint(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, 33).cast("int")
    row_index = col(name) % (1 << 33)
    sizes = dict(
        indexed.groupBy(partition_id).count().collect()
    )  # one row per partition
    preceding_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
    start_ids = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
    )
    return indexed.withColumn(
        name, F.expr(f"array({start_ids})")[partition_id] + row_index
    )
