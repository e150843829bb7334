"""Exactly-once processing of rows from an at-least-once feed."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from lapledger.operators.skew import salted_join
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import CONFLICTING_JOURNALS, quarantine_of
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, Write, append


def build_batch_filters(df: DataFrame, column: str, num_batches: int) -> list[Column]:
    """Build filters for at most ``num_batches`` contiguous ``column`` ranges of similar row count."""
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    if num_batches == 1:
        return [] if df.isEmpty() else [lit(True)]
    quantiles = df.agg(
        percentile_approx(column, [i / num_batches for i in range(num_batches)])
    ).first()[0]
    if quantiles is None:
        return []
    lower_bound_filters = [
        lit(True),
        *(col(column) >= bound for bound in sorted(set(quantiles))[1:]),
        lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(lower_bound_filters)
    ]


def read_from_min_value(
    warehouse: Warehouse, table: Table, df: DataFrame, column: str
) -> DataFrame:
    """Read the stored rows whose ``column`` is at least its minimum value in ``df``.

    Feeds are append-only, so Parquet statistics let the scan skip most historical data.
    """
    return warehouse.read(table).filter(col(column) >= df.agg(F.min(column)).scalar())


def unseen(
    warehouse: Warehouse, table: Table, df: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet in the table, scanning only nearby key ranges.

    ``among`` is an optional, cheaper source for those ranges. It must contain every key in ``df``.
    """
    if table not in warehouse:
        return df
    range_filter = KeyLookup(
        (df if among is None else among).select(table.key[0])
    ).in_range
    return df.join(
        warehouse.read(table).filter(range_filter), [*table.key], "left_anti"
    )


def build_idempotent_append(warehouse: Warehouse, table: Table, df: DataFrame) -> Write:
    """Build an append that skips existing keys. ``df`` must already be deduplicated."""
    return append(table, unseen(warehouse, table, df))


def find_conflicting_journals(warehouse: Warehouse, journal: Table) -> list[str]:
    """Return the names of other journals in the warehouse that consume the same call types."""
    conflicts = {
        other
        for group in CONFLICTING_JOURNALS
        if journal in group
        for other in group - {journal}
    }
    return sorted(table.name for table in conflicts if table in warehouse)


class Journal:
    """Tracks the feed rows that a job has processed.

    A batch is journaled in the same commit as its output. After a restart, the rows missing from
    the journal are exactly those left to process, including late-arriving rows.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        if conflicts := find_conflicting_journals(warehouse, table):
            raise ValueError(
                f"Another job applies these calls in {warehouse.root} (see its table {conflicts[0]}). "
                "Use a different output folder."
            )
        self.warehouse = warehouse
        self.table = table
        (self.key,) = table.key

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the unprocessed rows, deduplicated by key."""
        # Deduplicate first, so duplicates are reduced before the shuffle, which the join then reuses.
        return unseen(
            self.warehouse, self.table, df.dropDuplicates([self.key]), among=df
        )

    def pending(self, df: DataFrame, num_batches: int) -> list[DataFrame]:
        """Return the unprocessed rows, deduplicated and split into batches in key order."""
        backlog_df = unseen(self.warehouse, self.table, df)
        deduplicated_df = self.unseen(df)
        return [
            deduplicated_df.filter(batch_filter)
            for batch_filter in build_batch_filters(backlog_df, self.key, num_batches)
        ]

    def entry(self, batch_df: DataFrame) -> Write:
        """Stage a batch. Derive its output from the entry's ``rows`` and commit both together."""
        return self.warehouse.stage(append(self.table, batch_df))

    def overtaking(self, entry: Write) -> DataFrame:
        """Return already processed rows that are later in log order than the batch's earliest row."""
        if self.table not in self.warehouse:
            return entry.rows.limit(0)
        return read_from_min_value(self.warehouse, self.table, entry.rows, self.key)

    def with_overtaking(self, entry: Write, *join_keys: str) -> DataFrame:
        """Union the batch with the :meth:`overtaking` rows that match it on ``join_keys``.

        Under last-write-wins, replaying these rows stops a late call from overwriting a newer one.
        """
        if self.table not in self.warehouse:
            return entry.rows
        batch_keys_df = entry.rows.select(*join_keys).distinct()
        newer_df = salted_join(
            self.overtaking(entry),
            batch_keys_df,
            join_keys,
            "left_semi",
            spread_by=self.key,
        )
        return entry.rows.unionByName(newer_df)

    def quarantine(self, rejected_df: DataFrame) -> Write:
        """Build an append of rejected rows, with their ``reason``, to the quarantine table."""
        return append(quarantine_of(self.table), rejected_df)
