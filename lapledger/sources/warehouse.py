"""A directory of Parquet tables with atomic multi-table commits.

Rows are always staged in a new directory under ``tables/`` and become visible to readers only when
a versioned manifest in ``commits/`` lists that directory. A job that fails partway through
therefore leaves the previous snapshot intact, and no data is ever overwritten or deleted.
"""

import copy
import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lapledger.operators.skew import last_per_key
from lapledger.parallel import run_concurrently
from lapledger.scratch import new_scratch_path
from lapledger.sources.files import Location
from lapledger.sources.layout import KeyLookup
from lapledger.sources.table import Table, create_empty_df

_REMOVED, _COMMIT = "_removed", "_commit"


@dataclass(frozen=True)
class Write:
    """A pending write to a table. ``folder`` is set once its rows have been staged."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "replace", "upsert"]
    folder: str | None = None


# A write that triggers Spark jobs when built. A commit builds it concurrently with its other writes.
DeferredWrite = Callable[[], Write]


def append(table: Table, rows: DataFrame) -> Write:
    """Build a write that appends ``rows``, whose keys must be new."""
    return Write(table, table.conform(rows), "append")


def replace(table: Table, rows: DataFrame) -> Write:
    """Build a write that replaces the table's contents with ``rows``."""
    return Write(table, table.conform(rows), "replace")


def upsert(table: Table, rows: DataFrame, removed: DataFrame | None = None) -> Write:
    """Build a write that upserts ``rows`` by key and deletes the keys in ``removed``.

    Only the changes are written, as a merge-on-read patch, so the cost scales with the batch
    rather than the table. Upserts in the same commit must not share a key.
    """
    patch_df = table.conform(rows).withColumn(_REMOVED, lit(False))
    if removed is not None:
        tombstones_df = removed.select(*table.key).withColumn(_REMOVED, lit(True))
        patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
    return Write(table, patch_df, "upsert")


@dataclass
class _TableManifest:
    """A table's schema, key and directories. Patches override base parts and earlier commits' patches."""

    schema: dict
    key: list[str]
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)


class Warehouse:
    """The tables under ``root``, or in a new scratch directory, as of the latest commit.

    Designed for a single writer. If another writer commits first, the commit raises
    ``FileExistsError`` and has no effect. ``written`` tracks the tables this instance has written.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self.written: set[Table] = set()
        self._version = 0
        self._counters: dict[str, int] = {}
        self._tables: dict[str, _TableManifest] = {}
        if latest_commit := Location(spark, f"{self.root}/commits").last_match(
            "*.json"
        ):
            snapshot = json.loads(
                Location(spark, f"{self.root}/commits/{latest_commit}").read_text()
            )
            self._version = snapshot["version"]
            self._counters = snapshot["counters"]
            self._tables = {
                name: _TableManifest(**entry)
                for name, entry in snapshot["tables"].items()
            }

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def table_names(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return sorted(self._tables)

    def counter(self, name: str) -> int:
        """Return the last committed value of a counter, or 0 if it was never set."""
        return self._counters.get(name, 0)

    def folders(self, table: Table) -> list[str]:
        """Return a table's active data directories, relative to ``root``."""
        manifest = self._tables.get(table.name)
        return [*manifest.parts, *manifest.patches] if manifest else []

    def read(
        self, table: Table | str, key_lookup: KeyLookup | None = None
    ) -> DataFrame:
        """Read a table's current rows. A declared table that was never written reads as empty.

        ``key_lookup`` filters rows before patches are merged, so excluded rows skip the join.
        """
        if isinstance(table, Table) and table not in self:
            return create_empty_df(self.spark, table.schema)
        manifest = self._tables[table.name if isinstance(table, Table) else table]
        schema = StructType.fromJson(manifest.schema)
        apply_filter = key_lookup or (lambda rows: rows)
        base_df = apply_filter(self._scan(schema, *manifest.parts))
        if not manifest.patches:
            return base_df
        patch_schema = (
            StructType.fromJson(manifest.schema)
            .add(_REMOVED, "boolean")
            .add(_COMMIT, "long")
        )
        latest_df = patches_df = self._scan(patch_schema, *manifest.patches)
        # A patch may change any non-key column and must still override the old row, so only
        # filters on key columns can be pushed down to the patches.
        can_push_down = key_lookup is None or set(key_lookup.columns) <= set(
            manifest.key
        )
        if can_push_down:
            latest_df = patches_df = apply_filter(patches_df)
        if len(manifest.patches) > 1:
            latest_df = last_per_key(patches_df, manifest.key, _COMMIT)
        if not can_push_down:
            latest_df = apply_filter(latest_df)
        unchanged_df = base_df.join(patches_df, manifest.key, "left_anti")
        return latest_df.filter(f"NOT {_REMOVED}").to(schema).unionByName(unchanged_df)

    def lookup(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the current rows that match ``rows`` on all the key columns present in ``rows``."""
        keys_df = rows.select(*(name for name in table.key if name in rows.columns))
        return self.read(table, KeyLookup(keys_df) if table in self else None)

    def stage(self, write: Write | DeferredWrite) -> Write:
        """Write the rows without committing them. The returned write reads from the staged files."""
        if callable(write):
            write = write()
        if write.folder:
            return write
        folder = f"tables/{write.table.name}/{uuid.uuid4().hex}"
        df, sort_by = write.rows, write.table.sort_by
        output_df = df.sortWithinPartitions(*sort_by) if sort_by else df
        if write.mode == "upsert":
            output_df = output_df.withColumn(
                _COMMIT, lit(self._version + 1).cast("bigint")
            )
        output_df.write.parquet(f"{self.root}/{folder}")
        return dataclasses.replace(
            write, rows=self._scan(df.schema, folder), folder=folder
        )

    def commit(
        self, *writes: Write | DeferredWrite, counters: Mapping[str, int] | None = None
    ) -> None:
        """Stage the writes concurrently, then commit them and the counters atomically."""
        tables = copy.deepcopy(self._tables)
        for write in run_concurrently(self.spark, self.stage, writes):
            tables[write.table.name] = self._listed(write, tables.get(write.table.name))
            self.written.add(write.table)
        version = self._version + 1
        counters = {**self._counters, **(counters or {})}
        manifests = {
            name: dataclasses.asdict(manifest) for name, manifest in tables.items()
        }
        snapshot_json = json.dumps(
            {"version": version, "counters": counters, "tables": manifests}
        )
        Location(self.spark, f"{self.root}/commits/{version:012d}.json").publish_text(
            snapshot_json
        )
        self._version, self._counters, self._tables = version, counters, tables

    def seed(self, *writes: Write) -> None:
        """Load initial rows into new tables. Existing tables are left unchanged."""
        if initial_writes := [write for write in writes if write.table not in self]:
            self.commit(*initial_writes)

    def compact(self, table: Table) -> None:
        """Rewrite a table into one directory, range-partitioned by key and with patches merged."""
        self.commit(replace(table, self.read(table).repartitionByRange(*table.key)))

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _listed(self, write: Write, manifest: _TableManifest | None) -> _TableManifest:
        df = write.rows.drop(_REMOVED)
        if manifest is None or write.mode == "replace":
            manifest = _TableManifest(df.schema.jsonValue(), list(write.table.key))
        elif df.schema.jsonValue() != manifest.schema:
            old_schema_df = self._scan(StructType.fromJson(manifest.schema))
            manifest.schema = old_schema_df.unionByName(
                df, allowMissingColumns=True
            ).schema.jsonValue()
        (manifest.patches if write.mode == "upsert" else manifest.parts).append(
            write.folder
        )
        return manifest
