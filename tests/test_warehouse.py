"""Tests that warehouse commits are atomic across tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from lapledger import Warehouse
from lapledger.scratch import get_shared_scratch_dir
from lapledger.sources.journal import Journal, build_batch_filters, read_from_min_value
from lapledger.sources.stored import BASKET_CALLS, SALE_CALLS
from lapledger.sources.table import Table
from lapledger.sources.warehouse import append, replace, upsert
from tests.support.compare import rows
from tests.support.tables import create_df

NOTES = Table("notes", "id bigint, text string")
OTHER = Table("other", "id bigint")


def _folder_count(warehouse: Warehouse) -> int:
    return len({Path(file).parent for file in warehouse.read(NOTES).inputFiles()})


@pytest.fixture
def notes(spark):
    return lambda *values: create_df(spark, NOTES.columns, values)


@pytest.fixture
def warehouse(spark, output_dir, notes):
    seeded_warehouse = Warehouse(spark, output_dir)
    seeded_warehouse.commit(
        append(NOTES, notes((1, "a"), (2, "b"))), counters={"steps": 1}
    )
    return seeded_warehouse


def test_new_reader_sees_committed_tables_and_counters(spark, warehouse):
    reopened = Warehouse(spark, warehouse.root)
    assert rows(reopened.read("notes")) == [(1, "a"), (2, "b")]
    assert (reopened.counter("steps"), reopened.counter("others")) == (1, 0)
    assert OTHER not in reopened and rows(reopened.read(OTHER)) == []


def test_failed_write_aborts_entire_commit(spark, warehouse, notes):
    failing_df = spark.range(3).select(
        raise_error("no disk").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="no disk"):
        warehouse.commit(
            replace(NOTES, notes()), append(OTHER, failing_df), counters={"steps": 2}
        )
    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert rows(reader.read(NOTES)) == [(1, "a"), (2, "b")]
        assert OTHER not in reader and reader.counter("steps") == 1


def test_commit_from_stale_writer_is_rejected(spark, warehouse, notes):
    Warehouse(spark, warehouse.root).commit(append(NOTES, notes((3, "c"))))
    with pytest.raises(FileExistsError):
        warehouse.commit(replace(NOTES, notes()))
    assert Warehouse(spark, warehouse.root).read(NOTES).count() == 3


def test_reads_use_snapshot_isolation(warehouse, notes):
    snapshot = warehouse.read(NOTES)
    warehouse.commit(replace(NOTES, notes((9, "z"))))
    assert rows(snapshot) == [(1, "a"), (2, "b")]


def test_upserts_and_deletes_apply_before_and_after_compaction(warehouse, notes):
    warehouse.commit(
        upsert(NOTES, notes((2, None), (3, "c")), removed=notes((1, None)))
    )
    warehouse.commit(upsert(NOTES, notes((4, "d")), removed=notes((3, None))))
    assert rows(warehouse.read(NOTES)) == [(2, None), (4, "d")]

    warehouse.commit(upsert(NOTES, notes((3, "back"))))
    assert rows(warehouse.read(NOTES)) == [(2, None), (3, "back"), (4, "d")]
    assert rows(warehouse.lookup(NOTES, notes((1, None), (3, None)))) == [(3, "back")]
    assert _folder_count(warehouse) == 4

    warehouse.compact(NOTES)
    assert rows(warehouse.read(NOTES)) == [(2, None), (3, "back"), (4, "d")]
    assert _folder_count(warehouse) == 1


def test_commit_does_not_rewrite_existing_folders(warehouse, notes):
    warehouse.commit(
        *(append(NOTES, notes((note_id, None))) for note_id in range(3, 14))
    )
    assert rows(warehouse.read(NOTES), "id") == [(note_id,) for note_id in range(1, 14)]
    assert _folder_count(warehouse) == 12


def test_read_from_min_value_scans_only_journal_tail(spark, warehouse, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    warehouse.commit(append(OTHER, spark.range(0, 10_000, numPartitions=10)))
    journal_tail = read_from_min_value(
        warehouse, OTHER, spark.range(9_990, 10_010), "id"
    )
    assert len(journal_tail.collect()) == 10
    scan = journal_tail._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 1000


def test_seed_skips_existing_table(warehouse, notes):
    warehouse.seed(append(NOTES, notes((3, "c"))))
    assert warehouse.read(NOTES).count() == 2


def test_append_requires_all_declared_columns(spark):
    with pytest.raises(ValueError, match="lack text"):
        append(NOTES, spark.range(1))


def test_jobs_that_apply_same_calls_cannot_share_warehouse(spark, warehouse):
    warehouse.commit(append(SALE_CALLS, spark.range(1).toDF("seq")))
    with pytest.raises(ValueError, match="sale_calls"):
        Journal(warehouse, BASKET_CALLS)


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_batches_are_consecutive_and_complete(spark, batches):
    keys = [-5, 0, 0, 7, 2**62, 2**62 + 1, 2**63 - 1]
    df = create_df(spark, "seq bigint", [(key,) for key in keys])
    batch_rows = [
        rows(df.filter(condition))
        for condition in build_batch_filters(df, "seq", batches)
    ]
    assert [key for batch in batch_rows for (key,) in batch] == keys
    assert min(batches, 2) <= len(batch_rows) <= batches


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert Warehouse(spark).root.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
