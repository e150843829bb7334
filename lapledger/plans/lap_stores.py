"""Write the timing feed to flat and nested stores, and purge sessions from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode_outer,
)

from lapledger.functions.laps import SECTORS, total_seconds
from lapledger.functions.totals import coalesce_zero
from lapledger.operators import documents, laps
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import (
    labelled_union,
    rejected,
    union_all,
    with_parent_exists_flag,
)
from lapledger.operators.laps import LAP_KEY, RUN_KEY, TIMING_COLUMNS
from lapledger.operators.skew import distinct_keys
from lapledger.parallel import run_concurrently
from lapledger.scratch import scratch_table
from lapledger.sources.inputs import LAP_TIMES, TELEMETRY_DOCS, Inputs
from lapledger.sources.journal import Journal, build_batch_filters, unseen
from lapledger.sources.layout import KeyLookup, partition_by_range
from lapledger.sources.stored import (
    CLUSTERED_DOCUMENTS,
    CLUSTERED_LAPS,
    LAP_DOCUMENTS,
    LAPS,
    PURGE_ACCOUNT,
    PURGE_CALLS,
    RECEIVED_LAPS,
    REJECTED_LAPS,
    RUN_TOTALS,
    TIMING_DOCUMENTS,
    quarantine_of,
)
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, Write, append, replace, upsert

_SECONDS = "decimal(20,3)"
_CLUSTERED = {LAP_TIMES: CLUSTERED_LAPS, TELEMETRY_DOCS: CLUSTERED_DOCUMENTS}


def build_lap_writes(warehouse: Warehouse, feed: DataFrame) -> list[Write]:
    """Stage writes that append valid laps and quarantine the rest unchanged. Skip existing ids."""
    validated = laps.validate_laps(feed)
    laps_by_table = {
        LAPS: laps.prepare_valid_laps(validated),
        REJECTED_LAPS: rejected(validated),
    }

    def stage_append(table: Table) -> Write:
        deduplicated = laps_by_table[table].dropDuplicates(["id"])
        return warehouse.stage(
            append(table, unseen(warehouse, table, deduplicated, among=feed))
        )

    return run_concurrently(warehouse.spark, stage_append, laps_by_table)


def append_laps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Append valid laps from the feed to the lap table and report the outcome of every lap."""
    feed = Inputs(spark, data_dir).laps
    warehouse = Warehouse(spark, output_dir)
    for batch_filter in build_batch_filters(feed, "id", batches):
        warehouse.commit(*build_lap_writes(warehouse, feed.filter(batch_filter)))
    outcome = coalesce("reason", lit("stored")).alias("outcome")
    processed_laps = union_all(
        [warehouse.read(LAPS), warehouse.read(REJECTED_LAPS).drop(*SECTORS)]
    )
    return processed_laps.select("id", outcome, *LAP_KEY, *TIMING_COLUMNS)


def nest_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one document per run with its laps and car setup, and summarise each document."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    nested_laps = documents.nest_laps(laps.drop_null_key_laps(inputs.laps).distinct())
    setups = documents.first_documents(inputs.documents).select(*RUN_KEY, "car_setup")
    warehouse.commit(
        replace(TIMING_DOCUMENTS, nested_laps.join(setups, RUN_KEY, "left"))
    )
    return warehouse.read(TIMING_DOCUMENTS).select(
        *RUN_KEY,
        "car_setup",
        array_size("laps").alias("lap_count"),
        array_join(col("laps.lap_number").cast("array<string>"), ",").alias(
            "lap_numbers"
        ),
        array_join("laps.tyre_compound", ",", "").alias("tyres"),
        total_seconds("laps", "decimal(22,4)").alias("total_seconds"),
    )


def _run_totals(warehouse: Warehouse) -> DataFrame:
    """Return each run's lap count and total time in the flat table and in the documents."""
    sector_1, sector_2, sector_3 = (coalesce_zero(name) for name in SECTORS)
    flat_totals = (
        warehouse.read(LAPS)
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("flat_laps"),
            F.sum(sector_1 + sector_2 + sector_3).alias("flat_seconds"),
        )
    )
    document_totals = warehouse.read(LAP_DOCUMENTS).select(
        *RUN_KEY,
        array_size("laps").alias("document_laps"),
        total_seconds("laps", _SECONDS).alias("document_seconds"),
    )
    return flat_totals.join(document_totals, RUN_KEY, "full")


def _write_to_both_stores(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append unprocessed laps to the flat table and upsert the documents of the affected runs."""
    journal = Journal(warehouse, RECEIVED_LAPS)
    new_laps = scratch_table(journal.unseen(feed))
    flat_write, quarantine_write = build_lap_writes(warehouse, new_laps)
    # The documents must also include laps that another job wrote to the flat table.
    existing_laps = KeyLookup(new_laps.select(*RUN_KEY).distinct())(
        warehouse.read(LAPS)
    )
    document_write = upsert(
        LAP_DOCUMENTS, documents.nest_laps(existing_laps.unionByName(flat_write.rows))
    )
    warehouse.commit(
        append(journal.table, new_laps), flat_write, quarantine_write, document_write
    )


def _record_totals_and_purge(warehouse: Warehouse, purged_sessions: DataFrame) -> None:
    """Record run totals for both stores, including previously purged runs, and purge sessions."""
    current_totals = _run_totals(warehouse)
    agg_exprs = (
        F.sum(name).alias(name)
        for name in current_totals.columns
        if name not in RUN_KEY
    )
    purged_totals = warehouse.read(RUN_TOTALS).filter("purged")
    totals = (
        union_all([current_totals, purged_totals]).groupBy(*RUN_KEY).agg(*agg_exprs)
    )
    warehouse.commit(
        replace(
            RUN_TOTALS,
            with_parent_exists_flag(
                totals, "session_id", purged_sessions.toDF("id"), "purged"
            ),
        ),
        *(
            replace(
                store, laps.exclude_sessions(warehouse.read(store), purged_sessions)
            )
            for store in (LAPS, LAP_DOCUMENTS)
        ),
    )


def telemetry_store_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write laps to the flat and document stores, record totals, then purge sessions from both.

    Both stores are always updated in one commit. Reruns process new laps and purge calls, and
    purged sessions stay purged. Returns each run's pre-purge totals and remaining row counts.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    _write_to_both_stores(warehouse, inputs.laps)
    purge_sources = [
        filter_calls_by_name(inputs.calls, "purge_session"),
        warehouse.read(RUN_TOTALS).filter("purged"),
    ]
    _record_totals_and_purge(
        warehouse, distinct_keys(union_all(purge_sources), ["session_id"])
    )

    stores = {"flat_left": LAPS, "documents_left": LAP_DOCUMENTS}
    report = warehouse.read(RUN_TOTALS).drop("purged")
    for name, store in stores.items():
        remaining_counts = (
            warehouse.read(store).groupBy(*RUN_KEY).agg(count("*").alias(name))
        )
        report = report.join(remaining_counts, RUN_KEY, "left")
    return report.fillna(0, list(stores))


def _summarize_purge(
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    purged_sessions: DataFrame,
) -> DataFrame:
    """Count removed and remaining rows per store and session. Null session ids form one group."""
    snapshots, agg_exprs = {}, []
    for name in before:
        snapshots[f"{name} before"] = before[name].select("session_id")
        snapshots[f"{name} after"] = after[name].select("session_id")
        before_count, after_count = (
            count_if(col("of") == f"{name} {phase}") for phase in ("before", "after")
        )
        agg_exprs += [
            (before_count - after_count).alias(f"{name}_removed"),
            after_count.alias(f"{name}_left"),
        ]
    summary = labelled_union(snapshots, "of").groupBy("session_id").agg(*agg_exprs)
    return with_parent_exists_flag(
        summary, "session_id", purged_sessions.toDF("id"), "purged"
    )


def _union_stored_and_new(warehouse: Warehouse, inputs: Inputs) -> dict[str, DataFrame]:
    """Union the stored raw laps and documents with the new rows from the input."""
    # Duplicate laps count, and late duplicates reuse an id, so feed rows replace stored rows by id.
    stored_only_laps = warehouse.read(LAP_TIMES).join(
        inputs.laps.select("id").distinct(), "id", "anti"
    )
    uploads = unseen(warehouse, quarantine_of(TELEMETRY_DOCS), inputs.documents)
    new_docs = unseen(warehouse, TELEMETRY_DOCS, uploads)
    return {
        "laps": stored_only_laps.unionByName(inputs.laps),
        "documents": warehouse.read(TELEMETRY_DOCS).unionByName(new_docs),
    }


def purge_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge sessions from the raw laps and documents, and report removed and remaining row counts.

    Both stores are updated atomically, so a failure can't leave a session in only one of them.
    Reruns ingest new rows, except those of any previously purged session.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, PURGE_CALLS)
    journal_write = journal.entry(
        journal.unseen(filter_calls_by_name(inputs.calls, "purge_session"))
    )
    purged_sessions = distinct_keys(
        journal_write.rows.unionByName(warehouse.read(journal.table)), ["session_id"]
    )

    stores = {"laps": LAP_TIMES, "documents": TELEMETRY_DOCS}
    before = _union_stored_and_new(warehouse, inputs)
    writes = [
        replace(stores[name], laps.exclude_sessions(before[name], purged_sessions))
        for name in stores
    ]
    staged_writes = run_concurrently(spark, warehouse.stage, writes)
    after = {name: write.rows for name, write in zip(stores, staged_writes)}
    warehouse.commit(
        journal_write,
        *staged_writes,
        replace(PURGE_ACCOUNT, _summarize_purge(before, after, purged_sessions)),
    )
    return warehouse.read(PURGE_ACCOUNT)


def _latest_run(warehouse: Warehouse) -> tuple[int | None, int | None]:
    """Return the highest ``(session_id, driver_id)`` that has both laps and a document."""
    flat_keys, document_keys = (
        warehouse.read(store).select(*RUN_KEY).dropna() for store in _CLUSTERED.values()
    )
    return flat_keys.intersect(document_keys).orderBy(*map(desc, RUN_KEY)).first() or (
        None,
        None,
    )


def lookup_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    session_id: int | None = None,
    driver_id: int | None = None,
) -> DataFrame:
    """Fetch a run's flat and document laps, defaulting to the latest run present in both stores.

    The first lookup writes both tables to the output folder, clustered by run key, so lookups read
    only the row groups that can contain the key. Use a new output folder to pick up newer rows.
    """
    if (session_id is None) != (driver_id is None):
        raise ValueError("Name both the session and the driver, or neither.")
    warehouse = Warehouse(spark, output_dir)
    if CLUSTERED_LAPS not in warehouse:
        inputs = Inputs(spark, data_dir)
        warehouse.commit(
            *(
                append(
                    store,
                    partition_by_range(inputs.read(table), [*RUN_KEY, *table.key]),
                )
                for table, store in _CLUSTERED.items()
            )
        )
    run_key = _latest_run(warehouse) if session_id is None else (session_id, driver_id)
    flat_laps = laps.filter_by_run(warehouse.read(CLUSTERED_LAPS), *run_key).distinct()
    document = documents.get_run_document(warehouse.read(CLUSTERED_DOCUMENTS), *run_key)
    document_laps = (
        document.select("*", posexplode_outer("laps").alias("place", "lap"))
        .withColumns({"id": col("doc_id"), "lap_index": col("place") + 1})
        .select("id", "lap_index", *RUN_KEY, "car_setup", "lap.*")
    )
    return labelled_union(
        {"flat": flat_laps, "document": document_laps}, "source"
    ).select(
        "source",
        col("id").alias("row_id"),
        "lap_index",
        *LAP_KEY,
        *TIMING_COLUMNS,
        "car_setup",
    )
