"""Jobs that write, export, import and query the telemetry documents uploaded by cars."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    get,
    json_object_keys,
    lit,
    when,
    year,
)

from lapledger.functions.arrays import count_where, length
from lapledger.functions.dates import to_local_date
from lapledger.functions.laps import total_seconds
from lapledger.operators import documents, sensors
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import rejected, union_all
from lapledger.operators.laps import (
    LAP_KEY,
    RUN_KEY,
    TIMING_COLUMNS,
    current_laps,
    matches_run,
)
from lapledger.plans.steps import calendar_of
from lapledger.scratch import checkpoint, scratch_table
from lapledger.sources.inputs import TELEMETRY_DOCS, Inputs
from lapledger.sources.journal import build_idempotent_append, unseen
from lapledger.sources.json_lines import export_documents, import_documents
from lapledger.sources.stored import (
    IMPORTED_DOCUMENTS,
    MERGED_DOCUMENTS,
    SENSOR_DOCUMENTS,
    quarantine_of,
)
from lapledger.sources.warehouse import Warehouse, append, replace, upsert


def write_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write uploads that have session and driver ids, and summarise the stored documents."""
    warehouse = Warehouse(spark, output_dir)
    validated = documents.validate_documents(Inputs(spark, data_dir).documents)
    warehouse.commit(
        build_idempotent_append(
            warehouse, TELEMETRY_DOCS, documents.prepare_valid_documents(validated)
        ),
        build_idempotent_append(
            warehouse, quarantine_of(TELEMETRY_DOCS), rejected(validated)
        ),
    )
    return warehouse.read(TELEMETRY_DOCS).select(
        "doc_id",
        *RUN_KEY,
        "car_setup",
        array_size("laps").alias("lap_count"),
        array_join(col("laps.lap_number").cast("array<string>"), ",").alias(
            "lap_numbers"
        ),
        total_seconds("laps", "decimal(20,3)").alias("total_seconds"),
    )


def read_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the documents through JSON Lines and summarise the imported documents.

    Each run exports into a new folder under ``exports``. Documents with an invalid setup or missing
    keys, and lines that don't match the schema, are quarantined.
    """
    warehouse = Warehouse(spark, output_dir)
    export_dir = f"{warehouse.root}/exports/{uuid.uuid4().hex}"
    invalid_setup_docs = export_documents(Inputs(spark, data_dir).documents, export_dir)
    malformed_reason = when(col("malformed_line").isNotNull(), "malformed_line")
    imported = documents.validate_documents(import_documents(spark, export_dir))
    validated = checkpoint(
        imported.withColumn("reason", coalesce(malformed_reason, "reason"))
    )
    rejected_dfs = [
        rejected(validated),
        invalid_setup_docs.withColumn("reason", lit("invalid_setup")),
    ]
    warehouse.commit(
        replace(IMPORTED_DOCUMENTS, documents.prepare_valid_documents(validated)),
        replace(quarantine_of(IMPORTED_DOCUMENTS), union_all(rejected_dfs)),
    )
    return warehouse.read(IMPORTED_DOCUMENTS).select(
        "doc_id",
        *RUN_KEY,
        "uploaded_at",
        array_size(json_object_keys("car_setup")).alias("setup_keys"),
        length("laps").alias("lap_count"),
        get("laps", 0)["lap_number"].alias("first_lap"),
        total_seconds("laps", "decimal(20,3)").alias("total_seconds"),
    )


def merge_telemetry_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each year's uploads with their own sensor fields, and read all years as one table.

    New sensors extend the table schema. Older batches are not rewritten and return null for them.
    """
    warehouse = Warehouse(spark, output_dir)
    year_col = col("batch_year")
    uploads = unseen(warehouse, SENSOR_DOCUMENTS, Inputs(spark, data_dir).documents)
    uploads = uploads.withColumn("batch_year", year(to_local_date("uploaded_at")))
    typed_uploads = scratch_table(sensors.with_typed_sensors(uploads), "batch_year")

    writes = []
    for batch_year, reported_sensors in sensors.reported_sensors(
        typed_uploads, "batch_year"
    ).items():
        missing_sensors = set(sensors.TYPED_SENSORS) - reported_sensors
        batch = typed_uploads.filter(year_col.eqNullSafe(batch_year))
        pruned_batch = sensors.drop_lap_fields(batch, "reported", *missing_sensors)
        writes.append(append(SENSOR_DOCUMENTS, pruned_batch))
    warehouse.commit(*writes)

    # Union with an empty DataFrame to add the sensor fields that no batch has reported yet.
    stored_dfs = (
        [warehouse.read(SENSOR_DOCUMENTS)] if SENSOR_DOCUMENTS in warehouse else []
    )
    laps = documents.unnest_laps(
        union_all([typed_uploads.limit(0), *stored_dfs]), "doc_id", "batch_year"
    )
    return laps.select(
        "doc_id", "lap_index", year_col, "lap_number", *sensors.TYPED_SENSORS
    )


def upsert_document_laps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the timing feed into one document per run, and count its laps by source."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    merged_uploads = documents.merge_uploads(
        warehouse.read(MERGED_DOCUMENTS), inputs.documents
    )
    warehouse.commit(upsert(MERGED_DOCUMENTS, merged_uploads))
    updated_docs = documents.merge_laps(
        warehouse.lookup(MERGED_DOCUMENTS, inputs.laps), inputs.laps
    )
    warehouse.commit(upsert(MERGED_DOCUMENTS, updated_docs))
    lap_predicates = {
        "kept": lambda lap: lap["id"].isNull(),
        "replaced": lambda lap: lap["id"].isNotNull() & lap["uploaded"],
        "added": lambda lap: ~lap["uploaded"],
        "sensor_laps": lambda lap: lap["sensors"].isNotNull(),
    }
    return warehouse.read(MERGED_DOCUMENTS).select(
        *RUN_KEY,
        "doc_id",
        *(
            count_where("laps", predicate).alias(name)
            for name, predicate in lap_predicates.items()
        ),
        total_seconds("laps", "decimal(22,4)").alias("total_seconds"),
    )


def unnest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the laps embedded in documents into rows."""
    flat_laps = documents.unnest_laps(
        Inputs(spark, data_dir).documents, "doc_id", *RUN_KEY
    )
    return flat_laps.select("doc_id", "lap_index", *LAP_KEY, *TIMING_COLUMNS)


def find_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    session_id: int | None = None,
    driver_id: int | None = None,
) -> DataFrame:
    """Return at most one document per telemetry request, optionally filtered by run."""
    inputs = Inputs(spark, data_dir)
    run_filter = matches_run(session_id, driver_id)
    requests = filter_calls_by_name(inputs.calls, "get_telemetry")
    return documents.find_documents(
        inputs.documents.filter(run_filter), requests.filter(run_filter)
    )


def reconcile_lap_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the timing feed with the uploaded laps for each run."""
    inputs = Inputs(spark, data_dir)
    return documents.reconcile_laps(current_laps(inputs.laps), inputs.documents)


def car_setup_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed settings from the free-form car setups."""
    setups = sensors.with_setup_fields(Inputs(spark, data_dir).documents)
    return setups.select("doc_id", "setup_kind", *sensors.SETUP_FIELDS)


def setup_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lap times across wing and engine settings on each track."""
    inputs = Inputs(spark, data_dir)
    return sensors.setup_pace(inputs.documents, calendar_of(inputs))


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the sensors in each session's telemetry and summarise their readings."""
    return sensors.sensor_summary(Inputs(spark, data_dir).documents)
