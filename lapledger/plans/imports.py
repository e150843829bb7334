"""Ingest telemetry documents from JSON Lines files produced by external systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    try_parse_json,
)

from lapledger.functions.arrays import length
from lapledger.functions.json_values import as_string, value_at
from lapledger.functions.laps import total_seconds
from lapledger.operators.document_lines import parse_document_lines
from lapledger.operators.documents import prepare_valid_documents
from lapledger.operators.frames import rejected, union_all
from lapledger.operators.laps import RUN_KEY
from lapledger.operators.ordering import assign_ids, get_max_ids
from lapledger.scratch import checkpoint
from lapledger.sources.inputs import TELEMETRY_DOCS
from lapledger.sources.journal import Journal
from lapledger.sources.stored import DOCUMENT_ORIGINS, LOADED_FILES, REJECTED_LINES
from lapledger.sources.warehouse import Warehouse, append

FILES_PER_COMMIT = 1000


def _commit_files(warehouse: Warehouse, folder: str, files: list[str]) -> None:
    spark = warehouse.spark
    file_path = col("_metadata.file_path")
    lines = (
        spark.read.text(folder, recursiveFileLookup=True)
        .filter(file_path.isin(files))
        .select(
            file_path.alias("file"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            col("value").alias("line"),
        )
    )
    validated = checkpoint(parse_document_lines(lines))
    max_id = get_max_ids(
        warehouse.read(TELEMETRY_DOCS).withColumnRenamed("doc_id", "id")
    )[0]
    valid_docs = prepare_valid_documents(validated).drop("line")
    new_docs = assign_ids(valid_docs, ["file", "place"], max_id, "doc_id")
    warehouse.commit(
        append(TELEMETRY_DOCS, new_docs.to(TELEMETRY_DOCS.schema)),
        append(DOCUMENT_ORIGINS, new_docs),
        append(REJECTED_LINES, rejected(validated)),
        append(LOADED_FILES, spark.range(1).select(explode(lit(files)).alias("file"))),
    )


def import_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append documents from JSON Lines files and report the outcome of every line.

    For this job, ``data_dir`` is the JSON Lines folder. Documents get new ids in file and line
    order. Invalid lines are quarantined with their raw text and source file. Files are tracked by
    path and loaded once, so later runs ingest only new files.
    """
    warehouse = Warehouse(spark, output_dir)
    folder = str(data_dir)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    source_files = listing.select(col("_metadata.file_path").alias("file"))
    new_files = Journal(warehouse, LOADED_FILES).unseen(source_files)
    files = sorted(row.file for row in new_files.collect())
    for start in range(0, len(files), FILES_PER_COMMIT):
        _commit_files(warehouse, folder, files[start : start + FILES_PER_COMMIT])

    imported_docs = warehouse.read(TELEMETRY_DOCS).join(
        warehouse.read(DOCUMENT_ORIGINS), "doc_id", "semi"
    )
    imported_summary = imported_docs.select(
        lit("stored").alias("outcome"),
        *RUN_KEY,
        as_string(value_at(try_parse_json("car_setup"), "$.engine")).alias("engine"),
        length("laps").alias("lap_count"),
        total_seconds("laps", "decimal(20,3)").alias("total_seconds"),
    )
    rejected_summary = warehouse.read(REJECTED_LINES).select(
        col("reason").alias("outcome")
    )
    return union_all([imported_summary, rejected_summary])
