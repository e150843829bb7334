"""Telemetry documents: one row per run, with its laps nested in an array.

A run may be uploaded more than once. Its canonical document is the one with the lowest ``doc_id``.
Within that document, the first element for each lap number takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    inline_outer,
    isnull,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lapledger.functions.arrays import length, deduplicate_by_key
from lapledger.functions.laps import SECTORS, lap_time
from lapledger.functions.totals import add_ignore_nulls
from lapledger.operators.frames import filter_valid, union_all
from lapledger.operators.laps import (
    LAP_KEY,
    LAP_TIME_TYPE,
    RACE_TIME_TYPE,
    RUN_KEY,
    TIMING_COLUMNS,
    drop_null_key_laps,
    filter_by_run,
)
from lapledger.operators.skew import first_per_key, salted_join, filter_by_keys


def validate_documents(uploads: DataFrame) -> DataFrame:
    """Add the ``reason`` 'missing_key' to documents with a null session or driver id."""
    has_null_key = col("session_id").isNull() | col("driver_id").isNull()
    return uploads.withColumn("reason", when(has_null_key, "missing_key"))


def prepare_valid_documents(validated: DataFrame) -> DataFrame:
    """Return the valid documents, replacing null ``laps`` with an empty array."""
    return filter_valid(validated).withColumn("laps", coalesce("laps", array()))


def first_documents(documents: DataFrame) -> DataFrame:
    """Return the canonical document (lowest ``doc_id``) for each run."""
    return first_per_key(documents.dropna(subset=RUN_KEY), RUN_KEY, "doc_id")


def get_run_document(
    documents: DataFrame, session_id: int, driver_id: int
) -> DataFrame:
    """Return the canonical document for the given run, if one exists."""
    return filter_by_run(documents, session_id, driver_id).orderBy("doc_id").limit(1)


def find_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join each request to the id, setup and lap count of its run's canonical document."""
    lap_count = length("laps.lap_number").alias("lap_count")
    summaries = first_documents(
        documents.select(*RUN_KEY, "doc_id", "car_setup", lap_count)
    )
    matches = filter_by_keys(summaries, requests, RUN_KEY)
    return salted_join(
        requests.distinct(), matches, RUN_KEY, "left", spread_by="seq"
    ).select("seq", *RUN_KEY, "doc_id", "car_setup", "lap_count")


def _collect_sorted_laps(*fields: str) -> Column:
    return sort_array(collect_list(struct("lap_number", "id", *fields))).alias("laps")


def nest_laps(laps: DataFrame) -> DataFrame:
    """Group laps into one document per run, sorted by lap number and then id."""
    return laps.groupBy(*RUN_KEY).agg(_collect_sorted_laps(*TIMING_COLUMNS))


def unnest_laps(documents: DataFrame, *columns: str) -> DataFrame:
    """Explode laps into rows with ``columns``, a 1-based ``lap_index`` and the lap's fields."""
    return documents.select(*columns, posexplode("laps").alias("place", "lap")).select(
        *columns, (col("place") + 1).alias("lap_index"), "lap.*"
    )


def reconcile_laps(laps: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the laps per run that match, differ, or exist only in the flat table or the document.

    ``laps`` must be deduplicated. Sectors are compared at the documents' three decimal places.
    """
    rounded_sectors = (col(name).cast("decimal(9,3)").alias(name) for name in SECTORS)
    timing = when(
        col("lap_number").isNotNull(), struct(*rounded_sectors, "tyre_compound")
    )
    embedded_laps = (
        first_documents(documents)
        .select(
            *RUN_KEY, "doc_id", inline_outer(deduplicate_by_key("laps", "lap_number"))
        )
        .select(*LAP_KEY, "doc_id", timing.alias("embedded"))
    )
    in_flat = col("flat").isNotNull()
    in_document = col("embedded").isNotNull()
    return (
        laps.select(*LAP_KEY, timing.alias("flat"))
        .join(embedded_laps, LAP_KEY, "full")
        .groupBy(*RUN_KEY)
        .agg(
            F.max("doc_id").alias("doc_id"),
            count_if(col("flat") == col("embedded")).alias("equal_laps"),
            count_if(col("flat") != col("embedded")).alias("differing_laps"),
            count_if(in_flat & ~in_document).alias("only_flat"),
            count_if(in_document & ~in_flat).alias("only_document"),
        )
    )


def prepare_uploads_for_merge(uploads: DataFrame) -> DataFrame:
    """Convert each run's canonical upload to the schema used by :func:`merge_laps`."""

    def mark_uploaded(lap: Column) -> Column:
        return lap.withField("id", lit(None).cast("bigint")).withField(
            "uploaded", lit(True)
        )

    laps = transform(deduplicate_by_key("laps", "lap_number"), mark_uploaded)
    return first_documents(
        uploads.select(*RUN_KEY, "doc_id", "car_setup", "laps")
    ).withColumn("laps", coalesce(laps, array()))


def merge_laps(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert timing feed laps into ``documents``, returning only changed and new documents.

    An incoming lap overwrites the sectors and compound of the stored lap with the same number,
    unless the stored lap has a higher id. Sensor readings and the car setup are preserved. The
    merge is idempotent.
    """
    stored_laps = documents.select(*RUN_KEY, inline("laps")).withColumn(
        "stored_id", col("id")
    )
    # Wrap the id in a struct so that an uploaded lap's null id sorts first instead of being ignored.
    latest_timing = max_by(struct("id", *TIMING_COLUMNS), struct("id"))
    changed_runs = (
        union_all([stored_laps, drop_null_key_laps(feed)])
        .groupBy(*LAP_KEY)
        .agg(
            latest_timing.alias("timing"),
            F.max("sensors").alias("sensors"),
            (count_if("uploaded") > 0).alias("uploaded"),
            (~F.max("id").eqNullSafe(F.max("stored_id"))).alias("changed"),
        )
        .select("*", "timing.*")
        .groupBy(*RUN_KEY)
        .agg(
            _collect_sorted_laps(*TIMING_COLUMNS, "sensors", "uploaded"),
            bool_or("changed").alias("changed"),
        )
        .filter("changed")
    )
    return changed_runs.join(documents.drop("laps"), RUN_KEY, "left").select(
        *documents.columns
    )


def merge_uploads(documents: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return merged documents for runs that received their first upload or one with a lower id.

    The new upload replaces any existing one. Laps from the timing feed still take precedence.
    """
    existing_ids = documents.select(*RUN_KEY, col("doc_id").alias("standing_id"))
    candidates = prepare_uploads_for_merge(uploads).join(existing_ids, RUN_KEY, "left")
    accepted = candidates.filter(
        isnull("standing_id") | (col("doc_id") < col("standing_id"))
    )
    feed_laps = F.filter("laps", lambda lap: lap["id"].isNotNull()).alias("timed")
    joined = accepted.to(documents.schema).join(
        documents.select(*RUN_KEY, feed_laps), RUN_KEY, "left"
    )

    def key_by_lap_number(laps: Column) -> Column:
        return map_from_arrays(laps["lap_number"], laps)

    def merge_lap_fields(_: Column, uploaded_lap: Column, feed_lap: Column) -> Column:
        with_sensors = feed_lap.withField("sensors", uploaded_lap["sensors"])
        return coalesce(
            with_sensors.withField("uploaded", uploaded_lap.isNotNull()), uploaded_lap
        )

    merged = map_zip_with(
        key_by_lap_number(col("laps")),
        key_by_lap_number(col("timed")),
        merge_lap_fields,
    )
    laps = coalesce(sort_array(map_values(merged)), "laps")
    return joined.withColumn("laps", laps).drop("timed")


def run_status(documents: DataFrame) -> DataFrame:
    """Summarize each run's progress, current tyre, and best and total time over its timed laps."""
    last_lap = try_element_at("laps", lit(-1))
    total_time = aggregate(
        "times",
        lit(None).cast(RACE_TIME_TYPE),
        lambda acc, x: add_ignore_nulls(acc, x).cast(RACE_TIME_TYPE),
    )
    return documents.withColumn("times", transform("laps", lap_time)).select(
        *RUN_KEY,
        length("laps").cast("bigint").alias("lap_count"),
        last_lap["lap_number"].alias("last_lap"),
        last_lap["tyre_compound"].alias("current_tyre"),
        array_min("times").cast(LAP_TIME_TYPE).alias("best_time"),
        total_time.alias("total_time"),
    )
