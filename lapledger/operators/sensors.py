"""Semi-structured telemetry: car setups and sensor readings, both stored as JSON strings."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    map_keys,
    transform,
    try_divide,
    when,
)

from lapledger.functions import json_values as js
from lapledger.functions.arrays import let
from lapledger.functions.laps import lap_time
from lapledger.operators.calendar import sessions_with_attributes
from lapledger.operators.documents import first_documents
from lapledger.operators.laps import RUN_KEY

# The settings that teams usually send, as column name -> (JSON path, type converter).
SETUP_FIELDS = {
    "wing": ("$.wing", js.as_number),
    "engine": ("$.engine", js.as_string),
    "brake_bias": ("$.brake_bias", js.as_number),
    "front_height": ("$.ride_height.front", js.as_number),
    "rear_height": ("$.ride_height.rear", js.as_number),
}

TYPED_SENSORS = ("speed", "rpm", "tyre_temp", "fuel")


def _array_sum(numbers: Column | str) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def with_setup_fields(
    documents: DataFrame, fields: Mapping[str, tuple[str, Callable]] = SETUP_FIELDS
) -> DataFrame:
    """Add ``setup_kind`` and typed setup columns. Missing or wrongly typed settings are null."""
    setup = col("setup")
    kind = (
        when(col("car_setup").isNull(), "missing")
        .when(setup.isNull(), "invalid")
        .when(js.is_object(setup), "object")
        .otherwise("other")
    )
    values = {
        name: convert(js.value_at(setup, path))
        for name, (path, convert) in fields.items()
    }
    parsed = documents.withColumn("setup", js.parse_json("car_setup"))
    return parsed.withColumns({"setup_kind": kind, **values}).drop("setup")


def setup_pace(documents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate lap times by track, wing and engine setting, pre-aggregating before any shuffle."""
    runs = documents.withColumn(
        "times", array_compact(transform("laps", lap_time))
    ).select(
        *RUN_KEY,
        "doc_id",
        "car_setup",
        array_size("times").alias("timed_laps"),
        array_min("times").alias("best_time"),
        _array_sum("times").alias("total_time"),
    )
    return (
        first_documents(with_setup_fields(runs))
        .filter(
            (col("timed_laps") > 0)
            & col("wing").isNotNull()
            & col("engine").isNotNull()
        )
        .join(sessions_with_attributes(calendar, "track_id"), "session_id")
        .groupBy("track_id", "wing", "engine")
        .agg(
            count("*").alias("runs"),
            F.sum("timed_laps").alias("timed_laps"),
            F.min("best_time").cast("decimal(9,3)").alias("best_time"),
            (F.sum("total_time") / F.sum("timed_laps")).alias("mean_time"),
        )
    )


def explode_sensor_readings(laps: DataFrame, *columns: str) -> DataFrame:
    """Explode ``sensors`` to one row per lap and sensor, with ``columns`` and a ``numbers`` array.

    A sensor reports either one number or an array of them. Other values yield an empty array.
    """
    sensors = explode_outer(js.members(js.parse_json("sensors"))).alias(
        "sensor", "value"
    )
    numbers = array_compact(transform(js.as_array(col("value")), js.as_number))
    # explode_outer stops the optimizer from inferring a non-empty filter that reparses the JSON.
    return (
        laps.filter(col("sensors").isNotNull())
        .select(*columns, sensors)
        .filter(col("sensor").isNotNull())
        .select(*columns, "sensor", numbers.alias("numbers"))
    )


def sensor_summary(documents: DataFrame) -> DataFrame:
    """Compute summary statistics per session for every sensor found in the documents."""
    laps = documents.select("session_id", explode("laps.sensors").alias("sensors"))
    reading_count = F.sum(array_size("numbers"))
    return (
        explode_sensor_readings(laps, "session_id")
        .groupBy("session_id", "sensor")
        .agg(
            count("*").alias("laps"),
            reading_count.alias("readings"),
            F.min(array_min("numbers")).alias("min_value"),
            F.max(array_max("numbers")).alias("max_value"),
            try_divide(F.sum(_array_sum("numbers")), reading_count).alias("mean_value"),
        )
    )


def with_typed_sensors(
    documents: DataFrame, names: Sequence[str] = TYPED_SENSORS
) -> DataFrame:
    """Add a numeric field per named sensor to each lap, plus ``reported`` listing those present."""

    def with_sensor_fields(lap: Column, values: Column) -> Column:
        lap = lap.withField(
            "reported", array_intersect(map_keys(values), lit(list(names)))
        )
        for name in names:
            lap = lap.withField(name, js.as_number(values[name]))
        return lap

    def parse_lap_sensors(lap: Column) -> Column:
        values = js.members(js.parse_json(lap["sensors"]))
        return let(values, lambda parsed: with_sensor_fields(lap, parsed))

    return documents.withColumn("laps", transform("laps", parse_lap_sensors))


def reported_sensors(
    typed_documents: DataFrame, batch_col: str
) -> dict[object, set[str]]:
    """Collect the reported sensors per value of ``batch_col``, a low-cardinality key like year."""
    names = array_distinct(flatten(array_compact("laps.reported")))
    batch_sensors = typed_documents.select(
        batch_col, explode_outer(names).alias("sensor")
    )
    rows = batch_sensors.groupBy(batch_col).agg(collect_set("sensor")).collect()
    return {value: set(sensors) for value, sensors in rows}


def drop_lap_fields(documents: DataFrame, *names: str) -> DataFrame:
    """Drop the named fields from every lap struct in the documents."""
    return documents.withColumn(
        "laps", transform("laps", lambda lap: lap.dropFields(*names))
    )
