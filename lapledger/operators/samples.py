"""High-rate sensor samples: one reading of one sensor, ``offset_ms`` after the start of a lap.

Operations that need a lap's samples in order are partitioned into ten-second time buckets (the
``stretch`` column) or sliced by size, so even a logger that never ends its lap cannot overload a
task. Where a function takes ``tasks``, it sets the number of partitions for its large shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from lapledger.functions.laps import SECTORS
from lapledger.functions.totals import coalesce_zero
from lapledger.operators.laps import LAP_KEY, RUN_KEY, TIMING_COLUMNS
from lapledger.operators.ordering import (
    before,
    apply_two_phase_window,
    cumulative_frame,
)
from lapledger.operators.sizing import repartition_by_keys, estimate_num_partitions
from lapledger.operators.skew import (
    last_per_key,
    last_per_high_cardinality_key,
    salted_join,
    with_group_aggregates,
)
from lapledger.scratch import checkpoint

SAMPLE_KEY = [*LAP_KEY, "sensor", "offset_ms"]

# Expected sampling period of every sensor.
PERIOD_MS = 10
FRAME_SENSORS = ("speed", "rpm", "tyre_temp")
# A speed trace is truncated at the first gap longer than this.
LONGEST_INTERVAL_MS = 1000

STRETCH_MS = 10_000

# Distances use integer units (hundredths of a km/h times milliseconds) to keep sums exact.
_UNITS_PER_METRE = 360_000


def _time_bucket(time_ms: Column) -> Column:
    return floor(time_ms / STRETCH_MS)


def _sensor_reading(sensor: str) -> Column:
    return when(col("sensor") == sensor, col("reading"))


def validate_samples(feed: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` 'missing_key' to rows with a null in any sample key column."""
    has_null_key = greatest(*(isnull(name) for name in SAMPLE_KEY))
    return feed.withColumn("reason", when(has_null_key, "missing_key"))


def latest_samples(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the latest version of each sample. A null reading is a tombstone that deletes it."""
    valid_rows = feed.dropna(subset=SAMPLE_KEY)
    latest = last_per_high_cardinality_key(
        valid_rows, SAMPLE_KEY, "id", tasks or estimate_num_partitions(feed)
    )
    return latest.filter(isnotnull("reading")).select(*SAMPLE_KEY, "reading")


def align_frames(
    samples: DataFrame, hold_ms: int, sensors: Sequence[str] = FRAME_SENSORS
) -> DataFrame:
    """Resample to a common clock with one column per sensor, omitting ticks that have no values.

    Each reading is forward-filled until the sensor's next sample, but for less than ``hold_ms``.
    """
    if hold_ms < 1:
        raise ValueError("A sample is held for at least a millisecond.")
    offset = col("offset_ms").cast("bigint")
    # Replicate a sample near the end of a bucket so that it also forward-fills into the next one.
    buckets = explode(
        sequence(_time_bucket(offset), _time_bucket(offset + hold_ms - 1))
    )
    bucketed = samples.filter(col("sensor").isin(*sensors)).withColumn(
        "stretch", buckets
    )

    window = Window.partitionBy(*LAP_KEY, "stretch", "sensor").orderBy("offset_ms")
    start = greatest(offset, col("stretch") * STRETCH_MS)
    end = least(
        lead(offset).over(window), offset + hold_ms, (col("stretch") + 1) * STRETCH_MS
    )
    fill_ranges = bucketed.repartition(*LAP_KEY, "stretch").withColumns(
        {"first_tick": ceil(start / PERIOD_MS) * PERIOD_MS, "last_ms": end - 1}
    )
    ticks = fill_ranges.filter(col("first_tick") <= col("last_ms")).withColumn(
        "tick_ms", explode(sequence("first_tick", "last_ms", lit(PERIOD_MS)))
    )
    sensor_aggs = (F.max(_sensor_reading(sensor)).alias(sensor) for sensor in sensors)
    return (
        ticks.groupBy(*LAP_KEY, "stretch", "tick_ms").agg(*sensor_aggs).drop("stretch")
    )


def sector_metrics(
    samples: DataFrame, laps: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Aggregate speed, RPM and tyre temperature per sector for current laps with a lap time."""
    timed_laps = laps.filter(isnotnull("lap_time")).select(*LAP_KEY, *TIMING_COLUMNS)
    offset = col("offset_ms")
    sector1_ms, sector2_ms, sector3_ms = (col(name) * 1000 for name in SECTORS)
    sector = (
        when(offset < sector1_ms, 1)
        .when(offset < sector1_ms + sector2_ms, 2)
        .when(offset < sector1_ms + sector2_ms + sector3_ms, 3)
    )
    bucketed = checkpoint(samples.filter(offset >= 0)).withColumn(
        "stretch", _time_bucket(offset)
    )
    return (
        salted_join(bucketed, timed_laps, LAP_KEY, spread_by="stretch", tasks=tasks)
        .withColumn("sector", sector)
        .filter(isnotnull("sector"))
        .withColumn("sector_time", get(array(*SECTORS), col("sector") - 1))
        .groupBy(*LAP_KEY, "sector", "sector_time", "tyre_compound")
        .agg(
            count("*").alias("samples"),
            F.min(_sensor_reading("speed")).alias("min_speed"),
            F.max(_sensor_reading("speed")).alias("max_speed"),
            avg(_sensor_reading("rpm").cast("double")).alias("mean_rpm"),
            F.max(_sensor_reading("tyre_temp")).alias("max_tyre_temp"),
        )
    )


def _with_distances(speeds: DataFrame, tasks: int | None) -> DataFrame:
    """Add cumulative lap distance at the previous (``earlier``) and current (``by_now``) sample."""
    scaled_speed = (col("reading") * 100).cast("long").alias("speed")
    points = speeds.withColumn(
        "point", struct(col("offset_ms").alias("at"), scaled_speed)
    )
    offset = col("point.at")
    speed = col("point.speed")

    def accumulate_within_slice(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("interval", offset - lag(offset).over(window)).withColumns(
            {
                "head": first("point").over(cumulative_frame(window)),
                "since_head": coalesce_zero(
                    F.sum(speed * col("interval")).over(cumulative_frame(window))
                ),
                "longest": F.max("interval").over(cumulative_frame(window)),
            }
        )

    # The interval of a slice's first sample begins in the previous slice.
    first_interval = col("head.at") - coalesce_zero("entered_at")
    slice_distance = col("head.speed") * first_interval + col("since_head")
    max_interval = greatest(first_interval, "longest")

    def accumulate_across_slices(
        slice_ends: DataFrame, window: WindowSpec
    ) -> DataFrame:
        return slice_ends.withColumn(
            "entered_at", lag(offset).over(window)
        ).withColumns(
            {
                "covered_before": F.sum(slice_distance).over(before(window)),
                "longest_before": F.max(max_interval).over(before(window)),
            }
        )

    traces = apply_two_phase_window(
        points,
        LAP_KEY,
        ["offset_ms"],
        accumulate_within_slice,
        accumulate_across_slices,
        tasks=tasks,
    )
    distance = coalesce_zero("covered_before") + slice_distance
    return traces.filter(
        greatest(max_interval, "longest_before") <= LONGEST_INTERVAL_MS
    ).withColumns(
        {
            "by_now": distance,
            "earlier": distance - speed * coalesce("interval", first_interval),
        }
    )


def distance_gaps(
    samples: DataFrame, spacing_m: int, tasks: int | None = None
) -> DataFrame:
    """Return each lap's time at each distance mark and its gap to the session's fastest there."""
    if spacing_m < 1:
        raise ValueError("Marks are at least a metre apart.")
    # Key-only predicates are pushed down to the scan, so other sensors are never deduplicated.
    in_trace = (col("sensor") == "speed") & (col("offset_ms") >= 0)
    speeds = samples.filter(in_trace & (col("reading") >= 0)).drop("sensor")
    spacing = spacing_m * _UNITS_PER_METRE
    prev_mark, curr_mark = (
        expr(f"{distance} DIV {spacing}") for distance in ("earlier", "by_now")
    )
    marks = sequence((prev_mark + 1) * spacing_m, curr_mark * spacing_m, lit(spacing_m))
    crossings = (
        _with_distances(speeds, tasks)
        .filter(curr_mark > prev_mark)
        .select(
            *LAP_KEY,
            explode(marks).alias("mark_m"),
            col("offset_ms").alias("reached_ms"),
            col("reading").alias("speed"),
        )
    )
    best_time = F.min("reached_ms").alias("quickest")
    by_lap = crossings.withColumn("lap", F.hash(*LAP_KEY))
    with_best_time = with_group_aggregates(
        by_lap, ["session_id", "mark_m"], best_time, spread_by="lap"
    )
    gap = col("reached_ms") - col("quickest")
    return with_best_time.select(*crossings.columns, gap.alias("gap_ms"))


def _find_sample_gaps(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``from_ms`` and ``to_ms`` for consecutive ``offsets`` at least two periods apart."""
    next_offsets = F.slice("offsets", 2, array_size("offsets"))
    offset_pairs = arrays_zip(
        col("offsets").alias("from_ms"), next_offsets.alias("to_ms")
    )
    within_buckets = buckets.select(*keys, inline(offset_pairs))
    bounds = buckets.select(
        *keys, "stretch", array_min("offsets"), array_max("offsets")
    )
    prev_end = (
        lag("last_ms")
        .over(Window.partitionBy(*keys).orderBy("stretch"))
        .alias("from_ms")
    )
    across_buckets = bounds.toDF(*keys, "stretch", "to_ms", "last_ms").select(
        *keys, prev_end, "to_ms"
    )
    interval_ms = col("to_ms").cast("bigint") - col("from_ms")
    gaps = within_buckets.unionByName(across_buckets).filter(
        interval_ms >= 2 * PERIOD_MS
    )
    return gaps.withColumn("missed", floor(interval_ms / PERIOD_MS) - 1)


def find_dropouts(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """Find gaps in each sensor's samples, flagging ``car_silent`` if no other sensor reported."""
    offsets = sort_array(collect_set("offset_ms")).alias("offsets")
    bucketed = samples.withColumn("stretch", _time_bucket(col("offset_ms")))
    by_sensor = bucketed.groupBy(*LAP_KEY, "sensor", "stretch").agg(offsets)
    by_sensor = checkpoint(repartition_by_keys(by_sensor, [*LAP_KEY, "stretch"], tasks))
    sample_offsets = by_sensor.withColumn("offset_ms", explode("offsets"))
    by_car = sample_offsets.groupBy(*LAP_KEY, "stretch").agg(offsets)
    car_gaps = checkpoint(
        _find_sample_gaps(by_car, LAP_KEY).withColumn("car_silent", lit(True))
    )
    sensor_gaps = _find_sample_gaps(by_sensor, [*LAP_KEY, "sensor"])
    joined = sensor_gaps.join(
        car_gaps, [*LAP_KEY, "from_ms", "to_ms", "missed"], "left"
    )
    return joined.select(
        *sensor_gaps.columns, isnotnull("car_silent").alias("car_silent")
    )


def merge_samples_into_documents(
    documents: DataFrame, lap_rows: DataFrame
) -> DataFrame:
    """Return each run's ``readings``: one element per lap and sensor, at any sampling rate.

    ``lap_rows`` must hold all feed rows of the affected laps. Those laps are recomputed in full,
    since a correction can't be applied incrementally to a minimum. Other laps keep their existing
    values from ``documents``.
    """
    metrics = {
        "samples": count("reading"),
        "min_reading": F.min("reading"),
        "max_reading": F.max("reading"),
        "mean_reading": try_divide(F.sum("reading").cast("double"), count("reading")),
        "last_offset_ms": F.max("read_at"),
        "last_reading": max_by("reading", "read_at"),
    }
    recomputed = (
        last_per_key(lap_rows, SAMPLE_KEY, "id")
        .withColumn("read_at", when(isnotnull("reading"), col("offset_ms")))
        .groupBy(*LAP_KEY, "sensor")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    versions = [documents.select(*RUN_KEY, inline("readings")), recomputed]
    versioned = (
        df.withColumn("version", lit(version)) for version, df in enumerate(versions)
    )
    latest = last_per_key(
        DataFrame.unionByName(*versioned), [*LAP_KEY, "sensor"], "version"
    )
    reading = when(col("samples") > 0, struct("lap_number", "sensor", *metrics))
    return latest.groupBy(*RUN_KEY).agg(
        sort_array(collect_list(reading)).alias("readings")
    )
