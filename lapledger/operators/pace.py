"""Pace analysis over the deduplicated laps from :func:`lapledger.operators.laps.current_laps`.

Windows are partitioned by bucket (the ``leg`` column), a fixed range of a run's lap numbers, so
even a runaway lap counter can't overload a task. Comparisons between drivers use two-phase windows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lag,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from lapledger.functions.laps import SECTORS
from lapledger.functions.text import normalize_label
from lapledger.functions.totals import coalesce_zero
from lapledger.operators.calendar import sessions_with_attributes
from lapledger.operators.laps import LAP_KEY, LAP_TIME_TYPE, RACE_TIME_TYPE, RUN_KEY
from lapledger.operators.ordering import before, cumulative_frame, with_rank

MOVING_MEAN_LAPS = 5
# Laps slower than this percentage of their stint's best are treated as pit or safety car laps.
RACING_PACE_PERCENT = 107
# Approximate quantiles have a relative rank error of at most 1/accuracy.
QUANTILE_ACCURACY = 1000

LAPS_PER_LEG = 10_000

_LEG = [*RUN_KEY, "leg"]


class _LapBuckets:
    """Splits the runs in ``laps`` into buckets by lap number.

    Usually all laps fall in the first bucket, which Parquet statistics make cheap to check. The
    windows then cover whole runs, and the query plan omits the carryover between buckets.
    """

    def __init__(self, laps: DataFrame):
        self._several = not laps.filter(
            ~col("lap_number").between(0, LAPS_PER_LEG - 1)
        ).isEmpty()
        self.key = _LEG if self._several else RUN_KEY
        self.inside = Window.partitionBy(*self.key).orderBy("lap_number")
        self.across = Window.partitionBy(*RUN_KEY).orderBy("leg")

    def number(self, lap_offset: int = 0) -> Column:
        """Return the bucket number for ``lap_number + lap_offset``."""
        lap_number = col("lap_number").cast("bigint") + lap_offset
        return floor(lap_number / LAPS_PER_LEG) if self._several else lit(0)

    def carry(self, rows: DataFrame, carryover: DataFrame) -> DataFrame:
        """Left join values carried over from other buckets, using shared columns as join keys."""
        join_keys = [name for name in carryover.columns if name in rows.columns]
        return rows.join(
            carryover if self._several else carryover.limit(0), join_keys, "left"
        )


def pace_chart(laps: DataFrame) -> DataFrame:
    """Return each lap's time, delta to the previous lap, moving mean and running best."""
    buckets = _LapBuckets(laps)
    lookback = MOVING_MEAN_LAPS - 1
    lap_number = col("number")
    time = col("lap_time")
    window = buckets.inside.orderBy(lap_number)
    delta = when(
        lag(lap_number).over(window) + 1 == lap_number, time - lag(time).over(window)
    )
    lap_metrics = (
        laps.withColumn("number", col("lap_number").cast("bigint"))
        # Copy each bucket's last laps into the next so that windows can look back past the boundary.
        .withColumn(
            "leg", explode(sequence(buckets.number(), buckets.number(lookback)))
        )
        .withColumns(
            {
                "delta": delta.cast(LAP_TIME_TYPE),
                "moving_mean": avg(time.cast("double")).over(
                    window.rangeBetween(-lookback, 0)
                ),
                "best_in_leg": F.min(time).over(cumulative_frame(window)),
            }
        )
        .filter(col("leg") == buckets.number())
    )
    previous_best = (
        laps.withColumn("leg", buckets.number())
        .groupBy(*_LEG)
        .agg(F.min(F.min(time)).over(before(buckets.across)).alias("best_before"))
    )
    best_so_far = least("best_in_leg", "best_before").alias("best_so_far")
    return buckets.carry(lap_metrics, previous_best).select(
        *LAP_KEY, time, "delta", "moving_mean", best_so_far
    )


def best_laps(laps: DataFrame) -> DataFrame:
    """Rank each session's drivers by fastest lap, with their gap to the leader and ideal lap."""
    best_s1, best_s2, best_s3 = (F.min(name) for name in SECTORS)
    runs = (
        laps.filter(col("lap_time").isNotNull())
        .groupBy(*RUN_KEY)
        .agg(
            F.min("lap_time").alias("best_time"),
            min_by("lap_number", struct("lap_time", "lap_number")).alias("best_lap"),
            (best_s1 + best_s2 + best_s3).cast(LAP_TIME_TYPE).alias("ideal_time"),
        )
    )
    ranked = with_rank(
        runs, ["session_id"], ["best_time"], spread_by="driver_id", leader="fastest"
    )
    gap = (col("best_time") - col("fastest")).cast(LAP_TIME_TYPE)
    return ranked.select(*runs.columns, gap.alias("gap"), "position")


def _with_elapsed_time(timed_laps: DataFrame, buckets: _LapBuckets) -> DataFrame:
    """Return each run's consecutive laps from lap 1, with the cumulative ``elapsed`` time."""
    # Without the repartition, the window could inherit a join's partitioning of one task per session.
    timed_laps = timed_laps.withColumn("leg", buckets.number()).repartition(
        *buckets.key
    )
    local_totals = timed_laps.withColumns(
        {
            "time_in_leg": F.sum("lap_time").over(cumulative_frame(buckets.inside)),
            "laps_in_leg": row_number().over(buckets.inside),
        }
    )
    offsets = timed_laps.groupBy(*_LEG).agg(
        F.sum(F.sum("lap_time")).over(before(buckets.across)).alias("time_before"),
        F.sum(count("*")).over(before(buckets.across)).alias("laps_before"),
    )
    elapsed = (coalesce_zero("time_before") + col("time_in_leg")).cast(RACE_TIME_TYPE)
    return (
        buckets.carry(local_totals, offsets)
        .filter(coalesce_zero("laps_before") + col("laps_in_leg") == col("lap_number"))
        .select(*LAP_KEY, elapsed.alias("elapsed"))
    )


def lap_positions(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each driver's position and gap to the leader after every race lap.

    A driver is ranked only until their first missing or untimed lap.
    """
    races = sessions.filter(normalize_label("session_type") == "RACE")
    timed_laps = laps.filter(
        (col("lap_number") > 0) & col("lap_time").isNotNull()
    ).join(races.select(col("id").alias("session_id")), "session_id", "left_semi")
    elapsed_times = _with_elapsed_time(timed_laps, _LapBuckets(laps))
    ranked = with_rank(
        elapsed_times,
        ["session_id", "lap_number"],
        ["elapsed"],
        spread_by="driver_id",
        leader="lead",
    )
    gap = (col("elapsed") - col("lead")).cast(RACE_TIME_TYPE)
    return ranked.select(*LAP_KEY, "elapsed", "position", gap.alias("gap"))


def _same_compound_flag(
    previous_column: str, current_column: str, window: WindowSpec
) -> Column:
    """Return 1 if the compound matches the previous row's (null-safe), otherwise 0."""
    is_same = lag(previous_column).over(window).eqNullSafe(col(current_column))
    return (is_same & (row_number().over(window) > 1)).cast("int")


def _with_stints(laps: DataFrame, buckets: _LapBuckets) -> DataFrame:
    """Add ``compound`` and a per-run ``stint`` number, from 1, that increments when it changes."""
    local_stints = (
        laps.withColumns(
            {"leg": buckets.number(), "compound": normalize_label("tyre_compound")}
        )
        .withColumn(
            "opens", 1 - _same_compound_flag("compound", "compound", buckets.inside)
        )
        .withColumn(
            "stint_in_leg", F.sum("opens").over(cumulative_frame(buckets.inside))
        )
    )
    cumulative_stints = F.sum(col("stints") - col("continued")).over(
        cumulative_frame(buckets.across)
    )
    offsets = (
        local_stints.groupBy(*_LEG)
        .agg(
            F.max("stint_in_leg").alias("stints"),
            min_by("compound", "lap_number").alias("first"),
            max_by("compound", "lap_number").alias("last"),
        )
        .withColumn("continued", _same_compound_flag("last", "first", buckets.across))
        .select(*_LEG, (cumulative_stints - col("stints")).alias("stints_before"))
    )
    stint = (coalesce_zero("stints_before") + col("stint_in_leg")).cast("int")
    return buckets.carry(local_stints, offsets).withColumn("stint", stint)


def tyre_stints(laps: DataFrame) -> DataFrame:
    """Summarize the length and pace of each stint (successive laps on one compound)."""
    return (
        _with_stints(laps, _LapBuckets(laps))
        .groupBy(*RUN_KEY, "stint", "compound")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            count("*").alias("laps"),
            F.min("lap_time").alias("best_time"),
            avg(col("lap_time").cast("double")).alias("mean_time"),
        )
    )


def _filter_racing_laps(laps: DataFrame) -> DataFrame:
    """Keep laps close to their stint's best time, adding ``stint`` and ``compound``."""
    buckets = _LapBuckets(laps)
    stint_laps = _with_stints(laps, buckets)
    stint_window = Window.partitionBy(*buckets.key, "stint")
    local_best = stint_laps.withColumn(
        "best_in_leg", F.min("lap_time").over(stint_window)
    )
    overall_best = stint_laps.groupBy(*_LEG, "stint").agg(
        F.min(F.min("lap_time"))
        .over(Window.partitionBy(*RUN_KEY, "stint"))
        .alias("best_overall")
    )
    threshold = least("best_in_leg", "best_overall") * RACING_PACE_PERCENT
    return buckets.carry(local_best, overall_best).filter(
        col("lap_time") * 100 <= threshold
    )


def tyre_wear(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate the seconds lost per lap for each track and compound, using laps at racing pace.

    The estimate is the pooled least-squares slope with a separate intercept per stint. That slope
    is a ratio of sums over stints, so the fit needs only aggregations.
    """
    time = col("lap_time").cast("double")
    lap_number = col("lap_number").cast("double")
    stints = (
        _filter_racing_laps(laps)
        .filter(col("compound").isNotNull())
        .groupBy(*RUN_KEY, "stint", "compound")
        .agg(
            count("*").alias("laps"),
            regr_sxy(time, lap_number).alias("covariation"),
            regr_sxx(time, lap_number).alias("variation"),
        )
    )
    return (
        stints.join(sessions_with_attributes(calendar, "track_id"), "session_id")
        .groupBy("track_id", "compound")
        .agg(
            count("*").alias("stints"),
            F.sum("laps").alias("laps"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("wear"),
        )
    )


def lap_quantiles(
    laps: DataFrame, calendar: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Approximate lap time percentiles per track and compound using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("lap_time", probabilities, QUANTILE_ACCURACY)
    return (
        laps.filter(col("lap_time").isNotNull())
        .join(sessions_with_attributes(calendar, "track_id"), "session_id")
        .groupBy("track_id", normalize_label("tyre_compound").alias("compound"))
        .agg(
            count("*").alias("laps"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
