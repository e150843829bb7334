"""DuckDB reference queries for the sensor analysis jobs."""

from lapledger.plans.shared_sql import CURRENT_LAPS, CURRENT_SAMPLES

_LAP_KEY = "session_id, driver_id, lap_number"

ALIGN_SENSOR_FRAMES = f"""
WITH {CURRENT_SAMPLES},
held AS (
    SELECT *,
           unnest(range(ceil(offset_ms / 10)::BIGINT * 10, offset_ms::BIGINT + 100, 10)) AS tick_ms
    FROM samples WHERE sensor IN ('speed', 'rpm', 'tyre_temp')
)
SELECT {_LAP_KEY}, tick_ms,
       arg_max(reading, offset_ms) FILTER (sensor = 'speed') AS speed,
       arg_max(reading, offset_ms) FILTER (sensor = 'rpm') AS rpm,
       arg_max(reading, offset_ms) FILTER (sensor = 'tyre_temp') AS tyre_temp
FROM held GROUP BY ALL
"""

SECTOR_TELEMETRY = f"""
WITH {CURRENT_SAMPLES}, {CURRENT_LAPS},
sectors AS (
    SELECT {_LAP_KEY}, tyre_compound, unnest([1, 2, 3]) AS sector,
           unnest([sector_1, sector_2, sector_3]) AS sector_time,
           unnest([0, sector_1, lap_time - sector_3])::DECIMAL(18, 4) AS begins
    FROM current_laps WHERE lap_time IS NOT NULL
)
SELECT {_LAP_KEY}, sector, sector_time, tyre_compound, count(*) AS samples,
       min(reading) FILTER (sensor = 'speed') AS min_speed,
       max(reading) FILTER (sensor = 'speed') AS max_speed,
       avg(reading) FILTER (sensor = 'rpm') AS mean_rpm,
       max(reading) FILTER (sensor = 'tyre_temp') AS max_tyre_temp
FROM sectors JOIN samples USING ({_LAP_KEY})
WHERE offset_ms >= begins * 1000 AND offset_ms < (begins + sector_time) * 1000
GROUP BY ALL
"""

LAP_DISTANCE_GAPS = f"""
WITH {CURRENT_SAMPLES},
steps AS (
    SELECT *, (reading::DECIMAL(18, 2) * 100)::BIGINT AS hundredths,
           offset_ms - lag(offset_ms, 1, 0) OVER (PARTITION BY {_LAP_KEY} ORDER BY offset_ms) AS step_ms
    FROM samples WHERE sensor = 'speed' AND offset_ms >= 0 AND reading >= 0
),
trace AS (
    SELECT *, (sum(hundredths * step_ms) OVER lap)::BIGINT AS covered FROM steps
    WINDOW lap AS (PARTITION BY {_LAP_KEY} ORDER BY offset_ms) QUALIFY max(step_ms) OVER lap <= 1000
),
marks AS (
    SELECT {_LAP_KEY},
           50 * unnest(generate_series((covered - hundredths * step_ms) // (50 * 360000) + 1,
                                       covered // (50 * 360000))) AS mark_m,
           offset_ms AS reached_ms, reading AS speed
    FROM trace
)
SELECT *, reached_ms - min(reached_ms) OVER (PARTITION BY session_id, mark_m) AS gap_ms FROM marks
"""

SENSOR_DROPOUTS = f"""
WITH {CURRENT_SAMPLES},
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY {_LAP_KEY} ORDER BY offset_ms) AS instant FROM samples
)
SELECT {_LAP_KEY}, sensor, lag(offset_ms) OVER own AS from_ms, offset_ms AS to_ms,
       (to_ms::BIGINT - from_ms) // 10 - 1 AS missed,
       instant - lag(instant) OVER own = 1 AS car_silent
FROM numbered WINDOW own AS (PARTITION BY {_LAP_KEY}, sensor ORDER BY offset_ms) QUALIFY missed > 0
"""
