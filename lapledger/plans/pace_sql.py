"""DuckDB reference queries for lap lookups and pace analysis."""

from lapledger.plans.shared_sql import CALENDAR, CURRENT_LAPS

_STINT_LAPS = f"""{CURRENT_LAPS},
stint_laps AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY session_id, driver_id ORDER BY lap_number)::INTEGER AS stint
    FROM (SELECT *, lag(id) OVER run IS NULL
                    OR lag(compound) OVER run IS DISTINCT FROM compound AS opens
          FROM current_laps
          WINDOW run AS (PARTITION BY session_id, driver_id ORDER BY lap_number))
)"""

DRIVER_LAPS = """
SELECT DISTINCT seq, id AS lap_id, session_id, driver_id, lap_number, sector_1, sector_2, sector_3,
       tyre_compound
FROM app_calls JOIN lap_times USING (session_id, driver_id) WHERE call_name = 'get_laps'
"""

RACE_HISTORY = """
SELECT DISTINCT l.id AS lap_id, session_id, session_type, session_datetime, driver_id, full_name,
       lap_number, sector_1, sector_2, sector_3, tyre_compound
FROM lap_times l JOIN race_sessions s ON s.id = session_id JOIN drivers d ON d.id = driver_id
"""

DRIVER_PACE_CHART = f"""
WITH {CURRENT_LAPS}
SELECT session_id, driver_id, lap_number, lap_time,
       (lap_time - max(lap_time) OVER (run RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING))
           ::DECIMAL(12, 4) AS delta,
       avg(lap_time) OVER (run RANGE 4 PRECEDING) AS moving_mean,
       min(lap_time) OVER run AS best_so_far
FROM current_laps
WINDOW run AS (PARTITION BY session_id, driver_id ORDER BY lap_number::BIGINT)
"""

SESSION_BEST_LAPS = f"""
WITH {CURRENT_LAPS}
SELECT *, (best_time - min(best_time) OVER (PARTITION BY session_id))::DECIMAL(12, 4) AS gap,
       rank() OVER (PARTITION BY session_id ORDER BY best_time) AS position
FROM (SELECT session_id, driver_id, min(lap_time) AS best_time,
             first(lap_number ORDER BY lap_time, lap_number) AS best_lap,
             (min(sector_1) + min(sector_2) + min(sector_3))::DECIMAL(12, 4) AS ideal_time
      FROM current_laps WHERE lap_time IS NOT NULL GROUP BY session_id, driver_id)
"""

RACE_LAP_POSITIONS = f"""
WITH {CURRENT_LAPS},
progress AS (
    SELECT session_id, driver_id, lap_number, sum(lap_time) OVER run::DECIMAL(22, 4) AS elapsed
    FROM current_laps
    WHERE lap_number > 0 AND session_id IN (
        SELECT id FROM race_sessions WHERE upper(trim(session_type, ' ')) = 'RACE')
    WINDOW run AS (PARTITION BY session_id, driver_id ORDER BY lap_number)
    QUALIFY count(lap_time) OVER run = lap_number
)
SELECT *, rank() OVER field AS position, (elapsed - min(elapsed) OVER field)::DECIMAL(22, 4) AS gap
FROM progress
WINDOW field AS (PARTITION BY session_id, lap_number ORDER BY elapsed)
"""

TYRE_STINTS = f"""
WITH {_STINT_LAPS}
SELECT session_id, driver_id, stint, compound, min(lap_number) AS first_lap,
       max(lap_number) AS last_lap, count(*) AS laps, min(lap_time) AS best_time,
       avg(lap_time) AS mean_time
FROM stint_laps GROUP BY ALL
"""

TYRE_WEAR_MODEL = f"""
WITH {CALENDAR}, {_STINT_LAPS},
used AS (
    FROM stint_laps
    QUALIFY lap_time <= 1.07 * min(lap_time) OVER (PARTITION BY session_id, driver_id, stint)
),
centred AS (
    SELECT *, lap_number - avg(lap_number) OVER own AS x, lap_time - avg(lap_time) OVER own AS y
    FROM used WINDOW own AS (PARTITION BY session_id, driver_id, stint)
)
SELECT track_id, compound, count(DISTINCT (session_id, driver_id, stint)) AS stints,
       count(*) AS laps, sum(x * y) / nullif(sum(x * x), 0) AS wear
FROM centred JOIN calendar USING (session_id)
WHERE track_id IS NOT NULL AND compound IS NOT NULL
GROUP BY track_id, compound
"""
