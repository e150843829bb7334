"""DuckDB reference queries for the championship jobs."""

from lapledger.plans.shared_sql import RESULTS, VALID_RESULT_CALLS

_WINS = "count(*) FILTER (finish_position = 1)"

_RUNNING_STANDINGS = f"""running AS (
    SELECT season_year, driver_id, sum(points)::BIGINT AS points,
           CASE WHEN count(finish_position) = count(*) THEN {_WINS} END AS wins, count(*) AS calls
    FROM valid_calls GROUP BY season_year, driver_id
)"""

_TEAMMATE_PAIRS = """meetings AS (
    SELECT a.season_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
           a.finish_position AS place_a, b.finish_position AS place_b
    FROM results a JOIN results b USING (session_id, constructor_id)
    WHERE a.driver_id <> b.driver_id AND a.finish_position > 0 AND b.finish_position > 0
)"""

RECORD_RACE_RESULTS = f"""
WITH {RESULTS}
SELECT session_id, driver_id, season_year, constructor_id, finish_position, points, calls
FROM results
"""

ACCUMULATE_STANDINGS = f"""
WITH {VALID_RESULT_CALLS}, {_RUNNING_STANDINGS}
SELECT season_year, driver_id, points, wins FROM running
"""

DRIVER_STANDINGS_FULL = f"""
WITH {VALID_RESULT_CALLS}, {_RUNNING_STANDINGS}
SELECT season_year AS year, full_name, points, wins FROM running JOIN drivers ON id = driver_id
"""

STANDINGS_DRIFT = f"""
WITH {RESULTS}, {_RUNNING_STANDINGS},
rebuilt AS (
    SELECT season_year, driver_id, sum(points)::BIGINT AS true_points, {_WINS} AS true_wins,
           count(*) AS results
    FROM results GROUP BY ALL
)
SELECT season_year, driver_id, points AS kept_points, wins AS kept_wins, true_points, true_wins,
       calls - results AS corrections
FROM running JOIN rebuilt USING (season_year, driver_id)
WHERE points <> true_points OR wins IS DISTINCT FROM true_wins
"""

REBUILD_DRIVER_STANDINGS = f"""
WITH {RESULTS}
SELECT *, rank() OVER (PARTITION BY season_year ORDER BY points DESC, wins DESC) AS position
FROM (SELECT season_year, driver_id, count(*) AS results, sum(points)::BIGINT AS points,
             {_WINS} AS wins
      FROM results GROUP BY ALL)
"""

CONSTRUCTOR_STANDINGS = f"""
WITH {RESULTS}
SELECT season_year, constructor_id, sum(points)::BIGINT AS points, {_WINS} AS wins
FROM results WHERE constructor_id IS NOT NULL
GROUP BY ALL
"""

CHAMPIONSHIP_PROGRESSION = f"""
WITH {RESULTS},
totals AS (
    SELECT n.season_year, n.round_number, driver_id,
           sum(if(r.round_number = n.round_number, points, 0))::BIGINT AS round_points,
           sum(points)::BIGINT AS total_points
    FROM (SELECT DISTINCT season_year, round_number FROM results) n
    JOIN results r ON r.season_year = n.season_year AND r.round_number <= n.round_number
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY season_year, round_number
                       ORDER BY total_points DESC) AS position
FROM totals
"""

DRIVER_CAREER_HISTORY = f"""
WITH {RESULTS},
driven AS (
    SELECT driver_id AS id, count(DISTINCT (session_id, lap_number)) AS laps
    FROM lap_times WHERE session_id IS NOT NULL AND lap_number IS NOT NULL GROUP BY driver_id
)
SELECT id AS driver_id, full_name, count(DISTINCT season_year) AS seasons, count(seq) AS results,
       coalesce(sum(points), 0)::BIGINT AS points, {_WINS} AS wins,
       count(*) FILTER (finish_position BETWEEN 1 AND 3) AS podiums,
       min(finish_position) FILTER (finish_position > 0) AS best_position,
       coalesce(max(laps), 0) AS laps
FROM drivers LEFT JOIN driven USING (id) LEFT JOIN results r ON r.driver_id = id
GROUP BY id, full_name
"""

TEAMMATE_HEAD_TO_HEAD = f"""
WITH {RESULTS}, {_TEAMMATE_PAIRS}
SELECT season_year, constructor_id, driver_a, driver_b, count(*) AS meetings,
       count(*) FILTER (place_a < place_b) AS a_ahead,
       count(*) FILTER (place_b < place_a) AS b_ahead
FROM meetings WHERE driver_a < driver_b
GROUP BY ALL
"""

_STRENGTH_PASSES = ",\n".join(f"""pass_{iteration + 1} AS MATERIALIZED (
    SELECT driver_a AS driver_id, count(*) AS duels, count(*) FILTER (place_a < place_b) AS wins,
           (count(*) FILTER (place_a < place_b) + 1)
               / (2 / (a.strength + 1) + sum(1 / (a.strength + b.strength))) AS strength
    FROM meetings JOIN pass_{iteration} a ON a.driver_id = driver_a
                  JOIN pass_{iteration} b ON b.driver_id = driver_b
    WHERE place_a <> place_b
    GROUP BY driver_a, a.strength
)""" for iteration in range(20))

DRIVER_STRENGTH = f"""
WITH {RESULTS}, {_TEAMMATE_PAIRS},
pass_0 AS (SELECT id AS driver_id, 1::DOUBLE AS strength FROM drivers),
{_STRENGTH_PASSES}
FROM pass_20
"""
