"""DuckDB reference queries for each streaming job's output once it has caught up."""

from lapledger.plans.championship_sql import ACCUMULATE_STANDINGS
from lapledger.plans.shared_sql import (
    AUDIT_ENTRIES,
    BOARDS,
    CALLS,
    CHECKED_LAPS,
    CURRENT_LAPS,
    CURRENT_SAMPLES,
    FIRST_DOCUMENTS,
    RESULTS,
    VALID_SALE_CALLS,
)

STREAM_AUDIT = f"WITH {AUDIT_ENTRIES} SELECT seq AS id, * EXCLUDE (seq) FROM entries"

STREAM_TELEMETRY = f"WITH {CHECKED_LAPS} FROM stored_laps"

STREAM_LAP_DOCUMENTS = f"""
WITH {CURRENT_LAPS}
SELECT session_id, driver_id, count(*) AS lap_count, max(lap_number) AS last_lap,
       last(tyre_compound ORDER BY lap_number) AS current_tyre, min(lap_time) AS best_time,
       sum(lap_time)::DECIMAL(22, 4) AS total_time
FROM current_laps GROUP BY session_id, driver_id
"""

STREAM_SENSOR_SAMPLES = f"""
WITH {CURRENT_SAMPLES}, {FIRST_DOCUMENTS}
SELECT session_id, driver_id, doc_id, lap_number, sensor, count(*) AS samples,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading,
       max(offset_ms) AS last_offset_ms, arg_max(reading, offset_ms) AS last_reading
FROM samples LEFT JOIN first_documents USING (session_id, driver_id) GROUP BY ALL
"""

STREAM_SESSION_RESULTS = f"""
WITH {RESULTS}
SELECT session_id, driver_id, constructor_id, finish_position, points, seq AS last_seq FROM results
"""

STREAM_STANDINGS = ACCUMULATE_STANDINGS

STREAM_TICKET_SALES = f"""
WITH {VALID_SALE_CALLS}
SELECT ticket_id, session_id, seq, user_id, price,
       count(*) OVER (PARTITION BY ticket_id) - 1 AS refused
FROM valid_sales QUALIFY seq = min(seq) OVER (PARTITION BY ticket_id)
"""

STREAM_SALE_DEMAND = f"""
WITH {CALLS}
SELECT t.session_id, timezone('UTC', date_trunc('hour', timezone('UTC', called_at))) AS hour_start,
       count(*) AS attempts, count(DISTINCT ticket_id) AS tickets_wanted,
       count(DISTINCT user_id) AS buyers
FROM calls JOIN tickets t ON t.id = ticket_id
WHERE call_name = 'sell_ticket' AND t.session_id IS NOT NULL
GROUP BY ALL
"""

STREAM_LEADERBOARD = f"""
WITH {BOARDS}
SELECT board, member_name, score, CASE WHEN position <= 3 THEN position::INTEGER END AS top_position
FROM boards
"""
