"""DuckDB reference query for the default points-per-track query over the SQL views."""

from lapledger.plans.shared_sql import CALENDAR, CALLS, POINTS

REGISTER_SQL = f"""
WITH {CALLS}, {CALENDAR}
SELECT track_name AS track, country, count(DISTINCT s.session_id) AS sessions, count(seq) AS calls,
       sum({POINTS})::BIGINT AS points
FROM calendar s LEFT JOIN calls c ON c.session_id = s.session_id AND call_name = 'record_result'
WHERE session_type = 'RACE' AND track_id IS NOT NULL
GROUP BY track_name, country
"""
