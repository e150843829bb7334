"""DuckDB reference queries for the lap storage jobs."""

from lapledger.plans.shared_sql import ALL_SECTORS, CHECKED_LAPS, FIRST_DOCUMENTS

_IS_PURGED = """coalesce(
    session_id IN (SELECT session_id FROM app_calls WHERE call_name = 'purge_session'), false)"""

APPEND_LAPS = f"""
WITH {CHECKED_LAPS}
SELECT id, outcome, j.session_id, j.driver_id, j.lap_number, s.sector_1, s.sector_2, s.sector_3,
       j.tyre_compound
FROM checked_laps j LEFT JOIN stored_laps s USING (id)
"""

NEST_LAPS = f"""
WITH {FIRST_DOCUMENTS}
SELECT session_id, driver_id, car_setup, count(*)::INTEGER AS lap_count,
       string_agg(lap_number::VARCHAR, ',' ORDER BY lap_number, id) AS lap_numbers,
       string_agg(coalesce(tyre_compound, ''), ',' ORDER BY lap_number, id) AS tyres,
       {ALL_SECTORS}::DECIMAL(22, 4) AS total_seconds
FROM (SELECT DISTINCT * FROM lap_times) LEFT JOIN first_documents USING (session_id, driver_id)
WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
GROUP BY session_id, driver_id, car_setup
"""

TELEMETRY_STORE_RUN = f"""
WITH {CHECKED_LAPS},
runs AS (
    SELECT session_id, driver_id, count(*) AS laps, {ALL_SECTORS}::DECIMAL(20, 3) AS total
    FROM stored_laps GROUP BY session_id, driver_id
)
SELECT session_id, driver_id, laps AS flat_laps, laps AS document_laps, total AS flat_seconds,
       total AS document_seconds, if({_IS_PURGED}, 0, laps) AS flat_left,
       if({_IS_PURGED}, 0, 1)::BIGINT AS documents_left
FROM runs
"""

PURGE_SESSIONS = f"""
WITH held AS (
    SELECT *, {_IS_PURGED} AS purged
    FROM (SELECT session_id, true AS is_lap FROM lap_times
          UNION ALL SELECT session_id, false FROM telemetry_docs)
)
SELECT session_id, purged, count(*) FILTER (is_lap AND purged) AS laps_removed,
       count(*) FILTER (is_lap AND NOT purged) AS laps_left,
       count(*) FILTER (NOT is_lap AND purged) AS documents_removed,
       count(*) FILTER (NOT is_lap AND NOT purged) AS documents_left
FROM held GROUP BY session_id, purged
"""

LOOKUP_RUN = """
WITH run AS (
    SELECT session_id, driver_id FROM lap_times JOIN telemetry_docs USING (session_id, driver_id)
    ORDER BY ALL DESC LIMIT 1
),
document AS (FROM telemetry_docs JOIN run USING (session_id, driver_id) ORDER BY doc_id LIMIT 1),
elements AS (
    SELECT doc_id, generate_subscripts(laps, 1)::INTEGER AS lap_index, unnest(laps) AS lap
    FROM document
)
SELECT DISTINCT 'flat' AS source, id AS row_id, NULL::INTEGER AS lap_index, session_id, driver_id,
       lap_number, sector_1, sector_2, sector_3, tyre_compound, NULL::VARCHAR AS car_setup
FROM lap_times JOIN run USING (session_id, driver_id)
UNION ALL
SELECT 'document', doc_id, lap_index, session_id, driver_id,
       lap.lap_number, lap.sector_1, lap.sector_2, lap.sector_3, lap.tyre_compound, car_setup
FROM document LEFT JOIN elements USING (doc_id)
"""
