"""DuckDB reference queries for the storage jobs."""

from lapledger.plans.shared_sql import CHECKED_LAPS

SCAN_TABLE = "FROM tickets"

WRITE_CLUSTERED = """
WITH held(table_name, lookup_key, id, unsold) AS (
    SELECT 'tickets', session_id, id, (is_sold IS false)::INTEGER FROM tickets
    UNION ALL SELECT 'lap_times', session_id, id, NULL FROM lap_times
    UNION ALL SELECT 'telemetry_docs', session_id, doc_id, NULL FROM telemetry_docs
    UNION ALL SELECT 'race_sessions', grand_prix_id, id, NULL FROM race_sessions
)
SELECT table_name, lookup_key, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(unsold)::BIGINT AS unsold
FROM held GROUP BY table_name, lookup_key
"""

DATABASE_TRANSFER = f"WITH {CHECKED_LAPS} FROM stored_laps"
