"""DuckDB reference queries for the calendar jobs."""

from lapledger.plans.shared_sql import CALENDAR, CALLS, RUN_TIME

SESSIONS_EXTENDED = f"""
WITH {CALENDAR}
SELECT session_id AS id, session_type, session_datetime, gp_name AS grand_prix,
       track_name AS track, country
FROM calendar WHERE track_id IS NOT NULL
"""

SESSION_SEASON = f"""
WITH {CALENDAR}
SELECT session_id, season_year FROM calendar WHERE season_year IS NOT NULL
"""

SESSIONS_OF_GRAND_PRIX = f"""
WITH {CALENDAR}
SELECT grand_prix_id, gp_name, session_id, session_type, session_datetime,
       row_number() OVER (PARTITION BY grand_prix_id
                          ORDER BY session_datetime NULLS LAST, session_id)::INTEGER AS slot,
       timezone('UTC', session_datetime)::DATE AS date_utc,
       timezone('Asia/Tokyo', session_datetime)::DATE AS date_tokyo,
       timezone('America/Los_Angeles', session_datetime)::DATE AS date_los_angeles
FROM calendar
"""

SESSION_OFFICIAL_LIST = """
WITH listed AS (
    SELECT *, unnest(officials) AS official, generate_subscripts(officials, 1) AS place
    FROM race_sessions
)
SELECT s.id AS session_id, session_type, session_datetime, gp_name, official.*
FROM listed s LEFT JOIN grand_prix g ON g.id = s.grand_prix_id
WHERE official.official_id IS NOT NULL
QUALIFY place = min(place) OVER (PARTITION BY s.id, official.official_id)
"""

LOAD_CALENDAR = f"""
WITH loaded(table_name, row_id, parent_id, label) AS (
    SELECT DISTINCT 'seasons', season_year::BIGINT, NULL::BIGINT, NULL::VARCHAR
    FROM grand_prix WHERE season_year IS NOT NULL
    UNION ALL
    SELECT 'tracks', track_id, NULL, first(track_name ORDER BY id)
    FROM grand_prix WHERE track_id IS NOT NULL GROUP BY track_id
    UNION ALL
    SELECT 'grand_prix', id, track_id, gp_name FROM grand_prix
    UNION ALL
    SELECT 'sessions', id, grand_prix_id, session_type FROM race_sessions
    WHERE grand_prix_id IS NULL OR grand_prix_id IN (SELECT id FROM grand_prix)
)
SELECT *, CASE WHEN table_name = 'sessions' THEN 'Scheduled' END AS status,
       {RUN_TIME} AS created_at, (table_name = 'sessions')::BIGINT AS audit_entries
FROM loaded
"""

UPDATE_SESSION_STATUS = f"""
WITH {CALLS}
SELECT s.id, if(seq IS NULL, s.status, arg_text) AS status,
       if(seq IS NULL, s.updated_at, called_at) AS updated_at,
       if(seq IS NULL, s.updated_by, coalesce(actor_id, 1)) AS updated_by,
       count(seq) OVER (PARTITION BY s.id) AS audit_entries
FROM race_sessions s LEFT JOIN calls c ON c.session_id = s.id AND call_name = 'set_status'
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY seq DESC) = 1
"""
