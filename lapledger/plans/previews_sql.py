"""DuckDB reference queries for the dry runs."""

from lapledger.plans.accounts_sql import REGISTER_USERS
from lapledger.plans.calendar_sql import UPDATE_SESSION_STATUS
from lapledger.plans.shared_sql import CALENDAR, CALLS, POINTS, VALID_RESULT_CALLS

_CHECKED_RESULTS = f"""{CALLS}, {CALENDAR},
checked AS (
    SELECT seq, session_id, driver_id, constructor_id, finish_position, season_year,
           CASE WHEN NOT EXISTS (FROM drivers WHERE id = driver_id) THEN 'unknown_driver'
                WHEN season_year IS NULL THEN 'no_season' END AS reason
    FROM calls LEFT JOIN calendar USING (session_id) WHERE call_name = 'record_result'
)"""

RACE_POINTS = f"""
WITH {_CHECKED_RESULTS} SELECT *, if(reason IS NULL, {POINTS}, 0) AS points FROM checked
"""

WIN_FLAG = f"""
WITH {_CHECKED_RESULTS}
SELECT *, (reason IS NULL AND finish_position = 1)::INTEGER AS win FROM checked
"""

UPSERT_RESULTS = f"""
WITH {VALID_RESULT_CALLS}
SELECT min(seq) AS id, session_id, driver_id, season_year,
       first(constructor_id ORDER BY seq) AS constructor_id,
       last(finish_position ORDER BY seq) AS finish_position, last(points ORDER BY seq) AS points,
       count(*) AS calls, min(seq) AS first_seq, max(seq) AS last_seq
FROM valid_calls GROUP BY session_id, driver_id, season_year
"""

ASSIGN_IDS = f"""
WITH {CALLS}
SELECT seq, email, called_at, actor_id, answered.user_id AS id
FROM ({REGISTER_USERS}) answered JOIN calls USING (seq) WHERE outcome = 'added'
"""

INSERT_ROWS = f"""
SELECT user_id AS id, email, NULL::VARCHAR AS full_name, is_active, created_at,
       NULL::TIMESTAMPTZ AS updated_at, NULL::BIGINT AS updated_by,
       NULL::TIMESTAMPTZ AS deleted_at, NULL::BIGINT AS deleted_by
FROM ({REGISTER_USERS}) WHERE outcome = 'added'
"""

TOUCH_ROWS = f"SELECT * EXCLUDE (audit_entries) FROM ({UPDATE_SESSION_STATUS}) WHERE audit_entries"

SESSION_DATE = """
SELECT id, session_datetime, timezone('UTC', session_datetime)::DATE AS session_date
FROM race_sessions
"""

AUDIT_ROW_ID = """
SELECT DISTINCT seq, table_name, coalesce(new_id, old_id)::VARCHAR AS row_id FROM row_changes
"""

SECTOR_TIME = """
SELECT DISTINCT id, try_cast(round(sector_1, 3) AS DECIMAL(6, 3)) AS sector_1,
       try_cast(round(sector_2, 3) AS DECIMAL(6, 3)) AS sector_2,
       try_cast(round(sector_3, 3) AS DECIMAL(6, 3)) AS sector_3
FROM lap_times
"""
