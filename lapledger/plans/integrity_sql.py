"""DuckDB reference queries for the integrity checks."""

from lapledger.plans.shared_sql import CALLS

_UNNESTED_LISTS = """grants AS (
    SELECT id, held.role_name FROM (SELECT id, unnest(user_roles) AS held FROM app_users)
),
duties AS (
    SELECT id, duty.official_id FROM (SELECT id, unnest(officials) AS duty FROM race_sessions)
)"""

_FOREIGN_KEY_REFERENCES = f"""{CALLS},
result_calls AS (FROM calls WHERE call_name = 'record_result'),
links(table_name, row_id, column_name, parent_table, parent_id) AS (
    SELECT 'race_sessions', id, 'grand_prix_id', 'grand_prix', grand_prix_id FROM race_sessions
    UNION ALL SELECT 'tickets', id, 'session_id', 'race_sessions', session_id FROM tickets
    UNION ALL SELECT 'tickets', id, 'price_tier_id', 'price_tiers', price_tier_id FROM tickets
    UNION ALL SELECT 'order_items', id, 'ticket_id', 'tickets', ticket_id FROM order_items
    UNION ALL SELECT 'order_items', id, 'user_id', 'app_users', user_id FROM order_items
    UNION ALL SELECT 'app_calls', seq, 'session_id', 'race_sessions', session_id FROM result_calls
    UNION ALL SELECT 'app_calls', seq, 'driver_id', 'drivers', driver_id FROM result_calls
),
parents(parent_table, parent_id) AS (
    SELECT 'grand_prix', id FROM grand_prix UNION ALL SELECT 'race_sessions', id FROM race_sessions
    UNION ALL SELECT 'price_tiers', id FROM price_tiers UNION ALL SELECT 'tickets', id FROM tickets
    UNION ALL SELECT 'app_users', id FROM app_users UNION ALL SELECT 'drivers', id FROM drivers
)"""

CHECK_REQUIRED = f"""
WITH {_UNNESTED_LISTS}, scoring AS (FROM score_events WHERE op IN ('set', 'incr'))
SELECT 'lap_times' AS table_name, id AS row_id, 'session_id' AS column_name
FROM lap_times WHERE session_id IS NULL
UNION SELECT 'lap_times', id, 'driver_id' FROM lap_times WHERE driver_id IS NULL
UNION SELECT 'lap_times', id, 'lap_number' FROM lap_times WHERE lap_number IS NULL
UNION SELECT 'telemetry_docs', doc_id, 'session_id' FROM telemetry_docs WHERE session_id IS NULL
UNION SELECT 'telemetry_docs', doc_id, 'driver_id' FROM telemetry_docs WHERE driver_id IS NULL
UNION SELECT 'race_sessions', id, 'official_id' FROM duties WHERE official_id IS NULL
UNION SELECT 'app_users', id, 'role_name' FROM grants WHERE role_name IS NULL
UNION SELECT 'score_events', seq, 'member_name' FROM scoring WHERE member_name IS NULL
UNION SELECT 'score_events', seq, 'amount' FROM scoring WHERE amount IS NULL
"""

CHECK_UNIQUE = f"""
WITH {_UNNESTED_LISTS},
key_values(constraint_name, key_text) AS (
    SELECT 'lap_id', id::VARCHAR FROM lap_times
    UNION ALL SELECT 'user_email', lower(email) FROM app_users
    UNION ALL SELECT 'item_ticket', ticket_id::VARCHAR FROM order_items
    UNION ALL SELECT 'user_role', id || ':' || role_name FROM grants
    UNION ALL SELECT 'session_official', id || ':' || official_id FROM duties
)
SELECT *, count(*) AS occurrences FROM key_values WHERE key_text IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = f"""
WITH {_FOREIGN_KEY_REFERENCES}
SELECT table_name, row_id, column_name, parent_table, parent_id AS missing_id
FROM links ANTI JOIN parents USING (parent_table, parent_id) WHERE parent_id IS NOT NULL
"""

CHECK_DELETE_RESTRICT = f"""
WITH {_FOREIGN_KEY_REFERENCES},
named(parent_table, parent_id) AS (
    SELECT 'app_users', user_id FROM calls WHERE call_name = 'delete_user'
    UNION SELECT 'drivers', driver_id FROM calls WHERE call_name = 'delete_driver'
    UNION SELECT 'tickets', ticket_id FROM calls WHERE call_name = 'delete_ticket'
    UNION SELECT 'race_sessions', session_id FROM calls WHERE call_name = 'purge_session'
)
SELECT parent_table AS table_name, parent_id AS row_id, links.table_name AS child_table,
       count(*) AS children
FROM named JOIN parents USING (parent_table, parent_id) JOIN links USING (parent_table, parent_id)
GROUP BY parent_table, parent_id, links.table_name
"""


def _missing_parent_sql(column: str, parent_source: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent_source})"


RESTORE_WITH_CONSTRAINTS = f"""
WITH users AS (
    SELECT id, CASE WHEN id > min(id) OVER (PARTITION BY lower(email))
                    THEN 'duplicate_email' END AS reason
    FROM app_users
),
sessions AS (
    SELECT id, CASE WHEN {_missing_parent_sql("grand_prix_id", "grand_prix")}
                    THEN 'missing_round' END AS reason
    FROM race_sessions
),
places AS (
    SELECT id, CASE WHEN {_missing_parent_sql("session_id", "sessions s WHERE s.reason IS NULL")}
                    THEN 'missing_session'
                    WHEN {_missing_parent_sql("price_tier_id", "price_tiers")}
                    THEN 'missing_tier' END AS reason
    FROM tickets
),
items AS (
    SELECT id, ticket_id,
           CASE WHEN {_missing_parent_sql("ticket_id", "places p WHERE p.reason IS NULL")}
                THEN 'missing_ticket'
                WHEN {_missing_parent_sql("user_id", "users u WHERE u.reason IS NULL")}
                THEN 'missing_user' END AS reason
    FROM order_items
),
checked(table_name, row_id, reason) AS (
    SELECT 'app_users', * FROM users UNION ALL SELECT 'race_sessions', * FROM sessions
    UNION ALL SELECT 'tickets', * FROM places
    UNION ALL
    SELECT 'order_items', id,
           coalesce(reason, CASE WHEN ticket_id IS NOT NULL
                                  AND id > min(id) OVER (PARTITION BY ticket_id, reason)
                                 THEN 'duplicate_ticket' END)
    FROM items
)
FROM checked WHERE reason IS NOT NULL
"""
