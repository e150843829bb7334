"""DuckDB reference queries for the account jobs."""

from lapledger.plans.shared_sql import CALLS

USERS_BY_EMAIL = f"""
WITH {CALLS}
SELECT seq, arg_text AS asked, u.id AS user_id, email, full_name
FROM calls LEFT JOIN app_users u ON lower(email) = lower(arg_text)
WHERE call_name = 'find_user'
"""

USER_ROLE_LIST = """
SELECT id AS user_id, email, full_name, is_active, held.role_name,
       min(held.assigned_at) AS assigned_at
FROM (SELECT *, unnest(user_roles) AS held FROM app_users)
WHERE held.role_name IS NOT NULL
GROUP BY ALL
"""

ACTIVE_ROWS = """
SELECT 'app_users' AS table_name, id AS row_id, email AS label, updated_at
FROM app_users WHERE deleted_at IS NULL
UNION ALL SELECT 'drivers', id, full_name, updated_at FROM drivers WHERE deleted_at IS NULL
UNION ALL SELECT 'tickets', id, seat_section, updated_at FROM tickets WHERE deleted_at IS NULL
"""

REGISTER_USERS = f"""
WITH {CALLS},
checked AS (
    SELECT seq, arg_text AS email, called_at,
           CASE WHEN arg_text IS NULL THEN 'missing_email'
                WHEN lower(arg_text) IN (SELECT lower(u.email) FROM app_users u)
                  OR seq > min(seq) OVER (PARTITION BY lower(arg_text)) THEN 'duplicate_email'
                ELSE 'added' END AS outcome
    FROM calls WHERE call_name = 'add_user'
)
SELECT seq, email, outcome,
       CASE WHEN outcome = 'added'
            THEN (SELECT coalesce(max(id), 0) FROM app_users)
                 + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS user_id,
       CASE WHEN outcome = 'added' THEN true END AS is_active,
       CASE WHEN outcome = 'added' THEN called_at END AS created_at
FROM checked
"""

SOFT_DELETE = f"""
WITH {CALLS},
deletable AS (
    SELECT 'app_users' AS table_name, 'delete_user' AS call_name, id, deleted_at, deleted_by
    FROM app_users
    UNION ALL SELECT 'drivers', 'delete_driver', id, deleted_at, deleted_by FROM drivers
    UNION ALL SELECT 'tickets', 'delete_ticket', id, deleted_at, deleted_by FROM tickets
),
named AS (
    SELECT call_name,
           CASE call_name WHEN 'delete_user' THEN user_id WHEN 'delete_driver' THEN driver_id
                          ELSE ticket_id END AS id,
           last(called_at ORDER BY seq) AS called_at,
           last(coalesce(actor_id, 1) ORDER BY seq) AS actor_id, count(*) AS times
    FROM calls GROUP BY ALL
)
SELECT table_name, id AS row_id, coalesce(called_at, d.deleted_at) AS deleted_at,
       coalesce(actor_id, d.deleted_by) AS deleted_by, coalesce(times, 0) AS calls
FROM deletable d LEFT JOIN named USING (call_name, id)
WHERE coalesce(called_at, d.deleted_at) IS NOT NULL
"""
