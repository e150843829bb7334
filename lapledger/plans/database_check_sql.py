"""DuckDB reference query for the constraint checks on a database built from all inputs."""

from lapledger.plans.shared_sql import CALENDAR


def _foreign_key_check_sql(table: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{parent}' AS target, count({column}) AS checked,
           count({column}) FILTER (NOT EXISTS (FROM {parent} p WHERE p.id = t.{column}))
               AS violations
    FROM {table} t"""


def _unique_check_sql(table: str, *key_exprs: str) -> str:
    return f"""
    SELECT '{table}', 'unique', count(*), count(*) FILTER (sharing > 1)
    FROM (SELECT count(*) OVER (PARTITION BY {", ".join(key_exprs)}) AS sharing FROM {table}
          WHERE {" AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)})"""


_CHECKS = [
    _foreign_key_check_sql("grand_prix", "season_year", "seasons"),
    _foreign_key_check_sql("grand_prix", "track_id", "tracks"),
    _foreign_key_check_sql("price_tiers", "track_id", "tracks"),
    _foreign_key_check_sql("race_sessions", "grand_prix_id", "grand_prix"),
    _foreign_key_check_sql("tickets", "session_id", "race_sessions"),
    _foreign_key_check_sql("tickets", "price_tier_id", "price_tiers"),
    _foreign_key_check_sql("order_items", "order_id", "orders"),
    _foreign_key_check_sql("order_items", "ticket_id", "tickets"),
    _foreign_key_check_sql("orders", "user_id", "app_users"),
    _foreign_key_check_sql("session_officials", "session_id", "race_sessions"),
    _foreign_key_check_sql("session_officials", "official_id", "officials"),
    _foreign_key_check_sql("user_roles", "user_id", "app_users"),
    _foreign_key_check_sql("user_roles", "role_name", "roles"),
    _foreign_key_check_sql("session_results", "session_id", "race_sessions"),
    _foreign_key_check_sql("session_results", "driver_id", "drivers"),
    _foreign_key_check_sql("standings_drivers", "season_year", "seasons"),
    _foreign_key_check_sql("standings_drivers", "driver_id", "drivers"),
    _foreign_key_check_sql("standings_teams", "season_year", "seasons"),
    _unique_check_sql("session_officials", "session_id", "official_id"),
    _unique_check_sql("user_roles", "user_id", "role_name"),
    _unique_check_sql("session_results", "session_id", "driver_id"),
    _unique_check_sql("standings_drivers", "season_year", "driver_id"),
    _unique_check_sql("standings_teams", "season_year", "constructor_id"),
    _unique_check_sql("order_items", "ticket_id"),
    _unique_check_sql("app_users", "lower(email)"),
]

CHECK_STORED_DATABASE = f"""
WITH {CALENDAR},
seasons(id) AS (SELECT season_year FROM grand_prix),
tracks(id) AS (SELECT track_id FROM grand_prix),
orders(id, user_id) AS (
    SELECT order_id, first(user_id ORDER BY id) FROM order_items
    WHERE order_id IS NOT NULL GROUP BY order_id
),
session_officials AS (
    SELECT id AS session_id, unnest(officials, recursive := true) FROM race_sessions
),
user_roles AS (SELECT id AS user_id, unnest(user_roles, recursive := true) FROM app_users),
officials(id) AS (SELECT official_id FROM session_officials),
roles(id) AS (SELECT role_name FROM user_roles),
recorded AS (
    FROM app_calls LEFT JOIN calendar USING (session_id) WHERE call_name = 'record_result'
),
session_results AS (
    FROM (SELECT DISTINCT session_id, driver_id FROM recorded) WHERE COLUMNS(*) IS NOT NULL
),
standings_drivers AS (
    FROM (SELECT DISTINCT season_year, driver_id FROM recorded) WHERE COLUMNS(*) IS NOT NULL
),
standings_teams AS (
    FROM (SELECT DISTINCT season_year, constructor_id FROM recorded) WHERE COLUMNS(*) IS NOT NULL
)
{" UNION ALL ".join(_CHECKS)}
"""
