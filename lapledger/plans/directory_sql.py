"""DuckDB reference query for the job that loads officials and roles."""

LOAD_DIRECTORY = """
WITH duties AS (
    SELECT id, unnest(officials) AS duty, generate_subscripts(officials, 1) AS place
    FROM race_sessions
),
grants AS (SELECT id, unnest(user_roles) AS held FROM app_users)
SELECT 'officials' AS table_name, duty.official_id AS row_id,
       first(duty.full_name ORDER BY id, place) AS label, count(DISTINCT id) AS links
FROM duties WHERE duty.official_id IS NOT NULL GROUP BY duty.official_id
UNION ALL
SELECT 'roles', row_number() OVER (ORDER BY held.role_name), held.role_name, count(DISTINCT id)
FROM grants WHERE held.role_name IS NOT NULL GROUP BY held.role_name
"""
