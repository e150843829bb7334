"""DuckDB reference queries for the audit jobs."""

from lapledger.plans.shared_sql import AUDIT_ENTRIES

AUDIT_CHANGES = f"""
WITH {AUDIT_ENTRIES}
SELECT row_number() OVER (ORDER BY seq) AS id, * FROM entries
"""

AUDIT_RECENT_CHANGES = f"""
WITH {AUDIT_ENTRIES}
SELECT seq AS id, table_name, row_id, action, changed_at, full_name AS changed_by_name
FROM entries LEFT JOIN app_users u ON u.id = changed_by
ORDER BY changed_at DESC NULLS FIRST, seq DESC
LIMIT 50
"""

AUDIT_ROW_HISTORY = f"""
WITH {AUDIT_ENTRIES}
SELECT table_name, row_id, count(*) FILTER (action = 'INSERT') AS inserts,
       count(*) FILTER (action = 'UPDATE') AS updates,
       count(*) FILTER (action = 'DELETE') AS deletes,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       last(action ORDER BY seq) AS last_action, last(changed_by ORDER BY seq) AS last_changed_by
FROM entries WHERE row_id IS NOT NULL
GROUP BY ALL
"""

AUDIT_ACTOR_ACTIVITY = f"""
WITH {AUDIT_ENTRIES}
SELECT date_trunc('month', timezone('UTC', changed_at))::DATE AS month, changed_by AS actor_id,
       table_name, full_name, count(*) AS changes, count(*) FILTER (action = 'DELETE') AS deletes,
       count(DISTINCT row_id) AS rows_changed
FROM entries LEFT JOIN app_users u ON u.id = changed_by
GROUP BY ALL
"""
