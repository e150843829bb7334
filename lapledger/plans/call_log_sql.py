"""DuckDB reference queries for the call log jobs."""

from lapledger.plans.championship_sql import ACCUMULATE_STANDINGS
from lapledger.plans.shared_sql import CALENDAR, VALID_SALE_CALLS

_SOLD_CTE = f"""{VALID_SALE_CALLS},
sold AS (FROM valid_sales QUALIFY seq = min(seq) OVER (PARTITION BY ticket_id))"""

REPLAY_CALL_LOG = f"""
WITH {_SOLD_CTE},
added AS (
    SELECT min(seq) AS seq FROM calls
    WHERE call_name = 'add_user' AND arg_text IS NOT NULL
      AND NOT EXISTS (FROM app_users WHERE lower(email) = lower(arg_text))
    GROUP BY lower(arg_text)
),
changes(seq, table_name, row_id, action) AS (
    SELECT seq, 'orders',
           (SELECT coalesce(max(order_id), 0) FROM order_items) + row_number() OVER (ORDER BY seq),
           'INSERT'
    FROM sold
    UNION ALL
    SELECT seq, 'orders', order_id, 'UPDATE' FROM calls
    WHERE call_name = 'cancel_order' AND order_id IN (SELECT order_id FROM order_items)
    UNION ALL
    SELECT seq, 'sessions', session_id, 'UPDATE' FROM calls
    WHERE call_name = 'set_status' AND session_id IN (SELECT id FROM race_sessions)
    UNION ALL
    SELECT seq, 'users',
           (SELECT coalesce(max(id), 0) FROM app_users) + row_number() OVER (ORDER BY seq), 'INSERT'
    FROM added
    UNION ALL
    SELECT seq, 'users', user_id, 'DELETE' FROM calls
    WHERE call_name = 'delete_user' AND user_id IN (SELECT id FROM app_users)
)
SELECT seq, row_number() OVER (ORDER BY seq) AS id, table_name, row_id::VARCHAR AS row_id, action,
       called_at AS changed_at, coalesce(actor_id, 1) AS changed_by, full_name AS changed_by_name
FROM changes JOIN calls USING (seq) LEFT JOIN app_users u ON u.id = coalesce(actor_id, 1)
"""

LIVE_REPORTS = f"""
WITH {_SOLD_CTE}, {CALENDAR},
freed AS (
    SELECT ticket_id FROM order_items
    WHERE order_id IN (SELECT order_id FROM calls WHERE call_name = 'cancel_order')
),
stock AS (
    SELECT t.id AS ticket_id, t.session_id,
           sold.seq IS NOT NULL OR is_sold AND NOT EXISTS (FROM freed f WHERE f.ticket_id = t.id)
               AS is_sold,
           coalesce(sold.price, (SELECT sum(price) FROM order_items i WHERE i.ticket_id = t.id))
               AS takings
    FROM tickets t LEFT JOIN sold ON sold.ticket_id = t.id
),
statuses AS (
    SELECT session_id, last(arg_text ORDER BY seq) AS new_status FROM calls
    WHERE call_name = 'set_status' GROUP BY session_id
)
SELECT 'dashboard' AS report, season_year, grand_prix_id AS row_id, session_datetime,
       if(statuses.session_id IS NULL, calendar.status, new_status) AS status,
       count(ticket_id) AS total_tickets, count(ticket_id) FILTER (is_sold) AS sold_tickets,
       coalesce(sum(takings), 0)::DECIMAL(28, 2) AS total_revenue, NULL::BIGINT AS points
FROM calendar LEFT JOIN statuses USING (session_id) LEFT JOIN stock USING (session_id)
WHERE season_year IS NOT NULL AND track_id IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT 'standings' AS report, season_year, driver_id AS row_id, points FROM ({ACCUMULATE_STANDINGS})
"""
