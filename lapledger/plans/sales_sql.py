"""DuckDB reference queries for the sales jobs."""

from lapledger.plans.shared_sql import CALLS, RUN_TIME, VALID_SALE_CALLS

SELL_TICKETS = f"""
WITH {VALID_SALE_CALLS},
checked AS (
    SELECT seq, ticket_id, user_id, base_price,
           CASE WHEN t.id IS NULL THEN 'unknown_ticket'
                WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users)
                THEN 'unknown_user'
                WHEN EXISTS (FROM order_items i WHERE i.ticket_id = t.id)
                  OR EXISTS (FROM valid_sales v WHERE v.ticket_id = t.id AND v.seq < c.seq)
                THEN 'already_ordered'
                WHEN is_sold IS NOT false THEN 'not_available'
                WHEN base_price IS NULL THEN 'no_price'
                ELSE 'sold' END AS outcome
    FROM calls c LEFT JOIN tickets t ON t.id = ticket_id
                 LEFT JOIN price_tiers p ON p.id = price_tier_id
    WHERE call_name = 'sell_ticket'
)
SELECT seq, ticket_id, user_id, outcome, CASE WHEN outcome = 'sold' THEN base_price END AS price,
       CASE WHEN outcome = 'sold'
            THEN (SELECT coalesce(max(i.order_id), 0) FROM order_items i)
                 + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS order_id
FROM checked
"""

CANCEL_ORDERS = f"""
WITH {CALLS},
cancelled AS (
    SELECT order_id, count(*) AS times, last(called_at ORDER BY seq) AS called_at,
           last(coalesce(actor_id, 1) ORDER BY seq) AS actor_id
    FROM calls WHERE call_name = 'cancel_order' GROUP BY ALL
),
freed AS (SELECT ticket_id FROM order_items JOIN cancelled USING (order_id))
SELECT i.id AS item_id, order_id, ticket_id, price, order_total,
       if(times > 0, 'REFUNDED', status) AS status,
       coalesce(called_at, i.updated_at) AS updated_at,
       coalesce(actor_id, i.updated_by) AS updated_by,
       if(t.id IN (FROM freed), false, is_sold) AS is_sold, coalesce(times, 0) AS cancels
FROM order_items i LEFT JOIN cancelled USING (order_id) LEFT JOIN tickets t ON t.id = i.ticket_id
"""

RESET_SALES = f"""
SELECT 'tickets' AS table_name, id AS row_id, 'UPDATE' AS action, is_sold AS was_sold,
       false AS is_sold, {RUN_TIME} AS updated_at, 1::BIGINT AS updated_by, false AS audited
FROM tickets
UNION ALL
SELECT 'order_items', id, 'DELETE', NULL, NULL, NULL, NULL, false FROM order_items
UNION ALL
SELECT DISTINCT 'orders', order_id, 'DELETE', NULL::BOOLEAN, NULL::BOOLEAN, NULL::TIMESTAMPTZ,
       NULL::BIGINT, true
FROM order_items WHERE order_id IS NOT NULL
"""

REFRESH_DASHBOARD = f"""
WITH {VALID_SALE_CALLS},
ordered AS (
    SELECT ticket_id AS id, sum(price) AS takings,
           bool_or(order_id IN (SELECT order_id FROM calls WHERE call_name = 'cancel_order'))
               AS freed
    FROM order_items GROUP BY ticket_id
),
afterwards AS (
    SELECT id, session_id, coalesce(price, takings) AS takings,
           CASE WHEN price IS NOT NULL THEN true WHEN freed THEN false ELSE is_sold END AS is_sold
    FROM tickets LEFT JOIN ordered USING (id)
    LEFT JOIN (SELECT DISTINCT ticket_id AS id, price FROM valid_sales) USING (id)
)
SELECT s.id AS session_id, count(t.id) AS total_tickets, count(*) FILTER (is_sold) AS sold_tickets,
       count(*) FILTER (NOT is_sold) AS available_tickets,
       coalesce(sum(takings), 0)::DECIMAL(28, 2) AS total_revenue
FROM race_sessions s LEFT JOIN afterwards t ON t.session_id = s.id
GROUP BY s.id
"""
