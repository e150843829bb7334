"""DuckDB reference queries for the ticket reports."""

from lapledger.plans.shared_sql import CALENDAR

_GROSS_REVENUE = "coalesce(sum(price), 0)::DECIMAL(28, 2)"
_PAID, _REFUNDED = (
    f"coalesce(sum(price) FILTER (upper(trim(i.status, ' ')) = '{status}'), 0)::DECIMAL(28, 2)"
    for status in ("PAID", "REFUNDED")
)

DASHBOARD_SUMMARY = f"""
WITH {CALENDAR}
SELECT grand_prix_id, gp_name AS grand_prix, season_year, track_name, country,
       timezone('UTC', session_datetime)::DATE AS session_date, c.status,
       count(DISTINCT t.id) AS total_tickets,
       count(DISTINCT t.id) FILTER (is_sold) AS sold_tickets,
       count(DISTINCT t.id) FILTER (NOT is_sold) AS available_tickets, {_GROSS_REVENUE} AS total_revenue
FROM calendar c LEFT JOIN tickets t USING (session_id) LEFT JOIN order_items i ON i.ticket_id = t.id
WHERE season_year IS NOT NULL AND track_id IS NOT NULL
GROUP BY grand_prix_id, gp_name, season_year, track_name, country, session_datetime, c.status
ORDER BY season_year DESC, grand_prix_id
"""

TICKET_SALES = f"""
WITH {CALENDAR}
SELECT session_type, track_name AS track, count(*) FILTER (is_sold) AS sold, count(*) AS total
FROM tickets JOIN calendar USING (session_id) WHERE track_id IS NOT NULL
GROUP BY ALL
"""

SESSION_TICKET_LEDGER = """
SELECT s.id AS session_id, session_type, t.id AS ticket_id, is_sold, i.id AS item_id, order_id,
       i.status AS order_status, price
FROM race_sessions s LEFT JOIN tickets t ON t.session_id = s.id
                     LEFT JOIN order_items i ON i.ticket_id = t.id
"""

NET_REVENUE_ROLLUP = f"""
WITH {CALENDAR}
SELECT CASE grouping(season_year, grand_prix_id) WHEN 0 THEN 'round' WHEN 1 THEN 'season'
            ELSE 'all' END AS level,
       season_year, grand_prix_id, count(*) AS item_count, {_GROSS_REVENUE} AS gross, {_PAID} AS paid,
       {_REFUNDED} AS refunded, ({_GROSS_REVENUE} - {_REFUNDED})::DECIMAL(28, 2) AS net
FROM order_items i JOIN tickets t ON t.id = i.ticket_id JOIN calendar USING (session_id)
WHERE season_year IS NOT NULL
GROUP BY ROLLUP (season_year, grand_prix_id)
"""

TIER_SELL_THROUGH = f"""
WITH {CALENDAR}
SELECT *, sold / total AS sell_through,
       (available * base_price::DECIMAL(28, 2))::DECIMAL(28, 2) AS unsold_value
FROM (SELECT season_year, price_tier_id, tier_name, base_price, count(*) AS total,
             count(*) FILTER (is_sold) AS sold, count(*) FILTER (NOT is_sold) AS available
      FROM tickets JOIN calendar USING (session_id) JOIN price_tiers p ON p.id = price_tier_id
      WHERE season_year IS NOT NULL GROUP BY ALL)
"""

AVAILABLE_TICKETS = """
SELECT t.id AS ticket_id, session_id, seat_section, seat_row, seat, tier_name, base_price
FROM tickets t LEFT JOIN price_tiers p ON p.id = price_tier_id WHERE NOT is_sold
"""

TICKET_PRICES = """
SELECT t.id AS ticket_id, base_price
FROM tickets t JOIN price_tiers p ON p.id = price_tier_id WHERE NOT is_sold
"""

TICKETS_OF_ORDERS = """
FROM tickets WHERE id IN (
    SELECT ticket_id FROM order_items
    WHERE order_id IN (SELECT order_id FROM app_calls WHERE call_name = 'cancel_order')
)
"""

ADJACENT_FREE_SEATS = """
WITH free AS (
    SELECT DISTINCT session_id, seat_section, seat_row, try_cast(seat AS INTEGER) AS number
    FROM tickets
    WHERE NOT is_sold AND deleted_at IS NULL AND session_id IS NOT NULL
      AND seat_section IS NOT NULL AND seat_row IS NOT NULL
      AND regexp_full_match(seat, '[0-9]{1,9}')
)
SELECT session_id, seat_section, seat_row, min(number) AS first_seat, max(number) AS last_seat,
       count(*)::INTEGER AS seats
FROM (SELECT *, number - row_number() OVER (PARTITION BY session_id, seat_section, seat_row
                                            ORDER BY number) AS island
      FROM free)
GROUP BY session_id, seat_section, seat_row, island HAVING count(*) > 1
"""

BUYER_SPEND = f"""
SELECT *, rank() OVER (ORDER BY paid DESC) AS spend_rank
FROM (SELECT u.id AS user_id, count(DISTINCT order_id) AS order_count, count(i.id) AS item_count,
             {_PAID} AS paid, {_REFUNDED} AS refunded
      FROM app_users u LEFT JOIN order_items i ON i.user_id = u.id GROUP BY u.id)
"""

TICKET_STATE_CONFLICTS = """
WITH counted AS (
    SELECT t.id, session_id, is_sold, count(i.id) AS item_count,
           count(i.id) FILTER (upper(trim(status, ' ')) IS DISTINCT FROM 'REFUNDED') AS live_items
    FROM tickets t LEFT JOIN order_items i ON i.ticket_id = t.id GROUP BY ALL
)
SELECT id AS ticket_id, session_id,
       CASE WHEN live_items >= 2 THEN 'sold_twice'
            WHEN is_sold IS NULL THEN 'unknown_state'
            WHEN is_sold AND live_items = 0 THEN 'sold_without_order'
            WHEN NOT is_sold AND live_items > 0 THEN 'ordered_but_unsold'
            WHEN NOT is_sold AND item_count > 0 THEN 'blocked_resale' END AS conflict,
       item_count, live_items
FROM counted WHERE conflict IS NOT NULL
"""

ORDER_TOTAL_CONFLICTS = f"""
SELECT order_id,
       CASE WHEN stated_total IS NULL THEN 'no_total' WHEN unpriced THEN 'unpriced_item'
            WHEN stated_total <> item_total THEN 'wrong_total' END AS conflict,
       stated_total, item_total, item_count
FROM (SELECT order_id, max(order_total) AS stated_total, {_GROSS_REVENUE} AS item_total,
             count(*) AS item_count, bool_or(price IS NULL) AS unpriced
      FROM order_items WHERE order_id IS NOT NULL GROUP BY ALL)
WHERE conflict IS NOT NULL
"""
