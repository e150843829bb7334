"""CTEs and expressions shared by the DuckDB reference queries."""

POINTS = """CASE WHEN finish_position BETWEEN 1 AND 10
    THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][finish_position] ELSE 0 END"""

RUN_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

CALLS = "calls AS (SELECT DISTINCT * FROM app_calls)"

CALENDAR = """calendar AS (
    SELECT s.id AS session_id, s.* EXCLUDE (id), g.* EXCLUDE (id)
    FROM race_sessions s JOIN grand_prix g ON g.id = s.grand_prix_id
)"""

VALID_RESULT_CALLS = f"""{CALLS}, {CALENDAR},
valid_calls AS (
    SELECT seq, session_id, driver_id, constructor_id, finish_position, season_year, round_number,
           {POINTS} AS points
    FROM calls JOIN calendar USING (session_id)
    WHERE call_name = 'record_result' AND season_year IS NOT NULL
      AND driver_id IN (SELECT id FROM drivers)
)"""

RESULTS = f"""{VALID_RESULT_CALLS},
results AS (
    SELECT * REPLACE (first_value(constructor_id) OVER (result ORDER BY seq) AS constructor_id),
           count(*) OVER result AS calls
    FROM valid_calls
    WINDOW result AS (PARTITION BY session_id, driver_id)
    QUALIFY seq = max(seq) OVER result
)"""

VALID_SALE_CALLS = f"""{CALLS},
valid_sales AS (
    SELECT c.seq, c.ticket_id, c.user_id, t.session_id, p.base_price AS price
    FROM calls c JOIN tickets t ON t.id = c.ticket_id JOIN price_tiers p ON p.id = t.price_tier_id
    WHERE call_name = 'sell_ticket' AND NOT is_sold AND base_price IS NOT NULL
      AND NOT EXISTS (FROM order_items i WHERE i.ticket_id = t.id)
      AND (c.user_id IS NULL OR c.user_id IN (SELECT id FROM app_users))
)"""

AUDIT_ENTRIES = """entries AS (
    SELECT DISTINCT seq, table_name, coalesce(new_id, old_id)::VARCHAR AS row_id,
           change_action AS action, changed_at, coalesce(changed_by, 1) AS changed_by
    FROM row_changes
    WHERE table_name IN ('orders', 'sessions', 'users')
      AND change_action IN ('INSERT', 'UPDATE', 'DELETE')
)"""

SCORE_HISTORY = """events AS (
    SELECT *, count(*) FILTER (op = 'drop') OVER (PARTITION BY board ORDER BY seq) AS era,
           count(*) FILTER (op = 'drop') OVER (PARTITION BY board) AS last_era
    FROM (SELECT DISTINCT * FROM score_events)
),
writes AS (
    SELECT *, count(*) FILTER (op = 'set')
              OVER (PARTITION BY board, era, member_name ORDER BY seq) AS sets_so_far
    FROM events
    WHERE op IN ('set', 'incr') AND member_name IS NOT NULL AND amount IS NOT NULL
),
history AS (
    SELECT *,
           sum(amount) OVER (PARTITION BY board, era, member_name, sets_so_far ORDER BY seq)
               ::DECIMAL(22, 2) AS score,
           lead(seq) OVER (PARTITION BY board, era, member_name ORDER BY seq) AS next_seq
    FROM writes
)"""

BOARDS = f"""{SCORE_HISTORY},
boards AS (
    SELECT board, member_name, score,
           row_number() OVER (PARTITION BY board ORDER BY score DESC, member_name DESC) AS position
    FROM history WHERE era = last_era AND next_seq IS NULL
)"""

CHECKED_LAPS = """checked_laps AS (
    SELECT DISTINCT *,
           CASE WHEN session_id IS NULL OR driver_id IS NULL OR lap_number IS NULL
                THEN 'missing_key'
                WHEN round(greatest(abs(sector_1), abs(sector_2), abs(sector_3)), 3) >= 1000
                THEN 'overflow'
                ELSE 'stored' END AS outcome
    FROM lap_times
),
stored_laps AS (
    SELECT id, session_id, driver_id, lap_number,
           round(sector_1, 3)::DECIMAL(6, 3) AS sector_1,
           round(sector_2, 3)::DECIMAL(6, 3) AS sector_2,
           round(sector_3, 3)::DECIMAL(6, 3) AS sector_3, tyre_compound
    FROM checked_laps WHERE outcome = 'stored'
)"""

LAP_TIME = """CASE WHEN sector_1 > 0 AND sector_2 > 0 AND sector_3 > 0
    THEN sector_1::DECIMAL(12, 4) + sector_2 + sector_3 END::DECIMAL(12, 4)"""

ALL_SECTORS = """(
    coalesce(sum(sector_1), 0) + coalesce(sum(sector_2), 0) + coalesce(sum(sector_3), 0)
)"""

CURRENT_LAPS = f"""current_laps AS (
    SELECT *, {LAP_TIME} AS lap_time, upper(trim(tyre_compound, ' ')) AS compound
    FROM lap_times
    WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, driver_id, lap_number ORDER BY id DESC) = 1
)"""

CURRENT_SAMPLES = """samples AS (
    FROM sensor_samples WHERE COLUMNS(* EXCLUDE (reading)) IS NOT NULL
    QUALIFY reading IS NOT NULL AND row_number() OVER (
        PARTITION BY session_id, driver_id, lap_number, sensor, offset_ms ORDER BY id DESC
    ) = 1
)"""

FIRST_DOCUMENTS = """first_documents AS (
    FROM telemetry_docs WHERE session_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY session_id, driver_id)
)"""

DOCUMENT_LAPS = """document_laps AS (
    SELECT * EXCLUDE (lap), lap.*
    FROM (SELECT doc_id, generate_subscripts(laps, 1)::INTEGER AS lap_index, session_id, driver_id,
                 uploaded_at, unnest(laps) AS lap
          FROM telemetry_docs)
)"""

JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"
