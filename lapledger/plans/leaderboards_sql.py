"""DuckDB reference queries for the leaderboard jobs."""

from lapledger.plans.shared_sql import BOARDS, RESULTS, SCORE_HISTORY

_LOOKED_UP = """looked_up AS (
    SELECT DISTINCT board, member_name FROM events WHERE op = 'lookup' AND member_name IS NOT NULL
)"""

_BOARDS_AND_POINTS = f"""{BOARDS}, {RESULTS},
official AS (
    SELECT 'drivers:' || season_year AS board, full_name AS member_name,
           sum(points)::BIGINT AS points
    FROM results JOIN drivers ON id = driver_id WHERE full_name IS NOT NULL GROUP BY ALL
),
both_sides AS (FROM boards FULL JOIN official USING (board, member_name))"""

LEADERBOARD_REPLAY = f"WITH {BOARDS} FROM boards"

LEADERBOARD_RANGE = f"""
WITH {BOARDS}
SELECT board, position, member_name, score FROM boards WHERE position <= 3
"""

LEADERBOARD_RANK = f"""
WITH {BOARDS}, {_LOOKED_UP}
SELECT board, member_name, score, position - 1 AS rank, position
FROM looked_up LEFT JOIN boards USING (board, member_name)
"""

LEADERBOARD_SCORE = f"""
WITH {BOARDS}, {_LOOKED_UP}
SELECT board, member_name, score FROM looked_up LEFT JOIN boards USING (board, member_name)
"""

LEADERBOARD_SCORE_HISTORY = f"""
WITH {SCORE_HISTORY}
SELECT seq, board, member_name, op,
       lag(score) OVER (PARTITION BY board, era, member_name ORDER BY seq) AS score_before,
       score AS score_after
FROM history
"""

LEADERBOARD_RANK_AS_OF = f"""
WITH {SCORE_HISTORY},
lookups AS (FROM events WHERE op = 'lookup'),
seen AS (
    SELECT l.seq, h.member_name, h.score,
           row_number() OVER (PARTITION BY l.seq
                              ORDER BY h.score DESC, h.member_name DESC) AS position
    FROM lookups l JOIN history h USING (board, era)
    WHERE h.seq < l.seq AND (h.next_seq IS NULL OR h.next_seq > l.seq)
)
SELECT seq, board, member_name, score, position - 1 AS rank, position
FROM lookups LEFT JOIN seen USING (seq, member_name)
"""

LEADERBOARD_VS_STANDINGS = f"""
WITH {_BOARDS_AND_POINTS}
SELECT *, (score - points)::DECIMAL(24, 2) AS difference
FROM (SELECT board, member_name, coalesce(score, 0) AS score, coalesce(points, 0) AS points
      FROM both_sides)
WHERE starts_with(board, 'drivers:') AND score <> points
"""

LEADERBOARD_SET = f"""
WITH {_BOARDS_AND_POINTS}
SELECT board, member_name, coalesce(points, score)::DECIMAL(22, 2) AS score FROM both_sides
"""

LEADERBOARD_INCREMENT = f"""
WITH {_BOARDS_AND_POINTS}
SELECT board, member_name, (coalesce(score, 0) + coalesce(points, 0))::DECIMAL(22, 2) AS score
FROM both_sides
"""

LEADERBOARD_DROP = f"""
WITH {BOARDS}
SELECT board, member_name, score FROM boards
WHERE board NOT IN (SELECT 'drivers:' || season_year FROM grand_prix
                    WHERE season_year < (SELECT max(season_year) FROM grand_prix))
"""

APPROX_BOARD_PERCENTILE = f"""
WITH {BOARDS}
SELECT board, member_name, score, count(*) OVER (PARTITION BY board) AS members,
       (rank() OVER (PARTITION BY board ORDER BY score DESC) - 1) / members AS share_ahead
FROM boards
"""
