"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lapledger.operators.leaderboards import share_ahead
from lapledger.plans import pace, ticket_reports
from lapledger.plans.shared_sql import CALENDAR, CURRENT_LAPS
from tests.support.compare import rows, run_sql

LAP_TIMES_PER_TRACK = f"""
WITH {CALENDAR}, {CURRENT_LAPS}
SELECT track_id, compound, list(lap_time ORDER BY lap_time) AS times
FROM current_laps JOIN calendar USING (session_id)
WHERE lap_time IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
"""

EXACT_BUYERS = f"""
WITH {CALENDAR}
SELECT ['track', 'season', '', 'all'][grouping(season_year, track_id) + 1] AS level,
       season_year, track_id, count(*) AS item_count, count(DISTINCT user_id) AS buyers
FROM order_items JOIN tickets t ON t.id = ticket_id JOIN calendar USING (session_id)
WHERE user_id IS NOT NULL AND season_year IS NOT NULL AND track_id IS NOT NULL
GROUP BY ROLLUP (season_year, track_id)
"""


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir) -> str:
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def test_lap_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    approx_rows = rows(pace.approx_lap_quantiles(spark, data_dir))
    exact_rows = rows(run_sql(LAP_TIMES_PER_TRACK, data_dir))
    for (*group, num_laps, p10, p50, p90), (*exact_group, lap_times) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (group, num_laps) == (exact_group, len(lap_times))
        assert p10 <= p50 <= p90
        for quantile, lap_time in [(0.1, p10), (0.5, p50), (0.9, p90)]:
            assert lap_time in lap_times
            assert bisect_left(lap_times, lap_time) <= (quantile + 0.01) * num_laps
            assert bisect_right(lap_times, lap_time) >= (quantile - 0.01) * num_laps


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    approx_rows = rows(ticket_reports.approx_distinct_buyers(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, rows(run_sql(EXACT_BUYERS, data_dir)), strict=True
    ):
        assert approx_row[:-1] == exact_row[:-1]
        assert approx_row[-1] == pytest.approx(exact_row[-1], rel=0.05)


@pytest.mark.parametrize("members", [2000, 2001])
def test_share_ahead_is_exact_regardless_of_board_size(spark, members):
    board_df = spark.range(members).selectExpr(
        "'fans' board", "string(id) member_name", "-id score"
    )
    shares = rows(share_ahead(board_df), "score share_ahead")
    assert shares == sorted(
        (-num_ahead, num_ahead / members) for num_ahead in range(members)
    )


def test_share_ahead_is_non_increasing_with_score(spark):
    board_df = spark.range(20_000).selectExpr(
        "'fans' AS board",
        "string(id) AS member_name",
        "if(id % 3 = 0, 7, id % 977) AS score",
    )
    rows_by_score = rows(
        share_ahead(board_df).select("score", "share_ahead").distinct()
    )
    shares = [share for _, share in rows_by_score]
    assert len(rows_by_score) == 977
    assert (
        shares == sorted(shares, reverse=True)
        and 0 == shares[-1] < 0.99 < shares[0] <= 1
    )
