"""Tests that pace analyses are independent of how runs are split into legs (chunks of laps)."""

import pytest

from lapledger.jobs import JOBS
from lapledger.operators import pace
from tests.support.compare import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "name",
    ["driver_pace_chart", "race_lap_positions", "tyre_stints", "tyre_wear_model"],
)
def test_results_match_reference_with_small_lap_chunks(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(pace, "LAPS_PER_LEG", 3)
    assert_matches_sql(
        JOBS[name](spark, sample_dir), get_reference_sql(JOBS[name]), sample_dir
    )


@pytest.mark.parametrize("name", ["driver_pace_chart", "tyre_stints"])
def test_typical_length_runs_use_two_shuffles_and_no_join(
    spark, sample_dir, capsys, name
):
    JOBS[name](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Join" not in plan
