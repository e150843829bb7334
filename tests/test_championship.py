"""Tests for race results, standings and teammate head-to-head comparisons."""

import random

import numpy as np
import pytest

from lapledger import Warehouse
from lapledger.operators import duels
from lapledger.plans import championship
from tests.support.compare import assert_same_rows, rows
from tests.support.scenario import CALENDAR_TABLES
from tests.support.tables import make_call, append_input_file, create_df, make_records


def results(*values: tuple) -> list[dict]:
    records = make_records(
        "seq session_id driver_id constructor_id finish_position", *values
    )
    return [make_call(name="record_result", **record) for record in records]


def test_correction_overwrites_result_but_accumulates_in_standings(
    spark, inputs_of, output_dir
):
    initial_calls = results(
        (1, 1, 1, 1, 1), (2, 1, 2, 2, 2), (3, 2, 1, 1, 11), (4, 2, 2, 2, 1)
    )
    data_dir = inputs_of(**CALENDAR_TABLES, app_calls=initial_calls)
    championship.record_race_results(spark, data_dir, output_dir, batches=1)
    valid_calls = results((5, 1, 1, 2, 3), (6, 2, 3, 1, None), (7, 1, 3, 1, 10))
    append_input_file(
        data_dir, "app_calls", valid_calls + results((8, 1, 99, 1, 1), (9, 99, 1, 1, 1))
    )
    championship.record_race_results(spark, data_dir, output_dir, batches=1)

    warehouse = Warehouse(spark, output_dir)
    columns = "session_id driver_id id constructor_id finish_position points"
    assert rows(warehouse.read("session_results"), columns)[0] == (1, 1, 1, 1, 3, 15)
    running_totals = rows(
        warehouse.read("driver_standings"), "driver_id id points wins"
    )
    assert running_totals == [(1, 1, 40, 1), (2, 2, 43, 1), (3, 6, 1, None)]
    rejected_calls = rows(warehouse.read("rejected_result_calls"), "seq reason")
    assert rejected_calls == [(8, "unknown_driver"), (9, "no_season")]

    championship.rebuild_driver_standings(spark, data_dir, output_dir)
    rebuilt_df = Warehouse(spark, output_dir).read("driver_standings")
    assert rows(rebuilt_df, "driver_id id points wins") == [
        (1, 1, 15, 0),
        (2, 2, 43, 1),
        (3, 6, 1, 0),
    ]
    constructor_standings_df = championship.constructor_standings(
        spark, data_dir, output_dir
    )
    assert rows(constructor_standings_df) == [(2024, 1, 16, 0), (2024, 2, 43, 1)]


def test_calls_included_in_rebuild_are_not_double_counted(spark, inputs_of, output_dir):
    data_dir = inputs_of(
        **CALENDAR_TABLES, app_calls=results((1, 1, 1, 1, 1), (2, 1, 1, 1, 2))
    )
    championship.rebuild_driver_standings(spark, data_dir, output_dir)
    append_input_file(data_dir, "app_calls", results((3, 2, 1, 1, 1)))
    standings_df = championship.accumulate_standings(spark, data_dir, output_dir)
    assert rows(standings_df) == [(2024, 1, 18 + 25, 1)]


@pytest.fixture
def finishes() -> list[tuple]:
    """Return (session, driver, position) rows for one team: a large squad with ties and small squads."""
    rng = random.Random(5)
    large_squad = [(0, driver, rng.randint(1, 12)) for driver in range(40)]
    tied_squad = [(1, driver, 3) for driver in range(37, 45)]
    pairs = [
        (session, driver, driver + 1)
        for session in range(2, 30)
        for driver in rng.sample(range(12), 2)
    ]
    return large_squad + tied_squad + pairs


@pytest.fixture
def members(spark, finishes):
    results_df = create_df(
        spark, "session_id bigint, driver_id bigint, finish_position int", finishes
    )
    return duels.squad_members(
        results_df.selectExpr("*", "1 constructor_id", "2024 season_year")
    )


def test_large_squad_strengths_match_pairwise_reference(members, finishes):
    comparisons = [
        (a, b, p < q)
        for s, a, p in finishes
        for t, b, q in finishes
        if s == t and p != q
    ]
    opponents = {
        driver: [b for a, b, _ in comparisons if a == driver]
        for driver, _, _ in comparisons
    }
    wins = {
        driver: sum(won for a, _, won in comparisons if a == driver)
        for driver in opponents
    }
    strengths = dict.fromkeys(opponents, 1.0)
    for _ in range(3):
        strengths = {
            a: (wins[a] + 1)
            / (2 / (s + 1) + sum(1 / (s + strengths[b]) for b in opponents[a]))
            for a, s in strengths.items()
        }
    expected = sorted((a, len(opponents[a]), wins[a], strengths[a]) for a in opponents)
    assert_same_rows(
        rows(duels.fit_driver_strengths(members, passes=3, large_squad=4)), expected
    )


def test_squad_above_size_threshold_matches_reference_after_all_passes(spark):
    squad_size = duels.LARGE_SQUAD_THRESHOLD + 44
    positions = np.random.default_rng(0).integers(1, 200, squad_size)
    finishers = enumerate(positions.tolist())
    results_df = create_df(spark, "driver_id bigint, finish_position int", finishers)
    squad_df = results_df.selectExpr(
        "*", "1 session_id", "1 constructor_id", "2024 season_year"
    )

    comparison_mask = positions[:, None] != positions
    wins = (positions[:, None] < positions).sum(axis=1)
    strengths = np.ones(squad_size)
    for _ in range(duels.STRENGTH_PASSES):
        pairwise_sums = (comparison_mask / (strengths[:, None] + strengths)).sum(axis=1)
        strengths = (wins + 1) / (2 / (strengths + 1) + pairwise_sums)
    fitted_df = duels.fit_driver_strengths(
        duels.squad_members(squad_df), duels.STRENGTH_PASSES
    )
    assert [row[-1] for row in rows(fitted_df)] == pytest.approx(strengths, rel=1e-9)


def test_head_to_head_is_independent_of_block_size(members):
    assert rows(duels.head_to_head(members, large_squad=3)) == rows(
        duels.head_to_head(members)
    )
