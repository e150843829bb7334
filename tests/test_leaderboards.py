"""Tests for leaderboard commands and queries."""

import random

import pytest

from lapledger import Warehouse
from lapledger.operators import leaderboards as boards
from lapledger.plans import leaderboards, leaderboards_sql
from lapledger.sources.stored import BOARDS
from tests.support.compare import assert_matches_sql, rows
from tests.support.tables import create_df, make_records


@pytest.fixture
def amounts(spark):
    def create_season_events(*values: tuple):
        events = [(seq, "season", *value) for seq, value in enumerate(values)]
        return create_df(
            spark, "seq int, board string, member_name string, amount int", events
        )

    return create_season_events


@pytest.fixture
def season(spark, amounts):
    # Sample season points, not real standings. The first entry is overwritten.
    entries = [
        ("Verstappen", 350),
        ("Norris", 280),
        ("Leclerc", 300),
        ("Hamilton", 150),
    ]
    return boards.set_scores(
        create_df(spark, BOARDS.columns, []), amounts(("Norris", 999), *entries)
    )


def test_incrementing_scores_updates_ranks(season, amounts):
    top_three = rows(boards.board_range(season, 0, 2), "position member_name score")
    assert top_three == [
        (1, "Verstappen", 350),
        (2, "Leclerc", 300),
        (3, "Norris", 280),
    ]

    increments_df = amounts(("Norris", 25), ("Leclerc", 5), ("New", 0))
    updated_df = boards.increment_scores(season, increments_df)
    keys_df = amounts(("Leclerc", 0), ("New", 0), ("Nobody", 0), ("Norris", 0)).select(
        *boards.MEMBER_KEY
    )
    assert rows(
        boards.lookup_member_ranks(updated_df, keys_df),
        "member_name score rank position",
    ) == [
        ("Leclerc", 305, 2, 3),
        ("New", 0, 4, 5),
        ("Nobody", None, None, None),
        ("Norris", 305, 1, 2),
    ]
    assert rows(boards.drop_boards(updated_df, keys_df)) == []


@pytest.mark.parametrize(
    ("start", "stop", "positions"),
    [(1, 1, [2]), (2, 5000, [3, 4]), (1, -2, [2, 3]), (-9, 0, [1]), (3, 1, [])],
)
def test_board_range_is_inclusive_and_supports_negative_indices(
    season, start, stop, positions
):
    assert rows(boards.board_range(season, start, stop), "position") == [
        (p,) for p in positions
    ]


def test_dropped_board_is_deleted_and_can_be_repopulated(spark, inputs_of, output_dir):
    events = make_records(
        "seq board op member_name amount",
        (1, "a", "set", "x", 5),
        (2, "b", "set", "y", 7),
        (3, "b", "incr", None, 1),
        (4, "a", "drop", None, None),
        (5, "b", "drop", None, None),
        (6, "b", "incr", "y", 1),
        (7, "b", "set", "y", None),
    )
    leaderboards.leaderboard_replay(spark, inputs_of(score_events=events), output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert rows(warehouse.read("boards")) == [("b", "y", 1)]
    rejected_commands = rows(warehouse.read("rejected_board_commands"), "seq reason")
    assert rejected_commands == [(3, "missing_member"), (7, "missing_amount")]


def test_rank_as_of_matches_reference_on_skewed_board(spark, inputs_of):
    """Use enough lookups for three tree levels, with a third of the events on one member."""
    rng = random.Random(7)
    events = make_records(
        "seq board op member_name amount",
        *(
            (
                seq,
                "fans",
                rng.choice(["lookup"] * 20 + ["incr"] * 19 + ["set"]),
                f"fan {rng.choice([0, rng.randrange(60), rng.randrange(60)])}",
                rng.randint(-2, 2),
            )
            for seq in range(2600)
        ),
    )
    data_dir = inputs_of(score_events=events)
    ranks_df = leaderboards.leaderboard_rank_as_of(spark, data_dir)
    assert_matches_sql(ranks_df, leaderboards_sql.LEADERBOARD_RANK_AS_OF, data_dir)
