"""Leaderboards: named sets of members with scores, all stored in one table.

Commands are applied in ``seq`` order. ``set`` overwrites a score, ``incr`` increments it, starting
from 0, and ``drop`` clears a board, which can be repopulated later. Members are sorted by score
descending, with ties broken by name in descending byte order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from lapledger.functions.totals import add_ignore_nulls
from lapledger.operators.frames import union_all
from lapledger.operators.ordering import with_rank, with_row_number
from lapledger.operators.skew import (
    SALT_COLUMN,
    distinct_keys,
    last_per_key,
    salted_aggregate,
    with_group_aggregates,
    with_salt,
)
from lapledger.scratch import checkpoint

MEMBER_KEY = ["board", "member_name"]
SCORE_TYPE = "decimal(22,2)"

# Up to this rank, Spark applies each board's top-N limit before the shuffle.
TOP_N_THRESHOLD = 1000

SEASON_BOARD_PREFIX = "drivers:"


def board_order() -> list[Column]:
    """Return the sort order for a board's members, highest score first."""
    return [desc("score"), desc("member_name")]


def season_board() -> Column:
    """Build the ``board`` name for the driver standings of ``season_year``."""
    return concat(lit(SEASON_BOARD_PREFIX), "season_year").alias("board")


def _is_score_update() -> Column:
    return col("op").isin("set", "incr")


def _is_complete() -> Column:
    return col("member_name").isNotNull() & col("amount").isNotNull()


def is_effective() -> Column:
    """Build a predicate that matches events that modify a board."""
    return (col("op") == "drop") | (_is_score_update() & _is_complete())


def validate_commands(events: DataFrame) -> DataFrame:
    """Select set, incr and drop events, with a ``reason`` if an update lacks a member or amount."""
    reason = when(col("member_name").isNull(), "missing_member").otherwise(
        "missing_amount"
    )
    return events.filter(_is_score_update() | (col("op") == "drop")).select(
        "seq",
        *MEMBER_KEY,
        "op",
        "amount",
        when(~is_effective(), reason).alias("reason"),
    )


def _get_effective_commands(commands: DataFrame) -> DataFrame:
    """Return each member's deduplicated updates from the latest reset (set or board drop) onward.

    The score is the sum of these amounts. ``restarted`` indicates whether a reset occurred.
    """
    seq, op = col("seq"), col("op")
    salted = with_salt(commands.filter(is_effective()), "seq")
    updates = salted.filter(_is_score_update()).distinct()
    for name, keys in {"drop": ["board"], "set": MEMBER_KEY}.items():
        latest = salted_aggregate(
            salted, keys, F.max(when(op == name, seq)).alias(f"last_{name}")
        )
        updates = updates.join(
            latest.filter(col(f"last_{name}").isNotNull()), [*keys, SALT_COLUMN], "left"
        )
    reset_seq = greatest("last_drop", "last_set")
    return updates.filter(reset_seq.isNull() | (seq >= reset_seq)).withColumn(
        "restarted", reset_seq.isNotNull()
    )


def compute_final_boards(events: DataFrame) -> DataFrame:
    """Compute the final state of the boards from a full event log, ignoring duplicate events."""
    commands = events.select("seq", *MEMBER_KEY, "op", "amount")
    return (
        _get_effective_commands(commands)
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("amount").cast(SCORE_TYPE).alias("score"))
    )


def apply_commands(
    stored_members: DataFrame,
    dropped_members: DataFrame,
    commands: DataFrame,
    later_commands: DataFrame,
) -> DataFrame:
    """Return the members changed by a batch of commands, with a null ``score`` for deletions.

    Args:
        stored_members, dropped_members: Stored members the batch references, and those it drops.
        later_commands: Their already applied commands that follow the batch's first in the log.
            These let a late-arriving set or drop produce the same score as ``seq`` order would.
    """
    replay_commands = union_all(
        [commands.withColumn("is_new", lit(True)), later_commands]
    )
    changes = (
        _get_effective_commands(replay_commands)
        .filter(col("restarted") | col("is_new"))
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("amount").alias("amount"), bool_or("restarted").alias("restarted"))
    )
    score_inputs = [
        changes,
        stored_members,
        dropped_members.withColumn("restarted", lit(True)),
    ]
    base_score = when(~bool_or("restarted").eqNullSafe(True), F.max("score"))
    score = add_ignore_nulls(base_score, F.max("amount")).cast(SCORE_TYPE)
    return union_all(score_inputs).groupBy(*MEMBER_KEY).agg(score.alias("score"))


def set_scores(boards: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert entries into the boards, setting each member's score to ``amount``.

    Multiple entries for one member require a ``seq`` column; the highest ``seq`` is used.
    """
    entries = entries.filter(_is_complete())
    latest = (
        last_per_key(entries, MEMBER_KEY, "seq")
        if "seq" in entries.columns
        else entries
    )
    score = coalesce("amount", "score").cast(SCORE_TYPE).alias("score")
    return boards.join(latest, MEMBER_KEY, "full").select(*MEMBER_KEY, score)


def increment_scores(boards: DataFrame, increments: DataFrame) -> DataFrame:
    """Add each ``amount`` to its member's score. New members start from 0."""
    deltas = increments.filter(_is_complete()).select(
        *MEMBER_KEY, col("amount").alias("score")
    )
    return (
        boards.unionByName(deltas)
        .groupBy(*MEMBER_KEY)
        .agg(F.sum("score").cast(SCORE_TYPE).alias("score"))
    )


def drop_boards(boards: DataFrame, board_names: DataFrame) -> DataFrame:
    """Remove the boards listed in the ``board`` column of ``board_names``."""
    return boards.join(distinct_keys(board_names, ["board"]), "board", "left_anti")


def with_board_position(boards: DataFrame) -> DataFrame:
    """Add each member's unique, 1-based ``position`` within its board."""
    return with_row_number(boards, ["board"], board_order(), "position")


def board_range(boards: DataFrame, start: int, stop: int) -> DataFrame:
    """Return the members of each board ranked from ``start`` to ``stop``, inclusive.

    Ranks are 0-based. Negative ranks count from the bottom, where -1 is last.
    """
    if start >= 0 and 0 <= stop < TOP_N_THRESHOLD:
        position = row_number().over(
            Window.partitionBy("board").orderBy(*board_order())
        )
        ranked = boards.withColumn("position", position)
    else:
        ranked = with_board_position(boards)
        if min(start, stop) < 0:
            member_count = count("*").alias("members")
            ranked = with_group_aggregates(
                ranked, ["board"], member_count, spread_by="member_name"
            )
    first, last = (
        rank + 1 if rank >= 0 else col("members") + rank + 1 for rank in (start, stop)
    )
    return ranked.filter(col("position").between(first, last)).select(
        "board", col("position").cast("bigint"), "member_name", "score"
    )


def refresh_leaders(
    leaders: DataFrame,
    load_members: Callable[[DataFrame], DataFrame],
    changed: DataFrame,
    top_n: int,
) -> DataFrame:
    """Incrementally refresh the ``top_n`` members of boards changed by :func:`apply_commands`.

    The candidates are the previous ``leaders`` and the changed members. A full board is read, by
    passing its name to ``load_members``, only if one of its leaders lost points or was removed.
    """
    previous = leaders.select(*MEMBER_KEY, col("score").alias("former")).join(
        changed, MEMBER_KEY
    )
    decreased = checkpoint(
        previous.filter(col("score").isNull() | (col("score") < col("former")))
    )
    candidates = leaders.select(*MEMBER_KEY, "score").unionByName(
        load_members(decreased.select("board"))
    )
    unchanged = candidates.dropDuplicates(MEMBER_KEY).join(
        changed, MEMBER_KEY, "left_anti"
    )
    return board_range(
        unchanged.unionByName(changed.dropna(subset=["score"])), 0, top_n - 1
    )


def lookup_member_scores(boards: DataFrame, members: DataFrame) -> DataFrame:
    """Left join members to their board rows, with nulls for unmatched members."""
    return members.join(boards, MEMBER_KEY, "left")


def lookup_member_ranks(boards: DataFrame, members: DataFrame) -> DataFrame:
    """Look up each member's ``score``, 0-based ``rank`` and ``position``, or nulls if absent."""
    return lookup_member_scores(with_board_position(boards), members).select(
        *members.columns, "score", (col("position") - 1).alias("rank"), "position"
    )


def share_ahead(boards: DataFrame) -> DataFrame:
    """Return each member with the board size and the exact fraction of members scoring higher."""
    ranked = with_rank(
        boards, ["board"], ["score"], descending=True, spread_by="member_name"
    )
    member_count = count("*").alias("members")
    with_counts = with_group_aggregates(
        ranked, ["board"], member_count, spread_by="member_name"
    )
    fraction = (col("position") - 1) / col("members")
    return with_counts.select(
        *MEMBER_KEY, "score", "members", fraction.alias("share_ahead")
    )


def official_scores(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Sum ``points`` by season board and driver name. Drivers with the same name are merged."""
    names = drivers.select(
        col("id").alias("driver_id"), col("full_name").alias("member_name")
    )
    return (
        results.groupBy("season_year", "driver_id")
        .agg(F.sum("points").alias("points"))
        .join(names.dropna(), "driver_id")
        .groupBy(season_board(), "member_name")
        .agg(F.sum("points").alias("points"))
    )


def find_score_mismatches(boards: DataFrame, official: DataFrame) -> DataFrame:
    """Find members whose ``score`` and official ``points`` differ. Missing values count as 0."""
    return (
        boards.join(official, MEMBER_KEY, "full")
        .fillna(0, ["score", "points"])
        .withColumn("difference", (col("score") - col("points")).cast("decimal(24,2)"))
        .filter(col("difference") != 0)
    )
