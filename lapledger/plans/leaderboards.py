"""Jobs that maintain and query leaderboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.operators import board_history, leaderboards
from lapledger.operators.frames import rejected, union_all
from lapledger.plans.steps import load_results
from lapledger.scratch import checkpoint
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import Journal
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import BOARD_COMMANDS, BOARD_LEADERS, BOARDS
from lapledger.sources.warehouse import Warehouse, Write, upsert


def build_leaderboard_writes(
    journal: Journal, commands: DataFrame
) -> tuple[list[Write], DataFrame]:
    """Return the writes and the changed members for a batch of new, validated commands."""
    warehouse = journal.warehouse
    entry = journal.entry(commands)
    is_drop = col("op") == "drop"
    member_lookup = KeyLookup(entry.rows.select(*leaderboards.MEMBER_KEY))
    drop_lookup = KeyLookup(entry.rows.filter(is_drop).select("board"))
    newer = journal.overtaking(entry)
    relevant_newer = union_all(
        [member_lookup(newer), drop_lookup(newer), newer.filter(is_drop)]
    )
    stored = warehouse.read(BOARDS, member_lookup), warehouse.read(BOARDS, drop_lookup)
    changed = checkpoint(
        leaderboards.apply_commands(*stored, entry.rows, relevant_newer)
    )
    is_deleted = col("score").isNull()
    board_upsert = upsert(
        BOARDS, changed.filter(~is_deleted), removed=changed.filter(is_deleted)
    )
    return [entry, board_upsert, journal.quarantine(rejected(entry.rows))], changed


def leaders_write(warehouse: Warehouse, changed: DataFrame, top: int) -> Write:
    """Build the upsert that refreshes the stored leaders of boards with ``changed`` members."""
    previous = checkpoint(warehouse.lookup(BOARD_LEADERS, changed))
    lookup_members = partial(warehouse.lookup, BOARDS)
    leaders = checkpoint(
        leaderboards.refresh_leaders(previous, lookup_members, changed, top)
    )
    return upsert(
        BOARD_LEADERS,
        leaders,
        previous.join(leaders, [*BOARD_LEADERS.key], "left_anti"),
    )


def _looked_up_members(events: DataFrame) -> DataFrame:
    lookups = events.filter(col("op") == "lookup")
    return lookups.select(*leaderboards.MEMBER_KEY).dropna().distinct()


def _official_scores(inputs: Inputs) -> DataFrame:
    return leaderboards.official_scores(load_results(inputs), inputs.drivers)


def leaderboard_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Apply set, increment and drop commands to the stored boards, and rank every member."""
    warehouse = Warehouse(spark, output_dir)
    journal = Journal(warehouse, BOARD_COMMANDS)
    commands = leaderboards.validate_commands(Inputs(spark, data_dir).score_events)
    for batch in journal.pending(commands, batches):
        writes, _ = build_leaderboard_writes(journal, batch)
        warehouse.commit(*writes)
    return leaderboards.with_board_position(warehouse.read(BOARDS))


def leaderboard_range(
    spark: SparkSession, data_dir: str, *, start: int = 0, stop: int = 2
) -> DataFrame:
    """Return each board's members within a rank range, by default the top three."""
    boards = leaderboards.compute_final_boards(Inputs(spark, data_dir).score_events)
    return leaderboards.board_range(boards, start, stop)


def leaderboard_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current score and rank of every member with a lookup event."""
    events = Inputs(spark, data_dir).score_events
    members = _looked_up_members(events)
    board_lookup = KeyLookup(members.select("board").distinct())
    return leaderboards.lookup_member_ranks(
        leaderboards.compute_final_boards(board_lookup(events)), members
    )


def leaderboard_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current score of every member with a lookup event, without sorting any board."""
    events = Inputs(spark, data_dir).score_events
    return leaderboards.lookup_member_scores(
        leaderboards.compute_final_boards(events), _looked_up_members(events)
    )


def leaderboard_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's score before and after every set and increment command."""
    return board_history.score_history(Inputs(spark, data_dir).score_events)


def leaderboard_rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time score and rank for each lookup event."""
    return board_history.ranks_as_of(Inputs(spark, data_dir).score_events)


def leaderboard_vs_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the manually maintained season boards and the official results."""
    inputs = Inputs(spark, data_dir)
    is_season_board = col("board").startswith(leaderboards.SEASON_BOARD_PREFIX)
    boards = leaderboards.compute_final_boards(
        inputs.score_events.filter(is_season_board)
    )
    return leaderboards.find_score_mismatches(boards, _official_scores(inputs))


def leaderboard_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all boards with the drivers' season scores overwritten by their official points."""
    inputs = Inputs(spark, data_dir)
    new_scores = _official_scores(inputs).withColumnRenamed("points", "amount")
    return leaderboards.set_scores(
        leaderboards.compute_final_boards(inputs.score_events), new_scores
    )


def leaderboard_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all boards with the points from recorded results added to the season scores."""
    inputs = Inputs(spark, data_dir)
    increments = _official_scores(inputs).withColumnRenamed("points", "amount")
    return leaderboards.increment_scores(
        leaderboards.compute_final_boards(inputs.score_events), increments
    )


def leaderboard_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all boards except those for past seasons in the calendar."""
    inputs = Inputs(spark, data_dir)
    latest_season = inputs.rounds.agg(F.max("season_year")).scalar()
    past_boards = inputs.rounds.filter(col("season_year") < latest_season).select(
        leaderboards.season_board()
    )
    return leaderboards.drop_boards(
        leaderboards.compute_final_boards(inputs.score_events), past_boards
    )


def approx_board_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member, compute the fraction of their board with a higher score.

    An approximation would suffice, but range-partitioned ranking is exact at any board size.
    """
    return leaderboards.share_ahead(
        leaderboards.compute_final_boards(Inputs(spark, data_dir).score_events)
    )
