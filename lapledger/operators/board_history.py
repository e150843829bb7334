"""Point-in-time leaderboard scores and ranks, reconstructed from the event log.

An *era* is the segment of a board's log between two drop events. Eras are mutually independent.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from lapledger.functions.totals import add_ignore_nulls, coalesce_zero
from lapledger.operators.frames import union_all
from lapledger.operators.leaderboards import (
    MEMBER_KEY,
    SCORE_TYPE,
    board_order,
    is_effective,
)
from lapledger.operators.ordering import (
    apply_two_phase_window,
    cumulative_frame,
    with_running_totals,
)

_ERA_KEY = ["board", "era"]

# Ranks are computed with a prefix-sum tree of fan-out 2**_DIGIT_BITS. A higher fan-out means fewer
# rows per score change and more per lookup, and lookups are far less frequent.
_DIGIT_BITS = 5


def _is_lookup() -> Column:
    return col("op") == "lookup"


def _with_eras(events: DataFrame) -> DataFrame:
    """Return distinct non-drop events with their ``era`` and ``moment`` (running lookup count)."""
    with_counts = with_running_totals(
        events.select("seq", *MEMBER_KEY, "op", "amount").distinct(),
        ["board"],
        ["seq"],
        era=(col("op") == "drop").cast("int"),
        moment=_is_lookup().cast("int"),
    )
    return with_counts.filter(col("op") != "drop")


def _accumulate_steps(steps: DataFrame, window: WindowSpec, prefix: str) -> DataFrame:
    """Accumulate steps over ``window``, where a step is an ``absolute`` or relative ``amount``.

    Each cumulative result is itself a step. The previous row's result is added in columns prefixed
    with ``prefix``.
    """
    is_absolute = col("absolute")
    amount = col("amount")
    delta_sum = col("added")
    base = last(
        when(is_absolute, amount - coalesce_zero(delta_sum)), ignorenulls=True
    ).over(cumulative_frame(window))
    return (
        steps.withColumn(
            "added", F.sum(when(~is_absolute, amount)).over(cumulative_frame(window))
        )
        .withColumn("base", base)
        .withColumns(
            {
                "absolute": col("base").isNotNull(),
                "amount": add_ignore_nulls(col("base"), delta_sum).cast(SCORE_TYPE),
            }
        )
        .withColumns(
            {prefix + name: lag(name).over(window) for name in ("absolute", "amount")}
        )
        .drop("added", "base")
    )


def _with_scores(events: DataFrame) -> DataFrame:
    """Add ``score_before`` and ``score_after``, null while the member is not on the board."""
    steps = _with_eras(events).withColumns(
        {"absolute": col("op") == "set", "amount": when(~_is_lookup(), col("amount"))}
    )
    accumulated = apply_two_phase_window(
        steps,
        [*_ERA_KEY, "member_name"],
        ["seq"],
        inside=lambda rows, window: _accumulate_steps(rows, window, "previous_"),
        across=lambda last_rows, window: _accumulate_steps(
            last_rows, window, "carried_"
        ),
    )

    def resolve_score(prefix: str) -> Column:
        amount = col(f"{prefix}amount")
        with_carry = add_ignore_nulls(col("carried_amount"), amount)
        return (
            when(col(f"{prefix}absolute"), amount)
            .otherwise(with_carry)
            .cast(SCORE_TYPE)
        )

    return accumulated.withColumns(
        {"score_before": resolve_score("previous_"), "score_after": resolve_score("")}
    )


def score_history(events: DataFrame) -> DataFrame:
    """Return every effective set and increment with the member's score before and after it."""
    scored = _with_scores(events.filter(is_effective()))
    return scored.select("seq", *MEMBER_KEY, "op", "score_before", "score_after")


def _count_ahead(rank_events: DataFrame) -> DataFrame:
    """For each rank query, sum the weights of earlier updates that sort ahead of it on its board.

    A row with weight 1 or -1 is an update that adds or removes a member's score; a row with weight
    0 is a query. Comparing all updates with all queries would be quadratic. Instead, queries are
    numbered in board order and form the leaves of a prefix-sum tree. Each update is added to one
    node per level, and each query reads running totals from the few nodes that cover all preceding
    leaves.
    """
    is_query = col("weight") == 0
    indexed = with_running_totals(
        rank_events,
        _ERA_KEY,
        [*board_order(), is_query.desc()],
        ["seq"],
        leaf=is_query.cast("int"),
    )
    max_leaf = indexed.agg(coalesce_zero(F.max("leaf"))).first()[0]
    shifts = list(range(0, max(max_leaf.bit_length(), 1), _DIGIT_BITS))
    nodes = indexed.withColumn("shift", explode(lit(shifts))).withColumn(
        "node", expr("shiftright(leaf, shift)")
    )

    node = col("node")
    node_key = [*_ERA_KEY, "shift", "node"]
    node_updates = (
        nodes.filter(~is_query)
        .groupBy(*node_key, "moment")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
    first_sibling = node - node % (1 << _DIGIT_BITS)
    node_queries = (
        nodes.filter(is_query & (node > first_sibling))
        .withColumn("node", explode(sequence(first_sibling, node - 1)))
        .select(*node_key, "moment", "weight", "seq")
    )
    # Each query starts a new ``moment``, so it must sort before the updates in that moment.
    totals = with_running_totals(
        union_all([node_queries, node_updates]),
        node_key,
        ["moment", is_query.desc()],
        ahead=col("weight"),
    )
    return totals.filter(is_query).groupBy("seq").agg(F.sum("ahead").alias("rank"))


def ranks_as_of(events: DataFrame) -> DataFrame:
    """Return every lookup with the member's score, rank and position as of its ``seq``."""
    scored = _with_scores(events.filter(is_effective() | _is_lookup()))

    def build_rank_event(score_column: str, weight: Column) -> Column:
        return struct(col(score_column).alias("score"), weight.alias("weight"))

    is_update = ~_is_lookup()
    event_pair = array(
        build_rank_event("score_after", is_update.cast("int")),
        build_rank_event("score_before", when(is_update, -1)),
    )
    rank_events = scored.select(
        *_ERA_KEY, "member_name", "seq", "moment", inline(event_pair)
    )
    ranks = _count_ahead(rank_events.dropna(subset=["score", "weight"]))
    return (
        scored.filter(_is_lookup())
        .select("seq", *MEMBER_KEY, col("score_after").alias("score"))
        .join(ranks, "seq", "left")
        .withColumn("position", col("rank") + 1)
    )
