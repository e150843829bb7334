"""Head-to-head statistics and strength ratings for teammates.

A *squad* is the set of drivers classified for one team in one session. Most have two members, but
a mass-entry race can list its whole field under one team, which skews the data.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    sequence,
)

from lapledger.operators.frames import union_all
from lapledger.operators.ordering import with_rank
from lapledger.operators.skew import with_group_aggregates
from lapledger.scratch import checkpoint, scratch_table

SQUAD_KEY = ["session_id", "constructor_id"]

# Squads larger than this are split across tasks or processed without a self-join.
LARGE_SQUAD_THRESHOLD = 256

STRENGTH_PASSES = 20

# Broadcast up to this many strengths (16 bytes each) to avoid shuffling duels on every iteration.
MAX_BROADCAST_DRIVERS = 1_000_000

# Each iteration squares Spark's size estimate. Checkpoints keep it; writing a table resets it.
_PASSES_PER_TABLE = 7

# The trapezoid rule for 1/z = integral of exp(u - z * exp(u)) du. With this step, and with nodes
# covering z * exp(u) between these bounds, its error is no larger than floating-point rounding.
_QUADRATURE_STEP = 0.25
_QUADRATURE_BOUNDS = (1e-16, 40.0)


def squad_members(results: DataFrame) -> DataFrame:
    """Return results with a team, a positive position and a teammate, adding ``squad_size``."""
    classified = checkpoint(
        results.filter(
            col("constructor_id").isNotNull() & (col("finish_position") > 0)
        ).select(*SQUAD_KEY, "season_year", "driver_id", "finish_position")
    )
    with_squad_size = with_group_aggregates(
        classified, SQUAD_KEY, count("*").alias("squad_size"), spread_by="driver_id"
    )
    return checkpoint(with_squad_size.filter(col("squad_size") > 1))


def _join_teammates(members: DataFrame, block_size: int) -> DataFrame:
    """Self-join members within each squad, salting by block to spread large squads across tasks."""
    num_blocks = ceil(col("squad_size") / block_size).cast("int")
    teammates = members.select(
        *SQUAD_KEY,
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("driver_id").alias("rival_id"),
        col("finish_position").alias("rival_position"),
    )
    return (
        members.withColumn("block", pmod(F.hash("driver_id"), num_blocks))
        .join(teammates, [*SQUAD_KEY, "block"])
        .withColumn("ahead", col("finish_position") < col("rival_position"))
        .withColumn("behind", col("finish_position") > col("rival_position"))
    )


def head_to_head(
    members: DataFrame, large_squad: int = LARGE_SQUAD_THRESHOLD
) -> DataFrame:
    """Count each teammate pair's meetings per season and how often each driver finished ahead."""
    return (
        _join_teammates(members, large_squad)
        .filter(col("driver_id") < col("rival_id"))
        .groupBy(
            "season_year",
            "constructor_id",
            col("driver_id").alias("driver_a"),
            col("rival_id").alias("driver_b"),
        )
        .agg(
            count("*").alias("meetings"),
            count_if("ahead").alias("a_ahead"),
            count_if("behind").alias("b_ahead"),
        )
    )


def _large_squad_duel_stats(members: DataFrame) -> DataFrame:
    """Derive duel and win counts for members of large squads from their ranks."""
    ranked = with_rank(members, SQUAD_KEY, ["finish_position"], spread_by="driver_id")
    with_tie_count = with_group_aggregates(
        ranked,
        [*SQUAD_KEY, "finish_position"],
        count("*").alias("level"),
        spread_by="driver_id",
    )
    duels = col("squad_size") - col("level")
    losses = col("position") - 1
    return with_tie_count.select(
        "driver_id", duels.alias("duels"), (duels - losses).alias("wins")
    )


def _large_squad_denominators(members: DataFrame, strengths: DataFrame) -> DataFrame:
    """Compute the terms of each large-squad member's sum of 1/(s+t) without a self-join.

    Written as a sum of exponentials, 1/(s+t) has terms that factor into a function of s times a
    function of t. The rivals' factors can then be summed once per squad, excluding tied drivers.
    """
    min_strength, max_strength = strengths.agg(
        F.min("strength"), F.max("strength")
    ).first()
    first_node = math.floor(
        math.log(_QUADRATURE_BOUNDS[0] / (2 * max_strength)) / _QUADRATURE_STEP
    )
    last_node = math.ceil(
        math.log(_QUADRATURE_BOUNDS[1] / (2 * min_strength)) / _QUADRATURE_STEP
    )
    rate = exp(col("node") * _QUADRATURE_STEP)
    factors = checkpoint(
        members.join(strengths, "driver_id")
        .withColumn("node", explode(sequence(lit(first_node), lit(last_node))))
        .withColumn("factor", exp(-col("strength") * rate))
        .select(*SQUAD_KEY, "finish_position", "driver_id", "node", "factor")
    )
    for name, keys in {
        "everyone": SQUAD_KEY,
        "level": [*SQUAD_KEY, "finish_position"],
    }.items():
        total = F.sum("factor").alias(name)
        factors = with_group_aggregates(
            factors, [*keys, "node"], total, spread_by="driver_id"
        )
    denominator = (
        _QUADRATURE_STEP * rate * col("factor") * (col("everyone") - col("level"))
    )
    return factors.select("driver_id", denominator.alias("load"))


def _pairwise_denominators(pair_stats: DataFrame, strengths: DataFrame) -> DataFrame:
    """Sum 1/(s+t) over the duels of each driver and rival, where s and t are their strengths."""
    return (
        pair_stats.join(strengths, "driver_id")
        .join(strengths.toDF("rival_id", "rival_strength"), "rival_id")
        .selectExpr("driver_id", "duels / (strength + rival_strength) AS load")
    )


def fit_driver_strengths(
    members: DataFrame,
    passes: int = STRENGTH_PASSES,
    large_squad: int = LARGE_SQUAD_THRESHOLD,
) -> DataFrame:
    """Fit Bradley-Terry strengths to the duels between teammates, excluding ties.

    Uses minorization-maximization (Hunter, 2004) with initial strengths of 1. A prior of one win
    and one loss against a rival of strength 1 keeps the strengths of unbeaten drivers finite.
    """
    is_large = col("squad_size") > large_squad
    large_squad_df = members.filter(is_large)
    has_large_squads = not large_squad_df.isEmpty()
    pair_stats = checkpoint(
        _join_teammates(members.filter(~is_large), large_squad)
        .filter(col("ahead") | col("behind"))
        .groupBy("driver_id", "rival_id")
        .agg(count("*").alias("duels"), count_if("ahead").alias("wins"))
    )
    duel_aggs = [F.sum("duels").alias("duels"), F.sum("wins").alias("wins")]
    ratings = scratch_table(
        union_all(
            [pair_stats, _large_squad_duel_stats(large_squad_df)]
            if has_large_squads
            else [pair_stats]
        )
        .groupBy("driver_id")
        .agg(*duel_aggs, lit(1.0).alias("strength"))
        .filter(col("duels") > 0)
    )
    can_broadcast = ratings.count() <= MAX_BROADCAST_DRIVERS
    prior_term = 2 / (col("strength") + 1)
    new_strength = ((F.sum("wins") + 1) / F.sum("load")).alias("strength")
    for iteration in range(1, passes + 1):
        strengths = ratings.drop("duels", "wins")
        strengths = broadcast(strengths) if can_broadcast else strengths
        denominators = [
            ratings.withColumn("load", prior_term),
            _pairwise_denominators(pair_stats, strengths),
        ]
        if has_large_squads:
            denominators.append(_large_squad_denominators(large_squad_df, strengths))
        materialize = checkpoint if iteration % _PASSES_PER_TABLE else scratch_table
        ratings = materialize(
            union_all(denominators).groupBy("driver_id").agg(*duel_aggs, new_strength)
        )
    return ratings
