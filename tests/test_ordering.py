"""Tests that ordering operators match built-in window functions however groups and ties are partitioned."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, first, lit, rank, row_number

from lapledger.operators import ordering
from tests.support.compare import rows
from tests.support.tables import create_df


@pytest.fixture(params=[1, 5, 23])
def scores(request, spark, configure):
    """Return skewed data with one hot group, mostly tied scores, and some null groups and scores."""
    configure({"spark.sql.shuffle.partitions": str(request.param)})
    rng = random.Random(request.param)
    teams = ["hot"] * 7 + ["a", "z", None]
    points = [3] * 9 + [0, 1, 7, None]
    values = [
        (n, rng.choice(teams), rng.choice(points)) for n in rng.sample(range(1000), 240)
    ]
    return create_df(spark, "id int, team string, score int", values)


@pytest.mark.parametrize("group", [["team"], []])
def test_ties_share_rank_across_partitions(scores, group):
    window = Window.partitionBy(*group).orderBy(desc("score"))
    expected_df = scores.select("*", rank().over(window), first("score").over(window))
    ranked_df = ordering.with_rank(
        scores, group, ["score"], descending=True, spread_by="id", leader="best"
    )
    assert rows(ranked_df) == rows(expected_df)


def test_running_totals_accumulate_across_partitions(scores):
    window = Window.partitionBy("team").orderBy("id")
    expected_total = coalesce(F.sum("score").over(window), lit(0))
    totals_df = ordering.with_running_totals(
        scores, ["team"], ["id"], sum=col("score"), n=lit(1)
    )
    assert rows(totals_df) == rows(
        scores.select("*", expected_total, row_number().over(window))
    )


def test_ids_are_gapless_and_ordered(scores):
    id_pairs = rows(
        ordering.assign_ids(scores, ["id"], after=2**60, name="new"), "id new"
    )
    assert [new_id for _, new_id in id_pairs] == list(range(2**60 + 1, 2**60 + 241))


def test_max_id_of_empty_table_is_zero(spark):
    assert ordering.get_max_ids(spark.range(8), spark.range(0)) == (7, 0)
