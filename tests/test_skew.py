"""Tests that salted joins match unsalted joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from lapledger.operators import skew
from tests.support.compare import rows
from tests.support.tables import create_df


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame where 90% of rows have key 1 and some have a null key."""
    return spark.range(2000).selectExpr(
        "id", "if(id % 10 > 0, 1, nullif(id % 70, 0)) AS key"
    )


@pytest.fixture
def labels(spark):
    values = [(1, "a"), (1, "b"), (20, "c"), (5, "d"), (None, "e")]
    return create_df(spark, "key bigint, label string", values)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, labels, how):
    salted = skew.salted_join(facts, labels, ["key"], how, spread_by="id")
    assert rows(salted) == rows(facts.join(labels, "key", how))


def test_skewed_left_join_matches_standard_left_join(facts, labels):
    joined = skew.skewed_left_join(labels, facts, "key")
    assert rows(joined) == rows(labels.join(facts, "key", "left"))


def test_group_aggregates_spread_hot_key_across_partitions(facts, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with_counts = skew.with_group_aggregates(
        facts, ["key"], count("*").alias("n"), spread_by="id"
    )
    assert rows(with_counts) == rows(
        facts.join(facts.groupBy("key").count(), "key", "left")
    )
    partition_sizes = with_counts.groupBy(spark_partition_id()).agg(count("n"))
    assert max(size for _, size in rows(partition_sizes)) < 2000 / 2


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark,
        "key int, seq int, value string",
        [(1, 1, None), (1, 2, "x"), (1, 3, None)],
    )
    assert rows(skew.first_per_key(df, ["key"], "seq")) == [(1, 1, None)]
    assert rows(skew.last_per_key(df, ["key"], "seq")) == [(1, 3, None)]
