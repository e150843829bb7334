"""Tests for sharding with a weighted hash tree."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from lapledger.llm import sharding
from lapledger.llm.sharding import Branch, Shard, build_uniform_tree
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tests.support.metrics import collect_row_metrics

pytestmark = pytest.mark.usefixtures("side_by_side")

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    """Count the keys for each (old shard, new shard) pair."""
    shard_cols = (
        sharding.shard_for_key(col("id"), tree) for tree in (old_tree, new_tree)
    )
    counts_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def with_first_rack(tree, rack, **region_overrides):
    region = tree.children[0]
    region = replace(region, children=[rack, *region.children[1:]], **region_overrides)
    return replace(tree, children=[region, *tree.children[1:]])


def test_key_distribution_matches_shard_weights(spark):
    west = Branch(
        "west", [Branch("a", [Shard(0, 1), Shard(1, 3)]), Branch("b", [Shard(2, 0)])]
    )
    tree = Branch(
        "root", [west, Branch("east", [Branch("a", [Shard(3, 2), Shard(4, 4)])])]
    )
    shares = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 3: 0.2, 4: 0.4}, abs=0.01)


def test_adding_region_reassigns_only_its_share_of_keys(spark):
    tree = build_uniform_tree()
    for shard_id in (8, 9):
        old_tree, tree = tree, sharding.with_new_region(tree)
        moves = {
            pair: n
            for pair, n in count_shard_moves(spark, old_tree, tree).items()
            if pair[0] != pair[1]
        }
        assert {new for _, new in moves} == {shard_id}
        assert sum(moves.values()) / NUM_KEYS == pytest.approx(
            1 / (shard_id + 1), abs=0.01
        )


def test_keys_move_only_into_subtrees_that_gain_weight(spark):
    tree = build_uniform_tree()
    expanded_rack = Branch("rack-0", [Shard(0), Shard(1), Shard(8)])
    expanded_tree = with_first_rack(tree, expanded_rack)
    moves = [
        (old, new)
        for old, new in count_shard_moves(spark, tree, expanded_tree)
        if old != new
    ]
    assert {new for _, new in moves} == {0, 1, 2, 3, 8}
    assert {new for old, new in moves if old in (2, 3)} == {0, 1, 8}
    assert {new for old, new in moves if old in (0, 1)} == {8}

    fixed_weight_tree = with_first_rack(tree, replace(expanded_rack, fixed_weight=2.0))
    assert {
        pair
        for pair in count_shard_moves(spark, tree, fixed_weight_tree)
        if pair[0] != pair[1]
    } == {(0, 8), (1, 8)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *[(None, "no id")] * 150,
        *[(7, "repeated")] * 3,
    ]
    internal_cols = "_slice", "_slot_order", "id", "first_id", "turn"
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "shard", "slot", *internal_cols
    )
    first_run = sharding.assign_shards(docs_df, build_uniform_tree()).collect()
    second_run = sharding.assign_shards(
        docs_df.repartition(5), build_uniform_tree()
    ).collect()
    for shard, count in Counter(row.shard for row in first_run).items():
        assert sorted(row.slot for row in first_run if row.shard == shard) == list(
            range(count)
        )
    assert len(first_run) == len(rows)
    assert len({(row.doc_id, row.shard) for row in first_run}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assignments = [
        {(row.doc_id, row.shard, row.slot) for row in run}
        for run in (first_run, second_run)
    ]
    assert assignments[0] == assignments[1]
    assert {row[name] for row in first_run for name in internal_cols} == {"theirs"}
    assert (
        sharding.assign_shards(docs_df.limit(0), build_uniform_tree()).collect() == []
    )


def test_slot_assignment_avoids_extra_shuffle_of_sorted_documents(spark):
    docs_df = spark.range(NUM_KEYS).toDF("doc_id")
    metrics = collect_row_metrics(sharding.assign_shards(docs_df, build_uniform_tree()))
    assert metrics["returned"] == NUM_KEYS and metrics["shuffled"] < 100


def test_sharding_by_text_writes_duplicates_to_same_shard(spark, output_dir):
    docs_df = create_docs_df(spark, enumerate(EDGE_CASE_TEXTS * 5))
    sharding.write_shards(
        sharding.assign_shards(docs_df, build_uniform_tree(), key="text"), output_dir
    )
    written_rows = spark.read.parquet(output_dir).collect()
    assert sorted(row.doc_id for row in written_rows) == list(
        range(5 * len(EDGE_CASE_TEXTS))
    )
    assert len({(row.text, row.shard) for row in written_rows}) == len(EDGE_CASE_TEXTS)


def test_rejects_invalid_trees(spark):
    with pytest.raises(ValueError, match="twice"):
        Branch("root", [Branch("a", [Shard(0)]), Branch("b", [Shard(0)])])
    with pytest.raises(ValueError, match="positive weight"):
        sharding.shard_for_key(lit(1), Branch("root", [Shard(0, 0)]))
