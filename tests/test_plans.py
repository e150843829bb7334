"""Tests for column pruning, pushdown and skew join handling in physical plans."""

import re

import pytest
from lapledger.operators.laps import filter_by_run
from lapledger.plans import documents, leaderboards, pace, ticket_reports
from tests.support.tables import make_records


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dashboard_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(ticket_reports.dashboard_summary(spark, sample_dir))
    assert "ReadSchema: struct<id:bigint,session_id:bigint,is_sold:boolean>" in plan
    assert "ReadSchema: struct<ticket_id:bigint,price:decimal(18,2)>" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_sensor_summary_prunes_nested_lap_fields(spark, sample_dir, plan_of):
    plan = plan_of(documents.sensor_summary(spark, sample_dir))
    assert (
        "ReadSchema: struct<session_id:bigint,laps:array<struct<sensors:string>>>"
        in plan
    )


def test_available_tickets_pushes_down_session_filter(spark, sample_dir, plan_of):
    plan = plan_of(ticket_reports.available_tickets(spark, sample_dir, session_id=1))
    assert "EqualTo(session_id,1)" in plan


def test_leaderboard_applies_partial_top_n_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        leaderboards.leaderboard_range(spark, sample_dir)
    )


def test_race_history_uses_skew_join_for_hot_session(
    spark, inputs_of, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    data_dir = inputs_of(
        lap_times=make_records(
            "id session_id driver_id", *((n, 1, n % 50) for n in range(3000))
        ),
        race_sessions=[{"id": 1}],
        drivers=[{"id": driver_id} for driver_id in range(50)],
    )
    history_df = pace.race_history(spark, data_dir)
    assert len(history_df.collect()) == 3000
    assert "SortMergeJoin(skew=true)" in plan_of(history_df)
