"""Tests for the SQL views and the command-line interface."""

import pytest

from lapledger import cli
from lapledger.plans import views
from tests.support.compare import assert_matches_sql, rows, get_reference_sql
from tests.support.scenario import TICKETING_TABLES
from tests.support.tables import at_minute


def test_report_views_match_reference_sql(spark, odd_dir):
    views.create_views(spark, odd_dir)
    for report in views.REPORTS:
        assert_matches_sql(
            spark.table(report.__name__), get_reference_sql(report), odd_dir
        )
    points = spark.sql(
        "SELECT race_points(p) FROM VALUES (1), (10), (0), (-1), (NULL) AS t(p)"
    )
    assert rows(points) == [(0,), (0,), (0,), (1,), (25,)]


def test_parameter_binding_prevents_sql_injection(spark, inputs_of):
    result = views.register_sql(
        spark, inputs_of(**TICKETING_TABLES), session_type="x' OR 'a' = 'a"
    )
    assert rows(result) == []


def test_cli_runs_job_and_queries_output_tables(
    spark, inputs_of, output_dir, tmp_path, capsys
):
    data_dir = inputs_of(**TICKETING_TABLES)
    result_dir = str(tmp_path / "result")
    load_args = ["load_calendar", "--input", data_dir, "--output", output_dir]
    cli.main([*load_args, "--now", "2025-04-06T12:05", "--result", result_dir])
    assert set(rows(spark.read.parquet(result_dir), "created_at")) == {(at_minute(5),)}

    query_args = [
        "sql",
        "SELECT name FROM stored_tracks WHERE id = :id",
        "--bind",
        "id=2",
    ]
    cli.main([*query_args, "--input", data_dir, "--warehouse", output_dir])
    assert "Suzuka Circuit" in capsys.readouterr().out


def test_cli_flags_map_to_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(["leaderboard_range", "--input", "x", "--stop", "9"]).stop == 9
    assert (
        parse(["available_tickets", "--input", "x", "--session-id", "4"]).session_id
        == 4
    )
    stream_args = parse(
        ["stream_audit", "--input", "x", "--output", "y", "--every", "5 seconds"]
    )
    assert stream_args.pacing.interval == "5 seconds"


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sell_tickets", "--input", "x"])
    assert "--output" in capsys.readouterr().err


def test_existing_result_dir_is_rejected_before_any_write(spark, odd_dir, tmp_path):
    output = tmp_path / "output"
    with pytest.raises(SystemExit):
        cli.main(
            [
                "reset_sales",
                "--input",
                odd_dir,
                "--output",
                str(output),
                "--result",
                odd_dir,
            ]
        )
    assert not output.exists()
