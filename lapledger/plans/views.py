"""Spark SQL access to the tables, the standard reports and the points function."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.scoring import POINTS
from lapledger.parallel import run_concurrently
from lapledger.plans.audit import audit_recent_changes
from lapledger.plans.calendar import sessions_extended
from lapledger.plans.championship import driver_standings_full
from lapledger.plans.reports import StoredReports
from lapledger.plans.ticket_reports import dashboard_summary, ticket_sales
from lapledger.sources.inputs import INPUT_TABLES, Inputs
from lapledger.sources.warehouse import Warehouse

REPORTS = (
    dashboard_summary,
    ticket_sales,
    driver_standings_full,
    sessions_extended,
    audit_recent_changes,
)

CREATE_POINTS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION race_points(place INT) RETURNS INT
RETURN IF(place >= 1 AND place <= {len(POINTS)}, element_at(array{POINTS}, place), 0)
"""

POINTS_PER_TRACK = """
WITH result_calls AS (
    SELECT DISTINCT seq, session_id, finish_position
    FROM app_calls
    WHERE call_name = 'record_result'
),
per_session AS (
    SELECT session_id, count(*) AS calls, sum(race_points(finish_position)) AS points
    FROM result_calls
    GROUP BY session_id
)
SELECT track, country, count(*) AS sessions,
       coalesce(sum(calls), 0) AS calls, coalesce(sum(points), 0) AS points
FROM sessions_extended LEFT JOIN per_session ON id = session_id
WHERE session_type = :session_type
GROUP BY track, country
"""


def create_views(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> None:
    """Register the input tables and reports as temporary views, and define ``race_points``.

    If ``warehouse`` (an output directory) is set, the reports read its latest commit, and each of
    its tables is registered as ``stored_<name>``.
    """
    inputs = Inputs(spark, data_dir)
    views = {
        name: inputs.read(table)
        for name, table in INPUT_TABLES.items()
        if table in inputs
    }
    if warehouse:
        store = Warehouse(spark, warehouse)
        views |= {f"stored_{name}": store.read(name) for name in store.table_names()}
        views |= StoredReports(store, inputs).by_name()
    else:
        views |= {report.__name__: report(spark, data_dir) for report in REPORTS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark.sql(CREATE_POINTS_FUNCTION)


def register_sql(
    spark: SparkSession, data_dir: str, *, session_type: str = "RACE"
) -> DataFrame:
    """Register the views, smoke-test each report, and sum points per track for one session type.

    ``session_type`` is bound as a query parameter to prevent SQL injection.
    """
    create_views(spark, data_dir)
    run_concurrently(
        spark, lambda report: spark.table(report.__name__).first(), REPORTS
    )
    return spark.sql(POINTS_PER_TRACK, args={"session_type": session_type})
