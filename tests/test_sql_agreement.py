"""Tests that every job with reference SQL matches it on sample, edge-case and empty tables."""

import pytest

from lapledger.jobs import JOBS
from tests.support.compare import assert_matches_sql, get_reference_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folders, name, tables):
    job, data_dir = JOBS[name], folders[tables]
    assert_matches_sql(
        job(spark.newSession(), data_dir), get_reference_sql(job), data_dir
    )


def test_only_sequential_import_and_estimation_jobs_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        "apply_batch",
        "race_day_run",
        "import_documents",
        "approx_distinct_buyers",
        "approx_lap_quantiles",
        "refund_risk_model",
        "ticket_demand_model",
    }
