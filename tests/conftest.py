"""Shared fixtures for the Spark session and input directories."""

import os
from functools import partial
from pathlib import Path

import pytest

from lapledger import build_session
from tests.support.cases import OUTCOME_KEY, run_tests_concurrently
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Tiny inputs must still span several partitions, as large ones do.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use an unusual UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # On small inputs, codegen, plan formatting and allocation take longer than execution.
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.wholeStage": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={temp_dir / 'derby.log'}"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


def _build_path_fixtures(base_dir: Path) -> dict:
    return {
        "tmp_path": base_dir,
        "inputs_of": partial(write_inputs, base_dir / "input"),
        "output_dir": str(base_dir / "output"),
    }


@pytest.fixture
def inputs_of(spark, tmp_path):
    """Return a function that writes rows as input tables and returns their directory."""
    return _build_path_fixtures(tmp_path)["inputs_of"]


@pytest.fixture
def output_dir(tmp_path) -> str:
    return _build_path_fixtures(tmp_path)["output_dir"]


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run the requesting module's tests concurrently, each in its own temporary directory."""
    run_tests_concurrently(
        request, lambda: _build_path_fixtures(tmp_path_factory.mktemp("a test"))
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Reuse the stored outcome of a test that has already run, re-raising any exception."""
    if OUTCOME_KEY in pyfuncitem.stash:
        pyfuncitem.stash[OUTCOME_KEY].result()
        return True
    return None


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
