"""Run a module's tests concurrently.

On small tables, Spark planning and scheduling dominate a job's runtime, so tests parallelize well.
"""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6
OUTCOME_KEY = pytest.StashKey[Future]()

# These fixtures mutate shared state, so tests that use them run serially.
_EXCLUSIVE_FIXTURES = {"monkeypatch", "configure", "capsys"}


def run_tests_concurrently(
    request: pytest.FixtureRequest, fixture_factory: Callable[[], dict]
) -> None:
    """Run a module's selected tests in a thread pool, stashing each future under :data:`OUTCOME_KEY`.

    Call this from a module-scoped fixture. Tests may take parametrized arguments, module- or
    session-scoped fixtures, and the per-test values returned by ``fixture_factory``.
    """
    kwargs_by_item = {}
    for item in request.session.items:
        if item.module is request.module and _EXCLUSIVE_FIXTURES.isdisjoint(
            item.fixturenames
        ):
            overrides = fixture_factory() | (
                item.callspec.params if hasattr(item, "callspec") else {}
            )
            kwargs_by_item[item] = {
                name: (
                    overrides[name]
                    if name in overrides
                    else request.getfixturevalue(name)
                )
                for name in inspect.signature(item.function).parameters
            }
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        for item, kwargs in kwargs_by_item.items():
            item.stash[OUTCOME_KEY] = pool.submit(item.function, **kwargs)
