"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapledger.plans import (
    accounts,
    audit,
    calendar,
    call_log,
    championship,
    database_check,
    directory,
    documents,
    forecasts,
    imports,
    integrity,
    lap_stores,
    leaderboards,
    pace,
    previews,
    race_day,
    sales,
    search,
    storage,
    ticket_reports,
    traces,
    views,
)
from lapledger.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    calendar,
    directory,
    championship,
    sales,
    race_day,
    call_log,
    ticket_reports,
    forecasts,
    accounts,
    audit,
    lap_stores,
    documents,
    imports,
    pace,
    traces,
    leaderboards,
    search,
    integrity,
    database_check,
    storage,
    views,
    previews,
    streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_job_params and signature.return_annotation is DataFrame


# Public functions defined in _MODULES with the signature (spark, data_dir, ...) -> DataFrame.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
