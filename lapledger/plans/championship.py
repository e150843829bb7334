"""Jobs that record race results, maintain standings, and analyse both."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators import duels, results
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import filter_valid, rejected
from lapledger.plans.reports import open_reports
from lapledger.plans.steps import calendar_of, load_results
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import Journal
from lapledger.sources.stored import (
    DRIVER_STANDINGS,
    RESULT_CALLS,
    SESSION_RESULTS,
    TEAM_STANDINGS,
)
from lapledger.sources.table import Table
from lapledger.sources.warehouse import DeferredWrite, Warehouse, Write, replace, upsert


def build_result_writes(
    warehouse: Warehouse, valid_calls: DataFrame
) -> list[DeferredWrite]:
    """Build deferred writes that upsert session results and add the calls to the standings."""

    def build_upsert(
        table: Table, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> Write:
        return upsert(
            table, merge_fn(warehouse.lookup(table, valid_calls), valid_calls)
        )

    return [
        partial(build_upsert, SESSION_RESULTS, results.upsert_results),
        partial(build_upsert, DRIVER_STANDINGS, results.accumulate_standings),
    ]


def commit_result_calls(
    journal: Journal, calls: DataFrame, drivers: DataFrame, calendar: DataFrame
) -> None:
    """Commit a batch of new result calls, and quarantine the invalid ones."""
    entry = journal.entry(results.validate_results(calls, drivers, calendar))
    writes = build_result_writes(journal.warehouse, filter_valid(entry.rows))
    journal.warehouse.commit(entry, *writes, journal.quarantine(rejected(entry.rows)))


def _record_results(inputs: Inputs, warehouse: Warehouse, batches: int) -> None:
    journal = Journal(warehouse, RESULT_CALLS)
    for batch in journal.pending(
        filter_calls_by_name(inputs.calls, "record_result"), batches
    ):
        commit_result_calls(journal, batch, inputs.drivers, calendar_of(inputs))


def record_race_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Apply result calls to the stored results and standings, and return the results."""
    warehouse = Warehouse(spark, output_dir)
    _record_results(Inputs(spark, data_dir), warehouse, batches)
    return warehouse.read(SESSION_RESULTS).drop("id", "first_seq", "last_seq")


def accumulate_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Add result calls, including corrections, to the stored standings and return the standings."""
    warehouse = Warehouse(spark, output_dir)
    _record_results(Inputs(spark, data_dir), warehouse, batches)
    return warehouse.read(DRIVER_STANDINGS).drop("id")


def _call_totals(inputs: Inputs) -> DataFrame:
    calls = filter_calls_by_name(inputs.calls, "record_result").distinct()
    return results.running_and_recomputed_totals(
        calls, inputs.drivers, calendar_of(inputs)
    )


def driver_standings_full(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the running standings by year and driver name.

    If ``warehouse`` (an output directory) is given, read the standings stored there.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse:
        return open_reports(warehouse, inputs).driver_standings_full()
    totals = _call_totals(inputs).withColumnsRenamed(
        {"kept_points": "points", "kept_wins": "wins"}
    )
    return results.standings_with_driver_names(totals, inputs.drivers)


def standings_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers whose running standings no longer match their results."""
    return results.filter_drifted_totals(_call_totals(Inputs(spark, data_dir)))


def _load_current_results(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Read the stored results, or derive them from the input calls if none are stored."""
    return (
        warehouse.read(SESSION_RESULTS)
        if SESSION_RESULTS in warehouse
        else load_results(inputs)
    )


def rebuild_driver_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute and overwrite the stored standings, counting each corrected result once.

    If no results are stored yet, the calls are recorded first so that later jobs do not
    double-count them in the standings.
    """
    warehouse = Warehouse(spark, output_dir)
    if SESSION_RESULTS not in warehouse:
        _record_results(Inputs(spark, data_dir), warehouse, batches=1)
    totals = results.season_totals(warehouse.read(SESSION_RESULTS), "driver_id")
    ranked = results.rank_standings(totals)
    warehouse.commit(replace(DRIVER_STANDINGS, ranked))
    return ranked.drop("id")


def constructor_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the teams' points and wins per season."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    totals = results.season_totals(
        _load_current_results(warehouse, inputs), "constructor_id"
    )
    warehouse.commit(replace(TEAM_STANDINGS, totals))
    return warehouse.read(TEAM_STANDINGS).drop("id")


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's cumulative standings after every round."""
    return results.championship_progression(load_results(Inputs(spark, data_dir)))


def driver_career_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's career statistics from results and laps."""
    inputs = Inputs(spark, data_dir)
    return results.career_history(inputs.drivers, load_results(inputs), inputs.laps)


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver finished ahead of each teammate, per season."""
    return duels.head_to_head(
        duels.squad_members(load_results(Inputs(spark, data_dir)))
    )


def driver_strength(
    spark: SparkSession, data_dir: str, *, passes: int = duels.STRENGTH_PASSES
) -> DataFrame:
    """Rate drivers by head-to-head results against teammates, adjusted for opponent strength."""
    return duels.fit_driver_strengths(
        duels.squad_members(load_results(Inputs(spark, data_dir))), passes
    )
