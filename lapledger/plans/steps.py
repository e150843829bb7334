"""Pipeline steps shared by multiple jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from lapledger.operators.calendar import session_calendar
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.frames import union_all
from lapledger.operators.ordering import assign_ids, get_max_ids
from lapledger.operators.results import current_results
from lapledger.sources.inputs import Inputs
from lapledger.sources.layout import KeyLookup
from lapledger.sources.stored import AUDIT_LOG
from lapledger.sources.table import Table
from lapledger.sources.warehouse import DeferredWrite, Warehouse, Write, append

# Default row timestamp for loads and resets. It is fixed so that runs are reproducible.
DEFAULT_RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def calendar_of(inputs: Inputs) -> DataFrame:
    """Return the input sessions joined to their rounds."""
    return session_calendar(inputs.sessions, inputs.rounds)


def load_results(inputs: Inputs) -> DataFrame:
    """Return the results recorded by the input calls, with the latest corrections applied."""
    calls = filter_calls_by_name(inputs.calls, "record_result")
    return current_results(calls, inputs.drivers, calendar_of(inputs))


def read_current_table(
    warehouse: Warehouse,
    inputs: Inputs,
    table: Table,
    key_lookup: KeyLookup | None = None,
) -> DataFrame:
    """Read a table from the warehouse, falling back to the input export if it isn't stored."""
    if table in warehouse:
        return warehouse.read(table, key_lookup)
    return key_lookup(inputs.read(table)) if key_lookup else inputs.read(table)


def audited(
    warehouse: Warehouse, *entries: DataFrame, log: Table = AUDIT_LOG
) -> DeferredWrite:
    """Return a deferred audit log append that continues the ID sequence. Use once per commit."""

    def build_write() -> Write:
        last_id = get_max_ids(warehouse.read(log))[0] if log in warehouse else 0
        return append(
            log,
            assign_ids(union_all(entries), ["seq", "table_name", "row_id"], last_id),
        )

    return build_write
