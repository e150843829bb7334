"""The five standard reports over the warehouse tables."""

from functools import cache, partial

from pyspark.sql import DataFrame

from lapledger.operators import audit, calendar, results, ticket_reports
from lapledger.plans.steps import read_current_table
from lapledger.scratch import scratch_table
from lapledger.sources import stored
from lapledger.sources.inputs import (
    APP_USERS,
    DRIVERS,
    GRAND_PRIX,
    ORDER_ITEMS,
    RACE_SESSIONS,
    TICKETS,
    Inputs,
)
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, Write, replace

REPORT_NAMES = (
    "dashboard_summary",
    "ticket_sales",
    "driver_standings_full",
    "sessions_extended",
    "audit_recent_changes",
)


class StoredReports:
    """Reports built from a single consistent warehouse snapshot.

    Source tables missing from the warehouse are read from the inputs. Standings and the audit log
    have no such fallback and contain only what jobs have written.
    """

    def __init__(self, warehouse: Warehouse, inputs: Inputs):
        if not warehouse.table_names():
            raise ValueError(f"No job has stored any table in {warehouse.root}.")
        self._warehouse, self._inputs = warehouse, inputs

    def _table(self, table: Table) -> DataFrame:
        return read_current_table(self._warehouse, self._inputs, table)

    def _calendar(self) -> DataFrame:
        rounds = self._table(GRAND_PRIX)
        sessions = self._table(RACE_SESSIONS)
        if stored.SESSIONS in self._warehouse:
            sessions = self._warehouse.read(stored.SESSIONS)
        if rounds.columns == stored.ROUNDS.schema.names:
            rounds = calendar.denormalize_rounds(
                rounds, self._warehouse.read(stored.TRACKS)
            )
        return calendar.session_calendar(sessions, rounds)

    def dashboard_slots(self) -> DataFrame:
        """Return the dashboard rows with their exact start times."""
        metrics = ticket_reports.session_figures(
            self._table(TICKETS), self._table(ORDER_ITEMS)
        )
        return ticket_reports.time_slot_metrics(self._calendar(), metrics)

    def dashboard_summary(self, slots: DataFrame | None = None) -> DataFrame:
        """Return ticket counts, availability and gross revenue per session slot.

        Reuses the precomputed ``slots`` if provided.
        """
        return ticket_reports.dashboard_summary(
            self.dashboard_slots() if slots is None else slots
        )

    def ticket_sales(self) -> DataFrame:
        """Return sold and issued ticket counts per session type and track."""
        return ticket_reports.ticket_sales(self._table(TICKETS), self._calendar())

    def driver_standings_full(self) -> DataFrame:
        """Return the standings by season year and driver name."""
        standings = self._warehouse.read(stored.DRIVER_STANDINGS)
        return results.standings_with_driver_names(standings, self._table(DRIVERS))

    def sessions_extended(self) -> DataFrame:
        """Return the sessions with their round, track and country."""
        return calendar.sessions_extended(self._calendar())

    def audit_recent_changes(self, limit: int = audit.RECENT_ENTRIES) -> DataFrame:
        """Return the latest entries in the job audit log, falling back to a change feed log."""
        logs = stored.AUDIT_LOG, stored.FEED_AUDIT_LOG, stored.LIVE_AUDIT_LOG
        log = next((log for log in logs if log in self._warehouse), stored.AUDIT_LOG)
        return audit.recent_changes(
            self._warehouse.read(log), self._table(APP_USERS), limit
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return all five reports, keyed by name."""
        return {name: getattr(self, name)() for name in REPORT_NAMES}

    def publish(self) -> DataFrame:
        """Write all five reports in one commit, each to a table named after the report.

        Returns the underlying :meth:`dashboard_slots`, which are computed only once.
        """
        get_slots = cache(lambda: scratch_table(self.dashboard_slots()))
        report_builders = {name: getattr(self, name) for name in REPORT_NAMES}
        report_builders["dashboard_summary"] = lambda: self.dashboard_summary(
            get_slots()
        )

        def build_write(name: str) -> Write:
            return replace(Table(name, key=()), report_builders[name]())

        self._warehouse.commit(*(partial(build_write, name) for name in REPORT_NAMES))
        return get_slots()


def open_reports(warehouse: str, inputs: Inputs) -> StoredReports:
    """Return the reports for the current snapshot of a warehouse directory."""
    return StoredReports(Warehouse(inputs.spark, warehouse), inputs)
