"""Jobs that build and query the audit log for orders, sessions and users."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators import audit
from lapledger.plans.reports import open_reports
from lapledger.plans.steps import audited
from lapledger.sources.inputs import Inputs
from lapledger.sources.journal import Journal
from lapledger.sources.stored import FEED_AUDIT_LOG
from lapledger.sources.warehouse import Warehouse


def audit_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Append the change feed to the audit log with consecutive ids, and return the log."""
    warehouse = Warehouse(spark, output_dir)
    entries = audit.audit_entries(Inputs(spark, data_dir).row_changes)
    for batch in Journal(warehouse, FEED_AUDIT_LOG).pending(entries, batches):
        warehouse.commit(audited(warehouse, batch, log=FEED_AUDIT_LOG))
    return warehouse.read(FEED_AUDIT_LOG)


def audit_recent_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = audit.RECENT_ENTRIES,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the latest audit entries with the name of the user who made each change.

    If ``warehouse`` (an output directory) is given, read its audit log instead of the change feed.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse:
        return open_reports(warehouse, inputs).audit_recent_changes(limit)
    audit_log = audit.audit_entries(inputs.row_changes).withColumnRenamed("seq", "id")
    return audit.recent_changes(audit_log, inputs.users, limit)


def audit_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the change history and latest change of each audited row."""
    return audit.row_history(
        audit.audit_entries(Inputs(spark, data_dir).row_changes).distinct()
    )


def audit_actor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by month, user and table."""
    inputs = Inputs(spark, data_dir)
    return audit.actor_activity(
        audit.audit_entries(inputs.row_changes).distinct(), inputs.users
    )
