"""Input table definitions: eight exports, whose first column is a unique key, and five feeds.

Feeds have at-least-once delivery, so rows with the same first column are exact duplicates.
``seq`` is the log sequence number and defines event order; timestamps are unreliable for ordering.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources.files import Location
from lapledger.sources.table import Table

AUDIT_COLUMNS = (
    "updated_at timestamp, updated_by bigint, deleted_at timestamp, deleted_by bigint"
)

GRAND_PRIX = Table(
    "grand_prix",
    """id bigint, season_year int, round_number int, gp_name string, track_id bigint,
    track_name string, country string, city string, length_km decimal(9,3)""",
)
RACE_SESSIONS = Table(
    "race_sessions",
    f"""id bigint, grand_prix_id bigint, session_type string, session_datetime timestamp,
    status string, officials array<struct<official_id bigint, full_name string,
    usual_role string, session_role string>>, created_at timestamp, {AUDIT_COLUMNS}""",
)
DRIVERS = Table(
    "drivers",
    f"""id bigint, full_name string, nationality string, birthdate date, created_at timestamp,
    {AUDIT_COLUMNS}""",
)
APP_USERS = Table(
    "app_users",
    f"""id bigint, email string, full_name string, is_active boolean,
    user_roles array<struct<role_name string, assigned_at timestamp>>, created_at timestamp,
    {AUDIT_COLUMNS}""",
    defaults={"is_active": True},
)
PRICE_TIERS = Table(
    "price_tiers",
    "id bigint, track_id bigint, tier_name string, base_price decimal(18,2)",
)
TICKETS = Table(
    "tickets",
    f"""id bigint, session_id bigint, seat_section string, seat_row string, seat string,
    price_tier_id bigint, is_sold boolean, {AUDIT_COLUMNS}""",
    defaults={"is_sold": False},
)
ORDER_ITEMS = Table(
    "order_items",
    """id bigint, order_id bigint, ticket_id bigint, price decimal(18,2), user_id bigint,
    status string, order_total decimal(18,2), updated_at timestamp, updated_by bigint""",
)
TELEMETRY_DOCS = Table(
    "telemetry_docs",
    """doc_id bigint, session_id bigint, driver_id bigint, car_setup string,
    laps array<struct<lap_number int, sector_1 decimal(6,3), sector_2 decimal(6,3),
    sector_3 decimal(6,3), tyre_compound string, sensors string>>, uploaded_at timestamp""",
    key=("doc_id",),
    sort_by=("session_id", "driver_id"),
)
LAP_TIMES = Table(
    "lap_times",
    """id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 decimal(9,4),
    sector_2 decimal(9,4), sector_3 decimal(9,4), tyre_compound string""",
)
APP_CALLS = Table(
    "app_calls",
    """seq bigint, txn_id bigint, called_at timestamp, actor_id bigint, call_name string,
    session_id bigint, driver_id bigint, constructor_id bigint, finish_position int,
    ticket_id bigint, user_id bigint, order_id bigint, arg_text string""",
    key=("seq",),
)
SCORE_EVENTS = Table(
    "score_events",
    """seq bigint, sent_at timestamp, board string, op string, member_name string,
    amount decimal(12,2)""",
    key=("seq",),
)
ROW_CHANGES = Table(
    "row_changes",
    """seq bigint, table_name string, change_action string, old_id bigint, new_id bigint,
    changed_at timestamp, changed_by bigint""",
    key=("seq",),
)
SENSOR_SAMPLES = Table(
    "sensor_samples",
    """id bigint, session_id bigint, driver_id bigint, lap_number int, sensor string, offset_ms int,
    reading decimal(9,2)""",
    sort_by=("session_id", "driver_id", "lap_number"),
)

INPUT_TABLES = {
    table.name: table
    for table in (
        GRAND_PRIX,
        RACE_SESSIONS,
        DRIVERS,
        APP_USERS,
        PRICE_TIERS,
        TICKETS,
        ORDER_ITEMS,
        TELEMETRY_DOCS,
        LAP_TIMES,
        APP_CALLS,
        SCORE_EVENTS,
        ROW_CHANGES,
        SENSOR_SAMPLES,
    )
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


def _make_table_property(table: Table) -> cached_property:
    return cached_property(lambda inputs: inputs.read(table))


class Inputs:
    """Reader for the tables in ``folder``, each a ``<name>.parquet`` file or directory.

    Tables are read with their declared schemas, so missing columns are null. With ``strict``, the
    file schemas are validated first and a missing column or type mismatch raises
    :class:`SchemaMismatchError`.
    """

    rounds = _make_table_property(GRAND_PRIX)
    sessions = _make_table_property(RACE_SESSIONS)
    drivers = _make_table_property(DRIVERS)
    users = _make_table_property(APP_USERS)
    tiers = _make_table_property(PRICE_TIERS)
    tickets = _make_table_property(TICKETS)
    items = _make_table_property(ORDER_ITEMS)
    documents = _make_table_property(TELEMETRY_DOCS)
    laps = _make_table_property(LAP_TIMES)
    calls = _make_table_property(APP_CALLS)
    score_events = _make_table_property(SCORE_EVENTS)
    row_changes = _make_table_property(ROW_CHANGES)
    samples = _make_table_property(SENSOR_SAMPLES)

    def __init__(self, spark: SparkSession, folder: str, *, strict: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.strict = strict

    def __contains__(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        if self.strict:
            self._check(table)
        return self.spark.read.schema(table.columns).parquet(self.path(table))

    def _check(self, table: Table) -> None:
        df = self.spark.read.parquet(self.path(table), mergeSchema=True)
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types.get(column.name, 'missing')}, expected {expected}"
            for column in table.schema
            if actual_types.get(column.name)
            != (expected := column.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
