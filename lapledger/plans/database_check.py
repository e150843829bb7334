"""Foreign key and uniqueness checks for a stored database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from lapledger.functions.auditing import SYSTEM_USER_ID
from lapledger.operators import calendar
from lapledger.operators.calls import filter_calls_by_name
from lapledger.operators.constraints import Constraint, check_constraints
from lapledger.operators.mutations import with_call_metadata, build_insert_rows
from lapledger.operators.ordering import assign_ids
from lapledger.operators.sales import extract_order_headers
from lapledger.plans.steps import DEFAULT_RUN_TIME, calendar_of
from lapledger.sources import inputs as exported
from lapledger.sources import stored
from lapledger.sources.inputs import Inputs
from lapledger.sources.table import Table
from lapledger.sources.warehouse import Warehouse, replace

# Foreign keys, as {child table: {column: parent table}}.
REFERENCES = {
    "grand_prix": {"season_year": "seasons", "track_id": "tracks"},
    "price_tiers": {"track_id": "tracks"},
    "race_sessions": {"grand_prix_id": "grand_prix"},
    "tickets": {"session_id": "race_sessions", "price_tier_id": "price_tiers"},
    "order_items": {"order_id": "orders", "ticket_id": "tickets"},
    "orders": {"user_id": "app_users"},
    "session_officials": {"session_id": "race_sessions", "official_id": "officials"},
    "user_roles": {"user_id": "app_users", "role_id": "roles"},
    "session_results": {"session_id": "race_sessions", "driver_id": "drivers"},
    "standings_drivers": {"season_year": "seasons", "driver_id": "drivers"},
    "standings_teams": {"season_year": "seasons"},
}
UNIQUE_VALUES = {
    "session_officials": ("session_id", "official_id"),
    "user_roles": ("user_id", "role_id"),
    "session_results": ("session_id", "driver_id"),
    "standings_drivers": ("season_year", "driver_id"),
    "standings_teams": ("season_year", "constructor_id"),
    "order_items": ("ticket_id",),
    "app_users": ("lower(email)",),
}
# Bridge tables have a composite key instead of an id column.
BRIDGES = ("session_officials", "user_roles")
OWN_KEY = "key"

# Maps warehouse table names to the names used in the constraints, where they differ.
_STORED_AS = {
    stored.SESSIONS.name: "race_sessions",
    stored.DRIVER_STANDINGS.name: "standings_drivers",
    stored.TEAM_STANDINGS.name: "standings_teams",
}
_EXPORTS = (
    *(
        exported.GRAND_PRIX,
        exported.RACE_SESSIONS,
        exported.DRIVERS,
        exported.APP_USERS,
    ),
    *(exported.PRICE_TIERS, exported.TICKETS, exported.ORDER_ITEMS),
)


def _build_constraints() -> list[Constraint]:
    foreign_keys = [
        Constraint(table, parent, (column,), is_reference=True)
        for table, parents in REFERENCES.items()
        for column, parent in parents.items()
    ]
    tables_with_id = {*REFERENCES, *(fk.target for fk in foreign_keys)} - {*BRIDGES}
    return [
        *foreign_keys,
        *(
            Constraint(table, "unique", key_exprs)
            for table, key_exprs in UNIQUE_VALUES.items()
        ),
        *(Constraint(table, OWN_KEY, ("id",)) for table in sorted(tables_with_id)),
    ]


def _derive_tables(inputs: Inputs) -> dict[Table, DataFrame]:
    """Derive normalised tables from the exports and calls, preserving constraint violations."""
    session_officials = inputs.sessions.select(
        col("id").alias("session_id"), inline("officials")
    )
    grants = inputs.users.select("id", inline("user_roles"))
    grants = grants.toDF("user_id", "name", "assigned_at")
    roles = assign_ids(grants.select("name").dropna().distinct(), ["name"])
    seasons = calendar.sessions_with_attributes(calendar_of(inputs), "season_year")
    calls = filter_calls_by_name(inputs.calls, "record_result").join(
        seasons, "session_id", "left"
    )
    championship_tables = {
        table: calls.groupBy(*table.key).agg(F.min("seq").alias("id")).dropna()
        for table in (
            stored.SESSION_RESULTS,
            stored.DRIVER_STANDINGS,
            stored.TEAM_STANDINGS,
        )
    }
    return championship_tables | {
        stored.SEASONS: calendar.extract_seasons(inputs.rounds),
        stored.TRACKS: calendar.extract_tracks(inputs.rounds),
        stored.ORDERS: extract_order_headers(inputs.items),
        stored.OFFICIALS: calendar.extract_officials(
            session_officials.dropna(subset=["official_id"])
        ),
        stored.SESSION_OFFICIALS: session_officials.withColumnRenamed(
            "session_role", "role"
        ),
        stored.ROLES: roles,
        stored.USER_ROLES: grants.join(
            roles.withColumnRenamed("id", "role_id"), "name", "left"
        ),
    }


def _store_all_tables(database: Warehouse, inputs: Inputs) -> None:
    database.commit(
        *(replace(table, inputs.read(table)) for table in _EXPORTS),
        *(
            replace(
                table,
                build_insert_rows(
                    table, with_call_metadata(rows, SYSTEM_USER_ID, DEFAULT_RUN_TIME)
                ),
            )
            for table, rows in _derive_tables(inputs).items()
        ),
    )


def _read_tables(database: Warehouse) -> dict[str, DataFrame]:
    """Read all tables, keyed by the names used in the constraints. A season's id is its year."""
    # If a table has both an exported and a job-maintained version, the latter takes precedence.
    names = sorted(database.table_names(), key=lambda name: name in _STORED_AS)
    tables = {_STORED_AS.get(name, name): database.read(name) for name in names}
    return {
        name: df.withColumnRenamed("season_id", "season_year")
        for name, df in tables.items()
    }


def check_stored_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warehouse: str | None = None,
) -> DataFrame:
    """Count the rows that violate each foreign key and unique constraint in a stored database.

    ``warehouse`` is the output directory of other jobs and is never modified. If omitted, all
    inputs are first loaded into a database without rejecting any rows. Both counts are null for a
    constraint whose tables are missing.

    Writes two tables to the output directory: ``constraint_violations``, with every violating row,
    and ``constraint_checks``, which also covers primary keys and lists the missing tables.
    """
    output = Warehouse(spark, output_dir)
    database = Warehouse(spark, warehouse or f"{output.root}/database")
    if warehouse is None:
        _store_all_tables(database, Inputs(spark, data_dir))
    checks, violations = check_constraints(
        spark, _read_tables(database), _build_constraints()
    )
    output.commit(
        replace(stored.CONSTRAINT_CHECKS, checks),
        replace(stored.CONSTRAINT_VIOLATIONS, violations),
    )
    return (
        output.read(stored.CONSTRAINT_CHECKS)
        .filter(col("target") != OWN_KEY)
        .drop("lacking")
    )
