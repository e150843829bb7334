"""Definitions of the derived tables that jobs store in a warehouse.

Drivers, users, tickets, order items and telemetry documents are stored with their source schemas,
which are defined in :mod:`lapledger.sources.inputs`.
"""

from functools import cache

from lapledger.sources.inputs import APP_CALLS, LAP_TIMES, AUDIT_COLUMNS, TELEMETRY_DOCS
from lapledger.sources.table import Table

_RUN_KEY = ("session_id", "driver_id")

SEASONS = Table(
    "seasons",
    f"id bigint, year int, is_active boolean, created_at timestamp, {AUDIT_COLUMNS}",
    defaults={"is_active": False},
)
TRACKS = Table(
    "tracks",
    f"""id bigint, name string, country string, city string, length_km decimal(9,3),
    created_at timestamp, {AUDIT_COLUMNS}""",
)
ROUNDS = Table(
    "grand_prix",
    f"""id bigint, season_id bigint, track_id bigint, name string, round_number int,
    created_at timestamp, {AUDIT_COLUMNS}""",
)
SESSIONS = Table(
    "sessions",
    f"""id bigint, grand_prix_id bigint, session_type string, session_datetime timestamp,
    status string, created_at timestamp, {AUDIT_COLUMNS}""",
    defaults={"status": "Scheduled"},
    sort_by=("grand_prix_id",),
)
SESSION_LIST = Table(
    "session_list",
    """id bigint, session_type string, session_datetime timestamp, grand_prix string,
    track string, country string""",
)

OFFICIALS = Table(
    "officials", f"id bigint, full_name string, role string, {AUDIT_COLUMNS}"
)
SESSION_OFFICIALS = Table(
    "session_officials",
    "session_id bigint, official_id bigint, role string",
    key=("session_id", "official_id"),
)
ROLES = Table(
    "roles",
    f"id bigint, name string, created_at timestamp, {AUDIT_COLUMNS}",
    key=("name",),
)
USER_ROLES = Table(
    "user_roles",
    "user_id bigint, role_id bigint, assigned_at timestamp",
    key=("user_id", "role_id"),
)

SESSION_RESULTS = Table(
    "session_results",
    """id bigint, session_id bigint, driver_id bigint, season_year int, constructor_id bigint,
    finish_position int, points int, calls bigint, first_seq bigint, last_seq bigint""",
    key=_RUN_KEY,
    sort_by=_RUN_KEY,
)
DRIVER_STANDINGS = Table(
    "driver_standings",
    "id bigint, season_year int, driver_id bigint, points bigint, wins bigint",
    key=("season_year", "driver_id"),
    sort_by=("season_year", "driver_id"),
)
TEAM_STANDINGS = Table(
    "team_standings",
    "id bigint, season_year int, constructor_id bigint, points bigint, wins bigint",
    key=("season_year", "constructor_id"),
)

ORDERS = Table(
    "orders",
    f"id bigint, user_id bigint, status string, total decimal(18,2), {AUDIT_COLUMNS}",
    defaults={"status": "PENDING", "total": 0},
)
RECEIPTS = Table(
    "receipts",
    "seq bigint, ticket_id bigint, user_id bigint, price decimal(18,2), order_id bigint",
    key=("seq",),
)
LIVE_SALES = Table(
    "live_sales",
    """ticket_id bigint, session_id bigint, seq bigint, user_id bigint, price decimal(18,2),
    refused bigint""",
    key=("ticket_id",),
    sort_by=("ticket_id",),
)
SESSION_FIGURES = Table(
    "session_figures",
    """session_id bigint, total_tickets bigint, sold_tickets bigint, available_tickets bigint,
    total_revenue decimal(28,2)""",
    key=("session_id",),
)
HOURLY_DEMAND = Table(
    "hourly_demand",
    """session_id bigint, hour_start timestamp, attempts bigint, tickets_wanted bigint,
    buyers bigint""",
    key=("session_id", "hour_start"),
)

_AUDIT_ENTRY_COLUMNS = "table_name string, row_id string, action string, changed_at timestamp, changed_by bigint"
# Changes made by the jobs themselves; ``seq`` identifies the originating call, if any.
AUDIT_LOG = Table("audit_log", f"id bigint, seq bigint, {_AUDIT_ENTRY_COLUMNS}")
# Changes reported by the change feed. Batch jobs generate IDs; streams use the feed's ``seq``.
FEED_AUDIT_LOG = Table("feed_audit_log", AUDIT_LOG.columns, key=("seq",))
LIVE_AUDIT_LOG = Table("live_audit_log", f"id bigint, {_AUDIT_ENTRY_COLUMNS}")

BOARDS = Table(
    "boards",
    "board string, member_name string, score decimal(22,2)",
    key=("board", "member_name"),
    sort_by=("board", "member_name"),
)
BOARD_LEADERS = Table(
    "board_leaders",
    "board string, position bigint, member_name string, score decimal(22,2)",
    key=("board", "position"),
    sort_by=("board",),
)

LAPS = Table(
    "laps",
    """id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 decimal(6,3),
    sector_2 decimal(6,3), sector_3 decimal(6,3), tyre_compound string""",
    sort_by=_RUN_KEY,
)
# Raw laps and uploads, clustered by run key across all files.
CLUSTERED_LAPS = Table("clustered_laps", LAP_TIMES.columns, sort_by=_RUN_KEY)
CLUSTERED_DOCUMENTS = Table(
    "clustered_documents", TELEMETRY_DOCS.columns, key=("doc_id",), sort_by=_RUN_KEY
)
# One row per run, with its validated laps nested in an array.
LAP_DOCUMENTS = Table(
    "lap_documents",
    """session_id bigint, driver_id bigint, laps array<struct<lap_number int, id bigint,
    sector_1 decimal(6,3), sector_2 decimal(6,3), sector_3 decimal(6,3), tyre_compound string>>""",
    key=_RUN_KEY,
    sort_by=_RUN_KEY,
)
# Each run's raw laps from the timing system, with the car setup.
TIMING_DOCUMENTS = Table(
    "timing_documents",
    """session_id bigint, driver_id bigint, car_setup string, laps array<struct<lap_number int,
    id bigint, sector_1 decimal(9,4), sector_2 decimal(9,4), sector_3 decimal(9,4),
    tyre_compound string>>""",
    key=_RUN_KEY,
    sort_by=_RUN_KEY,
)
# Uploads merged with timing data, one element per lap number. ``id`` identifies the current
# timing row, if any, and ``uploaded`` indicates whether the car reported the lap.
MERGED_DOCUMENTS = Table(
    "merged_documents",
    """session_id bigint, driver_id bigint, doc_id bigint, car_setup string,
    laps array<struct<lap_number int, id bigint, sector_1 decimal(9,4), sector_2 decimal(9,4),
    sector_3 decimal(9,4), tyre_compound string, sensors string, uploaded boolean>>""",
    key=_RUN_KEY,
    sort_by=_RUN_KEY,
)
# Documents whose laps have one typed field per sensor. The schema evolves as batches add sensors.
SENSOR_DOCUMENTS = Table("sensor_documents", key=("doc_id",))
IMPORTED_DOCUMENTS = Table(
    "imported_documents", TELEMETRY_DOCS.columns, key=("doc_id",)
)
RUN_TOTALS = Table(
    "run_totals",
    """session_id bigint, driver_id bigint, flat_laps bigint, document_laps bigint,
    flat_seconds decimal(20,3), document_seconds decimal(20,3), purged boolean""",
    key=_RUN_KEY,
)
PURGE_ACCOUNT = Table(
    "purge_account",
    """session_id bigint, purged boolean, laps_removed bigint, laps_left bigint,
    documents_removed bigint, documents_left bigint""",
    key=(),
)
# Each run's upload, if any, with its samples aggregated to one element per lap and sensor.
SAMPLED_DOCUMENTS = Table(
    "sampled_documents",
    """session_id bigint, driver_id bigint, doc_id bigint, car_setup string,
    readings array<struct<lap_number int, sensor string, samples bigint, min_reading decimal(9,2),
    max_reading decimal(9,2), mean_reading double, last_offset_ms int,
    last_reading decimal(9,2)>>""",
    key=_RUN_KEY,
    sort_by=_RUN_KEY,
)

# JSON Lines ingestion: the loaded files, each document's source file, and the rejected lines.
LOADED_FILES = Table("loaded_files", "file string", key=("file",))
DOCUMENT_ORIGINS = Table(
    "document_origins", "doc_id bigint, file string", key=("doc_id",)
)
REJECTED_LINES = Table(
    "rejected_lines", "file string, line string, reason string", key=()
)

CONSTRAINT_CHECKS = Table(
    "constraint_checks",
    "table_name string, target string, checked bigint, violations bigint, lacking string",
    key=("table_name", "target"),
)
CONSTRAINT_VIOLATIONS = Table(
    "constraint_violations",
    "table_name string, target string, value string, row string",
    key=(),
)

# Single-row tables with the current model's path and its holdout metrics.
REFUND_MODEL = Table("refund_model", key=("folder",))
DEMAND_MODEL = Table("ticket_demand_model", key=("folder",))

# Journals: the feed rows that each job has processed, recorded after validation.
_SEQ_KEY = ("seq",)
_CALLER_COLUMNS = "called_at timestamp, actor_id bigint"
_TXN_CALL_COLUMNS = f"""seq bigint, first_seq bigint, txn_id bigint, call_name string, {_CALLER_COLUMNS},
    ticket_id bigint, user_id bigint, price decimal(18,2), reason string, failed_seq bigint"""

STATUS_CALLS = Table("status_calls", key=_SEQ_KEY)
DELETION_CALLS = Table("deletion_calls", key=_SEQ_KEY)
RESULT_CALLS = Table("result_calls", key=_SEQ_KEY)
SALE_CALLS = Table("sale_calls", key=_SEQ_KEY)
LIVE_SALE_CALLS = Table("live_sale_calls", key=_SEQ_KEY)
CANCEL_CALLS = Table("cancel_calls", key=_SEQ_KEY)
PURGE_CALLS = Table("purge_calls", "seq bigint, session_id bigint", key=_SEQ_KEY)
RECEIVED_LAPS = Table("received_laps", "id bigint")
WRITE_CALLS = Table("write_calls", APP_CALLS.columns, key=_SEQ_KEY)
BOARD_COMMANDS = Table("board_commands", key=_SEQ_KEY)
TICKET_MOVES = Table("ticket_moves", key=("ticket_id",))
SALE_ATTEMPTS = Table(
    "sale_attempts",
    "seq bigint, session_id bigint, hour_start timestamp, ticket_id bigint, user_id bigint",
    key=_SEQ_KEY,
)
REGISTRATIONS = Table(
    "registrations",
    f"seq bigint, email string, {_CALLER_COLUMNS}, id bigint, reason string",
    key=_SEQ_KEY,
)
BASKET_CALLS = Table(
    "basket_calls",
    f"{_TXN_CALL_COLUMNS}, order_id bigint, known_order boolean",
    _SEQ_KEY,
)
RACE_DAY_CALLS = Table(
    "race_day_calls",
    f"""{_TXN_CALL_COLUMNS}, session_id bigint, driver_id bigint, constructor_id bigint,
    finish_position int, season_year int""",
    key=_SEQ_KEY,
)

# Groups of journals that consume the same call type. If a warehouse contained two journals from
# one group, those calls would be applied twice.
CONFLICTING_JOURNALS = (
    {SALE_CALLS, LIVE_SALE_CALLS, BASKET_CALLS, RACE_DAY_CALLS, WRITE_CALLS},
    {CANCEL_CALLS, BASKET_CALLS, WRITE_CALLS},
    {RESULT_CALLS, RACE_DAY_CALLS, WRITE_CALLS},
    *(
        {journal, WRITE_CALLS}
        for journal in (STATUS_CALLS, REGISTRATIONS, DELETION_CALLS)
    ),
)

# Reports read these quarantine tables, so they need a schema even when empty.
REJECTED_LAPS = Table("rejected_laps", f"{LAP_TIMES.columns}, reason string")
REJECTED_SALE_CALLS = Table(
    "rejected_sale_calls",
    f"seq bigint, ticket_id bigint, user_id bigint, {_CALLER_COLUMNS}, reason string",
    key=_SEQ_KEY,
)


@cache
def quarantine_of(table: Table) -> Table:
    """Return the quarantine table that stores rows rejected from ``table``, with their ``reason``."""
    return Table(f"rejected_{table.name}", key=table.key)
