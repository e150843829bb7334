"""Filters that extract commands from the application's call feed.

Each function selects only the columns its command uses. Duplicate calls are retained: remove them
with ``distinct()`` wherever they would be double-counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

_CALLER_COLUMNS = ("called_at", "actor_id")

CALL_ARGUMENTS = {
    "record_result": ("session_id", "driver_id", "constructor_id", "finish_position"),
    "sell_ticket": ("ticket_id", "user_id", *_CALLER_COLUMNS),
    "cancel_order": ("order_id", *_CALLER_COLUMNS),
    "set_status": ("session_id", "arg_text", *_CALLER_COLUMNS),
    "add_user": ("arg_text", *_CALLER_COLUMNS),
    "delete_user": ("user_id", *_CALLER_COLUMNS),
    "delete_driver": ("driver_id", *_CALLER_COLUMNS),
    "delete_ticket": ("ticket_id", *_CALLER_COLUMNS),
    "purge_session": ("session_id",),
    "get_laps": ("session_id", "driver_id"),
    "get_telemetry": ("session_id", "driver_id"),
    "find_user": ("arg_text",),
    "search_track": ("arg_text",),
}

# The call that deletes from each table. Its first argument is the row's id.
DELETE_CALLS_BY_TABLE = {
    "app_users": "delete_user",
    "drivers": "delete_driver",
    "tickets": "delete_ticket",
    "race_sessions": "purge_session",
}


def is_call(name: str) -> Column:
    """Return whether ``call_name`` matches ``name`` exactly."""
    return col("call_name") == name


def filter_calls_by_name(feed: DataFrame, name: str) -> DataFrame:
    """Filter the feed to one command, selecting ``seq`` and the command's arguments."""
    return feed.filter(is_call(name)).select("seq", *CALL_ARGUMENTS[name])


def transactional_calls(feed: DataFrame, *names: str) -> DataFrame:
    """Filter the feed to the given commands, including ``call_name`` and the transaction id."""
    arguments = dict.fromkeys(
        argument for name in names for argument in CALL_ARGUMENTS[name]
    )
    calls = feed.filter(col("call_name").isin(*names))
    return calls.select("seq", "txn_id", "call_name", *arguments)


def deletion_calls(feed: DataFrame, *table_names: str) -> DataFrame:
    """Return the delete calls for the given tables, each with a ``table_name`` and ``row_id``."""
    call_names = {table: DELETE_CALLS_BY_TABLE[table] for table in table_names}
    targets = (
        when(
            is_call(name),
            struct(
                lit(table).alias("table_name"),
                col(CALL_ARGUMENTS[name][0]).alias("row_id"),
            ),
        )
        for table, name in call_names.items()
    )
    calls = feed.filter(col("call_name").isin(*call_names.values()))
    return calls.withColumn("target", coalesce(*targets)).select(
        "seq", "target.*", *_CALLER_COLUMNS
    )
