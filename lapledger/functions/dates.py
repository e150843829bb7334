"""Date and timestamp helpers that are independent of the Spark session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def _round_down(instant: Column | str, step_seconds: int) -> Column:
    seconds = unix_seconds(instant)
    return seconds - pmod(seconds, lit(step_seconds))


def to_local_date(instant: Column | str, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to its local date in ``time_zone``."""
    midnight = _round_down(from_utc_timestamp(instant, time_zone), _DAY_SECONDS)
    return date_from_unix_date((midnight / _DAY_SECONDS).cast("int"))


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(_round_down(instant, _HOUR_SECONDS))
