"""Seasons, tracks, rounds and their sessions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, inline, when

from lapledger.functions.arrays import deduplicate_by_key
from lapledger.functions.dates import to_local_date
from lapledger.operators.frames import with_parent_exists_flag
from lapledger.operators.ordering import with_row_number
from lapledger.operators.skew import first_per_key


def session_calendar(
    sessions: DataFrame, rounds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sessions to rounds, renaming their ids to ``session_id`` and ``grand_prix_id``."""
    return sessions.withColumnRenamed("id", "session_id").join(
        rounds.withColumnRenamed("id", "grand_prix_id"), "grand_prix_id", how
    )


def sessions_with_attributes(calendar: DataFrame, *attributes: str) -> DataFrame:
    """Select ``session_id`` and the given attributes, dropping rows with any null attribute."""
    sessions = calendar.select("session_id", *attributes)
    for attribute in attributes:
        sessions = sessions.filter(col(attribute).isNotNull())
    return sessions


def sessions_extended(calendar: DataFrame) -> DataFrame:
    """Return the sessions that have a track, with their round, track and country names."""
    return calendar.filter(col("track_id").isNotNull()).select(
        col("session_id").alias("id"),
        "session_type",
        "session_datetime",
        col("gp_name").alias("grand_prix"),
        col("track_name").alias("track"),
        "country",
    )


def build_session_schedule(
    calendar: DataFrame, time_zones: Mapping[str, str]
) -> DataFrame:
    """Number each round's sessions chronologically as ``slot``, with null timestamps last.

    ``time_zones`` maps each local date column to add to the time zone used to compute it.
    """
    sessions = calendar.select(
        "grand_prix_id", "gp_name", "session_id", "session_type", "session_datetime"
    )
    sort_order = [asc_nulls_last("session_datetime"), "session_id"]
    local_dates = {
        name: to_local_date("session_datetime", tz) for name, tz in time_zones.items()
    }
    return with_row_number(sessions, ["grand_prix_id"], sort_order, "slot").withColumns(
        {"slot": col("slot").cast("int"), **local_dates}
    )


def with_officials(sessions: DataFrame, *columns: str) -> DataFrame:
    """Explode each session's officials with ``columns``, keeping the first entry per official."""
    return sessions.select(
        *columns, inline(deduplicate_by_key("officials", "official_id"))
    )


def extract_officials(assignments: DataFrame) -> DataFrame:
    """Deduplicate :func:`with_officials` output by official, keeping the lowest session id."""
    return first_per_key(assignments, ["official_id"], "session_id").select(
        col("official_id").alias("id"), "full_name", col("usual_role").alias("role")
    )


def extract_seasons(rounds: DataFrame) -> DataFrame:
    """Extract the distinct seasons from rounds, using the year as the season id."""
    years = (
        rounds.filter(col("season_year").isNotNull()).select("season_year").distinct()
    )
    return years.select(
        col("season_year").alias("id"), col("season_year").alias("year")
    )


def extract_tracks(rounds: DataFrame) -> DataFrame:
    """Extract one row per track, taking its attributes from the round with the lowest id."""
    tracks = rounds.filter(col("track_id").isNotNull()).select(
        col("track_id").alias("id"),
        col("track_name").alias("name"),
        "country",
        "city",
        "length_km",
        col("id").alias("grand_prix_id"),
    )
    return first_per_key(tracks, ["id"], "grand_prix_id").drop("grand_prix_id")


def denormalize_rounds(rounds: DataFrame, tracks: DataFrame) -> DataFrame:
    """Denormalize stored rounds with their season and track attributes, as in an export."""
    track_attrs = tracks.select("id", "name", "country").toDF(
        "track_id", "track_name", "country"
    )
    round_attrs = rounds.select("id", "season_id", "round_number", "name", "track_id")
    round_attrs = round_attrs.withColumnsRenamed(
        {"season_id": "season_year", "name": "gp_name"}
    )
    return round_attrs.join(track_attrs, "track_id", "left")


def validate_sessions(sessions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add the ``reason`` 'missing_round' to sessions that reference a nonexistent round."""
    is_orphaned = col("grand_prix_id").isNotNull() & ~col("known_round")
    return with_parent_exists_flag(
        sessions, "grand_prix_id", rounds, "known_round"
    ).select(*sessions.columns, when(is_orphaned, "missing_round").alias("reason"))
