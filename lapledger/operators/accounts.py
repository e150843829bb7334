"""User accounts. Emails compare in Unicode lower case; spaces and accents matter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lower, struct, when

from lapledger.functions.arrays import deduplicate_by_key
from lapledger.operators.frames import union_all
from lapledger.operators.skew import salted_join


def lookup_users_by_email(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request beside every account with the ``asked`` email, or nulls if there is none."""
    accounts = users.select(
        lower("email").alias("address"),
        col("id").alias("user_id"),
        "email",
        "full_name",
    )
    asked = requests.withColumn("address", lower("asked"))
    addresses = accounts.select("address").distinct()
    unanswered = salted_join(
        asked, addresses, ["address"], "left_anti", spread_by="seq"
    )
    # Unlike a left join, an inner one can be split on either side, wherever an address is hot.
    return union_all([asked.join(accounts, "address"), unanswered]).drop("address")


def with_roles(users: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of a user beside each of their roles and its earliest dated grant."""
    earliest_grants = deduplicate_by_key(
        "user_roles",
        "role_name",
        rank=lambda grant: struct(grant["assigned_at"].isNull(), grant["assigned_at"]),
    )
    return users.select(*columns, inline(earliest_grants))


def validate_registrations(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``reason`` to each request whose ``email`` is missing or already taken.

    An address goes to the lowest ``seq`` that asks for it, unless an account has it, even a
    soft-deleted one.
    """
    address = lower("email").alias("address")
    granted = (
        requests.groupBy(address)
        .agg(F.min("seq").alias("seq"))
        .join(users.select(address).distinct(), "address", "left_anti")
    )
    reason = when(col("email").isNull(), "missing_email").when(
        col("address").isNull(), "duplicate_email"
    )
    return requests.join(granted, "seq", "left").select(
        *requests.columns, reason.alias("reason")
    )
