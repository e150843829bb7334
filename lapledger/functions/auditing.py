"""Column expressions for audit logging."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Changes without a user ID are attributed to this account.
SYSTEM_USER_ID = 1


def user_id_or_system(user_id: Column | str) -> Column:
    """Return the user ID, falling back to the system account if it is null."""
    return coalesce(user_id, lit(SYSTEM_USER_ID)).cast("bigint")


def audit_row_id(new_id: Column | str, old_id: Column | str) -> Column:
    """Return the changed row's ID as a string: the new ID, or the old ID for a delete."""
    return coalesce(new_id, old_id).cast("string")
