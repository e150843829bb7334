"""Championship scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, when

# Points for positions 1 to 10. The same scale applies to every session type.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def race_points(position: Column) -> Column:
    """Return the points for a finishing position, or 0 for a null or non-scoring position."""
    is_scoring = position.between(1, len(POINTS))
    return when(is_scoring, element_at(lit(list(POINTS)), position)).otherwise(0)


def win_flag(position: Column) -> Column:
    """Return 1 for a win, 0 for any other position, or null if the position is null."""
    return (position == 1).cast("int")
