"""Array column helpers. These operate within a row and require no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, get, sort_array, struct, transform

from lapledger.functions.totals import coalesce_zero


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), body)[0]


def length(elements: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return coalesce_zero(array_size(elements))


def count_where(
    elements: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that satisfy ``predicate``."""
    return length(F.filter(elements, predicate)).cast("bigint")


def deduplicate_by_key(
    elements: Column | str, key: str, rank: Callable[[Column], Column] | None = None
) -> Column:
    """Deduplicate and sort an array of structs by the ``key`` field, dropping null keys.

    Keeps the struct with the lowest ``rank`` per key, or the first occurrence if no rank is given.
    """

    def to_sort_entry(element: Column, index: Column) -> Column:
        return struct(
            element[key].alias("key"),
            (rank(element) if rank else index).alias("rank"),
            element.alias("element"),
        )

    def keep_first_per_key(sorted_entries: Column) -> Column:
        # Null keys are dropped too: they sort first, and the previous key at index 0 is also null.
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                get(sorted_entries, i - 1)["key"]
            ),
        )

    return let(sort_array(transform(elements, to_sort_entry)), keep_first_per_key)[
        "element"
    ]
