"""Normalization and n-gram helpers for text matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    trim,
    upper,
)


def normalize_label(label: Column | str) -> Column:
    """Trim and uppercase a manually entered label, such as a status, session type or compound."""
    return upper(trim(label))


def trigrams(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercase character trigrams of the words in ``text``.

    A word is a run of letters and digits, padded with two leading spaces and one trailing space.
    """
    words = regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "  ")
    padded = concat(lit("  "), words, lit(" "))
    # Skip trigrams ending in two spaces, since they fall between words.
    ngrams = regexp_extract_all(padded, lit(r"(?!.  )(?=(...))."), 1)
    return sort_array(array_distinct(ngrams))


def substrings(text: Column | str, length: int) -> Column:
    """Return the distinct substrings of exactly ``length`` characters."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"(?s)(?=(.{{{length}}}))."), 1)
    )
