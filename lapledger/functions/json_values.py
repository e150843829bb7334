"""Typed access to semi-structured JSON using Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lapledger.functions.arrays import let


def parse_json(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and would accept ``{} junk``. To reject trailing
    content, parse ``[<text>,<checksum>]`` and verify that the second element is the checksum.
    """
    checksum = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped_json),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == checksum,
            value_at(parsed, "$[0]"),
        ),
    )


def value_at(value: Column, path: str) -> Column:
    """Return the variant at a JSON path such as ``$.ride_height.front``, or null if missing."""
    return try_variant_get(value, path, "variant")


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Return null for other types, including numeric strings."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_string(value: Column) -> Column:
    """Extract a JSON string. Return null for other types, including numbers."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def members(value: Column) -> Column:
    """Convert a JSON object to a map of key to variant. Return null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """Return a JSON array's elements, wrapping any other value in a single-element array."""
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))
