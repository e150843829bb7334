"""Strict parsing of external JSON Lines into the telemetry document schema.

Spark's built-in JSON casts are lenient: they coerce both ``true`` and ``1.5`` to 1. Here, a value
that doesn't match its type causes the whole line to be rejected.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    greatest,
    inline,
    is_variant_null,
    isnull,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from lapledger.functions.arrays import let
from lapledger.functions.json_values import as_string, is_object, parse_json, value_at
from lapledger.operators.laps import RUN_KEY
from lapledger.sources.inputs import TELEMETRY_DOCS

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*$"


def _is_absent(value: Column) -> Column:
    return value.isNull() | is_variant_null(value)


def _try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to a string or number, or null on a mismatch. Numbers may be quoted."""
    if isinstance(data_type, StringType):
        return as_string(value)

    def parse_number(text: Column) -> Column:
        if not isinstance(data_type, IntegralType):
            return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
        decimal_value = when(
            text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38,18)")
        )
        return when(decimal_value % 1 == 0, decimal_value.try_cast(data_type))

    return let(value.try_cast("string"), parse_number)


def _parse_lap(value: Column) -> Column:
    fields = TELEMETRY_DOCS.schema["laps"].dataType.elementType
    typed_fields = (
        _try_cast_variant(value_at(value, f"$.{f.name}"), f.dataType).alias(f.name)
        for f in fields
    )
    return when(is_object(value), struct(*typed_fields))


def _is_valid_lap(value: Column, lap: Column) -> Column:
    field_names = TELEMETRY_DOCS.schema["laps"].dataType.elementType.names
    field_checks = (
        lap[name].isNotNull() | _is_absent(value_at(value, f"$.{name}"))
        for name in field_names
    )
    return when(lap.isNull(), _is_absent(value)).otherwise(reduce(and_, field_checks))


def _parse_document(parsed: Column) -> Column:
    raw_keys = {name: value_at(parsed, f"$.{name}") for name in RUN_KEY}
    typed_keys = {
        name: _try_cast_variant(key, TELEMETRY_DOCS.schema[name].dataType)
        for name, key in raw_keys.items()
    }
    raw_laps = try_variant_get(parsed, "$.laps", "array<variant>")
    setup = value_at(parsed, "$.car_setup")

    def build_document(laps: Column) -> Column:
        all_valid = forall(
            zip_with(raw_laps, laps, _is_valid_lap), lambda is_valid: is_valid
        )
        laps_valid = coalesce(all_valid, _is_absent(value_at(parsed, "$.laps")))
        reason = (
            when(~is_object(parsed).eqNullSafe(True), "malformed")
            .when(greatest(*map(_is_absent, raw_keys.values())), "missing_key")
            .when(greatest(*map(isnull, typed_keys.values()), ~laps_valid), "bad_value")
        )
        return struct(
            *(value.alias(name) for name, value in typed_keys.items()),
            when(~_is_absent(setup), to_json(setup)).alias("car_setup"),
            laps.alias("laps"),
            reason.alias("reason"),
        )

    return let(transform(raw_laps, _parse_lap), build_document)


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into document columns and add the first rejection ``reason``, if any.

    The reason is 'malformed' if the line isn't a single JSON object, 'missing_key' if it has no
    session or driver id, and 'bad_value' if those ids or the laps don't match the schema. Unknown
    fields are ignored. The car setup may be any JSON value and is kept as a JSON string.
    """
    return lines.select(
        "*", inline(transform(array(parse_json("line")), _parse_document))
    )
