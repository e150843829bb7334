"""Tests for column expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from lapledger.functions import json_values as js
from lapledger.functions.arrays import deduplicate_by_key
from lapledger.functions.dates import to_local_date, hour_start
from lapledger.functions.laps import sector_time
from lapledger.functions.scoring import race_points, win_flag
from lapledger.functions.text import substrings, trigrams
from tests.support.compare import rows
from tests.support.tables import create_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_func, data_type: str, values: list) -> list:
        indexed_df = create_df(spark, f"n int, value {data_type}", enumerate(values))
        return [
            row[1] for row in rows(indexed_df.select("n", column_func(col("value"))))
        ]

    return evaluate_expression


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def test_race_points_are_awarded_to_top_ten_only(evaluate):
    assert evaluate(race_points, "int", [*range(1, 11)]) == [
        25,
        18,
        15,
        12,
        10,
        8,
        6,
        4,
        2,
        1,
    ]
    assert evaluate(race_points, "int", [None, -1, 0, 11]) == [0, 0, 0, 0]


def test_win_flag_is_null_for_null_position(evaluate):
    assert evaluate(win_flag, "int", [1, 2, None]) == [1, 0, None]


def test_sector_times_round_away_from_zero_and_overflow_to_null(evaluate):
    rounded = evaluate(
        sector_time, "decimal(9,4)", [24.5005, -0.0005, 999.9994, 999.9995]
    )
    assert rounded == [Decimal("24.501"), Decimal("-0.001"), Decimal("999.999"), None]


def test_trigrams_pad_each_word(evaluate):
    assert evaluate(trigrams, "string", ["Cat, a cat!", "?", "𝒜", None]) == [
        ["  a", "  c", " a ", " ca", "at ", "cat"],
        [],
        ["  𝒜", " 𝒜 "],
        None,
    ]


def test_substrings_handle_newlines_and_non_bmp_characters(evaluate):
    bigrams = evaluate(lambda text: substrings(text, 2), "string", ["a\n😀a\n", "a"])
    assert bigrams == [["a\n", "\n😀", "😀a"], []]


def test_local_date_respects_daylight_saving(evaluate):
    timestamps = [
        utc_datetime(2024, 1, 2, 7, 30),
        utc_datetime(2024, 7, 2, 7, 30),
        None,
    ]
    dates = evaluate(
        lambda ts: to_local_date(ts, "America/Los_Angeles"), "timestamp", timestamps
    )
    assert dates == [date(2024, 1, 1), date(2024, 7, 2), None]


def test_hour_start_truncates_in_utc_including_before_epoch(evaluate):
    timestamps = [
        utc_datetime(2024, 1, 2, 7, 10),
        utc_datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    hours = evaluate(hour_start, "timestamp", timestamps)
    assert hours == [utc_datetime(2024, 1, 2, 7), utc_datetime(1969, 12, 31, 23)]


def test_parse_json_rejects_malformed_input_and_trailing_content(evaluate):
    # These strings are intentionally malformed.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        "1, 2",
        "1]",
        "[1",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        " ",
    ]
    valid = ['{"a": null}', " [] ", '"]"', "null", "-1e3"]
    parsed = evaluate(
        lambda text: js.parse_json(text).isNotNull(), "string", malformed + valid
    )
    assert parsed == [False] * len(malformed) + [True] * len(valid)


def test_json_numbers_and_strings_are_not_coerced(evaluate):
    json_texts = ["5", "5.25", "1e2", '"5"', "true", "null", "[5]"]
    numbers = evaluate(
        lambda text: js.as_number(js.parse_json(text)), "string", json_texts
    )
    strings = evaluate(
        lambda text: js.as_string(js.parse_json(text)), "string", json_texts
    )
    assert numbers == [5.0, 5.25, 100.0, None, None, None, None]
    assert strings == [None, None, None, "5", None, None, None]


def test_deduplicate_by_key_keeps_first_element(evaluate):
    structs = [{"k": 2, "v": 9}, None, {"k": 1, "v": 5}, {"k": 2, "v": 1}, {"v": 3}]
    data_type = "array<struct<k int, v int>>"
    deduplicated = evaluate(
        lambda elements: deduplicate_by_key(elements, "k"),
        data_type,
        [structs, [], None],
    )
    assert deduplicated == [[{"k": 1, "v": 5}, {"k": 2, "v": 9}], [], None]
