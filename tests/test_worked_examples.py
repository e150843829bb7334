"""Test jobs on small inputs against expected results calculated by hand from their business rules.

The inputs cover nulls, ties, duplicates and corrections. Names and emails are synthetic.
"""

from decimal import Decimal

import pytest

from lapledger.jobs import JOBS
from tests.support.compare import assert_same_rows, rows
from tests.support.scenario import TICKETING_TABLES, CALENDAR_TABLES
from tests.support.tables import make_call, at_minute, make_records

pytestmark = pytest.mark.usefixtures("side_by_side")


def calls(name: str, columns: str, *values: tuple) -> list[dict]:
    return [
        make_call(name=name, **arguments)
        for arguments in make_records(f"seq {columns}", *values)
    ]


LAPS = CALENDAR_TABLES | {
    "lap_times": make_records(
        "id session_id driver_id lap_number sector_1 sector_2 sector_3 tyre_compound",
        (1, 1, 1, 1, 30, 30, 40, "SOFT"),
        (1, 1, 1, 1, 30, 30, 40, "SOFT"),
        (9, 1, 1, 2, 29, 32, 41, " soft"),
        (2, 1, 1, 2, 20, 20, 20, "SOFT"),
        (3, 1, 1, 3, 30, 0, 40, None),
        (4, 1, 1, 6, 35, 35, 40, "SOFT"),
        (5, 1, 2, 1, 31, 29, 40, "HARD"),
        (6, 1, 2, 2, 30, 30, 40, "HARD"),
        (7, 1, 2, 3, 30, 38, 40, "HARD"),
        (8, 1, 3, 2, 30, 30, 43, "HARD"),
        (10, 1, None, 1, 1, 1, 1, "SOFT"),
        (11, 4, 1, 1, None, 999.9995, 1, "WET"),
    ),
    "telemetry_docs": make_records(
        "doc_id session_id driver_id laps",
        (
            1,
            1,
            1,
            make_records(
                "lap_number sector_1 sector_2 sector_3 tyre_compound sensors",
                (2, 29, 32, 41, "SOFT", "{}"),
                (1, 30, 30, 40, "SOFT", None),
                (1, 1, 1, 1, "WET", "{}"),
                (4, 5, None, 5, None, "{}"),
                (None, 7, 7, 7, None, None),
            ),
        ),
        (2, 1, 1, []),
        (3, 2, 1, None),
        (4, None, 1, []),
    ),
}

RESULTS = CALENDAR_TABLES | {
    "app_calls": calls(
        "record_result",
        "session_id driver_id constructor_id finish_position",
        (5, 1, 1, 8, 2),
        (1, 1, 1, None, 1),
        (2, 1, 2, 7, 3),
        (2, 1, 2, 7, 3),
        (3, 2, 2, 7, 10),
        (4, 3, 2, 7, 9),
        (6, 2, 3, 8, None),
        (7, 1, 99, 7, 1),
        (8, None, 1, 7, 1),
    )
}

SALES = TICKETING_TABLES | {
    "app_calls": [
        *calls(
            "sell_ticket", "ticket_id user_id", (70, 3, 1), (2, 3, None), (2, 3, None)
        ),
        *calls(
            "sell_ticket",
            "ticket_id user_id",
            (1, 3, 99),
            (3, 2, 1),
            (4, 4, 1),
            (5, 7, 1),
        ),
        make_call(6, "sell_ticket", user_id=1),
        *calls("cancel_order", "order_id", (7, 3), (8, 3), (9, None)),
    ]
}

INVALID_TABLES = CALENDAR_TABLES | {
    "race_sessions": make_records(
        "id grand_prix_id officials",
        (1, 1, [{"official_id": 5}, {"official_id": 5}, None, None]),
        (2, 9, []),
        (3, None, None),
    ),
    "app_users": make_records(
        "id email user_roles",
        (
            1,
            "É@x.example",
            [{"role_name": "fan"}, {"role_name": "fan"}, {"role_name": "Fan"}],
        ),
        (2, "é@x.example", [{"role_name": ""}]),
        (3, " é@x.example", [{"role_name": None}]),
    ),
    "tickets": make_records("id session_id price_tier_id", (1, 2, None), (2, 7, 7)),
    "order_items": make_records(
        "id order_id ticket_id user_id price status",
        (1, 1, 1, 1, 30, "PAID"),
        (2, 1, 1, 1, 20, " paid "),
        (3, None, None, 2, 50, "PAID"),
        (4, 2, None, 2, 5, "Refunded"),
        (5, 3, 8, 2, None, "PAID"),
        (6, 4, 2, 9, 99, "PAID"),
    ),
    "lap_times": make_records("id session_id", (1, 1), (1, 1)),
    "telemetry_docs": make_records("doc_id session_id driver_id", (1, None, 1)),
    "score_events": make_records(
        "seq op member_name", (1, "set", ""), (2, "drop", None)
    ),
    "app_calls": [
        *calls(
            "record_result", "session_id driver_id", (1, 2, 9), (1, 2, 9), (2, None, 1)
        ),
        *calls("delete_user", "user_id", (3, 1), (4, 1), (5, 3), (6, 9)),
        *calls("delete_driver", "driver_id", (7, 1), (8, 9)),
        *calls("purge_session", "session_id", (9, 2), (10, 7)),
    ],
}

LOGS = {
    "row_changes": make_records(
        "seq table_name change_action old_id new_id changed_at changed_by",
        (3, "orders", "UPDATE", 1, 2, at_minute(1), 7),
        (1, "users", "DELETE", 4, None, None, None),
        (1, "users", "DELETE", 4, None, None, None),
        (2, "sessions", "INSERT", None, None, at_minute(1), 7),
        (4, "tickets", "INSERT", None, 1, at_minute(1), 7),
        (5, "orders", "update", 1, 1, at_minute(1), 7),
    ),
    "score_events": make_records(
        "seq board op member_name amount",
        (1, "a", "set", "w", 9),
        (2, "a", "set", "x", 5),
        (3, "a", "incr", "y", 5),
        (4, "a", "incr", "z", 4),
        (10, "b", "incr", "x", 1),
        (8, "b", "incr", "y", 2),
        (3, "a", "incr", "y", 5),
        (6, "a", "set", None, 99),
        (7, "a", "set", "z", None),
        (5, "a", "incr", "w", -8),
        (9, "b", "drop", None, None),
    ),
}


def samples(*values: tuple) -> dict:
    columns = "id driver_id sensor offset_ms reading"
    lap_samples = [
        row | {"session_id": 1, "lap_number": 1}
        for row in make_records(columns, *values)
    ]
    return LAPS | {"sensor_samples": lap_samples}


SHORT_TRACE = samples(
    (5, 1, "speed", -5, 200),
    (1, 1, "speed", -5, 100),
    (2, 1, "speed", 20, 210),
    (2, 1, "speed", 20, 210),
    (3, 1, "rpm", 11, 9000),
    (4, 1, "rpm", 30, 9500),
    (6, 1, "rpm", 30, None),
    (7, 1, "Speed", 20, 1),
    (8, 1, "Speed", 59, 3),
    (9, None, "speed", 0, 1),
)

# Job name -> (input tables, columns to compare (all if empty), expected rows in order).
EXAMPLES = {
    "driver_pace_chart": (
        LAPS,
        "",
        [
            (1, 1, 1, 100, None, 100.0, 100),
            (1, 1, 2, 102, 2, 101.0, 100),
            (1, 1, 3, None, None, 101.0, 100),
            (1, 1, 6, 110, None, 106.0, 100),
            (1, 2, 1, 100, None, 100.0, 100),
            (1, 2, 2, 100, 0, 100.0, 100),
            (1, 2, 3, 108, 8, 308 / 3, 100),
            (1, 3, 2, 103, None, 103.0, 103),
            (4, 1, 1, None, None, None, None),
        ],
    ),
    "session_best_laps": (
        LAPS,
        "",
        [(1, 1, 100, 1, 99, 0, 1), (1, 2, 100, 1, 99, 0, 1), (1, 3, 103, 2, 103, 3, 3)],
    ),
    "race_lap_positions": (
        LAPS,
        "driver_id lap_number elapsed position gap",
        [
            (1, 1, 100, 1, 0),
            (1, 2, 202, 2, 2),
            (2, 1, 100, 1, 0),
            (2, 2, 200, 1, 0),
            (2, 3, 308, 1, 0),
        ],
    ),
    "tyre_stints": (
        LAPS,
        "",
        [
            (1, 1, 1, "SOFT", 1, 2, 2, 100, 101.0),
            (1, 1, 2, None, 3, 3, 1, None, None),
            (1, 1, 3, "SOFT", 6, 6, 1, 110, 110.0),
            (1, 2, 1, "HARD", 1, 3, 3, 100, 308 / 3),
            (1, 3, 1, "HARD", 2, 2, 1, 103, 103.0),
            (4, 1, 1, "WET", 1, 1, 1, None, None),
        ],
    ),
    "tyre_wear_model": (LAPS, "", [(1, "HARD", 2, 3, 0.0), (1, "SOFT", 2, 3, 2.0)]),
    "reconcile_lap_stores": (
        LAPS,
        "",
        [
            (1, 1, 1, 1, 1, 2, 1),
            (1, 2, None, 0, 0, 3, 0),
            (1, 3, None, 0, 0, 1, 0),
            (2, 1, 3, 0, 0, 0, 0),
            (4, 1, None, 0, 0, 1, 0),
        ],
    ),
    "upsert_document_laps": (
        LAPS,
        "",
        [
            (1, 1, 1, 1, 2, 2, 2, 392),
            (1, 2, None, 0, 0, 3, 0, 308),
            (1, 3, None, 0, 0, 1, 0, 103),
            (2, 1, 3, 0, 0, 0, 0, 0),
            (4, 1, None, 0, 0, 1, 0, Decimal("1000.9995")),
        ],
    ),
    "lookup_run": (
        LAPS,
        "source row_id lap_index lap_number",
        [
            *(
                ("document", 1, lap_index, lap)
                for lap_index, lap in enumerate([2, 1, 1, 4, None], 1)
            ),
            *(
                ("flat", row_id, None, lap)
                for row_id, lap in [(1, 1), (2, 2), (3, 3), (4, 6), (9, 2)]
            ),
        ],
    ),
    "stream_telemetry": (LAPS, "id", [(row_id,) for row_id in range(1, 10)]),
    "stream_lap_documents": (
        LAPS,
        "",
        [
            (1, 1, 4, 6, "SOFT", 100, 312),
            (1, 2, 3, 3, "HARD", 100, 308),
            (1, 3, 1, 2, "HARD", 103, 103),
            (4, 1, 1, 1, "WET", None, None),
        ],
    ),
    "championship_progression": (
        RESULTS,
        "round_number driver_id round_points total_points position",
        [
            (1, 1, 18, 18, 1),
            (1, 2, 15, 15, 2),
            (2, 1, 0, 18, 1),
            (2, 2, 3, 18, 1),
            (2, 3, 0, 0, 3),
        ],
    ),
    "win_flag": (
        RESULTS,
        "seq win reason",
        [
            *((seq, win, None) for seq, win in enumerate([1, 0, 0, 0, 0, None], 1)),
            (7, 0, "unknown_driver"),
            (8, 0, "no_season"),
        ],
    ),
    "race_points": (
        RESULTS,
        "seq points",
        list(enumerate([25, 15, 1, 2, 18, 0, 0, 0], 1)),
    ),
    "stream_session_results": (
        RESULTS,
        "",
        [
            (1, 1, None, 2, 18, 5),
            (1, 2, 7, 3, 15, 2),
            (2, 2, 7, 10, 1, 3),
            (2, 3, 8, None, 0, 6),
            (3, 2, 7, 9, 2, 4),
        ],
    ),
    "stream_standings": (
        RESULTS,
        "",
        [(2024, 1, 43, 1), (2024, 2, 18, 0), (2024, 3, 0, None)],
    ),
    "refresh_dashboard": (
        SALES,
        "",
        [(1, 4, 2, 1, 300), (2, 1, 0, 1, 250.5), (3, 2, 0, 2, 0), (4, 0, 0, 0, 0)],
    ),
    "stream_ticket_sales": (SALES, "", [(3, 1, 2, None, 100, 1)]),
    "stream_sale_demand": (
        SALES,
        "",
        [
            (1, at_minute(0), 4, 3, 2),
            (1, at_minute(60), 1, 1, 1),
            (3, at_minute(0), 1, 1, 1),
        ],
    ),
    "buyer_spend": (
        INVALID_TABLES,
        "",
        [(1, 1, 2, 50, 0, 1), (2, 2, 3, 50, 5, 1), (3, 0, 0, 0, 0, 3)],
    ),
    "check_required": (
        INVALID_TABLES,
        "",
        [
            ("app_users", 3, "role_name"),
            ("lap_times", 1, "driver_id"),
            ("lap_times", 1, "lap_number"),
            ("race_sessions", 1, "official_id"),
            ("score_events", 1, "amount"),
            ("telemetry_docs", 1, "session_id"),
        ],
    ),
    "check_unique": (
        INVALID_TABLES,
        "",
        [
            ("item_ticket", "1", 2),
            ("lap_id", "1", 2),
            ("session_official", "1:5", 2),
            ("user_email", "é@x.example", 2),
            ("user_role", "1:fan", 2),
        ],
    ),
    "check_foreign_keys": (
        INVALID_TABLES,
        "",
        [
            ("app_calls", 1, "driver_id", "drivers", 9),
            ("order_items", 5, "ticket_id", "tickets", 8),
            ("order_items", 6, "user_id", "app_users", 9),
            ("race_sessions", 2, "grand_prix_id", "grand_prix", 9),
            ("tickets", 2, "price_tier_id", "price_tiers", 7),
            ("tickets", 2, "session_id", "race_sessions", 7),
        ],
    ),
    "check_delete_restrict": (
        INVALID_TABLES,
        "",
        [
            ("app_users", 1, "order_items", 2),
            ("drivers", 1, "app_calls", 1),
            ("race_sessions", 2, "app_calls", 1),
            ("race_sessions", 2, "tickets", 1),
        ],
    ),
    "stream_audit": (
        LOGS,
        "",
        [
            (1, "users", "4", "DELETE", None, 1),
            (2, "sessions", None, "INSERT", at_minute(1), 7),
            (3, "orders", "2", "UPDATE", at_minute(1), 7),
        ],
    ),
    "stream_leaderboard": (
        LOGS,
        "",
        [
            ("a", "w", 1, None),
            ("a", "x", 5, 2),
            ("a", "y", 5, 1),
            ("a", "z", 4, 3),
            ("b", "x", 1, 1),
        ],
    ),
    "align_sensor_frames": (
        SHORT_TRACE,
        "tick_ms speed rpm tyre_temp",
        [
            (0, 200, None, None),
            (10, 200, None, None),
            *((tick, 210, 9000, None) for tick in range(20, 120, 10)),
        ],
    ),
    "sensor_dropouts": (
        SHORT_TRACE,
        "sensor from_ms to_ms missed car_silent",
        [("Speed", 20, 59, 2, True), ("speed", -5, 20, 1, False)],
    ),
    "stream_sensor_samples": (
        SHORT_TRACE,
        "doc_id sensor samples min_reading max_reading mean_reading last_offset_ms last_reading",
        [
            (1, "Speed", 2, 1, 3, 2.0, 59, 3),
            (1, "rpm", 1, 9000, 9000, 9000.0, 11, 9000),
            (1, "speed", 2, 200, 210, 205.0, 20, 210),
        ],
    ),
    "sector_telemetry": (
        samples(
            (1, 1, "speed", -1, 50),
            (2, 1, "speed", 0, 100),
            (3, 1, "speed", 29_999, 300),
            (4, 1, "rpm", 30_000, 9000),
            (5, 1, "rpm", 59_999, 9001),
            (6, 1, "tyre_temp", 100_000, 90),
            (7, 3, "speed", 0, 100),
        ),
        "driver_id sector sector_time samples min_speed max_speed mean_rpm max_tyre_temp",
        [(1, 1, 30, 2, 100, 300, None, None), (1, 2, 30, 2, None, None, 9000.5, None)],
    ),
    "lap_distance_gaps": (
        samples(
            (1, 1, "speed", 1000, 360),
            (2, 1, "speed", 2001, 360),
            (3, 2, "speed", 500, 360),
            (4, 2, "speed", 600, -1),
            (5, 2, "speed", 1000, 359.99),
            (6, 2, "speed", 1010, 1),
        ),
        "driver_id mark_m reached_ms speed gap_ms",
        [
            (1, 50, 1000, 360, 500),
            (1, 100, 1000, 360, 0),
            (2, 50, 500, 360, 0),
            (2, 100, 1010, 1, 10),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, inputs_of, name):
    tables, columns, expected = EXAMPLES[name]
    assert_same_rows(rows(JOBS[name](spark, inputs_of(**tables)), columns), expected)
