"""Small random input tables that satisfy only the key constraints of the feeds and exports.

All names, emails and malformed strings are synthetic test data. Values are sampled from short lists
so that ties, duplicate keys, orphaned foreign keys and nulls occur frequently.
"""

import random
from datetime import date, datetime, timezone

from tests.support.tables import at_minute

NAMES = (
    *("Ana Weiland", "ana  WEILAND", "Weiland, Ana", "Ana Weilande", "Ana Weilander"),
    *(
        "Ána Weiland",
        "Іван Корчак",
        "ІВАН КОРЧАК",
        "Іван Корчака",
        "Bo",
        "?!",
        "",
        "𝒜da 😀 Lune",
    ),
)
TRACKS = (
    "Velmar Ring",
    "velmar ring",
    "Velmor Ring",
    "100% Oval_1",
    "Ö",
    "",
    "Rue\nNeuve (north)",
)
SEARCH_TERMS = (
    "velmar",
    "VELMAR RING",
    "ring velmer",
    "%",
    "_",
    "0% o",
    "ö",
    "",
    " ",
    "e\nn",
    "(north",
)
EMAILS = (
    "a@x.example",
    "A@X.example",
    " a@x.example",
    "É@x.example",
    "é@x.example",
    "",
    "b@x",
)
SEATS = (*"012345678", "07", " 3", "4\n", "5A", "٦", "", "999999999", "4294967297")
ORDER_STATUSES = ("PAID", "PAID", " paid", "REFUNDED", "Refunded ", "PENDING", "\tPAID")
COMPOUNDS = ("SOFT", "SOFT", "SOFT", " soft", "HARD", "", "WET,2")
SECTOR_TIMES = (24.5, 24.5, 24.5, 24.5, 25.125, 26.25, 30.2, 0, -1.5)
HIGH_PRECISION_SECTOR_TIMES = (
    24.5005,
    24.5004,
    -0.0005,
    999.9994,
    999.9995,
    -999.9995,
    99999.9999,
)
SETUPS = (
    '{"wing": 5, "engine": "push"}',
    '{"engine":"push","wing":5.0}',
    '{"wing": 1e1, "engine": ""}',
    '{"wing": "5", "engine": 3, "Wing": 2, "notes": null, "ride_height": [1]}',
    '{"brake_bias": 57.5, "ride_height": {"front": 33, "rear": true}, "engine": "ü\\n\\"x"}',
    *(
        '{"wing": 5,',
        '{"wing": 5} x',
        '{"wing": 5}}',
        "3, 4",
        "3]",
        "",
        "null",
        "[4]",
        '"a"',
        "{}",
    ),
)
SENSORS = (
    *(
        '{"speed": 301.5}',
        '{"speed": "n/a", "rpm": 11000}',
        '{"fuel": null, "Speed": -2e2}',
    ),
    '{"trace": [1, 2.5, "3", null, [4], {"a": 5}], "odd.key": 1, "": [], "box": {"speed": 1}}',
    *('{"speed": 1', '{"speed": 1} 2', "[1, 2]", "7", "{}"),
)
TIMES = (
    *(at_minute(minutes) for minutes in (0, 0, 0, 59.99999, 180, 719.5, 720, 600_000)),
    datetime(2024, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    datetime(2024, 3, 10, 7, 30, tzinfo=timezone.utc),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
)
CALL_NAMES = (
    *["record_result"] * 10,
    *["sell_ticket"] * 8,
    *(
        "cancel_order",
        "set_status",
        "add_user",
        "delete_user",
        "delete_driver",
        "delete_ticket",
    ),
    *("get_laps", "get_telemetry", "find_user", "search_track", "Sell_Ticket"),
)

# Outside the range in which a double represents every integer exactly.
LARGE_ID = 2**60


class _RandomDataGenerator(random.Random):
    def of(self, *values):
        """Return a random choice from ``values``, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def id(self, num_rows: int) -> int | None:
        """Return a foreign key into ``num_rows`` rows, skewed toward 1 and sometimes orphaned or null."""
        return self.of(*range(1, num_rows + 2), *[1] * (num_rows // 4))

    def list_of(self, make_element, max_length: int) -> list | None:
        return self.of(
            [self.of(make_element()) for _ in range(self.randint(0, max_length))]
        )

    def stamps(self) -> dict:
        return {
            "updated_at": self.of(*TIMES),
            "updated_by": self.id(3),
            "deleted_at": self.choice([None, None, self.choice(TIMES)]),
            "deleted_by": self.id(3),
        }

    def export(self, num_rows: int, make_row, key_col: str = "id") -> list[dict]:
        return self.sample(
            [{key_col: key, **make_row()} for key in range(1, num_rows + 1)], num_rows
        )

    def feed(self, num_rows: int, make_row, key_col: str = "seq") -> list[dict]:
        keys = [*range(-3, num_rows - 23), *range(LARGE_ID, LARGE_ID + 20)]
        records = [{key_col: key, **make_row()} for key in keys]
        records += self.choices(records, k=num_rows // 5)
        return self.sample(records, len(records))


def _calendar(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_grand_prix() -> dict:
        return {
            "season_year": dice.of(2024, 2024, 2025),
            "round_number": dice.of(1, 2, 2, 5, -1),
            "gp_name": dice.of(*NAMES),
            "track_id": dice.id(4),
            "track_name": dice.of(*TRACKS),
            "country": dice.of("Nosk", "nosk"),
        }

    def make_official() -> dict:
        role = dice.of("Steward", "Starter")
        return {
            "official_id": dice.id(2),
            "full_name": dice.of(*NAMES),
            "session_role": role,
        }

    def make_session() -> dict:
        return {
            "grand_prix_id": dice.id(9),
            "session_type": dice.of("RACE", "RACE", " race ", "QUALI"),
            "session_datetime": dice.of(*TIMES),
            "status": dice.of("Finished", "Finished", "Cancelled"),
            "officials": dice.list_of(make_official, 4),
            **dice.stamps(),
        }

    return {
        "grand_prix": dice.export(9, make_grand_prix),
        "race_sessions": dice.export(14, make_session),
    }


def _generate_people_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_driver() -> dict:
        birthdate = dice.of(date(1990, 1, 1), date(1990, 1, 1), date(1991, 2, 3))
        return {"full_name": dice.of(*NAMES), "birthdate": birthdate, **dice.stamps()}

    def make_user_role() -> dict:
        return {
            "role_name": dice.of("fan", "Fan", ""),
            "assigned_at": dice.of(*TIMES, None, None),
        }

    def make_user() -> dict:
        return {
            "email": dice.choice(
                [*EMAILS[:4], *(f"u{dice.random()}@x.example" for _ in range(6))]
            ),
            "full_name": dice.of(*NAMES),
            "is_active": dice.of(True, False),
            "user_roles": dice.list_of(make_user_role, 5),
            **dice.stamps(),
        }

    return {
        "drivers": dice.export(24, make_driver),
        "app_users": dice.export(16, make_user),
    }


def _generate_ticketing_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_price_tier() -> dict:
        return {
            "tier_name": dice.of("Lawn", "Club"),
            "base_price": dice.of(0, 40, 250.5),
        }

    def make_ticket() -> dict:
        return {
            "session_id": dice.choice([1, dice.id(15)]),
            "seat_section": dice.of("A", "A", "A", "a"),
            "seat_row": dice.of("1"),
            "seat": dice.of(*SEATS),
            "price_tier_id": dice.id(8),
            "is_sold": dice.of(False, False, False, True),
            **dice.stamps(),
        }

    def make_order_item() -> dict:
        return {
            "order_id": dice.id(20),
            "ticket_id": dice.of(1, 2, 999, *range(1, 100, 3)),
            "price": dice.of(40, 40, 0, -5, 250.5),
            "user_id": dice.id(16),
            "status": dice.of(*ORDER_STATUSES),
            "order_total": dice.of(40, 40, 80, 0),
            "updated_at": dice.of(*TIMES),
            "updated_by": dice.id(3),
        }

    return {
        "price_tiers": dice.export(8, make_price_tier),
        "tickets": dice.export(100, make_ticket),
        "order_items": dice.export(40, make_order_item),
    }


def _generate_telemetry_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_timing(*extra_times: float) -> dict:
        times = (*SECTOR_TIMES[:7] * 12, *SECTOR_TIMES, *extra_times, None)
        return {
            "lap_number": dice.of(*[1, 2, 3, 4] * 3, 5, 6, 9, 0, -(2**31), 2**31 - 1),
            **{f"sector_{sector}": dice.choice(times) for sector in (1, 2, 3)},
            "tyre_compound": dice.of(*COMPOUNDS),
        }

    def make_lap() -> dict:
        foreign_keys = {
            "session_id": dice.of(1, 1, 2, 3, 4, 99),
            "driver_id": dice.of(1, 2, 3, 99),
        }
        return {**foreign_keys, **make_timing(*HIGH_PRECISION_SECTOR_TIMES)}

    def make_document() -> dict:
        return {
            "session_id": dice.id(5),
            "driver_id": dice.id(5),
            "car_setup": dice.of(*SETUPS, *SETUPS[:3] * 2),
            "laps": dice.list_of(
                lambda: {**make_timing(), "sensors": dice.of(*SENSORS)}, 6
            ),
            "uploaded_at": dice.of(*TIMES),
        }

    return {
        "lap_times": dice.feed(300, make_lap, "id"),
        "telemetry_docs": dice.export(60, make_document, "doc_id"),
    }


def _generate_log_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_app_call() -> dict:
        name = "purge_session" if dice.random() < 0.01 else dice.choice(CALL_NAMES)
        return {
            "txn_id": dice.of(*range(150)),
            "called_at": dice.choice(TIMES),
            "actor_id": dice.id(3),
            "call_name": name,
            "session_id": dice.id(14 if name == "record_result" else 4),
            "driver_id": dice.of(*range(1, 9), 99),
            "constructor_id": dice.of(1, 1, 2),
            "finish_position": dice.of(1, 1, 2, 2, 3, 4, 10, 11, 0, -1),
            "ticket_id": dice.of(999, *range(1, 70)),
            "user_id": dice.id(16),
            "order_id": dice.id(26),
            "arg_text": dice.of(*(SEARCH_TERMS if name == "search_track" else EMAILS)),
        }

    def make_score_event() -> dict:
        return {
            "board": dice.choice(
                ["drivers:2024", "drivers:2024", "Drivers:2024", "fans", ""]
            ),
            "op": dice.choice(
                [*["incr"] * 20, *["set"] * 6, *["lookup"] * 12, "drop", "SET"]
            ),
            "member_name": dice.of(*NAMES, "ｚ"),
            "amount": dice.of(1, 1, 2, 25, 0, -1, 0.25, 9999999999.99),
        }

    def make_row_change() -> dict:
        return {
            "table_name": dice.choice(
                ["orders", "sessions", "users", "tickets", "Users"]
            ),
            "change_action": dice.choice(
                ["INSERT", "UPDATE", "UPDATE", "DELETE", "update"]
            ),
            "old_id": dice.of(1, 2, None),
            "new_id": dice.of(1, -7, LARGE_ID + 1, None),
            "changed_at": dice.of(
                *TIMES, *(at_minute(hours * 60) for hours in range(200))
            ),
            "changed_by": dice.id(17),
        }

    return {
        "app_calls": dice.feed(450, make_app_call),
        "score_events": dice.feed(400, make_score_event),
        "row_changes": dice.feed(200, make_row_change),
    }


def _generate_sensor_tables(dice: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_sample() -> dict:
        base_offset_ms = dice.choice([0, 0, 0, 0, 500, 1200, 2200, 10_000])
        offsets = [
            base_offset_ms + dice.randint(-3, 12) * dice.choice([1, 10, 10])
            for _ in range(40)
        ]
        return {
            "session_id": dice.of(1, 1, 1, 99),
            "driver_id": dice.of(1, 1, 2),
            "lap_number": dice.of(1, 1, 2, 0),
            "sensor": dice.of(
                "speed", "speed", "speed", "rpm", "tyre_temp", "Speed", " rpm"
            ),
            "offset_ms": dice.of(
                *offsets, 24_499, 24_500, 49_000, 73_500, -(2**31), 2**31 - 1
            ),
            "reading": dice.of(*[180, 360, 301.25, 900] * 4, 0, -1, 65_535),
        }

    return {"sensor_samples": dice.feed(1200, make_sample, "id")}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = _RandomDataGenerator(seed)
    generators = (
        _calendar,
        _generate_people_tables,
        _generate_ticketing_tables,
        _generate_telemetry_tables,
        _generate_log_tables,
        _generate_sensor_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(rng).items()
    }
