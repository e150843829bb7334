"""Sample data for one season, small enough to compute expected values by hand."""

from tests.support.tables import at_minute, make_records

CALENDAR_TABLES = {
    "grand_prix": make_records(
        "id season_year round_number gp_name track_id track_name country",
        (
            1,
            2024,
            1,
            "Bahrain Grand Prix",
            1,
            "Bahrain International Circuit",
            "Bahrain",
        ),
        (2, 2024, 2, "Japanese Grand Prix", 2, "Suzuka Circuit", "Japan"),
    ),
    "race_sessions": make_records(
        "id grand_prix_id session_type session_datetime status",
        (1, 1, "RACE", at_minute(-7 * 24 * 60), "Finished"),
        (2, 2, "RACE", at_minute(0), "Scheduled"),
        (3, 2, "SPRINT", at_minute(0), "Scheduled"),
        (4, 2, "QUALI", at_minute(-240), "Scheduled"),
    ),
    "drivers": make_records(
        "id full_name", (1, "Ada Lune"), (2, "Bo Varn"), (3, "Cy Holt")
    ),
}

TICKETING_TABLES = CALENDAR_TABLES | {
    # This account is synthetic test data.
    "app_users": make_records("id email full_name", (1, "system@x.example", "System")),
    "price_tiers": make_records("id base_price", (1, 100), (2, 250.5)),
    "tickets": make_records(
        "id session_id price_tier_id is_sold",
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 1, False),
        (4, 1, 1, None),
        (5, 2, 2, True),
        (6, 3, 2, False),
        (7, 3, None, False),
    ),
    "order_items": make_records(
        "id order_id ticket_id price status order_total",
        (11, 1, 1, 100, "PAID", 100),
        (12, 2, 2, 100, "REFUNDED", 100),
        (13, 3, 5, 250.5, "PAID", 250.5),
    ),
}
