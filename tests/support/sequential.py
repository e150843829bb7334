"""Reference implementations that replay transactions serially, call by call, as a database would."""

from collections import defaultdict
from collections.abc import Callable, Iterator

from tests.support.tables import read_rows


def _read_rows_by_id(data_dir: str, table_name: str) -> dict[int, dict]:
    return {row["id"]: row for row in read_rows(data_dir, table_name)}


def _read_ticket_prices(data_dir: str) -> dict:
    tiers = _read_rows_by_id(data_dir, "price_tiers")
    return {
        ticket_id: tiers.get(ticket["price_tier_id"], {}).get("base_price")
        for ticket_id, ticket in _read_rows_by_id(data_dir, "tickets").items()
    }


def _replay_transactions(
    data_dir: str,
    available_ids: set[int],
    other_call_name: str,
    is_other_call_valid: Callable[[dict], bool],
) -> Iterator[tuple[dict, int | None, set[int], list[dict]]]:
    """Yield (first call, failed seq, sold ticket IDs, non-sale calls) for each transaction."""
    users = _read_rows_by_id(data_dir, "app_users")
    calls_by_txn = defaultdict(list)
    for seq, call in sorted(
        {c["seq"]: c for c in read_rows(data_dir, "app_calls")}.items()
    ):
        if call["call_name"] in ("sell_ticket", other_call_name):
            calls_by_txn[
                ("alone", seq) if call["txn_id"] is None else call["txn_id"]
            ].append(call)
    for calls in calls_by_txn.values():
        sold_ids = set()
        for call in calls:
            if call["call_name"] == other_call_name:
                is_valid = is_other_call_valid(call)
            else:
                is_available = (
                    call["ticket_id"] in available_ids
                    and call["ticket_id"] not in sold_ids
                )
                is_valid = is_available and (
                    call["user_id"] is None or call["user_id"] in users
                )
                sold_ids.add(call["ticket_id"])
            if not is_valid:
                yield calls[0], call["seq"], set(), []
                break
        else:
            available_ids -= sold_ids
            yield calls[0], None, sold_ids, [
                call for call in calls if call["call_name"] == other_call_name
            ]


def apply_batch(data_dir: str) -> list[tuple]:
    """Return the expected rows of the ``apply_batch`` job, in order."""
    items = read_rows(data_dir, "order_items")
    prices = _read_ticket_prices(data_dir)
    order_ids = {item["order_id"] for item in items} - {None}
    unsold_ids = {
        row["id"] for row in read_rows(data_dir, "tickets") if row["is_sold"] is False
    }
    ids_without_order = unsold_ids - {item["ticket_id"] for item in items}
    available_ids = {
        ticket_id for ticket_id in ids_without_order if prices[ticket_id] is not None
    }
    expected = []
    for first_call, failed_seq, sold_ids, cancel_calls in _replay_transactions(
        data_dir, available_ids, "cancel_order", lambda _: True
    ):
        refunded_order_ids = order_ids & {call["order_id"] for call in cancel_calls}
        txn_fields = (first_call["seq"], first_call["txn_id"], failed_seq is None)
        expected.append(
            (*txn_fields, failed_seq, len(sold_ids), len(refunded_order_ids))
        )
    return expected


def race_day_run(data_dir: str) -> list[tuple]:
    """Return the expected rows of the ``race_day_run`` job, in order."""
    drivers = _read_rows_by_id(data_dir, "drivers")
    rounds = _read_rows_by_id(data_dir, "grand_prix")
    session_ids_with_season = {
        session["id"]
        for session in read_rows(data_dir, "race_sessions")
        if rounds.get(session["grand_prix_id"], {}).get("season_year") is not None
    }

    def is_valid(call: dict) -> bool:
        return (
            call["driver_id"] in drivers
            and call["session_id"] in session_ids_with_season
        )

    prices = _read_ticket_prices(data_dir)
    available_ids = {
        ticket_id for ticket_id, price in prices.items() if price is not None
    }
    expected = []
    for first_call, failed_seq, sold_ids, result_calls in _replay_transactions(
        data_dir, available_ids, "record_result", is_valid
    ):
        txn_fields = (first_call["seq"], first_call["txn_id"], failed_seq is None)
        expected.append(
            (
                *txn_fields,
                len(result_calls),
                len(sold_ids),
                sum(prices[ticket_id] for ticket_id in sold_ids),
            )
        )
    return expected
