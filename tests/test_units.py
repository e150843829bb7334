"""Tests that transactions (units of work) have the same outcomes as in serial execution."""

import random

import pytest

from lapledger import Warehouse
from lapledger.operators import units
from lapledger.plans import race_day
from tests.support import sequential
from tests.support.compare import rows
from tests.support.scenario import TICKETING_TABLES
from tests.support.tables import make_call, append_input_file, create_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_sale_call(
    seq: int, txn_id: int | None, ticket_id: int, **extra_fields
) -> dict:
    return make_call(
        seq, "sell_ticket", txn_id=txn_id, ticket_id=ticket_id, **extra_fields
    )


def _collect_ticket_allocations(spark, baskets: list[set[int]]) -> list[tuple]:
    claims = [
        (first_seq, ticket)
        for first_seq, basket in enumerate(baskets)
        for ticket in basket
    ]
    allocations = units.resolve_ticket_claims(
        create_df(spark, "first_seq bigint, ticket_id bigint", claims)
    )
    return rows(allocations, "first_seq ticket_id")


def _allocate_tickets_sequentially(baskets: list[set[int]]) -> list[tuple]:
    owners = {}
    for first_seq, basket in enumerate(baskets):
        if basket.isdisjoint(owners):
            owners |= dict.fromkeys(basket, first_seq)
    return sorted((first_seq, ticket) for ticket, first_seq in owners.items())


@pytest.mark.parametrize("name", ["apply_batch", "race_day_run"])
def test_job_matches_sequential_replay(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert rows(getattr(race_day, name)(spark, data_dir)) == getattr(sequential, name)(
        data_dir
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per pass over the ticket claims."""
    pass_log = []
    for name in ("_unopposed", "_take_turn"):
        step = getattr(units, name)
        monkeypatch.setattr(
            units, name, lambda *args, step=step: pass_log.append(1) or step(*args)
        )
    return pass_log


@pytest.mark.parametrize("partitions", [4, 16])
def test_long_conflict_chain_takes_one_pass_per_partition(
    spark, configure, passes, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    chain = [{seat, seat + 1} for seat in range(1000)]
    assert _collect_ticket_allocations(spark, chain) == _allocate_tickets_sequentially(
        chain
    )
    assert len(passes) == partitions + 1


def test_independent_conflict_chains_resolve_in_parallel(spark, configure, passes):
    configure({"spark.sql.shuffle.partitions": "8"})
    chains = [
        {100 * row + seat, 100 * row + seat + 1}
        for seat in range(12)
        for row in range(50)
    ]
    assert _collect_ticket_allocations(spark, chains) == _allocate_tickets_sequentially(
        chains
    )
    assert len(passes) <= 3


def test_large_transactions_stay_atomic_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(units, "LARGE_UNIT", 5)
    block = set(range(100, 160))
    baskets = [
        {0, 1},
        {1, 2},
        {2, 3},
        {3, 4} | block,
        {4, 5} | block,
        {5, 6},
        {6, 7},
        {130},
    ]
    assert _collect_ticket_allocations(
        spark, baskets
    ) == _allocate_tickets_sequentially(baskets)


@pytest.mark.parametrize("name", ["apply_batch", "race_day_run"])
def test_late_call_does_not_change_transaction_outcome(
    spark, inputs_of, output_dir, name
):
    job = getattr(race_day, name)
    data_dir = inputs_of(**TICKETING_TABLES, app_calls=[make_sale_call(2, 10, 3)])
    job(spark, data_dir, output_dir)
    append_input_file(
        data_dir,
        "app_calls",
        [make_sale_call(1, 10, 7), make_sale_call(3, 10, 6), make_sale_call(4, 20, 6)],
    )
    outcomes = rows(
        job(spark, data_dir, output_dir), "first_seq txn_id committed tickets_sold"
    )
    assert outcomes == [(2, 10, True, 1), (4, 20, True, 1)]
    warehouse = Warehouse(spark, output_dir)
    (quarantine,) = (
        table for table in warehouse.table_names() if table.startswith("rejected")
    )
    assert rows(warehouse.read(quarantine), "seq reason") == [
        (1, "late_call"),
        (3, "late_call"),
    ]


def test_random_overlapping_baskets_match_sequential_allocation(spark):
    rng = random.Random(3)
    baskets = [
        {n // 2 + rng.randint(0, 4) for _ in range(rng.randint(1, 4))}
        for n in range(150)
    ]
    assert _collect_ticket_allocations(
        spark, baskets
    ) == _allocate_tickets_sequentially(baskets)


def test_rolled_back_transaction_does_not_change_data_or_block_others(
    spark, inputs_of, output_dir
):
    calls = [
        make_sale_call(1, 10, 3),
        make_call(2, "cancel_order", txn_id=10, order_id=1),
        make_sale_call(3, 20, 3),
        make_call(4, "cancel_order", txn_id=20, order_id=3),
        make_sale_call(5, 30, 6),
        make_sale_call(6, 30, 6),
        make_call(7, "cancel_order", order_id=4),
        make_sale_call(8, 10, 7),
    ]
    outcomes = race_day.apply_batch(
        spark, inputs_of(**TICKETING_TABLES, app_calls=calls), output_dir
    )
    assert rows(outcomes) == [
        (1, 10, False, 8, 0, 0),
        (3, 20, True, None, 1, 1),
        (5, 30, False, 6, 0, 0),
        (7, None, True, None, 0, 0),
    ]
    warehouse = Warehouse(spark, output_dir)
    expected_statuses = [(1, "PAID"), (2, "REFUNDED"), (3, "REFUNDED"), (4, "PAID")]
    assert rows(warehouse.read("orders"), "id status") == expected_statuses
    assert rows(warehouse.read("tickets").filter("is_sold"), "id") == [(1,), (3,)]
    assert rows(warehouse.read("audit_log"), "row_id action") == [
        ("3", "UPDATE"),
        ("4", "INSERT"),
    ]
    assert rows(warehouse.read("rejected_basket_calls"), "seq reason") == [
        (1, "rolled_back"),
        (2, "rolled_back"),
        (5, "rolled_back"),
        (6, "already_ordered"),
        (8, "no_price"),
    ]


def test_race_day_persists_only_committed_transactions(spark, inputs_of, output_dir):
    def make_result_call(seq: int, txn_id: int, driver_id: int) -> dict:
        fields = {"session_id": 1, "driver_id": driver_id, "finish_position": 1}
        return make_call(seq, "record_result", txn_id=txn_id, **fields)

    calls = [
        make_result_call(1, 10, 1),
        make_sale_call(2, 10, 1, user_id=1),
        make_result_call(3, 20, 2),
        make_sale_call(4, 20, 1),
    ]
    outcomes = race_day.race_day_run(
        spark, inputs_of(**TICKETING_TABLES, app_calls=calls), output_dir
    )

    assert rows(outcomes) == [(1, 10, True, 1, 1, 100), (3, 20, False, 0, 0, 0)]
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.read("session_list").count() == 4
    assert rows(warehouse.read("session_results"), "session_id driver_id points") == [
        (1, 1, 25)
    ]
    assert rows(warehouse.read("driver_standings"), "driver_id points wins") == [
        (1, 25, 1)
    ]
    assert rows(warehouse.read("orders"), "id user_id status total") == [
        (4, 1, "PAID", 100)
    ]
    assert rows(warehouse.read("tickets").filter("is_sold"), "id") == [(1,)]
    expected_actions = [(1, "DELETE"), (2, "DELETE"), (3, "DELETE"), (4, "INSERT")]
    assert rows(warehouse.read("audit_log"), "id action") == expected_actions
    assert rows(warehouse.read("rejected_race_day_calls"), "seq") == [(3,), (4,)]
