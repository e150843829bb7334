"""Tests for array serialization and request/response routing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lapledger.llm.parcels import Inbox, Route, pack, unpack

DTYPES = st.sampled_from([bool, np.uint8, np.uint32, np.uint64, np.int64, np.float32])


@settings(deadline=None, database=None)
@given(st.lists(arrays(DTYPES, st.integers(0, 40)), max_size=4))
def test_pack_unpack_round_trip(columns):
    columns += [np.sort(column) for column in columns]
    unpacked = unpack(pack(*columns))
    assert [(c.dtype, c.tobytes()) for c in unpacked] == [
        (c.dtype, c.tobytes()) for c in columns
    ]


def route_to_recipients(messages: pa.Table) -> dict[int, pa.Table]:
    """Group messages by final recipient, first forwarding those addressed to relays."""
    recipients = messages["recipient"]
    batches = {
        n: messages.filter(pc.equal(recipients, n))
        for n in recipients.unique().to_pylist()
    }
    if min(batches) >= 0:
        return batches
    return route_to_recipients(
        pa.concat_tables(
            Inbox(batch, "squares").forward() for batch in batches.values()
        )
    )


@pytest.mark.parametrize(("groups", "most_parcels"), [(3, 3), (400, 20)])
def test_responses_match_request_order(groups, most_parcels):
    rng = np.random.default_rng(0)
    payloads = {
        int(n): rng.integers(0, 5000, 300) for n in rng.permutation(groups)[:30]
    }
    routes = {
        sender: Route("squares", payload % groups, groups)
        for sender, payload in payloads.items()
    }
    requests = [
        route.send(sender, payloads[sender]) for sender, route in routes.items()
    ]
    assert max(map(len, requests)) == most_parcels

    inboxes = {
        n: Inbox(batch, "squares")
        for n, batch in route_to_recipients(pa.concat_tables(requests)).items()
    }
    responses = (
        inbox.answer(n, groups, inbox.columns(np.int64)[0] ** 2)
        for n, inbox in inboxes.items()
    )
    for sender, received in route_to_recipients(pa.concat_tables(responses)).items():
        (squares,) = routes[sender].answers(received, np.int64)
        assert np.array_equal(squares, payloads.pop(sender) ** 2)
    assert not payloads
