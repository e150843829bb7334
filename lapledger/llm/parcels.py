"""Shuffle one value per corpus word as packed arrays instead of individual rows.

A shuffled row costs tens of bytes, several times the size of the word it describes. Each task
therefore batches all values for one group into a single row, a *message*. Responses list their
values in request order, so they need no keys.

With many groups, all-to-all messages would be nearly empty. The groups are then split into about
sqrt(groups) buckets, and values are rebatched at a *relay* for each pair of buckets. This shuffles
each value twice, but a task writes only about sqrt(groups) messages.
"""

import math
import struct
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.words import run_starts

MESSAGE_SCHEMA = "topic string, recipient int, sender int, payload binary"

# Maps a group id and the messages that group received to an output table.
MessageHandler = Callable[[int, pa.Table], pa.Table]

# Up to this many groups, messages are sent directly, without relays. Does not affect results.
MAX_DIRECT_GROUPS = 256

_ARRAY_HEADER = struct.Struct("<2sq?B")
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "recipient": pa.int32(),
        "sender": pa.int32(),
        "payload": pa.binary(),
    }
)


@cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def pack(*arrays: np.ndarray) -> bytes:
    """Compress numeric arrays by byte plane, delta-encoding ascending unsigned arrays.

    High-order byte planes that contain only zeros are omitted.
    """
    stream = _codec()[0].compressobj()
    headers, body = [bytes([len(arrays)])], []
    for values in arrays:
        use_delta = values.dtype.kind == "u" and bool((values[1:] >= values[:-1]).all())
        encoded = values.copy().view(f"<u{values.itemsize}")
        if use_delta:
            encoded[1:] -= values[:-1]
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        dtype_code = values.dtype.str[1:].encode()
        headers.append(_ARRAY_HEADER.pack(dtype_code, len(values), use_delta, width))
        for plane in range(width):
            body.append(
                stream.compress(encoded.view(np.uint8)[plane :: values.itemsize].copy())
            )
            body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*headers, *body, stream.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Deserialize the arrays in a payload produced by :func:`pack`."""
    body_start = 1 + payload[0] * _ARRAY_HEADER.size
    body = _codec()[1].stream_reader(payload[body_start:])
    arrays = []
    for dtype_code, length, use_delta, width in _ARRAY_HEADER.iter_unpack(
        payload[1:body_start]
    ):
        values = np.zeros(length, dtype_code.decode())
        for plane in range(width):
            values.view(np.uint8)[plane :: values.itemsize] = np.frombuffer(
                body.read(length), "u1"
            )
        arrays.append(values.cumsum(dtype=values.dtype) if use_delta else values)
    return arrays


def _parcels(
    topic: str, sender: int, recipients: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Build one message for each run of consecutive values with the same recipient."""
    bounds = np.append(np.flatnonzero(run_starts(recipients)), len(recipients))
    payloads = [
        pack(*(col[start:end] for col in columns)) for start, end in pairwise(bounds)
    ]
    headers = [topic] * len(payloads), recipients[bounds[:-1]], [sender] * len(payloads)
    return pa.table([*headers, payloads], schema=_ARROW_MESSAGE_SCHEMA)


def make_message(topic: str, recipient: int, *columns: np.ndarray) -> pa.Table:
    """Build a self-addressed message that carries a group's arrays to a later step."""
    return pa.table(
        [[topic], [recipient], [recipient], [pack(*columns)]],
        schema=_ARROW_MESSAGE_SCHEMA,
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort using the narrowest dtype, as NumPy sorts types of up to 16 bits in linear time."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def hash_partition_ids(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Map each 64-bit hash to a group id using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(
        np.int32
    )


class Inbox:
    """The messages a group received on one topic, sorted by sender."""

    def __init__(self, received: pa.Table, topic: str):
        self._topic = topic
        self._parcels = received.filter(pc.equal(received["topic"], topic)).sort_by(
            "sender"
        )

    @cached_property
    def _contents(self) -> list[list[np.ndarray]]:
        return [unpack(payload.as_py()) for payload in self._parcels["payload"]]

    def unopened(self) -> pa.Table:
        """Return the messages with their payloads still packed, for passing downstream."""
        return self._parcels.select(_ARROW_MESSAGE_SCHEMA.names).cast(
            _ARROW_MESSAGE_SCHEMA
        )

    def columns(self, *dtypes: type) -> list[np.ndarray]:
        """Concatenate each payload column across messages, given the columns' dtypes."""
        return [
            np.concatenate(
                [np.empty(0, dtype), *(arrays[index] for arrays in self._contents)]
            )
            for index, dtype in enumerate(dtypes)
        ]

    def answer(self, sender: int, groups: int, *columns: np.ndarray) -> pa.Table:
        """Build responses to each requester from columns aligned with the received values."""
        requesters = (
            self._senders() if groups <= MAX_DIRECT_GROUPS else self._addresses()
        )
        return Route(self._topic, requesters, groups).send(sender, *columns)

    def forward(self) -> pa.Table:
        """Rebatch a relay's values by final recipient, tagging each with its original sender."""
        senders = self._senders()
        recipients = self._addresses()
        order = _stable_argsort(recipients)
        columns = [
            *self.columns(*(column.dtype for column in self._contents[0][:-1])),
            senders,
        ]
        sorted_columns = (column[order] for column in columns)
        return _parcels(self._topic, senders[0], recipients[order], *sorted_columns)

    def _senders(self) -> np.ndarray:
        lengths = np.array([len(arrays[0]) for arrays in self._contents], np.int64)
        return np.repeat(self._parcels["sender"].to_numpy().astype(np.uint32), lengths)

    def _addresses(self) -> np.ndarray:
        """Return the last payload column: recipients before a relay, original senders after it."""
        return np.concatenate(
            [np.empty(0, np.uint32), *(arrays[-1] for arrays in self._contents)]
        )


class Route:
    """Routes values to their recipient groups and restores responses to request order."""

    def __init__(self, topic: str, recipients: np.ndarray, groups: int):
        self._topic = topic
        self._groups = groups
        self._order = _stable_argsort(recipients)
        self._recipients = recipients[self._order].astype(np.uint32)

    @classmethod
    def by_hash(cls, topic: str, hashes: np.ndarray, groups: int) -> "Route":
        """Create a route whose recipients are assigned by :func:`hash_partition_ids`."""
        return cls(topic, hash_partition_ids(hashes, groups), groups)

    def send(self, sender: int, *columns: np.ndarray) -> pa.Table:
        """Split the columns into messages, to be delivered through :func:`relay_messages`."""
        sorted_columns = [column[self._order] for column in columns]
        if self._groups <= MAX_DIRECT_GROUPS:
            return _parcels(self._topic, sender, self._recipients, *sorted_columns)
        bucket_size = math.isqrt(self._groups) + 1
        relays = (
            -1
            - sender // bucket_size * bucket_size
            - (self._recipients // bucket_size).astype(np.int32)
        )
        return _parcels(self._topic, sender, relays, *sorted_columns, self._recipients)

    def answers(self, received: pa.Table, *dtypes: type) -> list[np.ndarray]:
        """Return the response columns in the original request order."""
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return [
            column[inverse_order]
            for column in Inbox(received, self._topic).columns(*dtypes)
        ]


def apply_per_recipient(
    messages: DataFrame, handler: MessageHandler, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Shuffle messages by recipient and apply the handler to each group."""

    def handle_group(key, received):
        return handler(key[0].as_py(), received)

    return messages.groupBy("recipient").applyInArrow(handle_group, schema)


def relay_messages(messages: DataFrame, groups: int) -> DataFrame:
    """Forward messages through their relays if ``groups`` exceeds :data:`MAX_DIRECT_GROUPS`."""

    def forward_if_relay(recipient: int, received: pa.Table) -> pa.Table:
        if recipient >= 0:
            return received
        topics = received["topic"].unique().to_pylist()
        return pa.concat_tables(Inbox(received, topic).forward() for topic in topics)

    return (
        messages
        if groups <= MAX_DIRECT_GROUPS
        else apply_per_recipient(messages, forward_if_relay)
    )


def exchange_messages(
    messages: DataFrame, handler: MessageHandler, groups: int
) -> DataFrame:
    """Apply the handler per recipient and relay the messages it produces."""
    return relay_messages(apply_per_recipient(messages, handler), groups)


def exchange_without_shuffle(
    messages: DataFrame, handler: MessageHandler, groups: int
) -> DataFrame:
    """Like :func:`exchange_messages`, but without shuffling the input.

    Requires one input message per recipient.
    """

    def handle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, recipient in enumerate(batch["recipient"].to_pylist()):
                yield from handler(
                    recipient, pa.table(batch.slice(index, 1))
                ).to_batches()

    return relay_messages(messages.mapInArrow(handle_batches, MESSAGE_SCHEMA), groups)


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter messages to the given topics and drop columns outside the message schema."""
    return messages.filter(F.col("topic").isin(*topics)).select(
        *_ARROW_MESSAGE_SCHEMA.names
    )
