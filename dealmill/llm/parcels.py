"""Shuffle NumPy columns between shards, batching many small records into each Spark row.

For a record of two hashes and a count, row overhead would exceed the data itself. As in Spark
MLlib's blocked ALS, all records from one sender to one receiver are instead serialized into one
compressed message row, and Spark groups these rows by receiver.

With very many shards, messages would shrink to single records again, so each task sends to at most
about ``fan_out`` others. Above that limit, records are routed through multiple shuffles, one digit
of the receiver's hash at a time.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from dealmill.llm import arrays
from dealmill.session import shuffle_partitions

FAN_OUT = 512

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "receiver": pa.int64(),
        "payload": pa.binary(),
        "totals": pa.list_(pa.float64()),
        "sender": pa.int64(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA).simpleString()

# Sentinel sender id for a message whose first column holds each record's sender.
_MULTIPLE_SENDERS = -1


class Message(NamedTuple):
    """Serialized columns, with optional ``totals`` to be summed across all messages."""

    kind: str
    receiver: int
    payload: bytes | None = None
    totals: list[float] | None = None


class Inbox:
    """The records received by one shard, grouped by kind and ordered by sender."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.shard = rows["receiver"][0].as_py()
        self._parcels = defaultdict(list)
        for row in sorted(rows.to_pylist(), key=lambda row: row["sender"]):
            self._parcels[row["kind"]].append((row["sender"], row["payload"]))

    def __contains__(self, kind: str) -> bool:
        return kind in self._parcels

    def columns(self, kind: str) -> list[np.ndarray]:
        return self.senders_and_columns(kind)[1:]

    def senders_and_columns(self, kind: str) -> list[np.ndarray]:
        senders, payloads = zip(*self._parcels[kind])
        batches = [_deserialize_columns(payload) for payload in payloads]
        columns = [np.concatenate(chunks) for chunks in zip(*batches)]
        if senders[0] != _MULTIPLE_SENDERS:
            return [np.repeat(senders, [len(batch[0]) for batch in batches]), *columns]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]

    def answers(self, kind: str, receivers: np.ndarray) -> list[np.ndarray]:
        """Return the replies to records sent to ``receivers``, in the original record order."""
        inverse_order = np.empty(len(receivers), np.int64)
        inverse_order[_argsort_by_receiver(receivers)] = np.arange(len(receivers))
        return [column[inverse_order] for column in self.columns(kind)]


Handler = Callable[[Inbox], Iterable[Message]]


@dataclass(frozen=True)
class MessageRouter:
    """Routes records among up to ``shards`` senders and receivers."""

    shards: int
    fan_out: int = FAN_OUT

    @property
    def relays(self) -> int:
        return next(
            hops for hops in count() if self.fan_out ** (hops + 1) >= self.shards
        )

    def scatter(
        self, kind: str, receivers: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Message]:
        """Batch records into messages for routing, preserving record order for each receiver."""
        if not self.relays:
            return _split(kind, receivers, columns)
        receivers = receivers.astype(np.int64)
        return _split(kind, self._lanes(receivers, digits=1), [receivers, *columns])

    def deliver(
        self,
        handler: Handler,
        scattered: Sequence[DataFrame],
        held: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply ``handler`` to each receiver's inbox and return the messages it emits.

        ``scattered`` messages are relayed as needed. ``held`` messages are already addressed to
        their final receiver and skip the relays.
        """

        def handle_inbox(inbox: Inbox) -> pa.Table:
            return pa.table(to_record_batch(handler(inbox), inbox.shard))

        return self.collect_rows(handle_inbox, MESSAGE_SCHEMA, scattered, held)

    def collect_rows(
        self,
        handler: Callable[[Inbox], pa.Table],
        schema: str,
        scattered: Sequence[DataFrame],
        held: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Like ``deliver``, but the handler returns rows of ``schema`` instead of messages."""
        messages = reduce(
            DataFrame.unionByName, [*map(self._relayed, scattered), *held]
        )
        return _apply_per_group(messages, [], lambda rows: handler(Inbox(rows)), schema)

    def _relayed(self, messages: DataFrame) -> DataFrame:
        """Route messages through the intermediate shuffles.

        Each relay receives one hash bucket from ``fan_out`` senders, so it holds about as much
        data as one sender produced.
        """
        for hop in range(1, self.relays + 1):
            relay_id = pmod(
                xxhash64("sender"), lit(-(-self.shards // self.fan_out**hop))
            )
            routed = messages.withColumn("relay", relay_id)
            keys = ["kind", "relay"]
            messages = _apply_per_group(
                routed, keys, partial(self._relay, hop), MESSAGE_SCHEMA
            )
        return messages

    def _relay(self, hop: int, rows: pa.Table) -> pa.Table:
        kind, inbox = rows["kind"][0].as_py(), Inbox(rows)
        records = inbox.senders_and_columns(kind) if hop == 1 else inbox.columns(kind)
        senders, receivers, *columns = records
        if hop == self.relays:
            return pa.table(
                to_record_batch(
                    _split(kind, receivers, [senders, *columns]), _MULTIPLE_SENDERS
                )
            )
        outgoing = _split(kind, self._lanes(receivers, digits=hop + 1), records)
        return pa.table(to_record_batch(outgoing, rows["relay"][0].as_py()))

    def _lanes(self, receivers: np.ndarray, digits: int) -> np.ndarray:
        return arrays.splitmix64_mix(receivers.view(np.uint64)) % self.fan_out**digits


def build_message(kind: str, receiver: int, *columns: np.ndarray) -> Message:
    return Message(kind, int(receiver), _serialize_columns(columns))


def to_record_batch(messages: Iterable[Message], sender: int) -> pa.RecordBatch:
    rows = [{**message._asdict(), "sender": sender} for message in messages]
    return pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW_SCHEMA)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.where(col("kind").isin(*kinds))


def map_messages(messages: DataFrame, handler: Handler) -> DataFrame:
    """Apply ``handler`` to each message individually, without a shuffle."""

    def handle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for inbox in (Inbox(batch.slice(i, 1)) for i in range(len(batch))):
                yield to_record_batch(handler(inbox), inbox.shard)

    return messages.mapInArrow(handle_batches, MESSAGE_SCHEMA)


def generate_sender_ids() -> Iterator[int]:
    """Generate ids for a task's blocks. The prime stride spreads them over any partition count."""
    return count(TaskContext.get().partitionId() * 1_000_000_007)


def _apply_per_group(
    messages: DataFrame,
    keys: Sequence[str],
    handler: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``handler`` to the messages grouped by receiver and ``keys``.

    Receivers are few and equally loaded, so they are partitioned round-robin instead of by hash.
    """

    def handle_and_release_memory(rows: pa.Table) -> pa.Table:
        result = handler(rows)
        arrays.release_memory()
        return result

    num_partitions = shuffle_partitions(messages.sparkSession)
    partition_id = pmod(
        col("receiver") + F.hash(lit(0), *keys), lit(num_partitions)
    ).cast("int")
    partitioned = messages.withColumn("turn", partition_id).repartitionById(
        num_partitions, "turn"
    )
    return partitioned.groupBy("turn", "receiver", *keys).applyInArrow(
        handle_and_release_memory, schema
    )


def _split(
    kind: str, receivers: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[Message]:
    order = _argsort_by_receiver(receivers)
    for start, end in pairwise([*arrays.run_starts(receivers[order]), len(order)]):
        indices = order[start:end]
        yield build_message(
            kind, receivers[indices[0]], *[column[indices] for column in columns]
        )


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    downcast = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    return np.argsort(downcast, kind="stable")


def _serialize_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress and serialize columns into a message payload.

    Two leading hash columns, such as word pairs, are encoded with one shared sorted dictionary.
    """
    has_hash_pair = [column.dtype for column in columns[:2]] == [np.uint64] * 2
    if has_hash_pair:
        hashes, first_codes, second_codes = arrays.factorize_pair(*columns[:2])
        columns = [
            hashes,
            np.diff(first_codes, prepend=np.int32(0)),
            second_codes,
            *columns[2:],
        ]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pickle.dumps(
        (has_hash_pair, [_encode_byte_planes(column, compress) for column in columns])
    )


def _encode_byte_planes(
    column: np.ndarray, compress: Callable
) -> tuple[str, int, dict[int, bytes]]:
    """Compress each byte plane, omitting all-zero ones such as the high bytes of small values."""
    width = column.itemsize
    planes = np.ascontiguousarray(column).view(np.uint8).reshape(-1, width).T
    plane_mask = np.bitwise_or.reduce(column.view(f"u{width}"), keepdims=True).view(
        np.uint8
    )
    compressed = {
        int(i): compress(planes[i].tobytes()) for i in np.flatnonzero(plane_mask)
    }
    return column.dtype.str, len(column), compressed


def _deserialize_columns(payload: bytes) -> list[np.ndarray]:
    has_hash_pair, encoded = pickle.loads(payload)
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [np.zeros(length, dtype) for dtype, length, _ in encoded]
    for column, (_, _, compressed) in zip(columns, encoded):
        planes = column.view(np.uint8).reshape(-1, column.itemsize).T
        for i, plane in compressed.items():
            planes[i] = np.frombuffer(decompress(plane), np.uint8)
    if not has_hash_pair:
        return columns
    hashes, first_deltas, second_codes, *other_columns = columns
    return [hashes[np.cumsum(first_deltas)], hashes[second_codes], *other_columns]
