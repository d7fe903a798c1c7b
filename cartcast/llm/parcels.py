"""Aggregate hashes across all shards of a corpus and send each shard the results for its own hashes.

One row per hash would shuffle many times the size of the text, so each shard sends a single compressed row (a
message) to each hash bucket. With a very large number of buckets these messages would be nearly empty, so they are
routed through intermediate aggregators, as in a tree aggregation. Each aggregator merges the messages from a subset
of shards for a range of buckets. Every aggregator and bucket receives a bounded number of messages, and the number
of shuffles is logarithmic in the corpus size.

Entries are uint64 arrays with one row per field. Sorting by the first field makes equal keys adjacent.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.arrays import HashIndex, lengths_to_offsets, run_offsets

MESSAGE_SCHEMA = "sender long, receiver long, size long, payload binary"

_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "size": pa.int64(),
        "payload": pa.binary(),
    }
)


class ShardQuery(Protocol):
    """A keyed aggregation over the entries of all shards. The first field of each result is its key."""

    def keys(self, entries: np.ndarray) -> np.ndarray:
        """Return the grouping key of each entry."""

    def buckets(self, entries: np.ndarray) -> np.ndarray:
        """Return the destination bucket of each entry."""

    def merge(self, entries: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        """Reduce each run of equal keys to one entry. Merging in stages must give the same result as a single merge."""

    def decide(self, merged: np.ndarray) -> np.ndarray:
        """Compute results from the globally merged entries, preserving order and omitting entries with no result."""

    def needs(self, entries: np.ndarray, results: np.ndarray) -> np.ndarray:
        """Return a mask of the entries whose sender needs the corresponding result."""


@dataclass(frozen=True)
class BucketTree:
    """Aggregation tree that routes entries to buckets in ``levels`` shuffles of ``fan_out`` messages per sender."""

    fan_out: int
    levels: int

    @classmethod
    def spanning(cls, n_buckets: int, max_fan_out: int) -> "BucketTree":
        """Build a tree with at least ``n_buckets`` buckets, minimizing depth first and then fan-out."""
        levels = next(levels for levels in count(1) if max_fan_out**levels >= n_buckets)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**levels >= n_buckets),
            levels,
        )

    @property
    def n_buckets(self) -> int:
        """Number of buckets, which is also the number of aggregators on each level."""
        return self.fan_out**self.levels

    def ask(
        self, query: ShardQuery, sender: int, entries: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Merge the entries of one shard or aggregator and encode them as requests to the receivers on ``level``."""
        entries = _merged(query, entries)
        subtree_size = self.fan_out ** (self.levels - level)
        receivers = (
            query.buckets(entries) // subtree_size * subtree_size
            + sender % subtree_size
        )
        order = np.argsort(receivers, kind="stable")
        entries, receivers = entries.take(order, axis=1), receivers[order]
        offsets = run_offsets(receivers)
        return _encode_messages(
            sender,
            (
                (int(receivers[start]), entries[:, start:end])
                for start, end in zip(offsets, offsets[1:])
            ),
        )

    def answer(
        self, query: ShardQuery, requests_df: DataFrame, level: int = 1
    ) -> DataFrame:
        """Aggregate the requests produced by ``ask`` and return replies addressed to their senders."""

        def resolve_requests(requests: pa.Table) -> pa.Table:
            entries, offsets = _decode_messages(requests)
            return _build_replies(
                query, requests, entries, offsets, query.decide(_merged(query, entries))
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            return self.ask(
                query,
                requests["receiver"][0].as_py(),
                _decode_messages(requests)[0],
                level + 1,
            )

        def route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            return (
                _build_replies(
                    query, requests, *_decode_messages(requests), read_messages(replies)
                )
                if replies.num_rows
                else empty_messages()
            )

        grouped_requests = requests_df.groupBy("receiver")
        if level == self.levels:
            return grouped_requests.applyInArrow(resolve_requests, MESSAGE_SCHEMA)
        replies_df = self.answer(
            query,
            grouped_requests.applyInArrow(forward_requests, MESSAGE_SCHEMA),
            level + 1,
        )
        return grouped_requests.cogroup(replies_df.groupBy("receiver")).applyInArrow(
            route_replies, MESSAGE_SCHEMA
        )


def read_messages(messages: pa.Table) -> np.ndarray:
    """Decode one or more messages and return their entries sorted by the first field."""
    return _sort_entries(_decode_messages(messages)[0])


def empty_messages() -> pa.Table:
    """Return an empty message table for a shard or aggregator with nothing to send."""
    return _ARROW_SCHEMA.empty_table()


def _sort_entries(entries: np.ndarray) -> np.ndarray:
    return (
        np.sort(entries)
        if len(entries) == 1
        else entries.take(np.argsort(entries[0]), axis=1)
    )


def _merged(query: ShardQuery, entries: np.ndarray) -> np.ndarray:
    entries = _sort_entries(entries)
    return query.merge(entries, run_offsets(query.keys(entries)))


def _build_replies(
    query: ShardQuery,
    requests: pa.Table,
    entries: np.ndarray,
    offsets: np.ndarray,
    results: np.ndarray,
) -> pa.Table:
    """Build one reply for each request that needs at least one of the results."""
    entry_idx, result_idx = HashIndex(results[0]).find(query.keys(entries))
    is_needed = query.needs(entries[:, entry_idx], results[:, result_idx])
    results_by_request = np.split(
        results[:, result_idx[is_needed]],
        np.searchsorted(entry_idx[is_needed], offsets[1:-1]),
        axis=1,
    )
    return _encode_messages(
        requests["receiver"][0].as_py(),
        zip(requests["sender"].to_pylist(), results_by_request),
    )


def _encode_messages(
    sender: int, entries_by_receiver: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Encode each receiver's entries as a zstd-compressed message, skipping receivers with no entries.

    The sorted first field is delta-encoded and all fields are byte-shuffled, since deltas and high bytes compress well.
    """
    rows = []
    for receiver, entries in entries_by_receiver:
        if entries.size:
            delta_encoded = entries.copy()
            delta_encoded[0, 1:] -= entries[0, :-1]
            shuffled_bytes = (
                delta_encoded.view(np.uint8)
                .reshape(len(entries), -1, 8)
                .transpose(0, 2, 1)
                .tobytes()
            )
            payload = bytes([len(entries)]) + pa.compress(
                shuffled_bytes, "zstd", asbytes=True
            )
            rows.append(
                {
                    "sender": sender,
                    "receiver": receiver,
                    "size": len(shuffled_bytes),
                    "payload": payload,
                }
            )
    return pa.Table.from_pylist(rows, _ARROW_SCHEMA)


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages and return their concatenated entries and the offsets delimiting each message."""
    decoded = []
    for size, payload in zip(
        messages["size"].to_pylist(), messages["payload"].to_pylist()
    ):
        shuffled_bytes = np.frombuffer(
            pa.decompress(payload[1:], size, "zstd"), np.uint8
        ).reshape(payload[0], 8, -1)
        entries = shuffled_bytes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
        np.cumsum(entries[0], out=entries[0])
        decoded.append(entries)
    return np.concatenate(decoded, 1), lengths_to_offsets(
        [entries.shape[1] for entries in decoded]
    )
