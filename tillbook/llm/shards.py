"""Compute corpus-wide aggregates for word windows without shuffling one row per window.

One row per window would be several times the size of the corpus. Instead, documents are partitioned
into evenly sized shards. Each shard deduplicates its window hashes and batches them into one packet
per hash range. Spark groups the packets by range to co-locate equal hashes, then groups the
replies, one byte per hash, back by shard.

Each hash appears in at most one packet per shard, however frequent the window is, and the number of
shards and ranges grows with the corpus. Every group therefore fits in a single task.

When there are too many ranges for a shard to fill its packets, the shuffle takes two hops. Shards
are grouped by `team` and ranges by `band`, with a group size of the square root of the shard count.
A relay for each (`team`, `band`) pair repacks the packets by range and routes the replies back.
Both paths produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import counts_to_offsets
from tillbook.llm.columns import text_or_empty

SHARD_BYTES = 4 << 20
_ROW_BYTES = 16
# Below this much text per packet, addressing overhead costs more than a second hop.
_PACKET_BYTES = 128
_ADDRESS_SCHEMA = "sender long, receiver long"
_PACKET_SCHEMA = (
    f"{_ADDRESS_SCHEMA}, entries long, types string, codes binary, values binary"
)
_REPLY_SCHEMA = f"{_ADDRESS_SCHEMA}, answers binary"

LookupHandler = Callable[[np.ndarray, np.ndarray], np.ndarray]


class LookupRequest(NamedTuple):
    """Lookup keys and values for a shard's distinct windows.

    `hashes` are sorted in ascending order and determine the hash range. Only `codes`, which
    identify windows within a range, and `values` are shuffled.
    """

    hashes: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class Shards:
    """Documents (`doc_id`, `text`) hash-partitioned by id into shards of about `shard_bytes`.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text.
    """

    def __init__(self, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        texts = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        texts = texts.filter(F.isnotnull("doc_id"))
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._count = max(math.ceil(total_bytes / shard_bytes), n_partitions)
        is_single_hop = self._count * _PACKET_BYTES <= shard_bytes
        self._band = 1 if is_single_hop else math.ceil(math.sqrt(self._count))
        shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(self._count))
        self._texts = texts.withColumn("shard", shard_id).repartition(
            n_partitions, "shard"
        )

    def visit(
        self, func: Callable[..., pa.Table], schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Apply `func` to each shard, sorted by id, and its results from each of `replies`."""
        shards = self._texts.groupBy("shard")
        if not replies:
            return shards.applyInArrow(
                lambda shard: func(_deduplicate_by_id(shard)), schema
            )
        lookup_ids = range(len(replies))

        def apply_with_replies(shard: pa.Table, packets: pa.Table) -> pa.Table:
            packets = packets.sort_by("receiver")
            parts = (
                packets.filter(pc.equal(packets["topic"], lookup_id))
                for lookup_id in lookup_ids
            )
            return func(
                _deduplicate_by_id(shard),
                *(_unpack(part["answers"], "u1") for part in parts),
            )

        tagged_replies = (
            replies[lookup_id].withColumn("topic", F.lit(lookup_id))
            for lookup_id in lookup_ids
        )
        packets = reduce(DataFrame.unionByName, tagged_replies).groupBy("sender")
        return shards.cogroup(packets).applyInArrow(apply_with_replies, schema)

    def ask(
        self,
        build_request: Callable[..., LookupRequest],
        handler: LookupHandler,
        *replies: DataFrame,
    ) -> DataFrame:
        """Run a corpus-wide lookup for each shard and return the replies.

        `build_request` receives a shard and its results from any earlier `replies`. `handler`
        receives window ids (equal for identical windows) and the corresponding values sent by the
        shards, and returns one byte per value.
        """
        n_ranges, band_size = self._count, self._band

        def build_request_packets(
            shard: pa.Table, *prior_results: np.ndarray
        ) -> pa.Table:
            hashes, codes, values = build_request(shard, *prior_results)
            shift = np.uint64(32)
            hash_ranges = ((hashes >> shift) * np.uint64(n_ranges) >> shift).view(
                np.int64
            )
            packets = _build_packets(
                shard["shard"][0], hash_ranges // band_size, codes, values
            )
            if band_size == 1:
                return packets
            range_offsets = (hash_ranges % band_size).astype(np.uint16)
            return packets.append_column(
                "onward", _pack(range_offsets, packets["entries"].to_numpy())
            )

        if band_size == 1:
            return _process_requests(
                self.visit(build_request_packets, _PACKET_SCHEMA, *replies), handler
            )
        return _relay_requests(
            self.visit(
                build_request_packets, f"{_PACKET_SCHEMA}, onward binary", *replies
            ),
            handler,
            band_size,
        )


def _process_requests(packets: DataFrame, handler: LookupHandler) -> DataFrame:
    """Group packets by destination hash range, apply `handler` and return one reply per packet."""

    def process_range(requests: pa.Table) -> pa.Table:
        codes, values = _decode_packets(requests)
        results = handler(pc.dictionary_encode(codes).indices.to_numpy(), values)
        return _build_replies(requests, results.astype(np.uint8))

    return packets.groupBy("receiver").applyInArrow(process_range, _REPLY_SCHEMA)


def _relay_requests(
    packets: DataFrame, handler: LookupHandler, band_size: int
) -> DataFrame:
    """Route packets addressed to bands through relays to `_process_requests`.

    The `onward` column holds the offset of each entry's hash range within its band.
    """

    def sort_by_range(requests: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        requests = requests.sort_by("sender")
        range_offsets = _unpack(requests["onward"], "u2")
        order = np.argsort(range_offsets, kind="stable")
        return (
            requests,
            order,
            range_offsets[order]
            + np.int64(band_size * requests["receiver"][0].as_py()),
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        requests, order, hash_ranges = sort_by_range(requests)
        codes, values = _decode_packets(requests)
        return _build_packets(
            requests["team"][0], hash_ranges, codes[order], values[order]
        )

    def route_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        requests, order, _ = sort_by_range(requests)
        results = np.empty(len(order), np.uint8)
        results[order] = _unpack(replies.sort_by("receiver")["answers"], "u1")
        return _build_replies(requests, results)

    relays = packets.selectExpr("*", f"sender DIV {band_size} AS team").groupBy(
        "team", "receiver"
    )
    replies = _process_requests(
        relays.applyInArrow(forward_requests, _PACKET_SCHEMA), handler
    )
    grouped_replies = replies.selectExpr(
        "*", f"receiver DIV {band_size} AS band"
    ).groupBy("sender", "band")
    return relays.cogroup(grouped_replies).applyInArrow(route_replies, _REPLY_SCHEMA)


def _build_packets(
    sender: pa.Scalar, receivers: np.ndarray, codes: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Build one packet per receiver. Entries must already be sorted by receiver."""
    unique_receivers, sizes = np.unique(receivers, return_counts=True)
    return pa.table(
        {
            "sender": pa.repeat(sender, len(unique_receivers)),
            "receiver": unique_receivers,
            "entries": sizes,
            "types": pa.repeat(
                f"{codes.dtype.str} {values.dtype.str}", len(unique_receivers)
            ),
            "codes": _pack(codes, sizes),
            "values": _pack(values, sizes),
        }
    )


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    code_type, value_type = packets["types"][0].as_py().split()
    return _unpack(packets["codes"], code_type), _unpack(packets["values"], value_type)


def _build_replies(packets: pa.Table, results: np.ndarray) -> pa.Table:
    packed = _pack(results, packets["entries"].to_numpy())
    return packets.select(["sender", "receiver"]).append_column("answers", packed)


def _deduplicate_by_id(shard: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return shard.take(
        order[np.unique(shard["doc_id"].to_numpy()[order], return_index=True)[1]]
    )


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(
        counts_to_offsets(sizes) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def _unpack(packets: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packets.to_pylist()), dtype)
