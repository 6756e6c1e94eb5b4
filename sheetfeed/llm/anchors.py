"""Co-locate duplicate substrings across a corpus while shuffling little besides the repeated text.

The *anchor* (minimizer) of a text window is the minimum hash of its shorter substrings, so equal
windows have equal anchors and adjacent windows usually share one. Each block of documents reports
its distinct anchors. An anchor found in more than one document is assigned a *route* (shuffle key),
which the blocks then use to shuffle its windows. The route is derived from the anchor's first
position, so the windows of a duplicated passage stay together. More frequent anchors get
finer-grained routes; windows of the most frequent ones are routed individually, by their content.

Anchor collisions only increase shuffle volume. They cannot cause missed or false matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetfeed.llm.arrays import (
    Ragged,
    mix64,
    odd_hash_multipliers,
    run_offsets,
    sliding_uint64,
)

# Per block and anchor: fingerprint, first position, count, and whether several documents have it.
FINGERPRINT_REPORT_DTYPE = np.dtype(
    [("print", "<u4"), ("place", "<u2"), ("count", "<u2"), ("is_shared", "?")]
)
ROUTE_REPLY_DTYPE = np.dtype([("print", "<u4"), ("route", "<i8")])
PACKED_RECORDS_SCHEMA = "block bigint, bucket bigint, records binary"

BYTES_PER_POSITION = 256
# Maps an anchor's maximum occurrence count to the number of adjacent positions sharing a route.
POSITIONS_PER_ROUTE = {128: 8, 2048: 1}
# More frequent anchors get a dedicated route, up to this many occurrences.
MAX_ROUTED_OCCURRENCES = 16384
UNSHARED, BY_CONTENT = 0, 1
# Hash in batches small enough to fit in the CPU cache.
HASH_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows within one text that share an anchor.

    An anchor's upper 32 bits are its bucket, and its lower 32 bits a fingerprint within the bucket.
    """

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, window_size: int, n_buckets: int) -> "AnchorRuns":
        empty = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts, hashes = map(
            np.concatenate,
            zip(empty, *_window_minimum_runs(texts, window_size), strict=True),
        )
        rows = texts.row_at(starts)
        ends = np.append(starts[1:], len(texts.values))
        n_windows = np.minimum(ends, texts.offsets[rows + 1] - window_size + 1) - starts
        in_bounds = n_windows > 0
        mixed_hashes = mix64(hashes[in_bounds])
        anchors = (mixed_hashes >> 32) % n_buckets << 32 | mixed_hashes & 0xFFFFFFFF
        return cls(
            rows[in_bounds],
            starts[in_bounds],
            n_windows[in_bounds],
            anchors.view(np.int64),
        )

    def report(self, block_id: int, window_size: int) -> pa.Table:
        """Return one ``FINGERPRINT_REPORT_DTYPE`` record per distinct anchor, packed by bucket."""
        order = np.argsort(self.anchors)
        group_starts = run_offsets(self.anchors[order])[:-1]
        anchors = self.anchors[order[group_starts]]
        rows = self.rows[order]
        records = np.zeros(len(anchors), FINGERPRINT_REPORT_DTYPE)
        records["print"] = anchors & 0xFFFFFFFF
        records["place"] = (
            np.minimum.reduceat(self.starts[order], group_starts) // BYTES_PER_POSITION
        )
        # Periodic text yields long runs of one anchor, so count an occurrence per window length.
        counts = np.add.reduceat(self.n_windows[order] // window_size + 1, group_starts)
        records["count"] = np.minimum(counts, MAX_ROUTED_OCCURRENCES + 1)
        records["is_shared"] = np.minimum.reduceat(
            rows, group_starts
        ) < np.maximum.reduceat(rows, group_starts)
        return _pack_records(np.full(len(anchors), block_id), anchors >> 32, records)

    def routes(self, replies: pa.Table) -> np.ndarray:
        """Look up each run's route in ``replies``, defaulting to ``UNSHARED``."""
        _, buckets, records = _unpack_records(replies, ROUTE_REPLY_DTYPE)
        reply_indices = pc.index_in(
            self.anchors, pa.array(buckets << 32 | records["print"])
        )
        return (
            pa.array(records["route"].copy())
            .take(reply_indices)
            .fill_null(UNSHARED)
            .to_numpy()
        )


def route_anchors(reports: pa.Table) -> pa.Table:
    """Return a ``ROUTE_REPLY_DTYPE`` record for each report of a shared anchor in one bucket."""
    blocks, buckets, records = _unpack_records(reports, FINGERPRINT_REPORT_DTYPE)
    order = np.argsort(records["print"])
    group_offsets = run_offsets(records["print"][order])
    group_starts = group_offsets[:-1]
    n_blocks = np.diff(group_offsets)
    counts = np.add.reduceat(records["count"][order], group_starts, dtype=np.int64)
    first_positions = np.minimum.reduceat(
        (blocks << 16 | records["place"])[order], group_starts
    )
    anchors = buckets[group_starts] << 32 | records["print"][order[group_starts]]

    routes = np.where(
        counts <= MAX_ROUTED_OCCURRENCES, to_route_key(~anchors), BY_CONTENT
    )
    for max_count, n_positions in reversed(POSITIONS_PER_ROUTE.items()):
        routes = np.where(
            counts <= max_count,
            to_route_key(first_positions // n_positions << 4 | n_positions),
            routes,
        )
    routes[(n_blocks == 1) & ~records["is_shared"][order[group_starts]]] = UNSHARED

    replies = np.zeros(len(records), ROUTE_REPLY_DTYPE)
    replies["print"], replies["route"][order] = records["print"], np.repeat(
        routes, n_blocks
    )
    is_shared = replies["route"] != UNSHARED
    return _pack_records(blocks[is_shared], buckets[is_shared], replies[is_shared])


def to_route_key(values: np.ndarray) -> np.ndarray:
    """Hash values to route keys that never equal the sentinels ``UNSHARED`` or ``BY_CONTENT``."""
    return mix64(values).view(np.int64) | 2


def hash_substrings(
    words: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash ``length`` bytes from each start, given the 64-bit words from :func:`sliding_uint64`."""
    word_offsets = sorted({*range(0, length - 7, 8), max(length - 8, 0)})
    unused_bits = np.uint64(8 * max(8 - length, 0))
    hashes = np.uint64(0)
    for offset, multiplier in zip(
        word_offsets, odd_hash_multipliers(len(word_offsets)), strict=True
    ):
        hashes = (
            hashes ^ hashes >> np.uint64(32) ^ words[offset:][starts] << unused_bits
        ) * multiplier
    return hashes


def _window_minimum_runs(
    texts: Ragged, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and minimum hashes of the runs in each batch.

    A run starts where the sliding-window minimum changes, or where a text or batch begins.
    """
    substring_length = (window_size - 1) // 2 or 1
    n_substrings = window_size - substring_length + 1
    for batch_start in range(0, len(texts.values) - window_size + 1, HASH_BATCH_BYTES):
        batch = texts.values[
            batch_start : batch_start + HASH_BATCH_BYTES + window_size - 1
        ]
        words = np.ascontiguousarray(sliding_uint64(batch))
        min_hashes = hash_substrings(
            words, slice(len(batch) - substring_length + 1), substring_length
        )
        n_covered = 1
        while step := min(n_covered, n_substrings - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        is_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        low, high = texts.offsets.searchsorted(
            [batch_start, batch_start + len(min_hashes)]
        )
        is_start[texts.offsets[low:high] - batch_start] = True
        starts = np.flatnonzero(is_start)
        yield batch_start + starts, min_hashes[starts]


def _pack_records(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    offsets = run_offsets(blocks, buckets)
    packed = Ragged(records, offsets).to_binary()
    group_starts = offsets[:-1]
    return pa.table(
        {
            "block": blocks[group_starts],
            "bucket": buckets[group_starts],
            "records": packed,
        }
    )


def _unpack_records(
    table: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = Ragged.of(table["records"])
    counts = packed.lengths // dtype.itemsize
    blocks, buckets = (
        np.repeat(table[name].to_numpy(), counts) for name in ("block", "bucket")
    )
    return blocks, buckets, packed.values.view(dtype)
