"""NumPy helpers for vectorized operations on batches of rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Wrap an Arrow string or binary array (as bytes), or an array of numeric lists."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if isinstance(array, pa.ListArray | pa.LargeListArray):
            lengths = array.value_lengths().fill_null(0).to_numpy()
            return cls(array.flatten().to_numpy(), offsets_from_lengths(lengths))
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each row, computed independently of the other rows."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def parts(self, max_values: int) -> Iterator["Ragged"]:
        """Split the rows into chunks of up to ``max_values`` values; a longer row gets its own."""
        return (self[rows] for rows in bounded_slices(self.lengths, max_values))

    def to_binary(self) -> pa.BinaryArray:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_list(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every ``(start, length)`` pair."""
    offsets = offsets_from_lengths(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Ragged:
    """Copy the given slices of ``values`` into a ragged array, one slice per row."""
    return Ragged(values[concat_ranges(starts, lengths)], offsets_from_lengths(lengths))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; a heavier item gets its own."""
    offsets, start = offsets_from_lengths(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_hash_multipliers(n: int, seed: int = 0) -> np.ndarray:
    """Return ``n`` deterministic pseudo-random odd numbers for multiplicative hashing."""
    return mix64(np.arange(n) + (seed << 32)) | np.uint64(1)
