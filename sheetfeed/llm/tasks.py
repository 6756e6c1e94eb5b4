"""Helpers for running NumPy code on size-bounded batches in Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import Ragged, bounded_slices, run_offsets

# Target bytes of text per batch. A longer text is processed in its own batch.
BATCH_BYTES = 2**20

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """Lazily calls ``factory(*arguments)`` once per Python worker and caches it across tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """

    def __init__(self, factory: Callable[..., T], *arguments: object) -> None:
        self._build = factory
        self._slot = SparkSession.active().sparkContext.broadcast(
            {"arguments": arguments}
        )

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def streaming_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str
) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF that runs once per row, however often its result is referenced."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    return F.arrow_udf(apply, result_type).asNondeterministic()


def ragged_udf(
    func: Callable[[Ragged], pa.Array], result_type: str, batch_size: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create a UDF that processes a binary or list column about ``batch_size`` values at a time."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.of(batch).parts(batch_size))

    return streaming_udf(apply_in_chunks, result_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield ``(rows, texts)`` pairs that each hold about ``batch_bytes`` of the ``text`` column."""
    for batch in batches:
        texts = Ragged.of(batch["text"])
        for rows in bounded_slices(texts.lengths, batch_bytes):
            yield batch[rows], texts[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Rebatch rows so that no group spans two batches. Rows must be sorted by the numeric keys."""
    buffered: list[pa.RecordBatch] = []
    buffered_key = None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy() for key in keys]
        last_group_start = int(run_offsets(*columns)[-2])
        last_key = [column[-1] for column in columns]
        if last_group_start or (buffered and last_key != buffered_key):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = last_key
    if buffered:
        yield pa.Table.from_batches(buffered)
