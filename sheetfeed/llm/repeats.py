"""Exact substring deduplication: remove passages that already occur in an earlier document.

A corpus-wide suffix array would require a distributed sort. Instead, candidate text is shuffled by
a route key so that equal windows land in the same partition (see :mod:`anchors`). Identical
passages are deduplicated to their first occurrence, and longest-previous-factor arrays find the
duplicate spans in the rest. Matching compares the actual bytes, never hashes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfeed.llm import anchors
from sheetfeed.llm.anchors import (
    BY_CONTENT,
    PACKED_RECORDS_SCHEMA,
    UNSHARED,
    AnchorRuns,
)
from sheetfeed.llm.arrays import (
    Ragged,
    bounded_slices,
    concat_ranges,
    run_offsets,
    gather_slices,
    sliding_uint64,
)
from sheetfeed.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_columns,
    keyed_rows,
    releasing_shuffles,
    expand_row_with,
)
from sheetfeed.llm.suffix_arrays import longest_previous_factors
from sheetfeed.llm.tasks import (
    streaming_udf,
    to_struct_array,
    utf8_bytes,
    rebatch_by_group,
)
from sheetfeed.workspace import materialize

MIN_BYTES = 50
BLOCK_BYTES = 8 * 2**20
# Approximate input bytes per suffix array. A route is never split across batches.
SORT_BATCH_BYTES = 2**17
# Approximate number of windows per batch when extracting passages.
WINDOWS_PER_BATCH = 2**17

# A passage and its start offsets in a document. A null passage marks a known duplicate.
PASSAGE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, route bigint, passage binary, length int, starts array<int>"
)
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
REMOVAL_RESULT_TYPE = "struct<removed:array<struct<start:int,end:int>>,kept:binary>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns ``removed`` (maximal duplicate byte ranges) and ``kept`` (remaining bytes).

    A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a
    document with a smaller ``doc_id``. With ``whole_characters``, a character is removed only if
    all of its bytes are, so ``kept`` is valid UTF-8. Null text is treated as empty. Rows with equal
    ids are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    with releasing_shuffles(docs.sparkSession):
        spans = _find_duplicate_spans(
            _route_passages(docs, min_bytes, block_bytes), min_bytes
        )
    remove_spans_udf = streaming_udf(
        partial(_remove_spans, whole_characters=whole_characters), REMOVAL_RESULT_TYPE
    )
    text_and_spans = F.struct(utf8_bytes("row.text").alias("text"), "spans")
    # Use a sort-merge join: a large share of any corpus has spans, so broadcasting never pays off.
    joined = keyed_rows(docs).join(spans.hint("merge"), DOC_KEY, "left")
    joined = joined.select("row", remove_spans_udf(text_and_spans).alias("cut"))
    return expand_row_with(joined, removed=F.col("cut.removed"), kept=F.col("cut.kept"))


def _route_passages(docs: DataFrame, window_size: int, block_bytes: int) -> DataFrame:
    """Return ``PASSAGE_SCHEMA`` rows covering every window that two documents may share."""
    texts = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window_size)
    )
    texts = texts.select(*key_columns(), utf8_bytes("text").alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_cores)
    partitioned = texts.withColumn(
        "block", F.pmod("key_hash", F.lit(n_blocks))
    ).repartition("block")
    blocks = partitioned.distinct().groupBy("block")

    def emit_anchors(block: pa.Table) -> pa.Table:
        runs = AnchorRuns.of(
            Ragged.of(_sort_block(block)["text"]), window_size, n_blocks
        )
        return runs.report(block["block"][0].as_py(), window_size)

    def emit_passages(block: pa.Table, anchor_routes: pa.Table) -> pa.Table:
        block = _sort_block(block)
        block_texts = Ragged.of(block["text"])
        runs = AnchorRuns.of(block_texts, window_size, n_blocks)
        batches = _extract_passages(
            block_texts, runs, runs.routes(anchor_routes), window_size
        )
        return pa.concat_tables(
            t
            for batch in batches
            for t in _deduplicate_passages(block, block_texts, *batch)
        )

    anchor_records = blocks.applyInArrow(emit_anchors, PACKED_RECORDS_SCHEMA)
    anchor_routes = anchor_records.groupBy("bucket").applyInArrow(
        anchors.route_anchors, PACKED_RECORDS_SCHEMA
    )
    return materialize(
        blocks.cogroup(anchor_routes.groupBy("block")).applyInArrow(
            emit_passages, PASSAGE_SCHEMA
        )
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by document key so that positions are deterministic when a task is rerun."""
    return block.sort_by([(name, "ascending") for name in DOC_KEY])


def _extract_passages(
    texts: Ragged, runs: AnchorRuns, routes: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(routes, starts, lengths)`` for runs merged by route, then for individual windows."""
    first_runs = run_offsets(runs.rows, routes)[:-1]
    lengths = np.add.reduceat(runs.n_windows, first_runs) + window_size - 1
    is_routed = ~np.isin(routes[first_runs], (UNSHARED, BY_CONTENT))
    yield routes[first_runs][is_routed], runs.starts[first_runs][is_routed], lengths[
        is_routed
    ]

    window_starts = concat_ranges(
        runs.starts[routes == BY_CONTENT], runs.n_windows[routes == BY_CONTENT]
    )
    hashes = anchors.hash_substrings(
        sliding_uint64(texts.values), window_starts, window_size
    )
    # Sort by hash so that equal windows land in the same batch, where they are deduplicated.
    order = np.argsort(hashes)
    for batch_start in range(0, len(order), WINDOWS_PER_BATCH):
        indices = np.sort(order[batch_start : batch_start + WINDOWS_PER_BATCH])
        yield anchors.to_route_key(hashes[indices]), window_starts[indices], np.full(
            len(indices), window_size
        )


def _deduplicate_passages(
    block: pa.Table,
    texts: Ragged,
    routes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield each distinct passage for its first document, then the duplicate ranges in later ones."""
    slices = bounded_slices(lengths, WINDOWS_PER_BATCH)
    chunks = [
        gather_slices(texts.values, starts[part], lengths[part]).to_binary()
        for part in slices
    ]
    encoded = pc.dictionary_encode(
        pa.chunked_array(chunks, pa.binary()).combine_chunks()
    )
    passage_ids, rows = encoded.indices.to_numpy(), texts.row_at(starts)
    doc_ids = block["key_id"].to_numpy()[rows]
    first_indices = np.unique(passage_ids, return_index=True)[1]
    is_duplicate = doc_ids > doc_ids[first_indices][passage_ids]
    starts = starts - texts.offsets[rows]

    def build_table(
        rows: np.ndarray, routes: np.ndarray, *columns: pa.Array
    ) -> pa.Table:
        keys = block.select(DOC_KEY).take(rows).columns
        return pa.table(
            [*keys, routes, *columns],
            [*DOC_KEY, "route", "passage", "length", "starts"],
        )

    originals = np.flatnonzero(~is_duplicate)
    originals = originals[np.argsort(passage_ids[originals], kind="stable")]
    offsets = run_offsets(passage_ids[originals], rows[originals])
    group_heads = originals[offsets[:-1]]
    start_lists = Ragged(starts[originals].astype(np.int32), offsets).to_list()
    passages = encoded.dictionary.take(passage_ids[group_heads])
    yield build_table(
        rows[group_heads],
        routes[group_heads],
        passages,
        lengths[group_heads].astype(np.int32),
        start_lists,
    )

    rows, starts, ends = _merge_ranges(
        rows[is_duplicate], starts[is_duplicate], (starts + lengths)[is_duplicate]
    )
    start_lists = Ragged(starts, np.arange(len(rows) + 1)).to_list()
    yield build_table(
        rows, 0 * rows, pa.nulls(len(rows), pa.binary()), ends - starts, start_lists
    )


def _find_duplicate_spans(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``DOC_KEY`` and the possibly overlapping ``spans`` that occur in earlier documents."""
    passage_window = Window.partitionBy("route", "passage").orderBy("key_id")
    candidates = passages.filter(F.col("passage").isNotNull()).repartition("route")
    candidates = candidates.withColumn(
        "is_later", F.col("key_id") > F.first("key_id").over(passage_window)
    )
    first_occurrences = candidates.filter("NOT is_later").sortWithinPartitions("route")
    matched_spans = first_occurrences.mapInArrow(
        partial(_match_within_routes, min_bytes=min_bytes), SPAN_SCHEMA
    )

    duplicates = (
        candidates.filter("is_later")
        .drop("is_later")
        .union(passages.filter(F.col("passage").isNull()))
    )
    full_spans = duplicates.select(*DOC_KEY, "length", "starts").mapInArrow(
        _full_passage_spans, SPAN_SCHEMA
    )
    spans = F.collect_list(F.struct("start", "end")).alias("spans")
    return materialize(matched_spans.union(full_spans).groupBy(*DOC_KEY).agg(spans))


def _match_within_routes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that have a previous factor of at least ``min_bytes`` within their route."""
    for table in rebatch_by_group(batches, "route"):
        n_passages = np.diff(run_offsets(table["route"].to_numpy()))
        table = table.filter(np.repeat(n_passages > 1, n_passages))
        route_offsets = run_offsets(table["route"].to_numpy())
        all_passages = Ragged.of(table["passage"])
        for route_slice in bounded_slices(
            np.diff(all_passages.offsets[route_offsets]), SORT_BATCH_BYTES
        ):
            rows = slice(
                route_offsets[route_slice.start], route_offsets[route_slice.stop]
            )
            passages = all_passages[rows]
            doc_ids = table["key_id"][rows].to_numpy()
            factors = longest_previous_factors(passages, doc_ids, min_bytes)
            matches = np.flatnonzero(factors)
            match_rows = passages.row_at(matches)
            starts = matches - passages.offsets[match_rows]
            yield from _to_document_spans(
                table[rows],
                *_merge_ranges(match_rows, starts, starts + factors[matches]),
            )


def _full_passage_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        yield from _to_document_spans(
            pa.table(batch), np.arange(len(batch)), 0 * lengths, lengths
        )


def _to_document_spans(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[pa.RecordBatch]:
    """Convert passage-relative ranges to document spans, for every occurrence of the passage."""
    occurrences = Ragged.of(passages["starts"].take(rows))
    range_ids = occurrences.row_of_values()
    rows, starts, ends = _merge_ranges(
        rows[range_ids],
        occurrences.values + starts[range_ids],
        occurrences.values + ends[range_ids],
    )
    keys = passages.select(DOC_KEY).take(rows).columns
    return pa.table([*keys, starts, ends], [*DOC_KEY, "start", "end"]).to_batches()


def _merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row, and return them in sorted order."""
    start_keys, end_keys = (
        np.sort(rows << 32 | bounds, kind="stable") for bounds in (starts, ends)
    )
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    end_keys = end_keys[is_gap[1:]]
    return start_keys >> 32, start_keys.astype(np.int32), end_keys.astype(np.int32)


def _remove_spans(
    batches: Iterator[pa.StructArray], whole_characters: bool
) -> Iterator[pa.StructArray]:
    for batch in batches:
        texts, spans = Ragged.of(batch.field("text")), batch.field("spans")
        bounds = [spans.flatten().field(name).to_numpy() for name in ("start", "end")]
        rows, starts, ends = _merge_ranges(
            spans.value_parent_indices().to_numpy(), *bounds
        )
        row_starts = texts.offsets[rows]
        if whole_characters:
            starts = (
                _align_to_character_start(texts.values, row_starts + starts, 1)
                - row_starts
            )
            ends = (
                _align_to_character_start(texts.values, row_starts + ends, -1)
                - row_starts
            )
            rows, row_starts, starts, ends = (
                x[starts < ends] for x in (rows, row_starts, starts, ends)
            )
        split_points = np.column_stack([row_starts + starts, row_starts + ends]).ravel()
        segment_lengths = np.diff(split_points, prepend=0, append=len(texts.values))
        kept_bytes = texts.values[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = rows.searchsorted(np.arange(len(texts) + 1))
        n_removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
        removed_spans = to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        yield to_struct_array(
            removed=pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), removed_spans
            ),
            kept=Ragged(kept_bytes, texts.offsets - n_removed_before).to_binary(),
        )


def _align_to_character_start(
    data: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    for _ in range(3):
        is_continuation = (positions < len(data)) & (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + direction * is_continuation
    return positions
