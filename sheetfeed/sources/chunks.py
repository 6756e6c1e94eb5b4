"""Split large CSV exports on record boundaries, so that no task has to hold a whole export.

A *chunk* is a byte range of an export and can start anywhere, even inside quotes. Each chunk is
scanned from every possible parser state. Chaining the scan results in file order resolves each
chunk's actual start state, and therefore where its first record ends. The chunks are then
reassembled into *pieces* that contain only complete records.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup
from sheetfeed.sources.folder import read_bytes
from sheetfeed.workspace import materialize

CHUNK_BYTES = 8 * 2**20
EXPORT_COLUMNS = ["file_id", "feed", "file_name"]

# Each parser state is represented by a prefix that reaches it from the start of a record.
PARSER_STATES = AT_FIELD, UNQUOTED, QUOTED, AFTER_QUOTE = b"", b"x", b'"', b'""'
FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
RECORD_PATTERN = re.compile(rb"(?:%s,)*+%s\n" % (FIELD_PATTERN, FIELD_PATTERN))
TERMINATED_FIELDS_PATTERN = re.compile(rb"(?:%s[,\n])*+" % FIELD_PATTERN)
OPEN_QUOTE_PATTERN = re.compile(rb'"(?:[^"]++|"")*+')


def split_texts_into_chunks(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split the CSV text of a table with the ``staged_files`` schema into chunks.

    Returns ``EXPORT_COLUMNS`` and ``(n_chunks, chunk_no, chunk)``.
    """
    content = F.col("csv_text").cast("binary")
    numbered = _explode_chunk_numbers(
        files.withColumn("content", content), F.length(content), chunk_bytes
    )
    chunk = F.substr("content", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes))
    return numbered.select(
        *EXPORT_COLUMNS, "n_chunks", "chunk_no", chunk.alias("chunk")
    )


def read_file_chunks(
    listing: DataFrame, filesystem: fs.FileSystem, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read files as chunks, given a listing with their ``path`` and ``n_bytes``.

    Returns the same columns as :func:`split_texts_into_chunks`.
    """
    numbered = _explode_chunk_numbers(listing, F.col("n_bytes"), chunk_bytes)
    repartitioned = numbered.repartition(
        listing.sparkSession.sparkContext.defaultParallelism
    )
    offset = F.col("chunk_no").cast("bigint") * chunk_bytes
    chunk = read_bytes(filesystem, F.col("path"), offset, chunk_bytes)
    return repartitioned.select(
        *EXPORT_COLUMNS, "n_chunks", "chunk_no", chunk.alias("chunk")
    )


def align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Reassemble chunks into pieces split only on record boundaries, preserving byte order.

    Returns ``EXPORT_COLUMNS`` and ``(piece_no, text)``.
    """
    n_partitions = chunks.sparkSession.sparkContext.defaultParallelism
    materialized = materialize(
        chunks.repartition(n_partitions, *EXPORT_COLUMNS, "chunk_no"), rows_per_file=1
    )
    scan_results = F.arrow_udf(_scan_from_all_states, "array<array<int>>")(
        "chunk"
    ).alias("readings")
    summaries = materialized.select(
        "file_id", "feed", "chunk_no", scan_results
    ).groupBy("file_id", "feed")
    schema = "file_id bigint, feed string, chunk_no int, open_piece int, cut int"
    boundaries = Lookup.of(summaries.applyInArrow(_resolve_chunk_boundaries, schema))
    parts = materialized.join(
        boundaries.hinted, ["file_id", "feed", "chunk_no"]
    ).selectExpr(
        *EXPORT_COLUMNS,
        "chunk_no",
        "stack(2, open_piece, substr(chunk, 1, cut), chunk_no + 1, substr(chunk, cut + 1)) "
        "AS (piece_no, part)",
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("chunk_no", "part")))["part"]
    text = F.aggregate(sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part))
    pieces = parts.filter(F.length("part") > 0).groupBy(*EXPORT_COLUMNS, "piece_no")
    return materialize(pieces.agg(text.cast("string").alias("text")), rows_per_file=1)


def _explode_chunk_numbers(
    files: DataFrame, n_bytes: Column, chunk_bytes: int
) -> DataFrame:
    n_chunks = F.greatest(F.ceil(n_bytes / chunk_bytes).cast("int"), F.lit(1))
    with_counts = files.withColumn("n_chunks", n_chunks)
    return with_counts.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )


def _scan_from_all_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        scan_results = [
            [_scan_chunk(state, chunk.as_py() or b"") for state in PARSER_STATES]
            for chunk in batch
        ]
        yield pa.array(scan_results, pa.list_(pa.list_(pa.int32())))


def _scan_chunk(state: bytes, chunk: bytes) -> tuple[int, int]:
    """Return the index of the chunk's end state and its first record's end offset (0 if none)."""
    text = state + chunk
    last_field = text[TERMINATED_FIELDS_PATTERN.match(text).end() :]
    if quoted := OPEN_QUOTE_PATTERN.match(last_field):
        end_state = {0: QUOTED, 1: AFTER_QUOTE}.get(
            len(last_field) - quoted.end(), UNQUOTED
        )
    else:
        end_state = UNQUOTED if last_field else AT_FIELD
    first_record = RECORD_PATTERN.match(text)
    return PARSER_STATES.index(end_state), (
        first_record.end() - len(state) if first_record else 0
    )


def _resolve_chunk_boundaries(summaries: pa.Table) -> pa.Table:
    """For each chunk, find the piece it continues and how many leading bytes belong to it."""
    summaries = summaries.sort_by("chunk_no")
    state = 0
    piece_no = 0
    open_pieces = []
    split_offsets = []
    for chunk_no, scan_results in enumerate(summaries["readings"].to_pylist()):
        state, split_offset = scan_results[state]
        open_pieces.append(piece_no)
        split_offsets.append(split_offset or 2**30)
        piece_no = chunk_no + 1 if split_offset else piece_no
    with_pieces = summaries.append_column(
        "open_piece", pa.array(open_pieces, pa.int32())
    )
    return with_pieces.append_column(
        "cut", pa.array(split_offsets, pa.int32())
    ).drop_columns("readings")
