"""Decode many workbooks in parallel into rows of text cells.

A compressed sheet is not splittable, so each workbook is read by a single task. The task buffers
only non-empty cells and expands them into dense rows in bounded batches.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from io import BytesIO
from itertools import chain, groupby
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sheetfeed.functions.names import format_from_extension
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.sources.office import SparseRows
from sheetfeed.sources.xlsb import xlsb_rows
from sheetfeed.sources.xlsm import xlsm_rows
from sheetfeed.workspace import materialize

ROW_READERS = {"xlsb": xlsb_rows, "xlsm": xlsm_rows}
# Worksheet size limits in both formats. An out-of-range cell address means the file is corrupt.
SHEET_ROWS, SHEET_COLUMNS = 1_048_576, 16_384
ROWS_PER_CHUNK, CELLS_PER_BATCH = 2048, 2**20
ROWS_PER_STORED_FILE = 25_000
NO_CONTENT_ERROR = "the file has no content"

DECODED_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "width": pa.int32(),
        "n_rows": pa.int64(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)


def scan_workbooks(files: DataFrame, n_columns: int = SHEET_COLUMNS) -> DataFrame:
    """Decode each file's first sheet, using the ``format`` column or else the file extension.

    Returns the input columns except ``content``, plus ``error``, ``width``, ``n_rows``,
    ``sheet_row`` and ``cells``. Every file has a summary row with ``sheet_row`` 0. If its ``error``
    is null, rows 1 to ``n_rows`` follow, with trailing empty cells trimmed. A file that is corrupt
    at any point yields only the summary row and never fails the job. Cells beyond ``n_columns``
    are dropped but still count towards ``width`` and ``n_rows``.
    """
    if "format" not in files.columns:
        files = files.withColumn("format", format_from_extension(F.col("file_name")))
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(DECODED_SCHEMA)]
    )
    return ensure_parallelism(files).mapInArrow(
        partial(_decode_files, n_columns=n_columns), schema
    )


def materialize_workbooks(
    files: DataFrame, n_columns: int = SHEET_COLUMNS
) -> DataFrame:
    """Materialize :func:`scan_workbooks` in bounded files, so large sheets span several tasks."""
    return materialize(scan_workbooks(files, n_columns), ROWS_PER_STORED_FILE)


@dataclass
class _SparseSheet:
    """A sheet's non-empty cells, stored per chunk of rows as (row offsets, columns, values)."""

    width: int = 0
    n_rows: int = 0
    chunks: dict[int, tuple[np.ndarray, np.ndarray, pa.Array]] = field(
        default_factory=dict
    )

    def fill(self, sparse_rows: SparseRows, n_columns: int) -> None:
        for chunk_no, rows in groupby(
            self._checked(sparse_rows), lambda row: row[0] // ROWS_PER_CHUNK
        ):
            row_indices, cells = zip(*rows, strict=True)
            row_offsets = np.repeat(
                np.mod(row_indices, ROWS_PER_CHUNK), list(map(len, cells))
            )
            columns = np.fromiter(chain.from_iterable(cells), np.uint16)
            values = pa.array(
                list(chain.from_iterable(map(dict.values, cells))), pa.string()
            )
            mask = columns < n_columns
            self.chunks[chunk_no] = (
                row_offsets[mask].astype(np.int16),
                columns[mask],
                values.filter(mask),
            )

    def rows(self) -> Iterator[pa.ListArray]:
        """Yield batches of dense rows up to the last non-empty row, trimming trailing nulls."""
        empty_chunk = np.zeros(0, int), np.zeros(0, int), pa.array([], pa.string())
        for chunk_no, first_row in enumerate(range(0, self.n_rows, ROWS_PER_CHUNK)):
            row_offsets, columns, values = self.chunks.get(chunk_no, empty_chunk)
            lengths = np.zeros(min(ROWS_PER_CHUNK, self.n_rows - first_row), np.int32)
            np.maximum.at(lengths, row_offsets, columns.astype(np.int32) + 1)
            batch_size = CELLS_PER_BATCH // max(int(lengths.max()), 1)
            for start in range(0, len(lengths), batch_size):
                list_offsets = np.append(
                    0, lengths[start : start + batch_size].cumsum()
                ).astype(np.int32)
                value_indices = np.arange(
                    *row_offsets.searchsorted([start, start + batch_size])
                )
                take_indices = np.full(list_offsets[-1], -1)
                take_indices[
                    list_offsets[row_offsets[value_indices] - start]
                    + columns[value_indices]
                ] = value_indices
                cells = values.take(pa.array(take_indices, mask=take_indices < 0))
                yield pa.ListArray.from_arrays(list_offsets, cells)

    def _checked(self, sparse_rows: SparseRows) -> SparseRows:
        """Validate and yield non-empty rows with 0-based indices, updating the sheet dimensions."""
        for row_no, values in sparse_rows:
            if values:
                self.width = max(self.width, max(values) + 1)
                if not self.n_rows < row_no <= SHEET_ROWS or self.width > SHEET_COLUMNS:
                    raise ValueError(
                        f"row {row_no} is out of order or outside the sheet"
                    )
                self.n_rows = row_no
                yield row_no - 1, values


def _decode_files(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        for i, (content, file_format) in enumerate(
            zip(batch["content"], batch["format"], strict=True)
        ):
            for decoded in _decode_file(
                content.as_py(), file_format.as_py(), n_columns
            ):
                repeated = metadata.take(np.full(decoded.num_rows, i))
                yield pa.record_batch(
                    repeated.columns + decoded.columns,
                    repeated.schema.names + DECODED_SCHEMA.names,
                )


def _decode_file(
    content: bytes | None, file_format: str | None, n_columns: int
) -> Iterator[pa.RecordBatch]:
    sheet, error = _read_sheet(content, file_format, n_columns)
    summary = (error, None, None) if error else (None, sheet.width, sheet.n_rows)
    first_row = 0
    for cells in chain([[None]], sheet.rows()):
        row_numbers = np.arange(first_row, first_row + len(cells))
        summary_columns = [[value] * len(cells) for value in summary]
        yield pa.record_batch(
            [*summary_columns, row_numbers, cells], schema=DECODED_SCHEMA
        )
        first_row += len(cells)


def _read_sheet(
    content: bytes | None, file_format: str | None, n_columns: int
) -> tuple[_SparseSheet, str | None]:
    """Return ``(sheet, None)`` on success, or an empty sheet and an error message.

    The whole sheet is buffered first, so that a corrupt file never emits partial rows.
    """
    sheet = _SparseSheet()
    if not content:
        return sheet, NO_CONTENT_ERROR
    if file_format not in ROW_READERS:
        return sheet, "the name ends neither in .xlsb nor in .xlsm"
    try:
        with ZipFile(BytesIO(content)) as package:
            sheet.fill(ROW_READERS[file_format](package), n_columns)
        return sheet, None
    except MemoryError:
        raise
    except Exception as error:
        return (
            _SparseSheet(),
            f"not a readable .{file_format} workbook ({type(error).__name__}: {error})",
        )
