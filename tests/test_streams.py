"""Tests that streams match batch results regardless of batching, order, restarts and replays."""

import shutil
import time
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sheetfeed.operators import ordering
from sheetfeed.sinks.table import Table
from sheetfeed.sources.tables import stream_table
from sheetfeed.streaming import items, monitors, watching
from tests.support.specs import CONFIG_TABLES, EAST, NORTH, WEST, make_sheet
from tests.support.tables import assert_same_rows, utc_timestamp, write_tables
from tests.support.workbooks import xlsb

SOURCE_TABLES_BY_JOB = {
    items.watch_full_refresh: ["sheet_files"],
    items.stream_upsert_items: ["sheet_files"],
    items.stream_keep_first: ["sheet_rows"],
    monitors.stream_receipt_windows: ["load_receipts"],
    monitors.stream_time_to_load: ["sheet_files", "load_receipts"],
}


def run_with_crash_after_write(monkeypatch, patch_target, method_name, job):
    """Run the job, simulating a crash after a write but before the checkpoint commit."""
    original_write = getattr(patch_target, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise OSError("the application was lost")

    with monkeypatch.context() as patch:
        patch.setattr(patch_target, method_name, write_and_crash)
        with pytest.raises(StreamingQueryException, match="was lost"):
            job()


def test_late_arriving_receipt_is_counted_once(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    for batch in (
        [(1, utc_timestamp(1))],
        [(2, utc_timestamp(6))],
        [(1, utc_timestamp(1)), (3, utc_timestamp(1)), (3, utc_timestamp(1))],
    ):
        rows = [
            (n, 1, "west", "batch", 1, 1, 5, sent_at, sent_at, 200)
            for n, sent_at in batch
        ]
        receipts_df = stream_table(
            spark, write_tables(tmp_path, load_receipts=rows), "load_receipts"
        )
        monitors.start_receipt_windows(receipts_df, out_dir, None).awaitTermination()
    windows_df = (
        monitors.receipt_windows_table(spark, out_dir)
        .read()
        .select("window_start", "n_requests")
    )
    assert_same_rows(windows_df, [(utc_timestamp(1), 2), (utc_timestamp(6), 1)])


def test_rows_are_buffered_until_their_file_version_arrives(spark, tmp_path):
    def make_version(file_id):
        return (
            file_id,
            "Shared Documents",
            f"NORTH ITEMS {file_id}.xlsb",
            utc_timestamp(1),
            utc_timestamp(1),
            False,
        )

    write_tables(tmp_path, **CONFIG_TABLES)
    for file_ids, rows in (
        ([1], [(2, 3, ["7"])]),
        ([], [(1, 3, ["7"])]),
        ([2], [(2, 4, ["7"])]),
    ):
        data_dir = write_tables(
            tmp_path, sheet_files=map(make_version, file_ids), sheet_rows=rows
        )
        deduped_df = items.stream_keep_first(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        deduped_df.select("file_id", "kept_row", "n_rows"), [(1, 3, 1), (2, 3, 2)]
    )


def test_new_files_are_loaded_exactly_once(spark, tmp_path, monkeypatch):
    out_dir = str(tmp_path / "out")

    def add_file(file_id, content):
        file = (
            file_id,
            "Shared Documents",
            f"EAST MASTER {file_id}.xlsb",
            utc_timestamp(1),
            content,
        )
        write_tables(tmp_path, workbook_files=[file])

    def run_stream():
        files_df = stream_table(spark, str(tmp_path), "workbook_files")
        watching.start_new_files(files_df, WEST, out_dir, None).awaitTermination()

    add_file(1, xlsb(make_sheet(EAST, [], [1])))
    add_file(2, b"no workbook")
    run_stream()
    add_file(3, xlsb(make_sheet(EAST, [], [2])))
    run_with_crash_after_write(monkeypatch, Table, "append", run_stream)
    run_stream()
    run_stream()
    target_df = Table(spark, f"{out_dir}/target").read()
    assert_same_rows(target_df.select(F.col("record")["MDM Sort"]), [("1",), ("2",)])
    statuses_df = Table(spark, f"{out_dir}/files").read().select("status")
    assert_same_rows(statuses_df, zip(["ok", "ok", "unreadable"]))


def test_keep_first_groups_cells_only_for_duplicate_keys(spark, tmp_path, monkeypatch):
    df_class = type(spark.range(0))
    grouped_row_counts = []
    original_group_by = df_class.groupBy

    def spy_group_by(df, *keys):
        if "cells" in df.columns:
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    version = (
        1,
        "Shared Documents",
        "NORTH ITEMS.xlsb",
        utc_timestamp(1),
        utc_timestamp(1),
        False,
    )
    rows = [
        (1, 900, ["7"]),
        (1, 901, ["7.0"]),
        *((1, n, [str(n)]) for n in range(3, 500)),
    ]
    data_dir = write_tables(
        tmp_path, sheet_files=[version], sheet_rows=rows, **CONFIG_TABLES
    )
    deduped_df = items.stream_keep_first(spark, data_dir).select(
        "mdm_sort", "kept_row", "n_rows"
    )
    assert_same_rows(
        deduped_df, [(str(n), n, 3 if n == 7 else 1) for n in range(3, 500)]
    )
    assert sum(grouped_row_counts) == 3


def test_undersized_filter_never_marks_duplicate_key_as_unique(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FILTER_WORDS", 2)
    df = spark.range(1100).selectExpr("id", "nullif(id % 1000, 0) AS key")
    unique_df, candidates_df = ordering.split_duplicate_candidates(df, ["key"])
    assert_same_rows(unique_df.union(candidates_df), df)
    assert set() < {row.id for row in unique_df.collect()} < set(range(100, 1000))


def test_upsert_sorts_cells_only_for_latest_rows(spark, tmp_path, monkeypatch):
    sorted_row_counts = []
    original_first_rows = ordering.first_rows

    def spy_first_rows(df, *args):
        if "cells" in df.columns:
            sorted_row_counts.append(df.count())
        return original_first_rows(df, *args)

    monkeypatch.setattr(ordering, "first_rows", spy_first_rows)
    versions = [
        (
            n,
            "Shared Documents",
            "NORTH ITEMS.xlsb",
            utc_timestamp(9 - n),
            utc_timestamp(9),
            False,
        )
        for n in range(8)
    ]
    row_keys = [(0, 3), *((file_id, n) for file_id in range(8) for n in range(3, 53))]
    rows = [(file_id, n, [str(n)] * NORTH.min_width) for file_id, n in row_keys]
    data_dir = write_tables(
        tmp_path, sheet_files=versions, sheet_rows=rows, **CONFIG_TABLES
    )
    latest_df = items.stream_upsert_items(spark, data_dir).select(
        "mdm_sort", "file_id", "sheet_row"
    )
    assert_same_rows(latest_df, [(str(n), 0, n) for n in range(3, 53)])
    assert sum(sorted_row_counts) == 51
