"""Tests for published tables, target tables and the shared scratch directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sheetfeed import FeedSet
from sheetfeed.history.prices import compute_value_periods
from sheetfeed.jobs import archive as archive_jobs
from sheetfeed.jobs import targets
from sheetfeed.operators.sheets import kept_records
from sheetfeed.sinks.csv_files import write_feed_csv
from sheetfeed.sinks.table import PublishedFolder, Table
from sheetfeed.sources.archive import read_archive
from sheetfeed.sql_definitions import load_sql_definitions
from sheetfeed.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import plain
from tests.support.specs import FEEDS, NORTH, labels
from tests.support.tables import (
    fetch_query_rows,
    assert_same_rows,
    utc_timestamp,
    create_df,
    run_duckdb_sql,
)

SHEET_ROW_SCHEMA = "feed string, file_id bigint, sheet_row bigint, cells array<string>"


def test_failed_write_is_not_visible_and_does_not_block_retry(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/a [table]")
    assert not table.exists()
    table.replace(spark.range(3))
    snapshot_df = table.read()
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df, "second")
        assert_same_rows(table.read(), spark.range(3))
    for _ in range(2):
        table.append(spark.range(3, 5), "second")
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(Table(spark, table.path).read(), spark.range(1, 5))
    assert_same_rows(snapshot_df, spark.range(3))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("after_rules", [3, 4, 6]),
        ("before_rules", [3, 4, 5, 6]),
        ("none", [3, 4, 5, 6, 7, 8]),
    ],
)
def test_dedup_stage_determines_which_keys_are_duplicates(spark, stage, kept):
    keys = ["2", "1.001", "1.004", "TBD", None, "2.0"]
    rows_df = create_df(
        spark,
        SHEET_ROW_SCHEMA,
        [("north", 1, n, [key]) for n, key in enumerate(keys, 3)][::-1],
    )
    records_df = kept_records(rows_df, FeedSet([replace(NORTH, dedup_stage=stage)]))
    assert_same_rows(records_df.select("sheet_row"), zip(kept))


def test_purge_is_idempotent(spark, awkward_dir, tmp_path):
    report = Table(spark, f"{tmp_path}/report")
    retained_df = targets.purge_keyed_records(spark, awkward_dir, str(tmp_path))
    deleted_counts_sql = (
        "SELECT feed, count(*) FILTER (key_value > 0) FROM hosted_items GROUP BY feed"
    )
    assert_same_rows(report.read(), fetch_query_rows(awkward_dir, deleted_counts_sql))
    assert_same_rows(
        targets.purge_keyed_records(spark, awkward_dir, str(tmp_path)), retained_df
    )
    assert report.read().filter("n_deleted > 0").isEmpty()


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        targets.upsert_hosted_records(spark, awkward_dir, str(tmp_path)) for _ in "12"
    )
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert second_run_df.filter("outcome = 'inserted'").isEmpty()


def test_backup_files_start_with_feed_header(spark, awkward_dir, tmp_path):
    lines = targets.encode_csv_lines(spark, awkward_dir, str(tmp_path)).collect()
    (location,) = PublishedFolder(spark, f"{tmp_path}/csv").locations()
    for spec in FEEDS.positional:
        (file,) = Path(location).glob(f"feed={spec.name}/part-*")
        header = plain.csv_line([column.label for column in spec.loaded])
        feed_lines = [row.line for row in lines if row.feed == spec.name]
        assert file.read_bytes().decode() == "\n".join([header, *feed_lines, ""])


def test_multi_partition_backup_has_header_in_each_file(spark, tmp_path):
    lines_df = spark.range(30, numPartitions=3).selectExpr(
        "'north' AS feed", "string(id) AS line"
    )
    write_feed_csv(lines_df, FEEDS.only("north"), str(tmp_path))
    lines_per_file = [
        file.read_text().splitlines() for file in tmp_path.glob("*/feed=north/part-*")
    ]
    assert [lines[0] for lines in lines_per_file] == [plain.csv_line(labels(NORTH))] * 3
    assert sorted(int(line) for lines in lines_per_file for line in lines[1:]) == list(
        range(30)
    )


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    runs = (
        archive_jobs.backfill_archived_sheets(spark, awkward_dir, str(tmp_path))
        for _ in "12"
    )
    assert_same_rows(*runs)
    rejected_sql = """
        SELECT feed, file_id FROM taken_versions WHERE is_positional AND NOT is_removal
        EXCEPT SELECT feed, file_id FROM accepted_versions
    """
    rejected_df = Table(spark, f"{tmp_path}/rejected").read().select("feed", "file_id")
    assert_same_rows(rejected_df, fetch_query_rows(awkward_dir, rejected_sql))


def test_restore_as_of_future_timestamp_matches_current_target(spark, awkward_dir):
    restored_df = archive_jobs.restore_target_as_of(
        spark, awkward_dir, utc_timestamp(1).replace(year=2040)
    )
    assert_same_rows(
        restored_df,
        run_duckdb_sql(awkward_dir, load_sql_definitions()["watch_full_refresh"]),
    )


@pytest.mark.parametrize("entries_per_block", [1, 3])
def test_price_periods_span_block_boundaries(spark, awkward_dir, entries_per_block):
    periods_df = compute_value_periods(
        read_archive(spark, awkward_dir), entries_per_block=entries_per_block
    )
    assert_same_rows(
        periods_df,
        run_duckdb_sql(awkward_dir, load_sql_definitions()["item_price_history"]),
    )


def test_scratch_tables_are_removed_from_shared_folder_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(2))
    initial_paths = set(shared_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
    assert set(shared_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
