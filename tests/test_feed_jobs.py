"""End-to-end feed job tests, checked against a pure-Python reference implementation."""

import hashlib
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sheetfeed import FeedSet
from sheetfeed.jobs import feeds as jobs
from sheetfeed.jobs import workbooks as workbook_jobs
from sheetfeed.jobs.exports import load_through_staging
from sheetfeed.jobs.staging import stage_workbooks
from sheetfeed.operators.columns import FIELD_NUMBERS_KEY
from sheetfeed.sinks.table import PublishedFolder, Table
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.staging import StagingArea
from sheetfeed.streaming.watching import watch_new_workbooks
from tests.support import plain
from tests.support.plain_workbooks import decode, read_valid_sheets, read_matched_sheets
from tests.support.specs import EAST, FEEDS, NORTH, WEST, make_sheet
from tests.support.tables import assert_same_rows, create_df, read_table_rows
from tests.support.workbooks import (
    encode_cell_record,
    build_xlsb,
    encode_record,
    encode_row_record,
    encode_wide_string,
    xlsb,
)


def get_workbook_records(data_dir, spec):
    return [
        ("workbook", file["file_id"], *record)
        for file, rows in read_valid_sheets(data_dir, spec)
        for record in plain.kept_records(list(enumerate(rows, 1))[2:], spec)
    ]


def hosted_records(data_dir, spec, purged):
    return [
        (
            "hosted",
            row["record_id"],
            0,
            row["mdm_sort"],
            [row[c.name] for c in spec.loaded],
        )
        for row in read_table_rows(data_dir, "hosted_records")
        if row["feed"] == spec.name
        and ((plain.parse_number(row["mdm_sort"]) or 0) > 0) == purged
    ]


def read_staged_csv_texts(spark, out_dir):
    (location,) = PublishedFolder(spark, f"{out_dir}/staging").locations()
    return [
        (file.parts[-3][5:], int(file.parts[-2][8:]), file.read_bytes().decode())
        for file in Path(location).glob("csv/feed=*/file_id=*/part-*")
    ]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "NORTH ITEMS a.xlsb").write_bytes(
        xlsb(make_sheet(NORTH, [1, "a"], [1, "b"], [0, "c"]))
    )
    (folder / "EAST MASTER a.xlsb").write_bytes(
        xlsb(make_sheet(EAST, [1.001], [1.004], [2]))
    )
    return folder


@pytest.mark.parametrize("feed", ["north", "east", "south"])
def test_reload_retains_unpurged_and_adds_deduplicated_records(
    spark, any_dir, tmp_path, feed
):
    spec = read_feeds(spark, any_dir)[feed]
    result_df = getattr(jobs, f"{feed}_feed_reload")(spark, any_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        hosted_records(any_dir, spec, False) + get_workbook_records(any_dir, spec),
    )

    target_schema = Table(spark, f"{tmp_path}/target").read().schema
    for column in spec.loaded:
        assert target_schema[column.name].metadata[FIELD_NUMBERS_KEY] == {
            feed: column.field_no
        }
    assert len(read_staged_csv_texts(spark, tmp_path)) == len(
        read_valid_sheets(any_dir, spec)
    )


def test_run_all_feeds_reports_per_feed_metrics(spark, any_dir):
    expected = []
    for spec in read_feeds(spark, any_dir):
        n_files, valid_sheets = len(
            list(read_matched_sheets(any_dir, spec))
        ), read_valid_sheets(any_dir, spec)
        n_read = sum(len(rows[spec.first_data_row - 1 :]) for _, rows in valid_sheets)
        n_loaded, n_purged, n_retained = n_read, 0, 0
        if spec.is_positional:
            n_loaded = len(get_workbook_records(any_dir, spec))
            n_purged, n_retained = (
                len(hosted_records(any_dir, spec, p)) for p in (True, False)
            )
        counts = n_read, n_read - n_loaded, n_loaded, n_purged, n_retained + n_loaded
        expected.append((spec.name, n_files, n_files - len(valid_sheets), *counts))
    assert_same_rows(jobs.run_all_feeds(spark, any_dir), expected)


def test_load_through_staging_matches_workbook_records(spark, any_dir):
    expected = [
        (file_id, sheet_row - 2, spec.name, *record)
        for spec in read_feeds(spark, any_dir).positional
        for _, file_id, sheet_row, *record in get_workbook_records(any_dir, spec)
    ]
    assert_same_rows(load_through_staging(spark, any_dir), expected)


def test_load_report_counts_rows_per_workbook(spark, any_dir):
    expected = []
    for spec in read_feeds(spark, any_dir):
        for file, status, rows in read_matched_sheets(any_dir, spec):
            data_rows = (
                list(enumerate(rows))[spec.first_data_row - 1 :]
                if status == "ok"
                else []
            )
            loaded_rows = (
                plain.kept_records(data_rows, spec) if spec.is_positional else data_rows
            )
            counts = len(data_rows), len(data_rows) - len(loaded_rows), len(loaded_rows)
            expected.append(
                (spec.name, file["file_id"], file["file_name"], status, *counts)
            )
    assert_same_rows(
        workbook_jobs.workbook_load_report(spark, any_dir).drop("detail"), expected
    )


def test_upload_batch_payloads_match_source_sheets(spark, any_dir):
    spec = read_feeds(spark, any_dir)["west"]
    expected = {}
    for file, rows in read_valid_sheets(any_dir, spec):
        labels, numbered_rows = plain.extract_labelled_rows(rows, spec)
        for start in range(0, len(numbered_rows), 1000):
            row_numbers, records = zip(*numbered_rows[start : start + 1000])
            n_values = sum(value is not None for record in records for value in record)
            body = {"data": [dict(zip(labels, record)) for record in records]}
            batch = len(records), row_numbers[0], row_numbers[-1], n_values, body
            expected[file["file_id"], start // 1000 + 1] = batch
    batches = jobs.west_feed_upload(spark, any_dir).collect()
    assert {row[:2]: (*row[2:-1], json.loads(row.body)) for row in batches} == expected


def test_workbook_stream_emits_labelled_rows(spark, any_dir):
    spec = read_feeds(spark, any_dir)["west"]
    expected = []
    for file, rows in read_valid_sheets(any_dir, spec):
        labels, numbered_rows = plain.extract_labelled_rows(rows, spec)
        expected += [
            (file["file_id"], row_no, labels, values)
            for row_no, values in numbered_rows
        ]
    assert_same_rows(watch_new_workbooks(spark, any_dir), expected)


@pytest.mark.parametrize("kind", ["xlsm", "xlsb"])
def test_decoding_matches_reference_reader(spark, any_dir, tmp_path, kind):
    files = read_table_rows(any_dir, "workbook_files")
    matching_files = (
        file for file in files if file["file_name"].lower().endswith(f".{kind}")
    )
    sheets = {file["file_id"]: decode(file["content"], kind) for file in matching_files}
    result_df = getattr(workbook_jobs, f"decode_{kind}_sheets")(
        spark, any_dir, str(tmp_path)
    )
    assert_same_rows(
        result_df,
        [
            (file_id, *row)
            for file_id, rows in sheets.items()
            for row in enumerate(rows or [], 1)
        ],
    )
    undecodable_df = Table(spark, f"{tmp_path}/undecodable").read().select("file_id")
    assert_same_rows(
        undecodable_df, [(file_id,) for file_id, rows in sheets.items() if rows is None]
    )


def test_invalid_workbooks_are_quarantined(spark, any_dir, tmp_path):
    expected, n_valid_rows = [], 0
    for spec in read_feeds(spark, any_dir):
        for file, status, rows in read_matched_sheets(any_dir, spec):
            dimensions = None, None
            if rows is not None:
                dimensions = len(rows[0]) if rows else 0, len(
                    rows[spec.first_data_row - 1 :]
                )
            expected.append(
                (spec.name, file["file_id"], status, *dimensions, status == "ok")
            )
            n_valid_rows += len(rows) if status == "ok" else 0
    result_df = workbook_jobs.quarantine_bad_workbooks(spark, any_dir, str(tmp_path))
    assert_same_rows(result_df.withColumn("detail", F.isnull("detail")), expected)
    assert Table(spark, f"{tmp_path}/rows").read().count() == n_valid_rows
    quarantined_df = (
        Table(spark, f"{tmp_path}/quarantine")
        .read()
        .select("feed", "file_id", "status")
    )
    assert_same_rows(quarantined_df, [row[:3] for row in expected if row[2] != "ok"])


def test_conversion_writes_one_ordered_csv_per_workbook(spark, any_dir, tmp_path):
    expected_lines, expected_texts = [], []
    for spec in read_feeds(spark, any_dir):
        for file, rows in read_valid_sheets(any_dir, spec):
            labels, numbered_rows = plain.extract_labelled_rows(rows, spec)
            records = [labels, *(values for _, values in numbered_rows)]
            if spec.is_positional:
                coercions = [column.coercion for column in spec.columns]
                records = [
                    list(map(plain.coerce, values, coercions)) for values in records
                ]
                records[0] = [column.label for column in spec.columns]
            csv_lines = list(map(plain.csv_line, records))
            csv_name = file["file_name"].replace(".xlsb", ".csv")
            expected_lines += [
                (spec.name, file["file_id"], n, csv_name, line)
                for n, line in enumerate(csv_lines)
            ]
            expected_texts.append(
                (spec.name, file["file_id"], "\n".join(csv_lines) + "\n")
            )
    assert_same_rows(
        workbook_jobs.convert_workbooks_to_csv(spark, any_dir, str(tmp_path)),
        expected_lines,
    )
    assert sorted(read_staged_csv_texts(spark, tmp_path)) == sorted(expected_texts)


def test_manifest_matches_staged_row_counts_sizes_and_checksums(
    spark, any_dir, tmp_path
):
    manifest_df = workbook_jobs.staged_csv_manifest(spark, any_dir, str(tmp_path))
    staged_bytes = {
        (feed, file_id): text.encode()
        for feed, file_id, text in read_staged_csv_texts(spark, tmp_path)
    }
    expected = []
    for spec in read_feeds(spark, any_dir):
        for file, rows in read_valid_sheets(any_dir, spec):
            content = staged_bytes[spec.name, file["file_id"]]
            csv_name = file["file_name"].replace(".xlsb", ".csv")
            digest = hashlib.sha256(content)
            file_stats = (
                len(rows[spec.first_data_row - 1 :]),
                len(content),
                digest.hexdigest(),
            )
            expected.append((spec.name, file["file_id"], csv_name, *file_stats))
    assert_same_rows(manifest_df.drop("location"), expected)


def test_staging_lookup_matches_exact_file_name(spark, tmp_path):
    stem = "NORTH ITEMS 50% #1 dépôt/北 " + "x" * 250
    names = [f"{stem}.xlsb.xlsb", f"{stem}.csv.xlsb", f"y{stem}.csv.xlsb"]
    rows = [
        (n, "Shared Documents", names[n], None, xlsb(make_sheet(NORTH, [n])))
        for n in range(3)
    ]
    stage_workbooks(
        spark, create_df(spark, "workbook_files", rows), FEEDS, str(tmp_path)
    )
    matches = (
        StagingArea(spark, f"{tmp_path}/staging")
        .find("north", f"{stem}.csv.csv")
        .collect()
    )
    assert sorted(row.file_id for row in matches) == [0, 1]
    for row in matches:
        (part_file,) = (tmp_path / "staging" / row.location).glob("part-*")
        assert part_file.read_text().endswith(f"\n{row.file_id},,,,,,,\n")


def test_folder_source_includes_empty_and_hidden_files(spark, landing, tmp_path):
    for name in ("_NORTH ITEMS b.xlsb", ".NORTH ITEMS: c.xlsb"):
        (landing / name).write_bytes(xlsb(make_sheet(NORTH, [5])))
    (landing / "NORTH ITEMS empty.xlsb").touch()
    run = jobs.run_feed(
        str(landing), NORTH, Table(spark, f"{tmp_path}/target"), f"{tmp_path}/out"
    )
    assert (run.n_files, run.n_failed, run.n_target) == (4, 1, 4)


def test_touched_or_edited_file_is_not_appended_or_uploaded_again(
    spark, landing, tmp_path
):
    workbook = landing / "EAST MASTER a.xlsb"
    request_log = tmp_path / "journal"

    def fake_send(request):
        with open(request_log, "a") as file:
            file.write("sent ")
        return 200, None

    def run_once():
        target = Table(spark, f"{tmp_path}/target")
        run = jobs.run_feed(
            str(landing), WEST, target, f"{tmp_path}/out", send=fake_send
        )
        return run.n_target, run.error, request_log.read_text()

    assert run_once() == (2, None, "sent ")
    os.utime(workbook, (1e9, 1e9))
    assert run_once() == (2, None, "sent ")
    workbook.write_bytes(xlsb(make_sheet(EAST, [1], [2], [3], [4])))
    assert run_once() == (2, None, "sent ")


def test_append_feed_skips_workbook_once_loaded_and_uploaded(
    spark, landing, tmp_path, monkeypatch
):
    def run_once(http_status):
        target = Table(spark, f"{tmp_path}/target")
        out_dir = f"{tmp_path}/out"
        run = jobs.run_feed(
            str(landing),
            WEST,
            target,
            out_dir,
            send=lambda _: (http_status, None),
            pause=0,
        )
        return run.n_files, run.n_target, run.error is None

    assert run_once(503) == (1, 2, False)
    assert run_once(200) == (1, 2, True)

    def fail_on_read(_files, path, _offset):
        return F.raise_error(path).cast("binary")

    monkeypatch.setattr("sheetfeed.sources.folder.read_bytes", fail_on_read)
    assert run_once(503) == (0, 2, True)


def test_loads_large_sheet_with_values_in_last_column(spark, tmp_path):
    last_column_cell = encode_cell_record(6, 16_383, encode_wide_string("stray"))
    rows = (
        encode_row_record(n)
        + encode_cell_record(6, 0, encode_wide_string(str(n)))
        + last_column_cell
        for n in range(100_000)
    )
    file = (
        1,
        "Shared Documents",
        "NORTH ITEMS.xlsb",
        None,
        build_xlsb(b"".join(rows) + encode_record(146)),
    )
    files_df = create_df(spark, "workbook_files", [file])
    run = jobs.run_feed(
        files_df, NORTH, Table(spark, f"{tmp_path}/target"), f"{tmp_path}/out"
    )
    assert Table(spark, f"{tmp_path}/target").read().count() == run.n_target == 99_998


def test_rerun_reloads_positive_keys_and_does_not_duplicate_appends(
    spark, landing, tmp_path
):
    feeds = FEEDS.only("north", "west")
    out_dir = str(tmp_path / "out")
    jobs.run_feeds(spark, str(landing), feeds, out_dir)
    north, west = jobs.run_feeds(spark, str(landing), feeds, out_dir)
    assert (north.n_loaded, north.n_purged, north.n_target) == (2, 1, 3)
    assert west.n_target == 2
    file_counts_df = (
        Table(spark, f"{out_dir}/north/files")
        .read()
        .select("n_read", "n_removed", "n_kept")
    )
    assert_same_rows(file_counts_df, [(3, 1, 2)])


def test_failed_write_leaves_target_unchanged(spark, landing, tmp_path, monkeypatch):
    target = Table(spark, f"{tmp_path}/target")
    out_dir = str(tmp_path / "out")
    jobs.run_feed(str(landing), NORTH, target, out_dir)
    snapshot_df = target.read()
    monkeypatch.setattr(
        jobs.targets, "has_positive_key", lambda: F.raise_error("lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        jobs.run_feed(str(landing), NORTH, target, out_dir)
    assert_same_rows(target.read(), snapshot_df)


def test_run_without_valid_workbooks_empties_target_only_when_allowed(
    spark, landing, tmp_path
):
    target = Table(spark, f"{tmp_path}/target")
    out_dir = str(tmp_path / "out")
    jobs.run_feed(str(landing), NORTH, target, out_dir)
    (landing / "NORTH ITEMS a.xlsb").write_bytes(b"no workbook")
    run = jobs.run_feed(str(landing), NORTH, target, out_dir)
    assert (run.n_failed, run.n_purged, run.n_target) == (1, 0, 2)
    run = jobs.run_feed(
        str(landing), NORTH, target, out_dir, purge_all=True, allow_empty=True
    )
    assert (run.n_purged, run.n_target) == (2, 0)


def test_failing_feed_does_not_stop_other_feeds(spark, landing, tmp_path):
    def get_target(spec):
        if spec is NORTH:
            raise OSError("the disk is full")
        return Table(spark, f"{tmp_path}/{spec.name}/target")

    feeds = FeedSet([NORTH, EAST, WEST])
    north, east, west = jobs.run_feeds(
        spark,
        str(landing),
        feeds,
        str(tmp_path),
        get_target,
        send=lambda _: (503, "busy"),
    )
    assert "the disk is full" in north.error
    assert (east.error, east.n_target) == (None, 3)
    assert "stopped early" in west.error
    assert Table(spark, f"{tmp_path}/report").read().count() == 3
