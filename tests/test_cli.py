import json
from pathlib import Path

import pytest

from sheetfeed.cli import main
from sheetfeed.sinks.table import Table
from tests.support.tables import assert_same_rows
from tests.support.workbooks import xlsm

CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "feeds.json")
HEADER_LABELS = ["MDM Sort", "Long Description", "Date Added", "In Scope", "Low Cost"]
EXPECTED_CLEANED_ROWS = [("1", "Nut &amp; bolt", "2024-01-01", "Y", "2.67")]


@pytest.fixture
def run(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rows = [
        ["Items"],
        HEADER_LABELS,
        [1, " Nut & bolt", 45292, "yes", 2.675],
        ["1.0", "again"],
    ]
    (landing_dir / "DEPOT ITEMS.xlsm").write_bytes(xlsm(rows))

    def run_command(command, *options, source=landing_dir):
        return main(
            [
                command,
                str(source),
                f"{tmp_path}/out",
                "--config",
                CONFIG_PATH,
                *options,
            ],
            spark,
        )

    return run_command


def read_target_table(spark, tmp_path):
    target_df = Table(spark, f"{tmp_path}/out/depot/target").read()
    return target_df.select(
        "mdm_sort", "long_description", "date_added", "in_scope", "low_cost"
    )


def test_run_loads_new_feed_from_config_only(spark, run, tmp_path, capsys):
    assert run("run") == 0
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    loaded_counts = {report["feed"]: report["n_loaded"] for report in reports}
    assert loaded_counts == {"depot": 1, "depot_raw": 2}
    assert_same_rows(read_target_table(spark, tmp_path), EXPECTED_CLEANED_ROWS)


def test_import_csv_accepts_all_convert_output(spark, run, tmp_path):
    assert run("convert") == 0
    assert run("import-csv", source=tmp_path / "out") == 0
    assert_same_rows(read_target_table(spark, tmp_path), EXPECTED_CLEANED_ROWS)


def test_import_csv_is_idempotent(spark, run, tmp_path):
    export_path = tmp_path / "exports" / "_depot.csv"
    export_path.parent.mkdir()
    for _ in range(2):
        export_path.write_text(
            f"{','.join(HEADER_LABELS)}\n1,Nut & bolt,45292,yes,2.675\n", "utf-8-sig"
        )
        assert run("import-csv", "--feed", "depot", source=export_path.parent) == 0
    assert_same_rows(read_target_table(spark, tmp_path), EXPECTED_CLEANED_ROWS)


def test_scan_counts_files_per_feed(run, capsys):
    assert run("scan") == 0
    assert json.loads(capsys.readouterr().out) == {"depot": 1, "depot_raw": 1}


def test_watch_remote_resumes_polling_and_detects_deleted_workbook(
    spark, run, tmp_path
):
    assert run("watch-remote", "--last-poll", "1") == 0
    (tmp_path / "landing" / "DEPOT ITEMS.xlsm").unlink()
    assert run("watch-remote", "--last-poll", "2") == 0
    polls_df = Table(spark, f"{tmp_path}/out/polls").read().select("poll_no", "status")
    assert_same_rows(polls_df, [(1, "complete"), (2, "no_workbook")])
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/copy").read().select("mdm_sort"), [("1",)]
    )


def test_reload_remote_without_service_is_dry_run(spark, run, tmp_path):
    assert run("reload-remote") == 0
    requests_df = (
        Table(spark, f"{tmp_path}/out/requests")
        .read()
        .select("request_kind", "n_added")
    )
    assert_same_rows(requests_df, [("purge", None), ("import", 1)])


def test_unreachable_service_fails_run(spark, run, tmp_path):
    # These dummy URLs use an unsupported scheme, so they fail before any connection is attempted.
    service_config = tmp_path / "service.json"
    service_config.write_text(
        json.dumps({"urls": {"batch": "nowhere:records", "purge": "nowhere:purge"}})
    )
    assert run("run", "--feed", "depot_raw", "--service", str(service_config)) == 1
    assert (
        "URLError"
        in Table(spark, f"{tmp_path}/out/depot_raw/receipts").read().first().response
    )
    assert run("reload-remote", "--service", str(service_config)) == 1


def test_rejects_unknown_feed(run, capsys):
    with pytest.raises(SystemExit):
        run("run", "--feed", "nowhere")
    assert "unknown feed" in capsys.readouterr().err
