"""Test report jobs on a small archive against hand-calculated expected rows.

Vendor names and email addresses are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from datetime import date, timedelta

import pytest

from sheetfeed import ColumnSpec, FeedSpec
from sheetfeed.history import catalog, prices, retention, versions
from sheetfeed.jobs import targets, typed
from sheetfeed.mastering import vendors
from sheetfeed.monitoring import receipts
from sheetfeed.quality import cells, duplicates, layouts, profiles
from sheetfeed.sinks.table import Table
from sheetfeed.sources.archive import Archive, read_archive
from sheetfeed.sources.tables import read_table
from sheetfeed.streaming import monitors
from tests.support.specs import CONFIG_TABLES
from tests.support.tables import assert_same_rows, utc_timestamp, write_tables

N = "north"
FEED_SPEC = FeedSpec(
    N,
    "N ",
    n_columns=3,
    min_width=3,
    columns=(
        ColumnSpec(0, "MDM Sort", "mdm_sort", 6, "numeric", "number"),
        ColumnSpec(1, "Price", "sugg_sell_price", 7, rule="currency"),
        ColumnSpec(2, "Cost", "low_cost", 8, rule="currency"),
    ),
)
LABELS = ["MDM Sort", "Price", "Cost"]
SWAPPED = ["mdm sort", "Cost", "Price", "Note"]
# Workbook a is saved in January, modified in February and resaved unchanged in March. Workbook b
# has swapped and extra columns, c has too few columns, d is saved then deleted, and e is corrupt.
FILE_VERSIONS = {
    1: (
        "a",
        utc_timestamp(1),
        [LABELS, ["1", "5", "2"], ["2", "7", "3"], ["4", "1", "1"]],
    ),
    2: (
        "a",
        utc_timestamp(2),
        [LABELS, ["1.0", "5.00", "2"], ["2", "8", "3"], ["3", "TBD", "N/A"]],
    ),
    3: (
        "a",
        utc_timestamp(3),
        [LABELS, ["1.0", "5.00", "2"], ["2", "8", "3"], ["3", "TBD", "N/A"]],
    ),
    4: ("b", utc_timestamp(4), [SWAPPED, ["2", "4", "9"], ["02", "4", "6"], ["x"]]),
    5: ("c", utc_timestamp(5), [["Key", "N/A"], [None, "NULL"]]),
    6: ("d", utc_timestamp(6), [LABELS, ["9", "1", "1"]]),
    7: ("d", utc_timestamp(8), "removed"),
    8: ("e", utc_timestamp(9), "broken"),
}
HOSTED_ROWS = [
    (1, N, utc_timestamp(1), "1", "5.00", "2.00", "007", "ACME", "0012", "A@x.example"),
    (
        2,
        N,
        utc_timestamp(1),
        "2",
        "4.00",
        "3.00",
        "8",
        " Acme Inc",
        "12",
        "a@x.example ",
    ),
    (3, N, utc_timestamp(2), "2.0", "4.00", None, None, None, "12", "b@x.example"),
    (4, N, utc_timestamp(1), "5", "", "0", "8", None, "0", None),
    (5, N, utc_timestamp(1), " ", "", None, None, None, None, None),
    (6, N, utc_timestamp(3), " ", None, "", None, None, None, None),
    (7, "east", utc_timestamp(4), "-0", "", "200", " 7", "Acme", "12", None),
]
HOSTED_COLUMNS = (
    "record_id feed loaded_at mdm_sort sugg_sell_price low_cost sim vendor_name vendor_code "
    "quote_contact_email"
).split()
OK, HUGE = "<errcode>0</errcode>", 2**63 - 1
# Fields: cycle, kind, file, batch, record count, send time, status and response.
# Receipt IDs are assigned sequentially from 1.
RECEIPT_ROWS = [
    (1, "purge", None, None, None, utc_timestamp(1), 500, OK),
    (2, "purge", None, None, None, utc_timestamp(2), 200, "<errcode>4</errcode>"),
    (
        3,
        "purge",
        None,
        None,
        None,
        utc_timestamp(3),
        201,
        f"{OK}<num_records_deleted>4</num_records_deleted>",
    ),
    (
        3,
        "import",
        3,
        1,
        3,
        utc_timestamp(3, 1, 0, 2),
        200,
        f"{OK}<num_recs_added>2</num_recs_added>",
    ),
    (
        3,
        "import",
        4,
        1,
        2,
        utc_timestamp(3, 1, 0, 3),
        200,
        f"{OK}<num_recs_added>2</num_recs_added>",
    ),
    (3, "import", 4, 1, 2, utc_timestamp(4, 2), None, None),
    (
        4,
        "import",
        5,
        1,
        None,
        utc_timestamp(5),
        200,
        f"{OK}<num_recs_added>{HUGE}</num_recs_added>",
    ),
    (
        4,
        "import",
        5,
        1,
        None,
        utc_timestamp(6),
        200,
        f"{OK}<num_recs_added>1</num_recs_added>",
    ),
    (5, "purge", None, None, None, utc_timestamp(7), None, None),
    (6, "batch", 9, 1, 10, utc_timestamp(1), 503, None),
    (6, "batch", 9, 1, 10, utc_timestamp(2), 200, None),
    (6, "batch", 9, 3, 10, utc_timestamp(3), 201, None),
    (6, "batch", 9, 4, None, utc_timestamp(4), 200, None),
]

MONTH_ENDS = [date(2024 + n // 12, n % 12 + 1, 1) - timedelta(1) for n in range(1, 13)]
EXPECTED_MONTHLY_COUNTS = (
    [(1, 3, 3)] * 3 + [(2, 5, 3)] * 2 + [(3, 6, 4)] * 2 + [(2, 5, 3)] * 5
)
EXPECTED_ROWS_BY_JOB = {
    targets.refresh_change_set: [
        (N, 2.0, "update", "low_cost", 3, 4),
        (N, 3.0, "insert", None, None, 3),
        (N, 5.0, "delete", None, 4, None),
    ],
    targets.upsert_hosted_records: [
        (N, "updated", 3, 3, 1, "1", ["1", "5.00", "2.00"]),
        (N, "updated", 4, 3, 2, "2", ["2", "4.00", "9.00"]),
        (N, "inserted", 3, 5, None, "3", ["3", "TBD", ""]),
        (N, "kept", 4, 0, 4, "5", ["5", "", "0"]),
        (N, "kept", 5, 0, 5, " ", [" ", "", None]),
        (N, "kept", 6, 0, 6, " ", [" ", None, ""]),
        ("east", "kept", 7, 0, 7, "-0", []),
    ],
    layouts.realign_by_header: [
        (N, 4, 3, 0, "2", ["2", "9.00", "4.00"]),
        (N, 4, 5, 0, "", ["", "", ""]),
    ],
    layouts.header_drift_report: [
        (N, 4, 0, "MDM Sort", "mdm sort", "spelling"),
        (N, 4, 1, "Price", "Cost", "moved"),
        (N, 4, 2, "Cost", "Price", "moved"),
        (N, 5, 0, "MDM Sort", "Key", "renamed"),
        (N, 5, 1, "Price", "N/A", "missing"),
        (N, 5, 2, "Cost", None, "missing"),
    ],
    layouts.extra_header_labels: [(N, 4, "mdm sort", 0), (N, 4, "Note", 3)],
    layouts.validate_sheet_layouts: [
        *((N, file_id, "ok", 3, 3, 0) for file_id in (1, 2, 3)),
        (N, 4, "extra_columns", 4, 3, 0),
        (N, 5, "too_narrow", 2, 1, 1),
        (N, 6, "ok", 3, 1, 0),
        (N, 8, "read_error", 0, 0, 0),
    ],
    cells.rule_exception_report: [
        (N, 3, 5, "sugg_sell_price", "TBD", "unparsed"),
        (N, 4, 5, "mdm_sort", "x", "wiped"),
    ],
    profiles.column_profile: [
        (N, "mdm_sort", 5, 4, 3, 1, "2", 2),
        (N, "sugg_sell_price", 5, 4, 4, 4, "4.00", 1),
        (N, "low_cost", 5, 3, 3, 4, "2.00", 1),
    ],
    duplicates.dropped_duplicate_rows: [(N, 4, 4, "2", 3, 1)],
    duplicates.cross_file_key_conflicts: [(N, "2", 2, 2, 4)],
    duplicates.unpurgeable_buildup: [
        (N, "blank", 2, 1, utc_timestamp(1), utc_timestamp(3)),
        ("east", "zero", 1, 1, utc_timestamp(4), utc_timestamp(4)),
    ],
    versions.sheet_version_diff: [(N, 2, 1, 1, 1, 1, 1), (N, 3, 2, 0, 0, 0, 3)],
    versions.unchanged_resaves: [(3, 2, 4)],
    prices.item_price_history: [
        (N, 1, "1", "5.00", "2.00", 3, utc_timestamp(1), None),
        (N, 1, "2", "7.00", "3.00", 1, utc_timestamp(1), utc_timestamp(2)),
        (N, 1, "4", "1.00", "1.00", 1, utc_timestamp(1), utc_timestamp(2)),
        (N, 2, "2", "8.00", "3.00", 2, utc_timestamp(2), None),
        (N, 2, "3", "TBD", "", 2, utc_timestamp(2), None),
        (N, 4, "2", "4.00", "9.00", 1, utc_timestamp(4), None),
        (N, 6, "9", "1.00", "1.00", 1, utc_timestamp(6), utc_timestamp(8)),
    ],
    catalog.month_end_catalog_size: [
        (N, month_end, *counts)
        for month_end, counts in zip(MONTH_ENDS, EXPECTED_MONTHLY_COUNTS)
    ],
    retention.expire_archived_versions: [
        (1, "expired", 4, 0),
        (2, "expired", 4, 0),
        *(
            (file_id, "in_force", n_rows, n_rows)
            for file_id, n_rows in {3: 4, 4: 4, 5: 2, 6: 2}.items()
        ),
        (7, "recent", 0, 0),
        (8, "recent", 0, 0),
        (99, "unlisted", 1, 1),
    ],
    receipts.upload_progress: [
        (6, 9, 1, "uploaded", 10, 20),
        (6, 9, 3, "failed", 10, 20),
        (6, 9, 4, "skipped", 10, 20),
    ],
    receipts.cycle_outcomes: [
        (N, 1, "skipped", 0, 0, 0, 0, utc_timestamp(1), utc_timestamp(1)),
        (N, 2, "skipped", 0, 0, 0, 0, utc_timestamp(2), utc_timestamp(2)),
        (N, 3, "partial", 3, 1, 4, 4, utc_timestamp(3), utc_timestamp(4, 2)),
        (N, 4, "no_purge", 2, 0, 0, None, utc_timestamp(5), utc_timestamp(6)),
        (N, 5, "skipped", 0, 0, 0, 0, utc_timestamp(7), utc_timestamp(7)),
    ],
    receipts.reconcile_import_counts: [
        (N, 3, 1, 3, 2, "mismatch"),
        (N, 4, 2, 2, None, "failed"),
        (N, 5, 2, None, 1, "unknown"),
        (N, 8, 0, None, None, "never_sent"),
    ],
    receipts.purge_outage_spans: [
        (N, 1, utc_timestamp(1), utc_timestamp(2), 2, utc_timestamp(3)),
        (N, 9, utc_timestamp(7), utc_timestamp(7), 1, None),
    ],
    vendors.vendor_contact_master: [("12", 4, 2, "Acme", 3, None, "a@x.example")],
    vendors.cross_feed_cost_gaps: [("7", 2, 2.0, 200.0, N, 100.0)],
    monitors.stream_time_to_load: [
        *((N, file_id, None, None) for file_id in (1, 2, 4, 6)),
        (N, 3, utc_timestamp(3, 1, 0, 2), 120),
        (N, 5, utc_timestamp(5), 0),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    receipt_log = [
        (receipt_id, row[0], N, *row[1:6], row[5], *row[6:])
        for receipt_id, row in enumerate(RECEIPT_ROWS, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        feed_specs=[vars(FEED_SPEC) | {"feed": N}],
        feed_columns=[(N, *astuple(column)) for column in FEED_SPEC.columns],
        sheet_files=[
            (
                file_id,
                "Shared Documents",
                f"N {name}",
                timestamp,
                timestamp,
                rows == "removed",
                error,
            )
            for file_id, (name, timestamp, rows) in FILE_VERSIONS.items()
            for error in ["damaged" if rows == "broken" else None]
        ],
        sheet_rows=[(99, 1, ["not logged yet"])]
        + [
            (file_id, *row)
            for file_id, (_, _, rows) in FILE_VERSIONS.items()
            if isinstance(rows, list)
            for row in enumerate(rows, 2)
        ],
        hosted_records=[dict(zip(HOSTED_COLUMNS, row)) for row in HOSTED_ROWS],
        load_receipts=receipt_log + receipt_log[:4],
    )


@pytest.fixture(scope="module")
def results(spark, example_dir):
    """Run the jobs concurrently to reduce test time and yield their futures, keyed by job."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, example_dir).toArrow(), job)
            for job in EXPECTED_ROWS_BY_JOB
        }


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED_ROWS_BY_JOB[job])


def test_version_expiry_is_idempotent_and_preserves_as_of_snapshot(
    spark, example_dir, tmp_path
):
    for n_deleted in (8, 0):
        retention.expire_archived_versions(spark, example_dir, out_dir=str(tmp_path))
        report_df = Table(spark, f"{tmp_path}/report").read()
        assert report_df.groupBy().sum("n_rows_deleted").first()[0] == n_deleted
    (location,) = Table(spark, f"{tmp_path}/archive").locations()
    full_archive = read_archive(spark, example_dir)
    tables = (
        read_table(spark, location, name) for name in ("sheet_files", "sheet_rows")
    )
    pruned_archive = Archive(*tables, full_archive.feeds)
    assert_same_rows(
        pruned_archive.as_of(utc_timestamp(7)).kept_records(),
        full_archive.as_of(utc_timestamp(7)).kept_records(),
    )


def test_publish_typed_items_casts_values_and_reports_parse_failures(spark, tmp_path):
    rows = [
        (
            1,
            N,
            None,
            " -0 ",
            "a &amp;lt;\xa0",
            "$5 ",
            "1e400",
            "45292.9",
            "yes",
            " N/A",
            "A&amp;",
        ),
        (2, N, None, "2.675", None, "", "7", "2/30/2024", "maybe"),
        (3, "west", None, "1"),
    ]
    data_dir = write_tables(tmp_path, **CONFIG_TABLES, hosted_records=rows)
    expected_first = (
        [0.0, None, None],
        [date(2024, 1, 1)],
        [True],
        ["a &lt;", None, "A&amp;"],
    )
    expected_second = [2.675, None, 7.0], [None], [None], [None] * 3
    assert_same_rows(
        typed.publish_typed_items(spark, data_dir, f"{tmp_path}/out"),
        [
            (1, N, *expected_first, ["sugg_sell_price", "low_cost"]),
            (2, N, *expected_second, ["date_added", "in_scope"]),
        ],
    )
    (location,) = Table(spark, f"{tmp_path}/out").locations()
    feed_df = spark.read.parquet(f"{location}/feeds/north").filter("record_id = 1")
    values_df = feed_df.select("mdm_sort", "date_added", "in_scope")
    assert_same_rows(values_df, [(0, date(2024, 1, 1), True)])
    unparsed_df = spark.read.parquet(f"{location}/unparsed").filter("record_id = 1")
    assert_same_rows(unparsed_df.select("raw"), [("$5 ",), ("1e400",)])
