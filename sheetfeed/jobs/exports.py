"""Read and import the CSV exports in ``staged_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.jobs.staging import stage_workbooks
from sheetfeed.operators.columns import item_values
from sheetfeed.operators.sheets import SHEET_KEYS, kept_records
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, FeedSet
from sheetfeed.sinks.table import Table, publish
from sheetfeed.sinks.target import (
    append_records,
    hosted_rows,
    not_yet_loaded,
    target_rows,
)
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.exports import ExportReader
from sheetfeed.sources.staging import StagingArea
from sheetfeed.sources.tables import read_table
from sheetfeed.threads import side_by_side
from sheetfeed.workspace import new_scratch_path


def import_exports(
    files: DataFrame, feeds: FeedSet, target: Table, out_dir: str
) -> None:
    """Clean each valid export and append its first record per key to the target, without purging.

    Rejected files are listed in ``out_dir/quarantine``. A file is never appended twice.
    """
    reader = ExportReader(files, feeds)
    rows = reader.records().select(
        *SHEET_KEYS,
        F.col("record_no").alias("sheet_row"),
        F.col("cell_values").alias("cells"),
    )
    records = kept_records(
        not_yet_loaded(rows, target, "export"), feeds.positional.packed
    )
    side_by_side(
        target.spark,
        lambda: publish(reader.rejections(), f"{out_dir}/quarantine"),
        lambda: append_records(target, target_rows(records, feeds, "export")),
    )


def read_staged_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return valid exports' records as strings; list rejected files in ``out_dir/quarantine``."""
    reader = ExportReader(read_table(spark, data_dir, "staged_files"))
    publish(
        reader.rejections(),
        f"{out_dir or new_scratch_path(spark, 'exports')}/quarantine",
    )
    return reader.records().drop("feed")


def import_staged_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the exports into a copy of ``hosted_records``, and return the appended rows."""
    out_dir = out_dir or new_scratch_path(spark, "import")
    feeds = read_feeds(spark, data_dir)
    hosted = hosted_rows(read_table(spark, data_dir, "hosted_records"), feeds)
    target = Table(spark, f"{out_dir}/target", initial=hosted)
    import_exports(read_table(spark, data_dir, "staged_files"), feeds, target, out_dir)
    return _read_imported_rows(target, feeds)


def load_through_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the positional feeds' workbooks in two steps: stage them as CSV, then import the CSV.

    Use this when staged files need to be reviewed before loading. It produces the same records
    as a direct feed run.
    """
    out_dir = out_dir or new_scratch_path(spark, "two-steps")
    feeds = read_feeds(spark, data_dir).positional
    stage_workbooks(
        spark, read_table(spark, data_dir, "workbook_files"), feeds, out_dir
    )
    target = Table(spark, f"{out_dir}/target")
    import_exports(
        StagingArea(spark, f"{out_dir}/staging").chunks(), feeds, target, out_dir
    )
    return _read_imported_rows(target, feeds)


def _read_imported_rows(target: Table, feeds: FeedSet) -> DataFrame:
    return (
        target.read()
        .filter(F.col("origin") == "export")
        .select(
            F.col("origin_id").alias("file_id"),
            F.col("sheet_row").alias("record_no"),
            "feed",
            ITEM_KEY_COLUMN,
            item_values(feeds),
        )
    )
