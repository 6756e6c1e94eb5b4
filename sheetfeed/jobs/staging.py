"""Shared first steps of the workbook jobs: discover, decode, stage and report on the files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.plans.spec import FeedSet
from sheetfeed.sinks.csv_files import write_staging_csv
from sheetfeed.sinks.table import publish
from sheetfeed.sources.folder import scan_folder
from sheetfeed.sources.intake import WorkbookIntake
from sheetfeed.threads import side_by_side
from sheetfeed.workspace import observe

# The path of a landing directory, or a DataFrame with the schema of `workbook_files`.
FileSource = str | DataFrame


def as_file_table(spark: SparkSession, files: FileSource, feeds: FeedSet) -> DataFrame:
    """Return the files as a DataFrame. Files on disk are opened only if ``content`` is used."""
    return scan_folder(spark, files, feeds) if isinstance(files, str) else files


def stage_workbooks(
    spark: SparkSession, files: FileSource, feeds: FeedSet, out_dir: str
) -> tuple[WorkbookIntake, dict[str, int]]:
    """Decode and stage the feeds' workbooks, and return the intake with its file and row counts.

    Writes one CSV per valid workbook and a manifest to ``out_dir/staging``. Writes each workbook's
    status, failure reason, and counts of rows read, removed and kept to ``out_dir/files``.
    """
    intake = WorkbookIntake(as_file_table(spark, files, feeds), feeds)
    _, counts = side_by_side(
        spark,
        lambda: write_staging_csv(intake, f"{out_dir}/staging"),
        lambda: _publish_report(intake, f"{out_dir}/files"),
    )
    return intake, counts


def _publish_report(intake: WorkbookIntake, path: str) -> dict[str, int]:
    def sum_or_zero(column_name: str) -> Column:
        return F.coalesce(F.sum(column_name), F.lit(0))

    aggregates = {
        "n_files": F.count("*"),
        "n_failed": F.count_if(F.col("status") != "ok"),
        "n_read": sum_or_zero("n_read"),
        "n_removed": sum_or_zero("n_removed"),
        "n_loaded": sum_or_zero("n_kept"),
    }
    report, observation = observe(intake.load_report(), aggregates)
    publish(report, path)
    return observation.get
