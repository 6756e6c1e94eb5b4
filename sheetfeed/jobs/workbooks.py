"""Decode, validate and convert the workbooks in ``workbook_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import resize_array
from sheetfeed.functions.names import has_extension
from sheetfeed.jobs.staging import stage_workbooks
from sheetfeed.sinks.csv_files import build_staging_lines
from sheetfeed.sinks.table import publish
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.intake import WorkbookIntake
from sheetfeed.sources.staging import StagingArea
from sheetfeed.sources.tables import read_table
from sheetfeed.sources.workbooks import materialize_workbooks
from sheetfeed.workspace import new_scratch_path


def decode_sheets(files: DataFrame, extension: str, out_dir: str) -> DataFrame:
    """Decode files with ``extension`` to ``(file_id, sheet_row, cells)``, padded to sheet width.

    Files that cannot be decoded produce no rows and are listed in ``out_dir/undecodable``.
    """
    matching_files = files.filter(has_extension(F.col("file_name"), [extension]))
    decoded = materialize_workbooks(
        matching_files.select("file_id", "file_name", "content")
    )
    failures = decoded.filter(F.col("error").isNotNull()).select(
        "file_id", "file_name", "error"
    )
    publish(failures, f"{out_dir}/undecodable")
    return decoded.filter(F.col("sheet_row") > 0).select(
        "file_id",
        "sheet_row",
        resize_array(F.col("cells"), F.col("width")).alias("cells"),
    )


def decode_xlsm_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the first sheet of every ``.xlsm`` (XML) workbook into rows of string cells."""
    files = read_table(spark, data_dir, "workbook_files")
    return decode_sheets(files, ".xlsm", out_dir or new_scratch_path(spark, "decode"))


def decode_xlsb_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the first sheet of every ``.xlsb`` (binary) workbook into rows of string cells."""
    files = read_table(spark, data_dir, "workbook_files")
    return decode_sheets(files, ".xlsb", out_dir or new_scratch_path(spark, "decode"))


def quarantine_bad_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every workbook that matches a feed, and return its status.

    Invalid files are listed in ``out_dir/quarantine``; valid rows are written to ``out_dir/rows``.
    """
    out_dir = out_dir or new_scratch_path(spark, "check")
    files = read_table(spark, data_dir, "workbook_files")
    intake = WorkbookIntake(files, read_feeds(spark, data_dir), surplus_columns=True)
    publish(intake.statuses().filter(F.col("status") != "ok"), f"{out_dir}/quarantine")
    publish(intake.good_rows(), f"{out_dir}/rows")
    return intake.statuses().drop("file_name")


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a run would read, remove and keep per matching workbook, without loading."""
    files = read_table(spark, data_dir, "workbook_files")
    return WorkbookIntake(files, read_feeds(spark, data_dir)).load_report()


def convert_workbooks_to_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every feed's valid workbooks as CSV, report invalid ones, and return the CSV lines."""
    out_dir = out_dir or new_scratch_path(spark, "convert")
    files = read_table(spark, data_dir, "workbook_files")
    intake, _ = stage_workbooks(spark, files, read_feeds(spark, data_dir), out_dir)
    return build_staging_lines(intake)


def staged_csv_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every feed's valid workbooks, and return a manifest built from staged output alone."""
    out_dir = out_dir or new_scratch_path(spark, "convert")
    files = read_table(spark, data_dir, "workbook_files")
    stage_workbooks(spark, files, read_feeds(spark, data_dir), out_dir)
    return StagingArea(spark, f"{out_dir}/staging").measured()
