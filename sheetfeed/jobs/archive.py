"""Jobs that rebuild tables from the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.operators.columns import item_values, to_named_columns
from sheetfeed.operators.headers import to_label_lists
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sinks.table import publish
from sheetfeed.sources.archive import Archive, get_latest_versions, read_archive
from sheetfeed.threads import side_by_side
from sheetfeed.workspace import new_scratch_path

DEFAULT_RESTORE_POINT = datetime(2024, 7, 1, tzinfo=UTC)


def publish_deduplicated_records(
    archive: Archive, path: str, *version_columns: str
) -> DataFrame:
    """Publish the deduplicated records with named columns, and return them as value arrays."""
    published = publish(
        to_named_columns(archive.kept_records(*version_columns), archive.feeds), path
    )
    return published.select(
        *SHEET_KEYS,
        "sheet_row",
        *version_columns,
        ITEM_KEY_COLUMN,
        item_values(archive.feeds),
    )


def backfill(archive: Archive, out_dir: str) -> DataFrame:
    """Publish the deduplicated records of every accepted version as ``history``, and return them.

    Versions that match a feed but are rejected by it are listed in ``out_dir/rejected``.
    """
    latest_versions = get_latest_versions(archive.versions).select(
        "file_id", F.lit(True).alias("is_current")
    )
    flagged_archive = archive.with_attributes(
        latest_versions, is_current=False
    ).deduplicated()
    rejected = flagged_archive.statuses().filter(
        ~F.col("status").isin("accepted", "removed")
    )
    _, history = side_by_side(
        rejected.sparkSession,
        lambda: publish(rejected, f"{out_dir}/rejected"),
        lambda: publish_deduplicated_records(
            flagged_archive, f"{out_dir}/history", "modified_at", "is_current"
        ),
    )
    return history


def backfill_archived_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill one history table with every positional feed's cleaned archived versions."""
    return backfill(
        read_archive(spark, data_dir), out_dir or new_scratch_path(spark, "backfill")
    )


def restore_target_as_of(
    spark: SparkSession,
    data_dir: str,
    restore_point: datetime = DEFAULT_RESTORE_POINT,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the positional feeds' target from the versions seen as of ``restore_point``."""
    archive = read_archive(spark, data_dir).as_of(restore_point)
    return publish_deduplicated_records(
        archive, f"{out_dir or new_scratch_path(spark, 'restore')}/target"
    )


def promote_header_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all archived sheets of the header-driven feed as one table, aligned by header."""
    archive = read_archive(spark, data_dir, "west")
    path = f"{out_dir or new_scratch_path(spark, 'labelled')}/records"
    return to_label_lists(publish(archive.labelled_records().drop("row_no"), path))
