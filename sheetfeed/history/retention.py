"""Expire old archive versions while preserving point-in-time restore from a cutoff onward."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup
from sheetfeed.sinks.table import PublishedFolder, publish
from sheetfeed.sources.archive import get_latest_versions
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import new_scratch_path

DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def classify_retention(versions_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Classify each ``file_id`` as ``recent``, ``in_force`` (current at the cutoff) or ``expired``.

    Tombstones and unreadable versions can also be ``in_force``, because they supersede older
    versions that arrive late.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    is_recent = F.col("seen_at") > cutoff
    latest_df = get_latest_versions(versions_df.filter(~is_recent)).select(
        "file_id", F.lit(True).alias("is_last")
    )
    outcome = (
        F.when(is_recent, "recent")
        .when(F.col("is_last"), "in_force")
        .otherwise("expired")
    )
    flagged_df = versions_df.join(latest_df.hint("merge"), "file_id", "left")
    return flagged_df.select("file_id", outcome.alias("outcome"))


def expire_archived_versions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the archive without expired versions; return per-file row counts before and after.

    Both tables are published together to ``out_dir/archive``, which later runs use as their input.
    Rows whose version is not logged yet are retained and marked ``unlisted``. A summary per outcome
    is written to ``out_dir/report``.
    """
    out_dir = out_dir or new_scratch_path(spark, "retention")
    archive = PublishedFolder(spark, f"{out_dir}/archive")
    source_dir = next(iter(archive.locations()), data_dir)
    versions_df, rows_df = (
        read_table(spark, source_dir, name) for name in ("sheet_files", "sheet_rows")
    )
    outcomes = Lookup.of(classify_retention(versions_df, cutoff))
    expired_files = Lookup.of(
        outcomes.rows.filter(F.col("outcome") == "expired").select("file_id")
    )

    def write_retained(location: str) -> None:
        retained_versions_df = versions_df.join(expired_files.hinted, "file_id", "anti")
        retained_versions_df.write.parquet(f"{location}/sheet_files.parquet")
        retained_rows_df = expired_files.join(
            rows_df, ["file_id"], "anti", salt_by="sheet_row"
        )
        retained_rows_df.write.parquet(f"{location}/sheet_rows.parquet")

    def count_rows_per_file(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count("*").alias(count_col))

    remaining_df = read_table(spark, archive.publish(write_retained), "sheet_rows")
    file_stats_df = (
        outcomes.rows.join(
            count_rows_per_file(rows_df, "n_rows_before"), "file_id", "full"
        )
        .join(
            count_rows_per_file(remaining_df, "n_rows_after").hint("merge"),
            "file_id",
            "left",
        )
        .fillna({"outcome": "unlisted", "n_rows_before": 0, "n_rows_after": 0})
    )
    file_stats_df = publish(file_stats_df, f"{out_dir}/files")
    n_deleted = F.sum(F.col("n_rows_before") - F.col("n_rows_after")).alias(
        "n_rows_deleted"
    )
    report_df = file_stats_df.groupBy("outcome").agg(
        F.count("*").alias("n_versions"), n_deleted
    )
    publish(report_df, f"{out_dir}/report")
    return file_stats_df
