"""Reports on which library files are loaded and why the others are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.names import derive_output_name
from sheetfeed.operators.audit import count_files
from sheetfeed.operators.files import (
    assign_feeds,
    has_feed_token,
    taken_by_any,
    matching_feed_names,
)
from sheetfeed.plans.spec import LANDING_FOLDER, FeedSet
from sheetfeed.sinks.table import publish
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table


def find_matched_files(files: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return each feed's files with sizes and output names. Files from a folder scan are never opened."""
    matched_files = assign_feeds(files, feeds)
    n_bytes = (
        F.col("n_bytes") if "n_bytes" in files.columns else F.octet_length("content")
    )
    # Safe to broadcast: the counts have at most one row per configured feed.
    return matched_files.join(F.broadcast(count_files(matched_files)), "feed").select(
        "feed",
        "file_id",
        "file_name",
        n_bytes.cast("bigint").alias("n_bytes"),
        derive_output_name(F.col("file_name")).alias("output_name"),
        "n_feed_files",
    )


def find_unmatched_files(files: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return the files that match no feed, with the ``reason``: folder, ending, case or no_token."""
    reason = (
        F.when(F.col("folder") != LANDING_FOLDER, "folder")
        .when(has_feed_token(F.col("file_name"), feeds), "ending")
        .when(has_feed_token(F.upper("file_name"), feeds), "case")
        .otherwise("no_token")
    )
    unmatched_files = files.filter(~taken_by_any(feeds))
    return unmatched_files.select(
        "file_id", "folder", "file_name", reason.alias("reason")
    )


def publish_inventory(files: DataFrame, feeds: FeedSet, out_dir: str) -> DataFrame:
    """Publish and return the ``inventory`` table of each file's size, digest and matching feeds.

    Also writes the number of matched files per feed to ``out_dir/feed_counts``.
    """
    file_metadata = files.select(
        "file_name",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("content_sha256"),
        F.sort_array(matching_feed_names(feeds)).alias("feeds"),
    )
    inventory = publish(file_metadata, f"{out_dir}/inventory")
    feed_matches = inventory.select(F.explode("feeds").alias("feed"))
    publish(count_files(feed_matches), f"{out_dir}/feed_counts")
    return inventory


def match_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files in ``workbook_files`` that match each feed."""
    return find_matched_files(
        read_table(spark, data_dir, "workbook_files"), read_feeds(spark, data_dir)
    )


def unclaimed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files in ``workbook_files`` that match no feed and will never be loaded."""
    files = read_table(spark, data_dir, "workbook_files")
    return find_unmatched_files(files, read_feeds(spark, data_dir))
