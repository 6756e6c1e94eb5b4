"""Compare each version of a workbook with its previous version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import sha256_digest, set_digest
from sheetfeed.operators.ordering import with_adjacent_rows
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sources.archive import (
    PATH_KEYS,
    VERSION_ORDER,
    Archive,
    is_readable,
    read_archive,
)
from sheetfeed.sources.tables import read_table


def count_version_changes(archive: Archive) -> DataFrame:
    """Count added, removed, changed and unchanged items per accepted version with a predecessor.

    Each record is cleaned and hashed once. Its digest is used on the new side of its own version's
    diff and on the old side of the next version's diff.
    """
    timeline = with_adjacent_rows(
        archive.accepted(), ["feed", *PATH_KEYS], VERSION_ORDER
    )
    version_links = timeline.select(
        *SHEET_KEYS,
        F.col("previous.file_id").alias("previous_file_id"),
        F.col("next.file_id").alias("next_file_id"),
    ).filter(F.coalesce("previous_file_id", "next_file_id").isNotNull())
    record_digests = archive.narrowed_to(version_links).kept_digests(
        "previous_file_id", "next_file_id"
    )
    new_side_file_id = F.when(F.col("previous_file_id").isNotNull(), F.col("file_id"))
    diff_sides = record_digests.select(
        "feed",
        ITEM_KEY_COLUMN,
        "content",
        F.posexplode(F.array(new_side_file_id, "next_file_id")).alias(
            "is_old", "file_id"
        ),
    )
    item_digests = (
        diff_sides.filter(F.col("file_id").isNotNull())
        .groupBy(*SHEET_KEYS, ITEM_KEY_COLUMN)
        .agg(
            F.max(F.when(F.col("is_old") == 0, F.col("content"))).alias("new"),
            F.max(F.when(F.col("is_old") == 1, F.col("content"))).alias("old"),
        )
    )
    new, old = F.col("new"), F.col("old")
    change_counts = item_digests.groupBy(*SHEET_KEYS).agg(
        F.count_if(old.isNull()).alias("n_added"),
        F.count_if(new.isNull()).alias("n_removed"),
        F.count_if(new != old).alias("n_changed"),
        F.count_if(new == old).alias("n_same"),
    )
    version_pairs = version_links.filter(F.col("previous_file_id").isNotNull()).drop(
        "next_file_id"
    )
    return version_pairs.join(change_counts, SHEET_KEYS, "left").fillna(0)


def find_unchanged_versions(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the readable versions whose rows are identical to those of the previous log entry.

    Each sheet is aggregated to a digest during the scan, which avoids shuffling its rows.
    """
    row_digests = rows.select(
        "file_id", sha256_digest(F.struct("sheet_row", "cells")).alias("row")
    )
    sheet_digests = row_digests.groupBy("file_id").agg(
        F.struct(F.count("*").alias("n_rows"), set_digest(F.col("row"))).alias(
            "content"
        )
    )
    log_entries = versions.join(sheet_digests, "file_id", "left").select(
        *PATH_KEYS,
        *VERSION_ORDER,
        F.when(is_readable(), F.col("content")).alias("content"),
    )
    timeline = with_adjacent_rows(log_entries, PATH_KEYS, [*VERSION_ORDER, "content"])
    return timeline.filter(F.col("content") == F.col("previous.content")).select(
        "file_id", F.col("previous.file_id").alias("previous_file_id"), "content.n_rows"
    )


def sheet_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of items each archived version added, removed and changed."""
    return count_version_changes(read_archive(spark, data_dir))


def unchanged_resaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived versions with no changes, whose reload could have been skipped."""
    versions = read_table(spark, data_dir, "sheet_files")
    return find_unchanged_versions(versions, read_table(spark, data_dir, "sheet_rows"))
