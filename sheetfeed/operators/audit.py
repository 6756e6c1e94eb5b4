"""Audit counts of the records that a load read, dropped and delivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.operators.ordering import with_running_totals
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import ITEM_KEY_COLUMN

BATCHES_PER_BLOCK = 4096


def count_files(assigned_files: DataFrame) -> DataFrame:
    """Return ``(feed, n_feed_files)`` without reading file contents."""
    return assigned_files.groupBy("feed").agg(F.count("*").alias("n_feed_files"))


def count_duplicates(keyed_rows: DataFrame) -> DataFrame:
    """Return ``n_read``, ``n_removed``, ``n_unique`` and ``n_blank_key`` per non-empty file."""
    n_rows = F.col("count")
    return (
        keyed_rows.groupBy(*SHEET_KEYS, ITEM_KEY_COLUMN)
        .count()
        .groupBy(*SHEET_KEYS)
        .agg(
            F.sum(n_rows).alias("n_read"),
            F.sum(n_rows - 1).alias("n_removed"),
            F.count("*").alias("n_unique"),
            F.sum(F.when(F.col(ITEM_KEY_COLUMN) == "", n_rows).otherwise(0)).alias(
                "n_blank_key"
            ),
        )
    )


def summarize_batches(batched_rows: DataFrame) -> DataFrame:
    """Return record and batch counts per non-empty file, and its last batch's size and first row."""
    batches = batched_rows.groupBy(*SHEET_KEYS, "batch_no").agg(
        F.count("*").alias("size"), F.min("sheet_row").alias("first_row")
    )
    return batches.groupBy(*SHEET_KEYS).agg(
        F.sum("size").alias("n_records"),
        F.max("batch_no").alias("n_batches"),
        F.max_by("size", "batch_no").alias("last_batch_records"),
        F.max_by("first_row", "batch_no").alias("last_batch_first_row"),
    )


def with_upload_progress(
    receipts: DataFrame, upload_keys: Sequence[str], is_delivered: Column
) -> DataFrame:
    """Add ``uploaded``, the running total of delivered records, and ``total_records``.

    ``receipts`` has one row per batch, and ``upload_keys`` identify one upload attempt of a file.
    """
    batch_size = F.coalesce("n_records", F.lit(0))
    block = F.floor(F.col("batch_no") / BATCHES_PER_BLOCK)
    measures = {
        "uploaded": F.when(is_delivered, batch_size).otherwise(0),
        "records": batch_size,
    }
    return with_running_totals(
        receipts, upload_keys, block, ["batch_no"], **measures
    ).select(
        *receipts.columns, "uploaded", F.col("records_total").alias("total_records")
    )
