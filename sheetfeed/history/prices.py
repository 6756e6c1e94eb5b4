"""Build the validity periods (SCD Type 2 history) of each item's price and cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfeed.operators.ordering import with_adjacent_rows
from sheetfeed.operators.sheets import SHEET_KEYS, filter_by_item_key
from sheetfeed.plans.cleaning import make_column_selector
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sinks.table import publish
from sheetfeed.sources.archive import PATH_KEYS, VERSION_ORDER, Archive, read_archive
from sheetfeed.workspace import new_scratch_path

PRICE_AND_COST_COLUMNS = ("sugg_sell_price", "low_cost")
ENTRIES_PER_BLOCK = 1024


def compute_value_periods(
    archive: Archive,
    columns: Sequence[str] = PRICE_AND_COST_COLUMNS,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return the periods in which an item's cleaned ``columns`` were unchanged, per file path.

    A path's timeline consists of its accepted versions and its removals. A period ends at the next
    entry that lacks the key or has different values; ``valid_to`` is null for an open period.
    """
    entry_cols = ["feed", *PATH_KEYS, *VERSION_ORDER]
    removals_df = archive.taken().filter("is_removal").select(*entry_cols)
    entries_df = archive.accepted().select(*entry_cols).union(removals_df)
    timeline_df = with_adjacent_rows(entries_df, ["feed", *PATH_KEYS], VERSION_ORDER)
    positions_df = timeline_df.select(
        *SHEET_KEYS, "position", F.col("next.modified_at").alias("valid_to")
    )

    selector = make_column_selector(*columns)
    timeline_archive = archive.narrowed_to(positions_df).with_columns(selector)
    records_df = timeline_archive.kept_records(
        *PATH_KEYS, "modified_at", "position", "valid_to", choose=selector
    )
    keyed_records_df = filter_by_item_key(records_df, F.col(ITEM_KEY_COLUMN) != "")
    group_keys = ["feed", *PATH_KEYS, ITEM_KEY_COLUMN, "item_values"]
    spans_df = keyed_records_df.select(
        *group_keys,
        F.col("position").alias("first"),
        F.col("position").alias("last"),
        F.col("file_id").alias("first_file_id"),
        F.col("modified_at").alias("valid_from"),
        "valid_to",
    )
    # Merge within timeline blocks first to limit skew from frequently saved workbooks. Only spans
    # on a block boundary can continue into another block, so only those are sent to the same task.
    spans_df = _merge_adjacent_spans(
        spans_df, group_keys, F.floor(F.col("first") / entries_per_block)
    )
    is_interior = (F.col("first") % entries_per_block > 0) & (
        (F.col("last") + 1) % entries_per_block > 0
    )
    periods_df = _merge_adjacent_spans(
        spans_df, group_keys, F.when(is_interior, F.col("first"))
    )
    return periods_df.select(
        "feed",
        "first_file_id",
        ITEM_KEY_COLUMN,
        *[F.get("item_values", i).alias(name) for i, name in enumerate(columns)],
        (F.col("last") - F.col("first") + 1).alias("n_versions"),
        "valid_from",
        "valid_to",
    )


def item_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the validity periods of every archived item's selling price and lowest cost."""
    periods_df = compute_value_periods(read_archive(spark, data_dir))
    return publish(
        periods_df, f"{out_dir or new_scratch_path(spark, 'prices')}/history"
    )


def _merge_adjacent_spans(
    spans_df: DataFrame, group_keys: list[str], partition_key: Column
) -> DataFrame:
    """Merge spans with consecutive positions within each group and partition (gaps and islands)."""
    window = Window.partitionBy(*group_keys, "part").orderBy("first")
    cumulative_length = F.sum(F.col("last") - F.col("first") + 1).over(window)
    islands_df = spans_df.withColumn("part", partition_key).withColumn(
        "uncovered", F.col("last") - cumulative_length
    )
    return islands_df.groupBy(*group_keys, "part", "uncovered").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min_by("first_file_id", "first").alias("first_file_id"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "last").alias("valid_to"),
    )
