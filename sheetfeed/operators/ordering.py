"""Order-dependent operators that stay parallel when group sizes are skewed.

A plain window sorts an entire group in one task. These operators split each group into *blocks*,
defined by an expression that is non-decreasing in the sort order. One window runs within each
block, and a second window over per-block summaries propagates results across blocks. Keys and
blocks must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfeed.workspace import materialize

SortOrder = Sequence[str | Column]
# Maximum number of 64-bit words in the duplicate-key Bloom filter, so it can always be broadcast.
FILTER_WORDS = 2**21


def first_rows(
    frame: DataFrame, keys: Sequence[str | Column], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a zero-based ``row_no``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = frame.withColumn("row_no", row_number).filter(F.col("row_no") <= n)
    return ranked.withColumn("row_no", F.col("row_no") - 1)


def keep_first(
    frame: DataFrame, keys: Sequence[str | Column], order: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row of each group. Null keys form their own group."""
    return first_rows(frame, keys, order, 1).drop("row_no")


def split_duplicate_candidates(
    frame: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is definitely unique and complete groups of possible duplicates.

    Only key hashes are shuffled, and each duplicate hash sets one bit in a Bloom filter. A
    saturated filter yields more false positives, which affects performance but not correctness.
    """
    word_index = F.shiftright("_hash", 6).bitwiseAND(FILTER_WORDS - 1).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    hashed = frame.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.select("_hash").groupBy("_hash").count().filter(F.col("count") > 1)
    )
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = hashed.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    is_unique = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == 0
    temp_columns = "_hash", "_word", "_bits"
    return joined.filter(is_unique).drop(*temp_columns), joined.filter(~is_unique).drop(
        *temp_columns
    )


def with_range_blocks(
    frame: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``block`` for a sort order with no natural bucketing, such as bursty timestamps.

    Each block is a range partition. The result is materialized to keep block assignments stable.
    """
    partitioned = frame.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: SortOrder,
    **measures: Column,
) -> DataFrame:
    """For each ``name=measure``, add ``name``, the running total including the current row, and
    ``name_total``, the group total."""
    blocked = frame.withColumn("_block", block)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    group_window = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(*block_sums)
        .select(
            *keys,
            "_block",
            *[
                (F.sum(name).over(across_blocks) - F.col(name)).alias(f"_{name}_before")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order)
    running_window = within_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        blocked.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(block_offsets.hint("merge"), [*keys, "_block"])
        .withColumns(
            {name: F.col(name) + F.col(f"_{name}_before") for name in measures}
        )
        .drop("_block", *[f"_{name}_before" for name in measures])
    )


def with_adjacent_rows(
    frame: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Add each row's one-based ``position`` in its group and its ``previous`` and ``next`` rows.

    ``order_columns`` define both the sort order and the fields of the two neighbor structs.
    """
    blocked = with_range_blocks(frame, keys, order_columns).withColumn(
        "_entry", F.struct(*order_columns)
    )
    block_summary = blocked.groupBy(*keys, "block").agg(
        F.count("*").alias("n"),
        F.min("_entry").alias("first"),
        F.max("_entry").alias("last"),
    )
    across_blocks = Window.partitionBy(*keys).orderBy("block")
    block_boundaries = block_summary.select(
        *keys,
        "block",
        (F.sum("n").over(across_blocks) - F.col("n")).alias("_n_before"),
        F.lag("last").over(across_blocks).alias("_before"),
        F.lead("first").over(across_blocks).alias("_after"),
    )
    within_block = Window.partitionBy(*keys, "block").orderBy("_entry")
    return blocked.join(block_boundaries.hint("merge"), [*keys, "block"]).select(
        *frame.columns,
        (F.col("_n_before") + F.row_number().over(within_block)).alias("position"),
        F.coalesce(F.lag("_entry").over(within_block), "_before").alias("previous"),
        F.coalesce(F.lead("_entry").over(within_block), "_after").alias("next"),
    )
