"""Transform sheet rows ``(file_id, sheet_row, cells)`` into cleaned records and numbered batches.

Each record stores its item key in ``mdm_sort`` and its cleaned values in ``item_values``, in the
order of its feed's loaded columns. Rows are always ordered by ``sheet_row``, never by storage order.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import first_rows, keep_first
from sheetfeed.plans.cleaning import (
    ColumnSelector,
    apply_column_rules,
    coerce_columns,
    item_key,
    key_cell,
    loaded_columns,
)
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, ColumnSpec, FeedSet

SHEET_KEYS = ["feed", "file_id"]
BLOCK_KEYS = [*SHEET_KEYS, "block"]
ROWS_PER_BLOCK = 8192
BATCH_SIZE = 1000
# Projecting more cells individually would make a generated method too large for the JVM to compile.
MAX_PROJECTED_CELLS = 48


def row_block(sheet_row: str = "sheet_row") -> Column:
    """Return the row's block number, used to partition very long sheets in joins and windows."""
    return F.floor(F.col(sheet_row) / ROWS_PER_BLOCK)


def build_sheet_blocks(row_widths: DataFrame) -> DataFrame:
    """Return ``(file_id, block, width, is_first_block)`` for each non-empty block.

    ``width`` is the maximum over the whole sheet.
    """
    blocks = row_widths.groupBy("file_id", row_block().alias("block"))
    sheet_window = Window.partitionBy("file_id")
    return blocks.agg(F.max("width").alias("width")).withColumns(
        {
            "width": F.max("width").over(sheet_window),
            "is_first_block": F.col("block") == F.min("block").over(sheet_window),
        }
    )


def build_block_outlines(rows: DataFrame, **sheet_metrics: Column) -> DataFrame:
    """Summarize the rows flagged ``is_listed`` as one compact ``outline`` per block.

    An outline covers ``first_row`` to ``last_row``, excluding ``gaps``; ``n_before`` counts the
    flagged rows in the sheet's earlier blocks. Each ``name=value`` adds a column with that value's
    maximum over the whole sheet. Full rows can then be filtered and numbered by a join, without a sort.
    """
    listed_rows = F.collect_list(F.when(F.col("is_listed"), F.col("sheet_row"))).alias(
        "listed"
    )
    max_aggs = [F.max(value).alias(name) for name, value in sheet_metrics.items()]
    sheet_window = Window.partitionBy(*SHEET_KEYS)
    n_listed = F.size("listed")
    first_row = F.array_min("listed")
    last_row = F.array_max("listed")
    return (
        rows.groupBy(*SHEET_KEYS, row_block().alias("block"))
        .agg(listed_rows, *max_aggs)
        .select(
            *BLOCK_KEYS,
            *(F.max(name).over(sheet_window).alias(name) for name in sheet_metrics),
            (F.col("block") == F.min("block").over(sheet_window)).alias(
                "is_first_block"
            ),
            F.struct(
                first_row.alias("first_row"),
                last_row.alias("last_row"),
                F.array_except(F.sequence(first_row, last_row), "listed").alias("gaps"),
                (F.sum(n_listed).over(sheet_window.orderBy("block")) - n_listed).alias(
                    "n_before"
                ),
            ).alias("outline"),
        )
    )


def filter_by_outline(rows: DataFrame) -> DataFrame:
    """Keep the rows in their block's ``outline`` and replace it with a zero-based ``row_no``."""
    outline = F.col("outline")
    sheet_row = F.col("sheet_row")
    is_in_range = sheet_row.between(outline.first_row, outline.last_row)
    is_listed = is_in_range & ~F.array_contains(outline.gaps, sheet_row)
    n_skipped = F.size(F.filter(outline.gaps, lambda gap: gap < sheet_row))
    row_no = outline.n_before + sheet_row - outline.first_row - n_skipped
    return rows.filter(is_listed).withColumn("row_no", row_no).drop("outline")


def join_blocks(rows: DataFrame, blocks: Lookup) -> DataFrame:
    """Inner join the rows to ``blocks`` on ``file_id`` and ``block``.

    If only the keys are small enough to broadcast, a semi join drops unmatched rows before the shuffle.
    """
    join_keys = ["file_id", "block"]
    rows = rows.withColumn("block", row_block())
    if not blocks.is_small and (key_lookup := blocks.select(*join_keys)).is_small:
        rows = rows.join(key_lookup.hinted, join_keys, "semi")
    return rows.join(blocks.hinted, join_keys).drop("block")


def skip_header_rows(rows: DataFrame, feeds: FeedSet) -> DataFrame:
    """Drop the rows before the feed's ``first_data_row``."""
    return rows.filter(
        F.col("sheet_row") >= feeds.setting(lambda spec: spec.first_data_row)
    )


def meets_min_width(feeds: FeedSet) -> Column:
    """Return whether the sheet's ``width`` is at least its feed's minimum."""
    return F.col("width") >= feeds.setting(lambda spec: spec.min_width)


def prune_columns(
    rows: DataFrame, feeds: FeedSet, choose: ColumnSelector
) -> tuple[DataFrame, FeedSet]:
    """Prune ``cells`` to the key and selected columns, and return the rows with remapped feed specs.

    Spark cannot prune array elements, so this step is needed to keep unused cells out of a shuffle.
    """
    columns_by_spec = {
        spec: dict.fromkeys((spec.column(ITEM_KEY_COLUMN), *choose(spec)))
        for spec in feeds
    }
    positions = sorted(
        {column.position for columns in columns_by_spec.values() for column in columns}
    )
    if not 0 < len(positions) <= MAX_PROJECTED_CELLS:
        return rows, feeds

    def remap_position(column: ColumnSpec) -> ColumnSpec:
        return replace(column, position=positions.index(column.position))

    cells = F.expr(
        f"array({', '.join(f'get(cells, {position})' for position in positions)})"
    )
    pruned_specs = (
        replace(spec, columns=tuple(map(remap_position, columns_by_spec[spec])))
        for spec in feeds
    )
    return rows.withColumn("cells", cells), FeedSet(pruned_specs)


def with_item_key(
    data_rows: DataFrame, feeds: FeedSet, cells: str = "cells"
) -> DataFrame:
    """Add ``mdm_sort``, cleaning only the key cell so that rows can be filtered cheaply.

    The cell is extracted in a separate projection, so jobs that need no other cells never copy them.
    """
    return data_rows.withColumn(ITEM_KEY_COLUMN, key_cell(feeds, cells)).withColumn(
        ITEM_KEY_COLUMN, item_key(feeds, ITEM_KEY_COLUMN)
    )


def filter_by_item_key(keyed_rows: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows whose ``mdm_sort`` satisfies the condition.

    Spark would push down a plain filter and re-evaluate the key cleaning for every reference to the
    key. Exploding an array of at most one key gives the same result without predicate pushdown.
    """
    return keyed_rows.withColumn(
        ITEM_KEY_COLUMN, F.explode(F.when(condition, F.array(ITEM_KEY_COLUMN)))
    )


def get_dedup_keys(feeds: FeedSet) -> list[str | Column]:
    """Return the deduplication keys. Rows from different files are never treated as duplicates."""
    exempt_feeds = [spec.name for spec in feeds if spec.dedup_stage == "none"]
    unique_row_key = (
        [F.when(F.col("feed").isin(exempt_feeds), F.col("sheet_row"))]
        if exempt_feeds
        else []
    )
    return [*SHEET_KEYS, ITEM_KEY_COLUMN, *unique_row_key]


def dedup_keep_first(keyed_rows: DataFrame, feeds: FeedSet) -> DataFrame:
    """Deduplicate by item key within each file, keeping the lowest ``sheet_row``."""
    return keep_first(keyed_rows, get_dedup_keys(feeds), ["sheet_row"])


def clean_rows(
    rows: DataFrame, feeds: FeedSet, choose: ColumnSelector = loaded_columns
) -> DataFrame:
    """Replace ``cells`` with ``item_values``, the cleaned values of the selected columns."""
    return rows.withColumn("item_values", apply_column_rules(feeds, choose)).drop(
        "cells"
    )


def kept_records(data_rows: DataFrame, feeds: FeedSet) -> DataFrame:
    """Deduplicate and clean the data rows of positional feeds into one record per file and key."""
    return clean_rows(dedup_keep_first(with_item_key(data_rows, feeds), feeds), feeds)


def preview_head(data_rows: DataFrame, feeds: FeedSet, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each file, coerced but not formatted, as ``cell_values``.

    Each file's cutoff is computed from row numbers alone, so the cells of later rows are never sorted.
    """
    head_positions = first_rows(
        data_rows.select(*SHEET_KEYS, "sheet_row"), SHEET_KEYS, ["sheet_row"], n
    )
    blocks = head_positions.groupBy(*SHEET_KEYS, row_block().alias("block"))
    cutoffs = Lookup.of(blocks.agg(F.max("sheet_row").alias("last_row")))
    # This bound can be pushed down to the scan, even when the cutoffs are too large to broadcast.
    max_cutoff = F.lit(cutoffs.rows.agg(F.max("last_row")).first()[0])
    candidate_rows = data_rows.filter(F.col("sheet_row") <= max_cutoff).withColumn(
        "block", row_block()
    )
    head_rows = candidate_rows.join(cutoffs.hinted, BLOCK_KEYS).filter(
        F.col("sheet_row") <= F.col("last_row")
    )
    return first_rows(head_rows, SHEET_KEYS, ["sheet_row"], n).select(
        *SHEET_KEYS, "row_no", "sheet_row", coerce_columns(feeds).alias("cell_values")
    )


def renumber_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_no``, a zero-based row index per file that, unlike ``sheet_row``, has no gaps."""
    blocks = build_block_outlines(
        rows.select(*SHEET_KEYS, "sheet_row", F.lit(True).alias("is_listed"))
    )
    outlines = Lookup.of(blocks.select(*BLOCK_KEYS, "outline"))
    rows_with_outline = rows.withColumn("block", row_block()).join(
        outlines.hinted, BLOCK_KEYS
    )
    return filter_by_outline(rows_with_outline).select(*rows.columns, "row_no")


def assign_batches(rows: DataFrame, batch_size: int | None = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no``, numbered from 1 within each file. ``None`` gives one batch per file.

    An existing ``row_no`` column is reused to avoid a second scan.
    """
    if batch_size is None:
        return rows.withColumn("batch_no", F.lit(1))
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    numbered_rows = rows if "row_no" in rows.columns else renumber_rows(rows)
    batch_no = F.floor(F.col("row_no") / batch_size).cast("int") + 1
    return numbered_rows.withColumn("batch_no", batch_no).drop("row_no")
