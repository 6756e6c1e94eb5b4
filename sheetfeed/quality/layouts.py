"""Sheet layout and header checks, covering the assumptions that positional loading never verifies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import evaluate_once, select_cells, case_when
from sheetfeed.functions.missing import is_missing
from sheetfeed.functions.text import fold_label
from sheetfeed.operators import sheets
from sheetfeed.operators.headers import folded_labels, locate_columns, with_header
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.cleaning import all_columns, column_attribute, loaded_columns
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, LABEL_ROW, FeedSpec
from sheetfeed.sources.archive import Archive, is_readable, read_archive
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table


def build_layout_report(archive: Archive) -> DataFrame:
    """Report the status, width, and data and empty row counts of each version matched to a feed.

    Counts for all feed layouts are aggregated in one pass, which avoids a row-level join.
    """
    feeds = archive.feeds
    first_value_pos = F.when(~is_missing(F.get("cells", 0)), 1).otherwise(
        F.array_position(F.transform("cells", is_missing), False)
    )
    rows = archive.rows.withColumns(
        {"width": F.size("cells"), "first_value": first_value_pos}
    )

    def count_rows(spec: FeedSpec) -> Column:
        is_data = F.col("sheet_row") >= spec.first_data_row
        is_empty = ~F.col("first_value").between(1, spec.n_columns)
        return F.array(F.count_if(is_data), F.count_if(is_data & is_empty))

    file_stats = rows.groupBy("file_id").agg(
        F.max("width").alias("width"),
        *[count_rows(spec).alias(f"counts_{i}") for i, spec in enumerate(feeds)],
    )
    counts_by_feed = {name: F.col(f"counts_{i}") for i, name in enumerate(feeds.names)}
    counts = case_when(F.col("feed"), counts_by_feed, F.array().cast("array<bigint>"))
    status = (
        F.when(F.col("read_error").isNotNull(), "read_error")
        .when(F.col("width").isNull(), "no_rows")
        .when(~sheets.meets_min_width(feeds), "too_narrow")
        .when(
            F.col("width") > feeds.setting(lambda spec: spec.n_columns), "extra_columns"
        )
        .otherwise("ok")
    )
    versions = (
        archive.taken().filter(~F.col("is_removal")).join(file_stats, "file_id", "left")
    )
    return versions.select(
        *SHEET_KEYS,
        status.alias("status"),
        "width",
        F.get(counts, 0).alias("n_data_rows"),
        F.get(counts, 1).alias("n_empty_rows"),
    ).fillna(0)


def extra_columns(archive: Archive) -> DataFrame:
    """Return the header labels of accepted sheets that do not exactly match a target field."""
    headers = with_header(archive.accepted().select(*SHEET_KEYS), archive.rows)
    cells = headers.select(
        *SHEET_KEYS, F.posexplode("header").alias("col_pos", "header_text")
    )
    header_text = F.col("header_text")
    target_labels = column_attribute(archive.feeds, loaded_columns, "label")
    unmatched = cells.filter(
        ~is_missing(header_text) & ~F.array_contains(target_labels, header_text)
    )
    return unmatched.groupBy(*SHEET_KEYS, header_text).agg(
        F.min("col_pos").alias("first_pos")
    )


def detect_header_drift(archive: Archive) -> DataFrame:
    """Classify each header mismatch as ``missing``, ``spelling``, ``moved`` or ``renamed``."""
    feeds = archive.feeds
    expected_columns = feeds.setting(
        lambda spec: [
            {"col_pos": c.position, "col_label": c.label} for c in spec.columns
        ],
        "array<struct<col_pos:int,col_label:string>>",
    )
    headers = with_header(archive.taken().filter(is_readable()), archive.rows)
    label_pairs = headers.select(
        *SHEET_KEYS, F.inline(expected_columns), "header"
    ).select(
        *SHEET_KEYS,
        "col_pos",
        "col_label",
        F.get("header", "col_pos").alias("header_text"),
    )
    actual_label = F.col("header_text")
    expected_label = F.col("col_label")
    normalized_labels = feeds.setting(folded_labels, "array<string>")
    drift_kind = (
        F.when(is_missing(actual_label), "missing")
        .when(fold_label(actual_label) == fold_label(expected_label), "spelling")
        .when(F.array_contains(normalized_labels, fold_label(actual_label)), "moved")
        .otherwise("renamed")
    )
    return label_pairs.filter(~actual_label.eqNullSafe(expected_label)).withColumn(
        "drift_kind", drift_kind
    )


def realign_records(archive: Archive) -> DataFrame:
    """Return the deduplicated records of sheets with shifted columns, mapped by header label.

    Columns whose label is not found are left blank; ``n_not_found`` counts them per sheet.
    """
    feeds = archive.feeds
    key_index = feeds.packed.setting(lambda spec: spec.column(ITEM_KEY_COLUMN).position)
    expected_positions = column_attribute(feeds, all_columns, "position")

    def wrap_if_recoverable(positions: Column) -> Column:
        has_moved = F.array_contains(
            F.zip_with(positions, expected_positions, lambda a, b: a != b), True
        )
        return F.when(
            F.get(positions, key_index).isNotNull() & has_moved, F.array(positions)
        )

    actual_positions = F.explode(
        evaluate_once(locate_columns(F.col("header"), feeds), wrap_if_recoverable)
    ).alias("found")
    headers = with_header(archive.taken().filter(is_readable()), archive.rows)
    blocks = archive.rows.select(
        "file_id", sheets.row_block().alias("block")
    ).distinct()
    misaligned_blocks = Lookup.of(
        headers.select(*SHEET_KEYS, actual_positions).join(blocks, "file_id")
    )
    rows = sheets.skip_header_rows(
        sheets.join_blocks(archive.rows, misaligned_blocks), feeds
    ).select(
        *SHEET_KEYS,
        "sheet_row",
        F.size(F.filter("found", lambda pos: pos.isNull())).alias("n_not_found"),
        select_cells(F.col("cells"), F.col("found")).alias("cells"),
    )
    return sheets.kept_records(rows, feeds.packed)


def validate_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived version against the width expected by each matching feed."""
    versions, rows = (
        read_table(spark, data_dir, name) for name in ("sheet_files", "sheet_rows")
    )
    return build_layout_report(Archive(versions, rows, read_feeds(spark, data_dir)))


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` shaped rows of every accepted sheet to help spot shifted columns."""
    archive = read_archive(spark, data_dir)
    return sheets.preview_head(archive.data_rows(), archive.feeds, n)


def list_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the banner and label cells of every archived sheet, by position."""
    headers = read_table(spark, data_dir, "sheet_rows").filter(
        F.col("sheet_row").isin(1, LABEL_ROW)
    )
    cells = F.posexplode("cells").alias("col_pos", "cell_text")
    return headers.select("file_id", "sheet_row", cells)


def extra_header_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header labels in archived sheets that match no target field."""
    return extra_columns(read_archive(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived headers that differ from the spec and would cause a column to be misread."""
    return detect_header_drift(read_archive(spark, data_dir))


def realign_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the current sheets whose columns were inserted, dropped or swapped."""
    return realign_records(read_archive(spark, data_dir).current())
