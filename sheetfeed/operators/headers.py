"""Operators that resolve sheet columns by header label instead of by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import evaluate_once, resize_array
from sheetfeed.functions.missing import is_missing, missing_to_null
from sheetfeed.functions.text import WHITESPACE, fold_label
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.sheets import join_blocks, skip_header_rows
from sheetfeed.plans.spec import LABEL_ROW, FeedSet, FeedSpec


def with_header(files: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Add a ``header`` column containing the cells of each file's header row."""
    header_rows = rows.filter(F.col("sheet_row") == LABEL_ROW)
    headers = header_rows.select("file_id", F.col("cells").alias("header"))
    return files.join(headers.hint("merge"), "file_id", how)


def make_unique_labels(header: Column, width: Column) -> Column:
    """Build ``width`` unique column names from a header row, which may be null.

    A missing label becomes ``Unnamed: <position>`` and a label's k-th duplicate gets suffix ``.k``.
    """

    def fill_missing_label(cell: Column, position: Column) -> Column:
        return F.when(
            is_missing(cell), F.format_string("Unnamed: %d", position)
        ).otherwise(cell)

    def ensure_unique(labels: Column) -> Column:
        is_unique = F.size(F.array_distinct(labels)) == F.size(labels)
        return F.when(is_unique, labels).otherwise(
            evaluate_once(_suffix_duplicate_labels(labels), _resolve_label_collisions)
        )

    cells = resize_array(F.coalesce(header, F.array().cast("array<string>")), width)
    return evaluate_once(F.transform(cells, fill_missing_label), ensure_unique)


def resolve_block_labels(rows: DataFrame, blocks: DataFrame, feeds: FeedSet) -> Lookup:
    """Replace ``width`` in ``blocks`` with ``labels``, capped at the feed's ``n_columns``.

    Headers are looked up in ``rows`` unless ``blocks`` already has a ``header`` column.
    """
    width = F.least("width", feeds.setting(lambda spec: spec.n_columns))
    blocks_with_header = (
        blocks if "header" in blocks.columns else with_header(blocks, rows, "left")
    )
    labeled_blocks = blocks_with_header.withColumn(
        "labels", make_unique_labels(F.col("header"), width)
    )
    return Lookup.of(labeled_blocks.drop("header", "width"))


def promote_header_row(
    rows: DataFrame, labeled_blocks: Lookup, feeds: FeedSet
) -> DataFrame:
    """Convert the data rows of the labeled blocks to records with :func:`to_record_maps`."""
    return to_record_maps(skip_header_rows(join_blocks(rows, labeled_blocks), feeds))


def to_record_maps(data_rows: DataFrame) -> DataFrame:
    """Replace ``labels`` and ``cells`` with ``record``, an ordered map of label to cell or null.

    Maps let records with different headers share one schema and align by label.
    """
    cells = F.transform(resize_array(F.col("cells"), F.size("labels")), missing_to_null)
    records = data_rows.withColumn("record", F.map_from_arrays("labels", cells))
    return records.drop("labels", "cells")


def to_label_lists(records: DataFrame) -> DataFrame:
    """Convert record maps to ``(file_id, sheet_row, labels, cell_values)``."""
    return records.select(
        "file_id",
        "sheet_row",
        F.map_keys("record").alias("labels"),
        F.map_values("record").alias("cell_values"),
    )


def folded_labels(spec: FeedSpec) -> list[str]:
    """Return the feed's labels, normalized the same way as :func:`fold_label`."""
    remove_whitespace_table = dict.fromkeys(map(ord, WHITESPACE))
    return [
        column.label.lower().translate(remove_whitespace_table)
        for column in spec.columns
    ]


def locate_columns(header: Column, feeds: FeedSet) -> Column:
    """Return each feed column's position in the header, or null. Duplicate labels match in order."""

    def get_expected_columns(spec: FeedSpec) -> list[dict]:
        labels = folded_labels(spec)
        return [
            {"label": label, "repeat": labels[:i].count(label)}
            for i, label in enumerate(labels)
        ]

    def find_positions(normalized_header: Column) -> Column:
        def find_position(column: Column) -> Column:
            matches = F.transform(
                normalized_header, lambda cell, i: F.when(cell == column["label"], i)
            )
            return F.get(F.array_compact(matches), column["repeat"])

        expected_columns = feeds.setting(
            get_expected_columns, "array<struct<label:string,repeat:int>>"
        )
        return F.transform(expected_columns, find_position)

    return evaluate_once(F.transform(header, fold_label), find_positions)


def _suffix_duplicate_labels(labels: Column) -> Column:
    def add_suffix(label: Column, position: Column) -> Column:
        n_previous = F.size(
            F.filter(F.slice(labels, 1, position), lambda other: other == label)
        )
        return F.concat_ws(
            ".", label, F.when(n_previous > 0, n_previous.cast("string"))
        )

    return F.transform(labels, add_suffix)


def _resolve_label_collisions(labels: Column) -> Column:
    """Add another suffix to any label that collides with an earlier one after suffixing."""

    def append_unique(acc: Column, label: Column) -> Column:
        suffixes = F.sequence(F.lit(1), F.size(labels))
        candidates = F.transform(suffixes, lambda n: F.format_string("%s.%d", label, n))
        first_unused = F.get(F.array_except(candidates, F.concat(labels, acc)), 0)
        unique_label = F.when(F.array_contains(acc, label), first_unused).otherwise(
            label
        )
        return F.array_append(acc, unique_label)

    return F.aggregate(labels, F.array().cast("array<string>"), append_unique)
