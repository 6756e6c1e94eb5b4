"""Decode and validate the workbooks that match a feed, separating valid rows from invalid files."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.functions.names import format_from_extension
from sheetfeed.operators.audit import count_duplicates
from sheetfeed.operators.files import taken_by_any, takes
from sheetfeed.operators.headers import resolve_block_labels, promote_header_row
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.sheets import (
    SHEET_KEYS,
    meets_min_width,
    row_block,
    skip_header_rows,
    with_item_key,
)
from sheetfeed.plans.spec import FeedSet, FeedSpec, SpecError
from sheetfeed.sources.workbooks import (
    NO_CONTENT_ERROR,
    SHEET_COLUMNS,
    materialize_workbooks,
)


class WorkbookIntake:
    """Decodes the matching files on construction; every method reads that materialized result.

    ``files`` has the ``workbook_files`` schema. A file is decoded once per expected format, however
    many feeds match it. Cells beyond the last column that any feed reads are dropped unless
    ``surplus_columns`` is set.
    """

    def __init__(
        self, files: DataFrame, feeds: FeedSet, surplus_columns: bool = False
    ) -> None:
        if not feeds:
            raise SpecError("there is no feed to take workbooks for")
        self.feeds = feeds
        n_columns = (
            SHEET_COLUMNS if surplus_columns else max(spec.reach for spec in feeds)
        )
        self._decoded = materialize_workbooks(
            _explode_by_expected_format(files, feeds), n_columns
        )
        self._by_feed = self._decoded.withColumn("feed", F.explode("feeds"))

    def statuses(self) -> DataFrame:
        """Return ``(feed, file_id, file_name, status, width, n_data_rows, detail)`` per matched file.

        The status is ``ok``, ``no_content``, ``unreadable`` or ``too_narrow``.
        """
        error = F.col("error")
        is_narrow = ~meets_min_width(self.feeds)
        status = (
            F.when(error == NO_CONTENT_ERROR, "no_content")
            .when(error.isNotNull(), "unreadable")
            .when(is_narrow, "too_narrow")
            .otherwise("ok")
        )
        min_width = self.feeds.setting(lambda spec: spec.min_width)
        width_error = F.format_string(
            "the sheet has %d columns but needs %d", "width", min_width
        )
        n_skipped = F.least(
            "n_rows", self.feeds.setting(lambda spec: spec.first_data_row - 1)
        )
        return self._by_feed.filter(F.col("sheet_row") == 0).select(
            *SHEET_KEYS,
            "file_name",
            status.alias("status"),
            "width",
            (F.col("n_rows") - n_skipped).alias("n_data_rows"),
            F.coalesce(error, F.when(is_narrow, width_error)).alias("detail"),
        )

    def load_report(self) -> DataFrame:
        """Return each matched file's status and its counts of read, duplicate and kept rows."""
        dedup_feeds = FeedSet(
            spec for spec in self.feeds.positional if spec.dedup_stage != "none"
        )
        dedup_rows = self.data_rows().filter(F.col("feed").isin(dedup_feeds.names))
        duplicate_counts = count_duplicates(with_item_key(dedup_rows, dedup_feeds))
        n_read = F.when(F.col("status") == "ok", F.col("n_data_rows")).otherwise(0)
        n_removed = F.coalesce("n_removed", F.lit(0))
        return (
            self.statuses()
            .join(duplicate_counts, SHEET_KEYS, "left")
            .select(
                *SHEET_KEYS,
                "file_name",
                "status",
                "detail",
                n_read.alias("n_read"),
                n_removed.alias("n_removed"),
                (n_read - n_removed).alias("n_kept"),
            )
        )

    def good_rows(self) -> DataFrame:
        """Return ``(feed, file_id, file_name, sheet_row, cells)`` for all rows of ``ok`` files."""
        rows = self._by_feed.filter(
            (F.col("sheet_row") > 0) & meets_min_width(self.feeds)
        )
        return rows.select(*SHEET_KEYS, "file_name", "sheet_row", "cells")

    def data_rows(self) -> DataFrame:
        """Return the valid rows of positional feeds, excluding header rows."""
        return skip_header_rows(self.good_rows(), self.feeds.positional)

    def labels(self) -> DataFrame:
        """Return ``(feed, file_id, file_name, labels)`` per valid file of header-driven feeds."""
        return self._labelled_blocks.rows.filter(F.col("block") == 0).drop("block")

    def labelled_records(self) -> DataFrame:
        """Return the data rows of header-driven feeds, each as a ``record`` map."""
        rows = self._decoded.filter(F.col("sheet_row") > 0).select(
            "file_id", "sheet_row", "cells"
        )
        return promote_header_row(rows, self._labelled_blocks, self.feeds)

    def numbered_records(self) -> DataFrame:
        """Return :meth:`labelled_records` with a 0-based ``row_no``.

        Decoded sheets have no row gaps, so ``row_no`` is a fixed offset from ``sheet_row``.
        """
        row_no = F.col("sheet_row") - self.feeds.setting(
            lambda spec: spec.first_data_row
        )
        return self.labelled_records().withColumn("row_no", row_no)

    @cached_property
    def _labelled_blocks(self) -> Lookup:
        feeds = self.feeds.header_driven
        valid_files = self._by_feed.filter(
            (F.col("sheet_row") == 0) & meets_min_width(feeds)
        )
        block = F.explode(F.sequence(F.lit(0), row_block("n_rows"))).alias("block")
        blocks = valid_files.select(*SHEET_KEYS, "file_name", "width", block)
        return resolve_block_labels(self._decoded, blocks, feeds)


def _explode_by_expected_format(files: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return one row per matched file and expected ``format``, with the ``feeds`` expecting it."""

    def match_feed(spec: FeedSpec) -> Column:
        infer_format = spec.reader == "by_ending"
        expected_format = (
            format_from_extension(F.col("file_name"))
            if infer_format
            else F.lit(spec.reader)
        )
        return F.when(takes(spec), F.struct(F.lit(spec.name), expected_format))

    matches = F.array(
        *[match_feed(spec).cast("struct<feed:string,format:string>") for spec in feeds]
    )
    matched_files = files.filter(taken_by_any(feeds)).withColumn(
        "claims", F.array_compact(matches)
    )
    format_matches = F.filter(
        "claims", lambda match: match["format"].eqNullSafe(F.col("format"))
    )
    return matched_files.withColumn(
        "format", F.explode(F.array_distinct("claims.format"))
    ).select(
        "file_id",
        "file_name",
        "format",
        format_matches["feed"].alias("feeds"),
        "content",
    )
