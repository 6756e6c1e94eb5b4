"""The archive: a change log of workbook saves and removals, plus the decoded rows of every save.

A *version* is one row of the log, and a *path* is its folder and file name. A feed *matches* a
version by name (see :meth:`Archive.taken`), and *accepts* it if it is also readable and meets the
feed's minimum width.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import sha256_digest
from sheetfeed.functions.numbers import parse_number
from sheetfeed.operators import sheets
from sheetfeed.operators.files import assign_feeds
from sheetfeed.operators.headers import to_record_maps, resolve_block_labels
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.cleaning import ColumnSelector, loaded_columns
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, LABEL_ROW, FeedSet
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize

PATH_KEYS = ["folder", "file_name"]
VERSION_ORDER = ["modified_at", "file_id"]
# After filtering versions, as few as one in this many input splits may still contain rows.
FILTERED_SPLITS_PER_CORE = 4


def latest_first_order() -> list[Column]:
    return [F.desc(name) for name in VERSION_ORDER]


def is_readable() -> Column:
    """Return a predicate for versions that are not removals and were decoded without error."""
    return ~F.col("is_removal") & F.col("read_error").isNull()


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per path, with no fallback if it is a removal or unreadable."""
    return keep_first(versions, PATH_KEYS, latest_first_order())


@dataclass(frozen=True)
class Archive:
    """A view of versions (``sheet_files``) and their rows (``sheet_rows``) for a set of feeds."""

    versions: DataFrame
    rows: DataFrame
    feeds: FeedSet
    _known_blocks: DataFrame | None = None
    _has_all_versions: bool = True

    def with_versions(self, versions: DataFrame) -> "Archive":
        """Restrict the archive to ``versions``, whose extra columns can then be added to rows."""
        return self._reselected(versions=versions, _has_all_versions=False)

    def with_attributes(self, attributes: DataFrame, **defaults: object) -> "Archive":
        """Left-join extra columns to the versions on ``file_id``, so they can be added to rows."""
        versions = self.versions.join(attributes, "file_id", "left")
        return self._reselected(versions=versions.fillna(defaults))

    def with_feeds(self, feeds: FeedSet) -> "Archive":
        """Return a view of the archive for a different set of feeds."""
        return self._reselected(feeds=feeds)

    def narrowed_to(self, accepted: DataFrame) -> "Archive":
        """Like :meth:`with_versions` for accepted ``(feed, file_id)``, but reuses sheet widths."""
        return replace(
            self, _known_blocks=self._accepted_blocks.rows.join(accepted, SHEET_KEYS)
        )

    def with_columns(self, choose: ColumnSelector) -> "Archive":
        """Prune the archive to the item key and the selected columns."""
        rows, feeds = sheets.prune_columns(self.rows, self.feeds, choose)
        return Archive(self.versions, rows, feeds, self._find_accepted_blocks())

    def current(self) -> "Archive":
        """Restrict the archive to the latest version of each file still in the folder."""
        return self.with_versions(
            get_latest_versions(self.versions).filter(~F.col("is_removal"))
        )

    def as_of(self, timestamp: datetime) -> "Archive":
        """Return a point-in-time snapshot of the folder as observed by polling at ``timestamp``."""
        if timestamp.tzinfo is None:
            raise ValueError("the moment needs a time zone")
        return self.with_versions(
            self.versions.filter(F.col("seen_at") <= timestamp)
        ).current()

    def deduplicated(self) -> "Archive":
        """Deduplicate each version by item key, keeping the first data row.

        One scan of the keys finds those rows and the sheet widths. Full rows are then filtered
        when joined to their version's attributes, and can include their ``row_no``.
        """
        first_rows = (
            self._skimmed_keys()
            .groupBy(*sheets.get_dedup_keys(self.feeds), "is_listed")
            .agg(F.min("sheet_row").alias("sheet_row"), F.max("width").alias("width"))
        )
        blocks = sheets.build_block_outlines(first_rows, width=F.col("width"))
        return replace(
            self, _known_blocks=self._only_accepted(self._stored_versions.rows, blocks)
        )

    def measured_with_keys(self) -> tuple["Archive", DataFrame]:
        """Return the archive with sheet widths computed, and the data rows' keys, in one scan.

        The keys cover all readable versions matched to a feed, including those that are too narrow.
        """
        keys = materialize(self._skimmed_keys())
        blocks = self._only_accepted(
            self._stored_versions.rows, sheets.build_sheet_blocks(keys)
        )
        return replace(self, _known_blocks=blocks), keys.filter("is_listed")

    def taken(self) -> DataFrame:
        """Return one row per version and matching ``feed``."""
        return assign_feeds(self.versions, self.feeds)

    def accepted(self) -> DataFrame:
        """Return one row per version and ``feed`` that accepts it, with the sheet's ``width``."""
        first_blocks = self._accepted_blocks.rows.filter("is_first_block")
        return first_blocks.drop("block", "is_first_block", "outline")

    def statuses(self) -> DataFrame:
        """Classify matched versions: ``accepted``, ``removed``, ``read_error`` or ``too_narrow``."""
        status = (
            F.when(F.col("is_removal"), "removed")
            .when(F.col("read_error").isNotNull(), "read_error")
            .when(F.col("width").isNull(), "too_narrow")
            .otherwise("accepted")
        )
        versions = self.taken().join(
            self.accepted().select(*SHEET_KEYS, "width"), SHEET_KEYS, "left"
        )
        return versions.select(
            *SHEET_KEYS, *PATH_KEYS, "modified_at", status.alias("status"), "read_error"
        )

    def data_rows(self, *version_columns: str) -> DataFrame:
        """Return ``(feed, file_id, sheet_row, cells, *version_columns)`` for accepted versions."""
        return self._data_rows(self.rows, version_columns)

    def rows_at(self, row_refs: DataFrame, *version_columns: str) -> DataFrame:
        """Look up rows of accepted versions by ``(feed, file_id, sheet_row)``.

        References are grouped by block, so a single join fetches the rows without key skew.
        ``version_columns`` are copied from ``row_refs`` and must be version-level attributes.
        """
        refs_by_block = row_refs.groupBy(
            *SHEET_KEYS, *version_columns, sheets.row_block().alias("block")
        )
        refs_by_block = refs_by_block.agg(F.collect_set("sheet_row").alias("wanted"))
        accepted_blocks = self._accepted_blocks.select(*sheets.BLOCK_KEYS).hinted
        rows = sheets.join_blocks(
            self.rows,
            Lookup.of(refs_by_block.join(accepted_blocks, sheets.BLOCK_KEYS, "semi")),
        )
        return rows.filter(F.array_contains("wanted", F.col("sheet_row"))).drop(
            "wanted"
        )

    def keyed_rows(self, *version_columns: str) -> DataFrame:
        """Return the data rows with their item key, ``mdm_sort``."""
        data_rows = self._data_rows(
            self.rows.select("*", self._leading_cells()), version_columns
        )
        return sheets.with_item_key(data_rows, self.feeds, "leading").drop("leading")

    def kept_records(
        self, *version_columns: str, choose: ColumnSelector = loaded_columns
    ) -> DataFrame:
        """Return the first record per item key in each accepted version, cleaned."""
        archive = self.deduplicated() if self._known_blocks is None else self
        rows = archive.keyed_rows(*version_columns)
        if not archive._is_outlined:
            rows = sheets.dedup_keep_first(rows, self.feeds)
        else:
            rows = self._shared_out(rows, archive._accepted_blocks)
        return sheets.clean_rows(rows, self.feeds, choose)

    def kept_digests(self, *version_columns: str) -> DataFrame:
        """Like :meth:`kept_records`, but hashes values into ``content`` to avoid shuffling them."""
        keyed_rows = ensure_parallelism(self.keyed_rows(*version_columns), self.rows)
        records = sheets.clean_rows(keyed_rows, self.feeds)
        digests = records.withColumn(
            "content", sha256_digest(F.col("item_values"))
        ).drop("item_values")
        return sheets.dedup_keep_first(digests, self.feeds)

    def newest_rows(self, key: str = ITEM_KEY_COLUMN) -> DataFrame:
        """Return the latest version's first row per feed and positive key (text or ``key_value``).

        Ranking runs on the keys alone, so only the cells of the selected rows are ever sorted.
        """
        dedup_keys = ["feed", key]
        order_by = [*latest_first_order(), "sheet_row"]
        key_value = parse_number(F.col(ITEM_KEY_COLUMN)).alias("key_value")
        keys = self.keyed_rows("modified_at").drop("cells").select("*", key_value)
        row_refs = keep_first(
            sheets.filter_by_item_key(keys, F.col("key_value") > 0),
            dedup_keys,
            order_by,
        )
        rows = sheets.with_item_key(self.rows_at(row_refs, "modified_at"), self.feeds)
        # Selected rows may be skewed into a few splits, and a row stored twice must appear only once.
        return keep_first(
            rows.select("*", key_value).repartition(*dedup_keys), dedup_keys, order_by
        )

    def newest_records(self) -> DataFrame:
        """Return the latest version's first record per feed and positive numeric ``key_value``."""
        return sheets.clean_rows(self.newest_rows("key_value"), self.feeds)

    def labelled_records(self) -> DataFrame:
        """Return the data rows of accepted versions as ``record`` maps, with their ``row_no``."""
        header = F.when(F.col("sheet_row") == LABEL_ROW, F.col("cells")).alias("header")
        sheet_attributes = {name: F.col(name) for name in ("width", "header")}
        blocks = sheets.build_block_outlines(
            self._skimmed(header), **sheet_attributes
        ).drop("is_first_block")
        accepted_blocks = blocks.filter(sheets.meets_min_width(self.feeds))
        labelled_blocks = resolve_block_labels(self.rows, accepted_blocks, self.feeds)
        rows = sheets.filter_by_outline(sheets.join_blocks(self.rows, labelled_blocks))
        return to_record_maps(self._shared_out(rows, labelled_blocks))

    def _shared_out(self, rows: DataFrame, blocks: Lookup) -> DataFrame:
        """Spread rows joined to ``blocks`` across all cores, unless that join already shuffled."""
        splits_per_core = 1 if self._has_all_versions else FILTERED_SPLITS_PER_CORE
        return (
            ensure_parallelism(rows, self.rows, splits_per_core)
            if blocks.is_small
            else rows
        )

    def _reselected(self, **changes: object) -> "Archive":
        if self._known_blocks is not None:
            raise ValueError(
                "choose versions and feeds before narrowing to sheets or columns"
            )
        return replace(self, **changes)

    def _data_rows(self, rows: DataFrame, version_columns: Sequence[str]) -> DataFrame:
        if not self._is_outlined:
            blocks = self._accepted_blocks.select(
                *SHEET_KEYS, "block", *version_columns
            )
            return sheets.skip_header_rows(sheets.join_blocks(rows, blocks), self.feeds)
        passthrough_columns = [name for name in version_columns if name != "row_no"]
        blocks = self._accepted_blocks.select(
            *SHEET_KEYS, "block", "outline", *passthrough_columns
        )
        filtered_rows = sheets.filter_by_outline(sheets.join_blocks(rows, blocks))
        return (
            filtered_rows
            if "row_no" in version_columns
            else filtered_rows.drop("row_no")
        )

    @property
    def _is_outlined(self) -> bool:
        return (
            self._known_blocks is not None and "outline" in self._known_blocks.columns
        )

    def _leading_cells(self) -> Column:
        """Slice the cells up to the key into their own column, so key-only jobs shuffle no others."""
        n_leading = max(
            (spec.column(ITEM_KEY_COLUMN).position + 1 for spec in self.feeds),
            default=0,
        )
        return F.slice("cells", 1, n_leading).alias("leading")

    def _widths(self, *projections: Column) -> DataFrame:
        return self.rows.select(
            "file_id", "sheet_row", F.size("cells").alias("width"), *projections
        )

    def _skimmed(self, *projections: Column) -> DataFrame:
        """Return the selected versions' rows without their cells; ``is_listed`` flags data rows."""
        projected_rows = self._widths(*projections)
        version_lookup = self._stored_versions.select(*SHEET_KEYS)
        # A salted join scans its input twice, so materialize to avoid decoding the cells twice.
        projected_rows = (
            projected_rows if version_lookup.is_small else materialize(projected_rows)
        )
        is_data = F.col("sheet_row") >= self.feeds.setting(
            lambda spec: spec.first_data_row
        )
        feed_rows = version_lookup.join(
            projected_rows, ["file_id"], salt_by="sheet_row"
        )
        return feed_rows.withColumn("is_listed", is_data)

    def _skimmed_keys(self) -> DataFrame:
        if self._known_blocks is not None:
            raise ValueError("look at the keys before narrowing to sheets or columns")
        projected_rows = self._skimmed(self._leading_cells())
        return sheets.with_item_key(projected_rows, self.feeds, "leading").drop(
            "leading"
        )

    def _readable_versions(self) -> DataFrame:
        return (
            self.taken()
            .filter(is_readable())
            .drop("seen_at", "is_removal", "read_error")
        )

    @cached_property
    def _stored_versions(self) -> Lookup:
        return Lookup.of(self._readable_versions())

    @cached_property
    def _accepted_blocks(self) -> Lookup:
        return Lookup.of(self._find_accepted_blocks())

    def _find_accepted_blocks(self) -> DataFrame:
        """Return one row per block of each accepted sheet. Computing widths requires a row scan."""
        if self._known_blocks is not None:
            return self._known_blocks
        if self._has_all_versions:
            versions = self._readable_versions()
            widths = self._widths()
        else:
            versions = self._stored_versions.rows
            widths = self._skimmed()
        return self._only_accepted(versions, sheets.build_sheet_blocks(widths))

    def _only_accepted(self, versions: DataFrame, blocks: DataFrame) -> DataFrame:
        """Join versions to their blocks and keep the sheets that meet the minimum width."""
        join_keys = [name for name in SHEET_KEYS if name in blocks.columns]
        version_blocks = versions.join(blocks.hint("merge"), join_keys, "left")
        version_blocks = version_blocks.fillna({"width": 0, "is_first_block": True})
        return version_blocks.filter(sheets.meets_min_width(self.feeds))


def read_archive(spark: SparkSession, data_dir: str, *feed_names: str) -> Archive:
    """Read the archive in ``data_dir`` for the named feeds, defaulting to all positional feeds."""
    feeds = read_feeds(spark, data_dir)
    return Archive(
        read_table(spark, data_dir, "sheet_files"),
        read_table(spark, data_dir, "sheet_rows"),
        feeds.only(*feed_names) if feed_names else feeds.positional,
    )
