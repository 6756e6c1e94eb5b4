"""Streaming jobs that update item tables as file versions and rows arrive in the archive.

Jobs that stream versions require a version's rows to be written before the version is logged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfeed.operators import sheets
from sheetfeed.operators.columns import item_values, to_named_columns
from sheetfeed.operators.files import assign_feeds, taken_by_any
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first, split_duplicate_candidates
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, FeedSet
from sheetfeed.sinks.table import Table
from sheetfeed.sources.archive import (
    PATH_KEYS,
    VERSION_ORDER,
    Archive,
    is_readable,
    get_latest_versions,
    latest_first_order,
)
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table, stream_table
from sheetfeed.streaming.triggers import (
    POLL_SECONDS,
    MergedTable,
    PartitionedLog,
    start,
    within_id_ranges,
)
from sheetfeed.workspace import materialize, new_scratch_path

# Re-reads a table on each call, because a reused DataFrame would miss files added later.
TableReader = Callable[[], DataFrame]
PATH_PARTITIONS = 64


def mirror_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the table of each path's latest records, plus a version marker row with null ``feed``.

    Storing both in one table lets a single write add a version's records and supersede the old ones.
    """

    def merge(rows: DataFrame) -> DataFrame:
        latest_ids_df = get_latest_versions(rows.filter(F.col("feed").isNull())).select(
            "file_id"
        )
        current_df = Lookup.of(latest_ids_df).join(
            rows, ["file_id"], "semi", salt_by="sheet_row"
        )
        return current_df.select(*rows.columns)

    return MergedTable(spark, f"{out_dir}/target", merge)


def read_mirror(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the target table maintained by :func:`start_full_refresh`, excluding marker rows."""
    rows = mirror_table(spark, out_dir).read()
    return rows.filter(F.col("feed").isNotNull()).drop(*PATH_KEYS, "modified_at")


def start_full_refresh(
    versions: DataFrame,
    read_rows: TableReader,
    feeds: FeedSet,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Stream file versions and sync the target with the retained records of the current versions.

    Only changed workbooks are cleaned. Their statuses are appended to ``out_dir/files``, where a
    version is marked ``superseded`` if a newer one exists for the same path.
    """
    spark = versions.sparkSession
    target = mirror_table(spark, out_dir)
    statuses = MergedTable(spark, f"{out_dir}/files")
    version_log = PartitionedLog(
        spark, f"{out_dir}/seen", F.pmod(F.hash(*PATH_KEYS), F.lit(PATH_PARTITIONS))
    )
    version_cols = [*PATH_KEYS, *VERSION_ORDER]

    def refresh_batch(batch_df: DataFrame, batch_tag: str) -> None:
        batch_df = materialize(batch_df)
        history_df = version_log.extend(batch_df.select(*version_cols), batch_tag)
        latest_ids_df = Lookup.of(
            get_latest_versions(history_df).select("file_id")
        ).hinted
        latest_df = batch_df.join(latest_ids_df, "file_id", "semi")
        archive = Archive(
            latest_df, within_id_ranges(read_rows(), latest_df), feeds
        ).deduplicated()
        superseded_df = assign_feeds(
            batch_df.join(latest_ids_df, "file_id", "anti"), feeds
        ).select(
            "feed", *version_cols, F.lit("superseded").alias("status"), "read_error"
        )
        status_df = archive.statuses().unionByName(superseded_df)
        statuses.add(status_df.withColumn("cycle", F.lit(batch_tag)), batch_tag)
        records_df = to_named_columns(archive.kept_records(), feeds)
        target.add(
            records_df.unionByName(
                latest_df.select(*version_cols), allowMissingColumns=True
            ),
            batch_tag,
        )

    return start(
        versions.filter(taken_by_any(feeds)), refresh_batch, out_dir, poll_seconds
    )


def latest_items_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the table maintained by :func:`start_item_upserts`."""
    return MergedTable(spark, f"{out_dir}/target", _get_latest_per_key)


def start_item_upserts(
    versions: DataFrame,
    read_rows: TableReader,
    feeds: FeedSet,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Stream file versions and upsert the latest record for each positive item key.

    Records are never deleted, and a late-arriving version does not overwrite a newer one.
    """
    target = latest_items_table(versions.sparkSession, out_dir)

    def upsert_batch(batch_df: DataFrame, batch_tag: str) -> None:
        archive = Archive(batch_df, within_id_ranges(read_rows(), batch_df), feeds)
        latest_df = archive.newest_rows().drop("key_value")
        target.add(
            to_named_columns(sheets.clean_rows(latest_df, feeds), feeds), batch_tag
        )

    return start(
        versions.filter(taken_by_any(feeds)), upsert_batch, out_dir, poll_seconds
    )


def first_rows_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the table maintained by :func:`start_keep_first`."""
    return MergedTable(spark, f"{out_dir}/records", _dedup_with_count)


def start_keep_first(
    rows: DataFrame,
    read_versions: TableReader,
    feeds: FeedSet,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Deduplicate streamed rows by sheet and key, keeping the first record and an ``n_rows`` count.

    Rows that arrive before their version is logged are buffered in a table for a later micro-batch.
    Sheet widths are not validated, because a sheet is never known to be complete.
    """
    target = first_rows_table(rows.sparkSession, out_dir)
    buffer_table = Table(rows.sparkSession, f"{out_dir}/waiting")

    def dedup_batch(batch_df: DataFrame, batch_tag: str) -> None:
        ready_df = _buffer_unmatched_rows(
            batch_df, read_versions(), buffer_table, batch_tag
        )
        feed_lookup = Lookup.of(
            assign_feeds(read_versions().filter(is_readable()), feeds).select(
                *SHEET_KEYS
            )
        )
        feed_rows_df = feed_lookup.join(ready_df, ["file_id"], salt_by="sheet_row")
        data_rows_df = sheets.skip_header_rows(feed_rows_df, feeds)
        keyed_df = sheets.with_item_key(data_rows_df, feeds).withColumn(
            "n_rows", F.lit(1)
        )
        deduped_df = _dedup_with_count(keyed_df, batch_df)
        target.add(
            to_named_columns(sheets.clean_rows(deduped_df, feeds), feeds), batch_tag
        )

    return start(rows, dedup_batch, out_dir, poll_seconds)


def watch_full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all versions and deletions in ``sheet_files``; return the positional feeds' target."""
    out_dir = out_dir or new_scratch_path(spark, "refresh")
    feeds = _start_version_stream(spark, data_dir, start_full_refresh, out_dir)
    return read_mirror(spark, out_dir).select(
        *SHEET_KEYS, "sheet_row", ITEM_KEY_COLUMN, item_values(feeds)
    )


def stream_upsert_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the versions in ``sheet_files`` and return the latest record for each item."""
    out_dir = out_dir or new_scratch_path(spark, "upserts")
    feeds = _start_version_stream(spark, data_dir, start_item_upserts, out_dir)
    items_df = latest_items_table(spark, out_dir).read()
    return items_df.select(
        *SHEET_KEYS, "sheet_row", "modified_at", ITEM_KEY_COLUMN, item_values(feeds)
    )


def stream_keep_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``sheet_rows`` and return the first row for each sheet and key."""
    out_dir = out_dir or new_scratch_path(spark, "first-rows")
    rows = stream_table(spark, data_dir, "sheet_rows")
    read_versions = partial(read_table, spark, data_dir, "sheet_files")
    feeds = read_feeds(spark, data_dir).positional
    start_keep_first(rows, read_versions, feeds, out_dir, None).awaitTermination()
    deduped_df = (
        first_rows_table(spark, out_dir)
        .read()
        .withColumnRenamed("sheet_row", "kept_row")
    )
    return deduped_df.select(
        *SHEET_KEYS,
        ITEM_KEY_COLUMN,
        "kept_row",
        "n_rows",
        "long_description",
        "sugg_sell_price",
    )


def _start_version_stream(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    out_dir: str,
) -> FeedSet:
    feeds = read_feeds(spark, data_dir).positional
    versions = stream_table(spark, data_dir, "sheet_files")
    read_rows = partial(read_table, spark, data_dir, "sheet_rows")
    start_job(versions, read_rows, feeds, out_dir, None).awaitTermination()
    return feeds


def _buffer_unmatched_rows(
    batch_df: DataFrame, versions: DataFrame, buffer_table: Table, batch_tag: str
) -> DataFrame:
    """Buffer rows with no logged version and return the new and buffered rows that have one.

    The buffer state is persisted first, so a replayed batch buffers and releases the same rows.
    """
    if not buffer_table.has(batch_tag):
        version_lookup = Lookup.of(
            versions.select("file_id", F.lit(True).alias("is_due"))
        )
        pending_df = version_lookup.join(
            batch_df, ["file_id"], "anti", salt_by="sheet_row"
        )
        if buffer_table.exists():
            pending_df = pending_df.unionByName(
                buffer_table.read().filter(F.isnull("is_due")).drop("is_due")
            )
        buffer_table.replace(
            version_lookup.join(pending_df, ["file_id"], "left", salt_by="sheet_row"),
            batch_tag,
        )
    buffered_df = buffer_table.read()
    unmatched_lookup = Lookup.of(
        buffered_df.filter(F.isnull("is_due")).select("file_id").distinct()
    )
    matched_df = unmatched_lookup.join(
        batch_df, ["file_id"], "anti", salt_by="sheet_row"
    )
    return matched_df.unionByName(buffered_df.filter("is_due").drop("is_due"))


def _get_latest_per_key(rows: DataFrame) -> DataFrame:
    """Return the latest record for each feed and item key.

    A micro-batch writes each key only once, so sorting input splits before the shuffle gains nothing.
    """
    return keep_first(
        rows.repartition("feed", ITEM_KEY_COLUMN),
        ["feed", ITEM_KEY_COLUMN],
        [*latest_first_order(), "sheet_row"],
    )


def _dedup_with_count(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Deduplicate by sheet and key, keeping the lowest ``sheet_row`` and summing ``n_rows``.

    Most keys are unique, and their rows skip the shuffle unless ``scan`` has too few input splits.
    """
    key_cols = [*SHEET_KEYS, ITEM_KEY_COLUMN]
    unique_df, candidates_df = split_duplicate_candidates(rows, key_cols)
    value_cols_sql = ", ".join(
        f"`{name}`" for name in rows.columns if name not in (*key_cols, "n_rows")
    )
    aggregated_df = candidates_df.groupBy(*key_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min_by(F.expr(f"struct({value_cols_sql})"), "sheet_row").alias("first"),
    )
    deduped_df = aggregated_df.select(*key_cols, "n_rows", "first.*")
    return deduped_df.unionByName(
        unique_df if scan is None else ensure_parallelism(unique_df, scan)
    )
