"""Streaming jobs that ingest workbooks directly from the landing folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfeed.functions.expressions import sha256_digest, set_digest
from sheetfeed.jobs.feeds import run_feeds
from sheetfeed.operators.files import assign_feeds, takes
from sheetfeed.operators.headers import to_label_lists
from sheetfeed.plans.spec import FeedSet, FeedSpec
from sheetfeed.sinks.table import Table
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.folder import scan_folder
from sheetfeed.sources.intake import WorkbookIntake
from sheetfeed.sources.tables import stream_table
from sheetfeed.streaming.triggers import POLL_SECONDS, MergedTable, start
from sheetfeed.workspace import new_scratch_path

log = logging.getLogger(__name__)


def start_new_files(
    files_df: DataFrame,
    spec: FeedSpec,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Append each new workbook of a header-driven feed to ``out_dir/target`` exactly once.

    ``files_df`` streams a table of files; use :func:`start_folder_refresh` to watch a directory.
    Each file's status is appended to ``out_dir/files``.
    """
    spark = files_df.sparkSession
    target, statuses = (
        MergedTable(spark, f"{out_dir}/{name}") for name in ("target", "files")
    )

    def load_batch(batch_df: DataFrame, batch_tag: str) -> None:
        intake = WorkbookIntake(batch_df, FeedSet([spec]))
        statuses.add(intake.statuses(), batch_tag)
        target.add(intake.labelled_records(), batch_tag)

    return start(files_df.filter(takes(spec)), load_batch, out_dir, poll_seconds)


def start_folder_refresh(
    spark: SparkSession,
    folder: str,
    feeds: FeedSet,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
    **options: object,
) -> StreamingQuery:
    """Rerun a feed whenever one of its workbooks is added, modified or deleted.

    The file source detects neither modifications nor deletions, so a rate source drives polling.
    Reloads overwrite the whole target; otherwise rows without a positive key would accumulate. An
    ``append`` feed ingests each path once. A failed feed or listing is retried on the next trigger.
    ``options`` are passed to ``run_feeds``.
    """
    loaded_digests: dict[str, list[int] | None] = dict.fromkeys(feeds.names, [])

    def refresh_changed_feeds(_batch_df: DataFrame, _batch_tag: str) -> None:
        try:
            files_df = scan_folder(spark, folder, feeds)
            digests = _compute_listing_digests(files_df, feeds)
        except Exception:
            log.exception("cannot list %s", folder)
            return
        if changed_feeds := FeedSet(
            spec
            for spec in feeds
            if digests.get(spec.name) != loaded_digests[spec.name]
        ):
            runs = run_feeds(
                spark, files_df, changed_feeds, out_dir, purge_all=True, **options
            )
            loaded_digests.update(
                {run.feed: digests.get(run.feed) for run in runs if run.error is None}
            )

    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return start(rate_stream, refresh_changed_feeds, out_dir, poll_seconds)


def watch_new_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``workbook_files`` into the header-driven feed's target table and return it."""
    out_dir = out_dir or new_scratch_path(spark, "watch")
    files_df = stream_table(spark, data_dir, "workbook_files")
    start_new_files(
        files_df, read_feeds(spark, data_dir)["west"], out_dir, None
    ).awaitTermination()
    return to_label_lists(Table(spark, f"{out_dir}/target").read())


def _compute_listing_digests(
    files_df: DataFrame, feeds: FeedSet
) -> dict[str, list[int]]:
    """Return a digest of each non-empty feed's file listing, for change detection."""
    digest_expr = set_digest(
        sha256_digest(F.struct("file_id", F.unix_micros("modified_at"), "n_bytes"))
    )
    return dict(
        assign_feeds(files_df, feeds).groupBy("feed").agg(digest_expr).collect()
    )
