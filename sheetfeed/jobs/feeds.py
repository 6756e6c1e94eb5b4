"""End-to-end feed runs, from workbooks to the target table or the hosted service."""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.jobs.remote import send_intake
from sheetfeed.jobs.staging import FileSource, as_file_table, stage_workbooks
from sheetfeed.operators.columns import item_values
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.payloads import Envelope, json_batches
from sheetfeed.operators.sheets import BATCH_SIZE, SHEET_KEYS, kept_records
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, FeedSet, FeedSpec
from sheetfeed.sinks import target as targets
from sheetfeed.sinks.delivery import PAUSE_SECONDS, deliver_batches
from sheetfeed.sinks.senders import Sender, dry_run
from sheetfeed.sinks.table import PayloadTable, Table, publish
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.intake import WorkbookIntake
from sheetfeed.sources.tables import create_literal_table, read_table
from sheetfeed.threads import side_by_side
from sheetfeed.workspace import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "feed string, n_files bigint, n_failed bigint, n_read bigint, n_removed bigint, "
    "n_loaded bigint, n_purged bigint, n_target bigint, error string"
)


@dataclass(frozen=True)
class FeedRun:
    """Metrics of one feed run. If the run raised, only ``feed`` and ``error`` are set."""

    feed: str
    n_files: int | None = None
    n_failed: int | None = None
    n_read: int | None = None
    n_removed: int | None = None
    n_loaded: int | None = None
    n_purged: int | None = None
    n_target: int | None = None
    error: str | None = None


def run_feed(
    files: FileSource,
    spec: FeedSpec,
    target: Table,
    out_dir: str,
    *,
    purge_all: bool = False,
    allow_empty: bool = False,
    send: Sender | None = None,
    envelope: Envelope | None = None,
    pause: float = PAUSE_SECONDS,
) -> FeedRun:
    """Run a feed once into ``target``, and write each file's status to ``out_dir/files``.

    A ``reload`` feed purges its rows with a positive key (all its rows with ``purge_all``) and
    inserts the new records in the same step. Without a valid workbook it changes nothing, unless
    ``allow_empty`` is set. An ``append`` feed adds the workbooks not yet in the target. With
    ``send``, a header-driven feed also uploads its records, once per workbook. With both ``send``
    and ``envelope``, a positional feed also loads its table in the hosted service.

    An ``append`` feed does not reopen, stage or count workbooks that are already loaded and
    uploaded. The exception is a feed that sends imports, since those resume from their receipts.
    """
    feeds = FeedSet([spec])
    files = as_file_table(target.spark, files, feeds)
    should_upload = bool(send) and not spec.is_positional
    should_import = bool(send and envelope) and spec.is_positional
    uploaded = Table(target.spark, f"{out_dir}/uploaded")
    if spec.load_mode == "append" and not should_import:
        files = _find_pending_files(
            files, spec, target, uploaded if should_upload else None
        )
    intake, counts = stage_workbooks(target.spark, files, feeds, out_dir)
    sheet_rows = intake.data_rows() if spec.is_positional else intake.labelled_records()

    def to_target_rows(rows: DataFrame) -> DataFrame:
        records = kept_records(rows, feeds) if spec.is_positional else rows
        return targets.target_rows(records.drop("file_name"), feeds)

    n_purged, n_target, error = 0, None, None
    if spec.load_mode == "append":
        targets.append_records(
            target, to_target_rows(targets.not_yet_loaded(sheet_rows, target))
        )
    elif allow_empty or counts["n_files"] > counts["n_failed"]:
        purge_condition = F.col("feed") == spec.name
        if spec.is_positional and not purge_all:
            purge_condition &= targets.has_positive_key()
        n_purged, n_retained = targets.full_refresh(
            target, to_target_rows(sheet_rows), purge_condition
        )
        n_target = n_retained + counts["n_loaded"]
    if n_target is None:
        n_target = target.read().count() if target.exists() else 0

    if should_upload:
        n_incomplete = _upload_new_workbooks(intake, send, uploaded, out_dir, pause)
        error = (
            f"the upload of {n_incomplete} workbooks stopped early"
            if n_incomplete
            else None
        )
    elif should_import:
        requests = send_intake(intake, send, out_dir, envelope, pause=pause)
        n_rejected = requests.filter("sent AND NOT accepted").count()
        error = (
            f"the hosted service refused {n_rejected} requests" if n_rejected else None
        )

    run = FeedRun(
        spec.name, **counts, n_purged=n_purged, n_target=n_target, error=error
    )
    log.info("%s", run)
    return run


def upload_feed(
    spark: SparkSession,
    files: FileSource,
    spec: FeedSpec,
    send: Sender,
    out_dir: str,
    pause: float = PAUSE_SECONDS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Send a header-driven feed's workbooks as JSON batches, and return the receipts.

    Writes ``staging``, ``files``, ``payloads`` and ``receipts`` under ``out_dir``. A rerun with
    the same directory sends only the batches that have not been accepted yet.
    """
    intake, _ = stage_workbooks(spark, files, FeedSet([spec]), out_dir)
    return _upload_records(intake.numbered_records(), send, out_dir, pause, batch_size)


def run_feeds(
    spark: SparkSession,
    files: FileSource,
    feeds: FeedSet,
    out_dir: str,
    target_of: Callable[[FeedSpec], Table] | None = None,
    **options: object,
) -> list[FeedRun]:
    """Run the feeds concurrently, each in ``out_dir/<feed>``, isolating failures per feed.

    The result is also published as ``out_dir/report``. Targets default to ``out_dir/<feed>/target``
    unless ``target_of`` is given, and ``options`` are passed to :func:`run_feed`.
    """

    def run_isolated(spec: FeedSpec) -> FeedRun:
        feed_dir = f"{out_dir}/{spec.name}"
        try:
            target = (
                target_of(spec) if target_of else Table(spark, f"{feed_dir}/target")
            )
            with scratch_scope():
                return run_feed(files, spec, target, feed_dir, **options)
        except Exception as error:
            log.exception("feed %s failed", spec.name)
            return FeedRun(spec.name, error=f"{type(error).__name__}: {error}")

    runs = side_by_side(spark, *(partial(run_isolated, spec) for spec in feeds))
    _publish_run_report(spark, runs, out_dir)
    return runs


def north_feed_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload and return the north target. Its 105 columns are formatted before deduplication."""
    return reload_hosted_feed(spark, data_dir, "north", out_dir)


def east_feed_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload and return the east target. Loads 87 of 88 columns; deduplicates on unrounded keys."""
    return reload_hosted_feed(spark, data_dir, "east", out_dir)


def south_feed_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload and return the south target. Unparseable dates, numbers and flags are blanked."""
    return reload_hosted_feed(spark, data_dir, "south", out_dir)


def reload_hosted_feed(
    spark: SparkSession, data_dir: str, feed: str, out_dir: str | None = None
) -> DataFrame:
    """Reload a copy of the feed's ``hosted_records`` from ``workbook_files``, and return it."""
    out_dir = out_dir or new_scratch_path(spark, f"reload-{feed}")
    feeds = read_feeds(spark, data_dir).only(feed)
    target = _seed_target_table(spark, data_dir, feeds[feed], f"{out_dir}/target")
    run = run_feed(
        read_table(spark, data_dir, "workbook_files"), feeds[feed], target, out_dir
    )
    _publish_run_report(spark, [run], out_dir)
    return target.read().select(
        "origin", "origin_id", "sheet_row", ITEM_KEY_COLUMN, item_values(feeds)
    )


def west_feed_upload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the header-driven feed's upload of ``workbook_files`` and return the JSON batches."""
    out_dir = out_dir or new_scratch_path(spark, "upload-west")
    files = read_table(spark, data_dir, "workbook_files")
    upload_feed(
        spark, files, read_feeds(spark, data_dir)["west"], dry_run, out_dir, pause=0
    )
    return PayloadTable(spark, f"{out_dir}/payloads").read().drop("feed")


def run_all_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every feed and return its rows read, dropped, purged and loaded; uploads are dry runs."""
    out_dir = out_dir or new_scratch_path(spark, "feeds")
    run_feeds(
        spark,
        read_table(spark, data_dir, "workbook_files"),
        read_feeds(spark, data_dir),
        out_dir,
        lambda spec: _seed_target_table(
            spark, data_dir, spec, f"{out_dir}/{spec.name}/target"
        ),
        send=dry_run,
        pause=0,
    )
    return Table(spark, f"{out_dir}/report").read().drop("error")


def _seed_target_table(
    spark: SparkSession, data_dir: str, spec: FeedSpec, path: str
) -> Table:
    """Return a target seeded with the feed's hosted records, or empty for a header-driven feed."""
    if not spec.is_positional:
        return Table(spark, path)
    hosted = read_table(spark, data_dir, "hosted_records").filter(
        F.col("feed") == spec.name
    )
    column_names = [*targets.RECORD_COLUMNS, *(column.name for column in spec.loaded)]
    projected = hosted.selectExpr(*[f"`{name}`" for name in column_names])
    return Table(spark, path, initial=targets.hosted_rows(projected, FeedSet([spec])))


def _find_pending_files(
    files: DataFrame, spec: FeedSpec, target: Table, uploaded: Table | None
) -> DataFrame:
    """Return the files missing from the target or, if given, from the ``uploaded`` table."""
    if not target.exists() or (uploaded and not uploaded.exists()):
        return files
    processed = targets.loaded_files(target).filter(F.col("feed") == spec.name)
    if uploaded:
        processed = processed.join(uploaded.read().hint("merge"), SHEET_KEYS, "semi")
    return files.join(Lookup.of(processed.select("file_id")).hinted, "file_id", "anti")


def _upload_new_workbooks(
    intake: WorkbookIntake, send: Sender, uploaded: Table, out_dir: str, pause: float
) -> int:
    """Upload the workbooks that never went through whole; return how many stopped early."""
    records = intake.numbered_records()
    if uploaded.exists():
        records = Lookup.of(uploaded.read()).join(
            records, SHEET_KEYS, "anti", salt_by="sheet_row"
        )
    receipts = _upload_records(records, send, out_dir, pause)
    files = receipts.groupBy(*SHEET_KEYS).agg(F.bool_and("accepted").alias("is_whole"))
    uploaded.append(files.filter("is_whole").select(*SHEET_KEYS))
    return files.filter("NOT is_whole").count()


def _upload_records(
    records: DataFrame,
    send: Sender,
    out_dir: str,
    pause: float,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    payloads = publish(
        json_batches(records, batch_size), f"{out_dir}/payloads", PayloadTable
    )
    receipts = Table(records.sparkSession, f"{out_dir}/receipts")
    return deliver_batches(payloads, send, receipts, pause)


def _publish_run_report(spark: SparkSession, runs: list[FeedRun], out_dir: str) -> None:
    publish(
        create_literal_table(spark, map(astuple, runs), RUN_SCHEMA), f"{out_dir}/report"
    )
