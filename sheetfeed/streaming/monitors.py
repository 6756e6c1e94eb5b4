"""Streaming jobs that update monitoring tables from the request log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetfeed.functions.dates import utc_date
from sheetfeed.monitoring.receipts import is_request_kind, with_outcomes
from sheetfeed.operators.files import assign_feeds
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import FeedSet
from sheetfeed.sources.archive import is_readable
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import stream_table
from sheetfeed.streaming.triggers import (
    POLL_SECONDS,
    MergedTable,
    PartitionedLog,
    start,
)
from sheetfeed.workspace import materialize, new_scratch_path

WINDOW_DURATION = "5 minutes"
WINDOW_KEYS = ["feed", "request_kind", "window_start"]
# Version and import events are partitioned by file ID range.
FILES_PER_PARTITION, MAX_PARTITIONS = 4096, 1024


def receipt_windows_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the table maintained by :func:`start_receipt_windows`.

    Counts only increase, so the row with the highest count is the latest.
    """
    keep_latest = partial(keep_first, keys=WINDOW_KEYS, order=[F.desc("n_requests")])
    return MergedTable(spark, f"{out_dir}/windows", keep_latest)


def start_receipt_windows(
    receipts: DataFrame, out_dir: str, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Count requests, failures and accepted records per feed, request kind and ``sent_at`` window.

    Each receipt is counted exactly once, however late it arrives. Streaming state would have to
    retain every ID indefinitely, so receipts are stored in a table partitioned by day, and each
    micro-batch recomputes only the affected windows.
    """
    spark = receipts.sparkSession
    receipt_log = PartitionedLog(
        spark, f"{out_dir}/seen", utc_date(F.col("window_start"))
    )
    windows_table = receipt_windows_table(spark, out_dir)
    window_start = F.window("sent_at", WINDOW_DURATION)["start"].alias("window_start")
    outcomes_df = with_outcomes(receipts).select(
        "receipt_id", "feed", "request_kind", window_start, "n_records", "ok"
    )

    def recompute_windows(batch_df: DataFrame, batch_tag: str) -> None:
        batch_df = materialize(batch_df)
        affected_windows = Lookup.of(batch_df.select(*WINDOW_KEYS).distinct())
        history_df = affected_windows.join(
            receipt_log.extend(batch_df, batch_tag),
            WINDOW_KEYS,
            "semi",
            salt_by="receipt_id",
        )
        counts_df = (
            history_df.distinct()
            .groupBy(*WINDOW_KEYS)
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(~F.col("ok")).alias("n_failed"),
                F.expr("coalesce(sum(n_records) FILTER (WHERE ok), 0) AS n_records_ok"),
            )
        )
        windows_table.add(counts_df, batch_tag)

    return start(outcomes_df, recompute_windows, out_dir, poll_seconds)


def load_delays_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Return the table maintained by :func:`start_time_to_load`, which keeps the earliest import."""
    keep_earliest = partial(
        keep_first, keys=SHEET_KEYS, order=[F.asc_nulls_last("imported_at")]
    )
    return MergedTable(spark, f"{out_dir}/delays", keep_earliest)


def start_time_to_load(
    versions: DataFrame,
    receipts: DataFrame,
    feeds: FeedSet,
    out_dir: str,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Match each streamed file version to its first successful import in the receipt stream.

    Either side may arrive arbitrarily late. A stream-stream join would need unbounded state, so
    events are stored in a table, and each micro-batch recomputes only the affected files.
    """
    spark = versions.sparkSession
    partition_expr = F.pmod(
        F.floor(F.col("file_id") / FILES_PER_PARTITION), F.lit(MAX_PARTITIONS)
    )
    event_log = PartitionedLog(spark, f"{out_dir}/seen", partition_expr)
    delays_table = load_delays_table(spark, out_dir)
    feed_versions_df = assign_feeds(versions.filter(is_readable()), feeds).select(
        *SHEET_KEYS, "modified_at"
    )
    imports_df = (
        with_outcomes(receipts.dropna(subset="file_id"))
        .filter(is_request_kind("import"))
        .filter("ok")
    )
    events_df = feed_versions_df.unionByName(
        imports_df.select(*SHEET_KEYS, "sent_at"), allowMissingColumns=True
    )

    def update_delays(batch_df: DataFrame, batch_tag: str) -> None:
        batch_df = materialize(batch_df)
        delays_table.add(
            _find_first_imports(event_log.extend(batch_df, batch_tag), batch_df),
            batch_tag,
        )

    return start(events_df, update_delays, out_dir, poll_seconds)


def stream_receipt_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``load_receipts`` and return request and failure counts per five-minute window."""
    out_dir = out_dir or new_scratch_path(spark, "windows")
    receipts = stream_table(spark, data_dir, "load_receipts")
    start_receipt_windows(receipts, out_dir, None).awaitTermination()
    return receipt_windows_table(spark, out_dir).read()


def stream_time_to_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ``sheet_files`` and ``load_receipts`` and return each file version's load latency."""
    out_dir = out_dir or new_scratch_path(spark, "delays")
    versions = stream_table(spark, data_dir, "sheet_files")
    receipts = stream_table(spark, data_dir, "load_receipts")
    feeds = read_feeds(spark, data_dir).positional
    start_time_to_load(versions, receipts, feeds, out_dir, None).awaitTermination()
    return load_delays_table(spark, out_dir).read()


def _find_first_imports(events_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute ``imported_at`` and ``delay_seconds`` for the logged file versions in the batch."""
    modified_at = F.col("modified_at")
    sent_at = F.col("sent_at")
    versions_df = events_df.filter(modified_at.isNotNull()).drop("sent_at").distinct()
    version_lookup = Lookup.of(
        versions_df.join(batch_df.select(*SHEET_KEYS).distinct(), SHEET_KEYS, "semi")
    )
    matched_df = version_lookup.join(
        events_df.drop("modified_at"), SHEET_KEYS, salt_by="sent_at"
    )
    imports_df = matched_df.filter(sent_at >= modified_at)
    delay_micros = F.unix_micros(F.min(sent_at)) - F.unix_micros(F.min(modified_at))
    return (
        imports_df.unionByName(version_lookup.rows, allowMissingColumns=True)
        .groupBy(*SHEET_KEYS)
        .agg(
            F.min(sent_at).alias("imported_at"),
            F.call_function("div", delay_micros, F.lit(10**6)).alias("delay_seconds"),
        )
    )
