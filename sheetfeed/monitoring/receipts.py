"""Monitoring reports over ``load_receipts``. Duplicate receipts in the log are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.receipts import (
    is_batch_success,
    parse_import_receipt,
    parse_purge_receipt,
    is_xml_success,
)
from sheetfeed.operators.audit import with_upload_progress
from sheetfeed.operators.files import assign_feeds
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import (
    keep_first,
    with_running_totals,
    with_range_blocks,
)
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.sources.archive import get_latest_versions
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table

SENT_ORDER = ["sent_at", "receipt_id"]


def is_request_kind(*kinds: str) -> Column:
    return F.col("request_kind").isin(*kinds)


def with_outcomes(receipts: DataFrame) -> DataFrame:
    """Parse ``response`` into ``ok``, ``n_added``, ``n_deleted`` and ``error_text``, then drop it.

    Reports deduplicate after this step to avoid shuffling response bodies.
    """
    status = F.col("status_code")
    response = F.col("response")
    import_result = F.when(
        is_request_kind("import"), parse_import_receipt(status, response)
    )
    purge_result = F.when(
        is_request_kind("purge"), parse_purge_receipt(status, response)
    )
    outcome_columns = {
        "ok": F.when(is_request_kind("batch"), is_batch_success(status)).otherwise(
            is_xml_success(status, response)
        ),
        "n_added": import_result["n_added"],
        "error_text": import_result["error_text"],
        "n_deleted": purge_result["n_deleted"],
    }
    return receipts.withColumns(outcome_columns).drop("response")


def compute_batch_progress(outcomes: DataFrame) -> DataFrame:
    """Return each batch's state from its latest receipt, with the cumulative records uploaded."""
    upload_keys = ["cycle_id", "file_id"]
    batches = outcomes.filter(is_request_kind("batch")).dropna(
        subset=["file_id", "batch_no"]
    )
    latest = keep_first(
        batches, [*upload_keys, "batch_no"], [F.desc(name) for name in SENT_ORDER]
    )
    first_failures = Lookup.of(
        latest.filter("NOT ok")
        .groupBy(*upload_keys)
        .agg(F.min("batch_no").alias("stop"))
    )
    state = (
        F.when(F.col("batch_no") == F.col("stop"), "failed")
        .when(F.col("batch_no") > F.col("stop"), "skipped")
        .otherwise("uploaded")
    )
    states = first_failures.join(
        latest, upload_keys, "left", salt_by="batch_no"
    ).withColumn("batch_state", state)
    progress = with_upload_progress(
        states, upload_keys, F.col("batch_state") == "uploaded"
    )
    return progress.select(
        *upload_keys, "batch_no", "batch_state", "uploaded", "total_records"
    )


def classify_cycles(outcomes: DataFrame) -> DataFrame:
    """Label each cycle ``no_purge``, ``skipped``, ``left_empty``, ``partial`` or ``complete``."""
    requests = outcomes.filter(is_request_kind("purge", "import")).select(
        *SENT_ORDER, "feed", "cycle_id", "request_kind", "ok", "n_added", "n_deleted"
    )
    ok = F.col("ok")
    is_purge = is_request_kind("purge")
    is_import = is_request_kind("import")
    outcome = (
        F.when(~F.bool_or(is_purge), "no_purge")
        .when(~F.bool_or(is_purge & ok), "skipped")
        .when(~F.bool_or(is_import & ok), "left_empty")
        .when(F.bool_or(is_import & ~ok), "partial")
        .otherwise("complete")
    )
    return (
        requests.distinct()
        .groupBy("feed", "cycle_id")
        .agg(
            outcome.alias("outcome"),
            F.count_if(is_import).alias("n_imports"),
            F.count_if(is_import & ~ok).alias("n_failed"),
            F.try_sum(F.coalesce("n_deleted", F.lit(0))).alias("n_deleted"),
            F.try_sum(F.coalesce("n_added", F.lit(0))).alias("n_added"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
        )
    )


def reconcile_imports(sheets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reconcile sent and added counts for the latest import of each ``(feed, file_id)``."""
    attempts = outcomes.filter(is_request_kind("import")).select(
        *SHEET_KEYS,
        F.struct(*SENT_ORDER, "ok", "n_records", "n_added").alias("attempt"),
    )
    attempts_per_sheet = (
        attempts.distinct()
        .groupBy(*SHEET_KEYS)
        .agg(F.count("*").alias("n_attempts"), F.max("attempt").alias("last"))
    )
    n_sent = F.col("last.n_records")
    n_added = F.col("last.n_added")
    verdict = (
        F.when(F.col("last").isNull(), "never_sent")
        .when(~F.col("last.ok"), "failed")
        .when(n_sent != n_added, "mismatch")
        .when(n_sent == n_added, "match")
        .otherwise("unknown")
    )
    return sheets.join(attempts_per_sheet, SHEET_KEYS, "left").select(
        *SHEET_KEYS,
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        n_sent.alias("n_sent"),
        n_added.alias("n_added"),
        verdict.alias("verdict"),
    )


def find_failure_spans(requests: DataFrame) -> DataFrame:
    """Return each feed's spans of consecutive failed requests, with their recovery times."""
    ok, sent_at = F.col("ok"), F.col("sent_at")
    deduplicated = requests.select("feed", *SENT_ORDER, "ok").distinct()
    blocked = with_range_blocks(deduplicated, ["feed"], SENT_ORDER)
    running_counts = with_running_totals(
        blocked, ["feed"], blocked.block, SENT_ORDER, successes=ok.cast("int")
    )
    # Gaps and islands: consecutive failures and the next success share a count of prior successes.
    spans = running_counts.groupBy("feed", F.col("successes") - ok.cast("int")).agg(
        F.min(F.struct(*SENT_ORDER)).alias("first"),
        F.max(F.when(~ok, sent_at)).alias("last_failed_at"),
        F.count_if(~ok).alias("n_failures"),
        F.max(F.when(ok, sent_at)).alias("recovered_at"),
    )
    return spans.filter(F.col("n_failures") > 0).select(
        "feed",
        F.col("first.receipt_id").alias("first_receipt_id"),
        F.col("first.sent_at").alias("started_at"),
        "last_failed_at",
        "n_failures",
        "recovered_at",
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_outcomes(read_table(spark, data_dir, "load_receipts"))


def parse_import_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success flag, added record count and error text of each import."""
    imports = read_outcomes(spark, data_dir).filter(is_request_kind("import"))
    return imports.select("receipt_id", "ok", "n_added", "error_text").distinct()


def parse_purge_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success flag and deleted record count of each purge."""
    purges = read_outcomes(spark, data_dir).filter(is_request_kind("purge"))
    return purges.select("receipt_id", "feed", "cycle_id", "ok", "n_deleted").distinct()


def upload_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of each logged upload up to its first failed batch."""
    return compute_batch_progress(read_outcomes(spark, data_dir))


def cycle_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reload cycle's outcome, mainly to detect purges with no successful import."""
    return classify_cycles(read_outcomes(spark, data_dir))


def reconcile_import_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each current workbook's latest import added as many records as were sent."""
    current_files = get_latest_versions(
        read_table(spark, data_dir, "sheet_files")
    ).filter("NOT is_removal")
    sheets = assign_feeds(current_files, read_feeds(spark, data_dir).positional)
    return reconcile_imports(sheets, read_outcomes(spark, data_dir))


def purge_outage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which consecutive purge failures left a feed's target stale."""
    return find_failure_spans(
        read_outcomes(spark, data_dir).filter(is_request_kind("purge"))
    )
