"""Parse responses from the hosted service.

Bodies are matched as text, because truncated XML and error pages are common and must not fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Success indicators for JSON batches and XML requests.
BATCH_OK_STATUS = 200
XML_OK_STATUSES = (200, 201)
XML_SUCCESS_MARKER = "<errcode>0</errcode>"


def is_batch_success(status: Column) -> Column:
    """Check whether a JSON batch was accepted; never null."""
    return status.eqNullSafe(BATCH_OK_STATUS)


def is_xml_success(status: Column, response: Column) -> Column:
    """Check whether both status and body report a successful purge or import; never null."""
    return F.coalesce(
        status.isin(*XML_OK_STATUSES) & response.contains(XML_SUCCESS_MARKER),
        F.lit(False),
    )


def parse_import_receipt(status: Column, response: Column) -> Column:
    """Parse an import response into ``struct<ok, n_added, error_text>``.

    ``error_text`` is set only when the HTTP status is OK but the body reports a failure.
    """
    ok = is_xml_success(status, response)
    error_text = F.get(
        F.regexp_extract_all(response, F.lit("<errtext>([^\n]*?)</errtext>")), 0
    )
    return F.struct(
        ok.alias("ok"),
        F.when(ok, _extract_count(response, "num_recs_added")).alias("n_added"),
        F.when(status.isin(*XML_OK_STATUSES) & ~ok, error_text).alias("error_text"),
    )


def parse_purge_receipt(status: Column, response: Column) -> Column:
    """Parse a purge response into ``struct<ok, n_deleted>``. A missing count is not a failure."""
    ok = is_xml_success(status, response)
    n_deleted = F.when(ok, _extract_count(response, "num_records_deleted"))
    return F.struct(ok.alias("ok"), n_deleted.alias("n_deleted"))


def _extract_count(response: Column, tag: str) -> Column:
    return F.regexp_extract(response, f"<{tag}>([0-9]+)</{tag}>", 1).try_cast("bigint")
