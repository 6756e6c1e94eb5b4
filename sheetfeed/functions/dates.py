"""Parse and format spreadsheet serial dates and date strings, ignoring the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import evaluate_once

# A serial date counts days since this epoch. The limit is exclusive and falls in the year 2192.
SERIAL_EPOCH = "1899-12-30"
SERIAL_LIMIT = 106752
# Inclusive range of valid years for date strings.
FIRST_YEAR, LAST_YEAR = 1678, 2261
SECONDS_PER_DAY = 86400

SERIAL_PATTERN = r"\A(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
ISO_DATE_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_serial(text: Column) -> Column:
    """Parse digits with at most one dot as a day count; null if malformed or out of range."""
    days = text.try_cast("double")
    return F.when(text.rlike(SERIAL_PATTERN) & (days < SERIAL_LIMIT), days)


def format_date(text: Column) -> Column:
    """Format a serial date as ``yyyy-MM-dd``, dropping the time of day; other text is unchanged."""
    day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), parse_serial(text).cast("int"))
    return F.coalesce(day.cast("string"), text)


def coerce_timestamp(text: Column) -> Column:
    """Parse a serial date, ISO date with optional time, or ``M/d/yyyy`` as ``timestamp_ntz``.

    Any other text returns null.
    """
    seconds = F.floor(parse_serial(text) * SECONDS_PER_DAY + 0.5)
    serial_timestamp = F.lit(SERIAL_EPOCH).cast("timestamp_ntz") + seconds.cast(
        "interval second"
    )
    iso = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(US_DATE_PATTERN), F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")
    )
    return F.coalesce(serial_timestamp, evaluate_once(iso, _parse_iso))


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd`` at midnight."""
    return F.replace(timestamp.cast("string"), F.lit(" 00:00:00"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _parse_iso(iso: Column) -> Column:
    in_range = F.substring(iso, 1, 4).between(str(FIRST_YEAR), str(LAST_YEAR))
    return F.when(in_range, iso.try_cast("timestamp_ntz"))
