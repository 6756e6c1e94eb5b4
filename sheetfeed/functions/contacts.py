"""Format phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.text import strip

TEN_DIGITS_PATTERN = r"\A(?:\P{Nd}*+\p{Nd}){10}\P{Nd}*+\z"


def has_ten_digits(text: Column) -> Column:
    """Check whether the text contains exactly ten decimal digits, in any Unicode script."""
    return text.rlike(TEN_DIGITS_PATTERN)


def format_phone(text: Column) -> Column:
    """Format text with exactly ten digits as ``(AAA) BBB-CCCC``; other text is unchanged."""
    digits = F.regexp_replace(text, r"\P{Nd}+", "")
    formatted = F.regexp_replace(digits, r"\A(...)(...)", "($1) $2-")
    return F.when(has_ten_digits(text), formatted).otherwise(text)


def format_email(text: Column) -> Column:
    """Strip and lowercase an email address without validating it."""
    return F.lower(strip(text))


def trim_email(text: Column) -> Column:
    """Strip an email address, preserving its case."""
    return strip(text)
