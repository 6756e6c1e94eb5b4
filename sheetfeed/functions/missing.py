"""Detect and normalize missing cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that spreadsheet and CSV tools write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or a missing-value token (case- and whitespace-sensitive)."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def missing_to_null(cell: Column) -> Column:
    """Replace a missing value with null."""
    return F.when(~is_missing(cell), cell)


def missing_to_blank(cell: Column) -> Column:
    """Replace a missing value with ``''``."""
    return F.when(is_missing(cell), "").otherwise(cell)
