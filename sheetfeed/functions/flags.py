"""Normalize yes/no cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only values accepted by strict coercion (case-sensitive).
STRICT_TRUE_VALUES = ("Y", "Yes", "TRUE", "True")
STRICT_FALSE_VALUES = ("N", "No", "FALSE", "False")
# Values recognized by the checkbox rule, after uppercasing.
CHECKBOX_TRUE_VALUES = ("Y", "YES", "TRUE", "1")
CHECKBOX_FALSE_VALUES = ("N", "NO", "FALSE", "0")


def map_checkbox_strict(text: Column) -> Column:
    """Map the strict true/false values to ``Y`` or ``N``, and anything else to null."""
    return F.when(text.isin(*STRICT_TRUE_VALUES), "Y").when(
        text.isin(*STRICT_FALSE_VALUES), "N"
    )


def format_checkbox(text: Column) -> Column:
    """Map recognized values to ``Y`` or ``N``, ignoring case; other text is only uppercased."""
    upper = F.upper(text)
    return (
        F.when(upper.isin(*CHECKBOX_TRUE_VALUES), "Y")
        .when(upper.isin(*CHECKBOX_FALSE_VALUES), "N")
        .otherwise(upper)
    )
