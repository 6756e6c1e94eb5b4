"""Normalize the identifiers used to match vendors and products across feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.text import strip

MIN_PART_KEY_LENGTH = 6

# Legal entity suffixes, which appear inconsistently in company names.
LEGAL_FORMS = (
    "AG",
    "CO",
    "COMPANY",
    "CORP",
    "CORPORATION",
    "GMBH",
    "INC",
    "INCORPORATED",
    "LIMITED",
    "LLC",
    "LLP",
    "LP",
    "LTD",
    "PLC",
    "SA",
)


def numeric_code(text: Column) -> Column:
    """Remove leading zeros, which some feeds omit, from a code of ASCII digits.

    All-zero and non-numeric codes return null.
    """
    return F.get(F.regexp_extract_all(strip(text), F.lit(r"\A0*+([0-9]++)\z")), 0)


def part_key(text: Column) -> Column:
    """Normalize a part number to its uppercased ASCII letters and digits.

    Short keys and keys without a digit are placeholders such as ``TBD``, and return null.
    """
    key = F.regexp_replace(text, "[^A-Za-z0-9]+", "")
    return F.upper(
        F.regexp_substr(key, F.lit(rf"\A(?=.*[0-9]).{{{MIN_PART_KEY_LENGTH},}}"))
    )


def company_key(name: Column) -> Column:
    """Uppercase a company name and remove spaces, punctuation and legal suffixes; null if empty."""
    words = F.regexp_extract_all(
        F.replace(F.upper(name), F.lit(".")), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )
    base_name = F.regexp_replace(
        F.array_join(words, " "), rf"(?: (?:{'|'.join(LEGAL_FORMS)}))+\z", ""
    )
    return F.nullif(F.replace(base_name, F.lit(" ")), F.lit(""))
