"""The coercions and format rules available to feed specs, and helpers that apply them to a cell."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions import contacts, dates, flags, numbers, text
from sheetfeed.functions.expressions import evaluate_once

CellFunction = Callable[[Column], Column]

# A coercion returns canonical text, or null if it rejects the cell.
COERCIONS: dict[str, CellFunction] = {
    "none": lambda cell: cell,
    "numeric": numbers.numeric_text,
    "timestamp": lambda cell: dates.format_timestamp(dates.coerce_timestamp(cell)),
    "strict": flags.map_checkbox_strict,
}

# A format rule returns the target's display format and passes unparseable values through.
RULES: dict[str, CellFunction] = {
    "none": lambda cell: cell,
    "text": text.clean_text,
    "plain_text": partial(text.clean_text, escape=False),
    "number": numbers.format_number,
    "currency": numbers.format_currency,
    "percent": numbers.format_percent,
    "date": dates.format_date,
    "checkbox": flags.format_checkbox,
    "phone": contacts.format_phone,
    "email": contacts.format_email,
    "email_trim": contacts.trim_email,
}

# Rules that accept a coerced double directly, avoiding a round trip through a string.
_NUMERIC_RULES: dict[str, CellFunction] = {
    "number": numbers.whole_or_two_decimals,
    "currency": numbers.two_decimals,
    "percent": numbers.two_decimals,
}

# Predicates for whether a rule can parse a cell. Unlisted rules accept any value.
_PARSE_CHECKS: dict[str, CellFunction] = {
    **dict.fromkeys(
        _NUMERIC_RULES, lambda cell: numbers.parse_number(cell).isNotNull()
    ),
    "date": lambda cell: dates.parse_serial(cell).isNotNull(),
    "checkbox": lambda cell: flags.format_checkbox(cell).isin("Y", "N"),
    "phone": contacts.has_ten_digits,
}


def coerce_cell(cell: Column, coercion: str) -> Column:
    """Coerce a non-missing cell, returning null if the coercion rejects it."""
    return COERCIONS[coercion](cell)


def clean_cell(cell: Column, coercion: str, rule: str) -> Column:
    """Coerce and format a non-missing cell, returning ``''`` if the coercion rejects it."""
    if coercion == "none":
        return RULES[rule](cell)
    if coercion == "numeric" and rule in _NUMERIC_RULES:
        cleaned = evaluate_once(numbers.coerce_numeric(cell), _NUMERIC_RULES[rule])
    else:
        cleaned = evaluate_once(coerce_cell(cell, coercion), RULES[rule])
    return F.coalesce(cleaned, F.lit(""))


def cell_problem(cell: Column, coercion: str, rule: str) -> Column:
    """Label a non-missing cell ``wiped`` if coercion fails, or ``unparsed`` if the rule cannot parse it."""
    if coercion != "none":
        return F.when(coerce_cell(cell, coercion).isNull(), "wiped")
    if rule in _PARSE_CHECKS:
        return F.when(~_PARSE_CHECKS[rule](cell), "unparsed")
    return F.lit(None).cast("string")
