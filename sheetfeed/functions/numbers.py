"""Strictly parse numeric strings and format them for the target table."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import evaluate_once

# Spark's cast also accepts `1d`, `1f` and `0x1p3`, which in an item sheet are part codes.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)

# Fast path: short numbers already in canonical form skip the round trip through a double.
CANONICAL_NUMBER_PATTERN = r"\A(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{0,5}[1-9])?\z"
CANONICAL_QUANTITY_PATTERN = r"\A(?:0|[1-9][0-9]{0,11}+)(?:\.(?!00)[0-9]{2})?\z"
CANONICAL_AMOUNT_PATTERN = r"\A(?:0|[1-9][0-9]{0,11}+)\.[0-9]{2}\z"

BIGINT_LIMIT = 2.0**63


def parse_number(text: Column) -> Column:
    """Parse the text as a finite double, or return null."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(NUMBER_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def coerce_numeric(text: Column) -> Column:
    """Like :func:`parse_number`, but normalize negative zero to zero."""
    return parse_number(text) + 0.0


def is_positive(text: Column) -> Column:
    """Check whether the text is a number greater than zero; never null."""
    return F.coalesce(parse_number(text) > 0, F.lit(False))


def numeric_text(text: Column) -> Column:
    """Normalize a number to the shortest plain decimal of its double; null if not numeric.

    For example, ``007.50`` becomes ``7.5``.
    """
    return F.when(text.rlike(CANONICAL_NUMBER_PATTERN), text).otherwise(
        evaluate_once(parse_number(text), _format_plain_decimal)
    )


def format_number(text: Column) -> Column:
    """Format a quantity as ``12`` or ``12.35``; non-numeric text is unchanged."""
    formatted = F.coalesce(
        evaluate_once(parse_number(text), whole_or_two_decimals), text
    )
    return F.when(text.rlike(CANONICAL_QUANTITY_PATTERN), text).otherwise(formatted)


def format_currency(text: Column) -> Column:
    """Format an amount with two decimals and no currency symbol; non-numeric text is unchanged."""
    formatted = F.coalesce(evaluate_once(parse_number(text), two_decimals), text)
    return F.when(text.rlike(CANONICAL_AMOUNT_PATTERN), text).otherwise(formatted)


# Percentages are formatted like amounts; they are not scaled by 100.
format_percent = format_currency


def two_decimals(value: Column) -> Column:
    """Format a double with two decimals, rounding its exact binary value half to even.

    Only Spark's ``format_number`` rounds this way; its other functions round the decimal string.
    It loses the cents of very large values, so their fractional part is rounded separately.
    """
    integer_part = value.try_cast("bigint")
    recombined = integer_part + _format_rounded(value - integer_part).cast(
        "decimal(3,2)"
    )
    is_large = F.abs(value).between(1e13, BIGINT_LIMIT / 2)
    return F.when(is_large, recombined.cast("string")).otherwise(_format_rounded(value))


def whole_or_two_decimals(value: Column) -> Column:
    """Format a double as an integer if it has no fractional part, otherwise with two decimals."""
    return (
        F.when(value != F.rint(value), two_decimals(value))
        .when(F.abs(value) < BIGINT_LIMIT, value.try_cast("bigint").cast("string"))
        .otherwise(_format_rounded(value, "0"))
    )


def _format_rounded(value: Column, pattern: str = "0.00") -> Column:
    return F.call_function("format_number", value, F.lit(pattern))


def _format_plain_decimal(value: Column) -> Column:
    value_str = value.cast("string")
    sign = F.when(value < 0, "-").otherwise("")
    unsigned = evaluate_once(
        _format_shortest_scientific(F.abs(value)), _expand_scientific_notation
    )
    return (
        F.when(
            (value == F.rint(value)) & (F.abs(value) < 1e15),
            _format_rounded(value + 0.0, "0"),
        )
        .when((F.length(value_str) <= 16) & ~value_str.contains("E"), value_str)
        .when(value.isNotNull(), F.concat(sign, unsigned))
    )


def _format_shortest_scientific(value: Column) -> Column:
    """Format as ``d.ddde+XX`` with the fewest digits that round-trip, ignoring trailing zeros.

    Casting to string is not enough: before Java 19 it renders 2e23 as 1.9999999999999998E23.
    """
    min_precision = F.when(value < sys.float_info.min, 0).otherwise(14)
    candidates = F.transform(
        F.sequence(min_precision, F.lit(16)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), value),
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == value), 0
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    zero = F.lit("0")
    return (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, zero))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
