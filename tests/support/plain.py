"""Unoptimised pure-Python reference for cleaning and CSV handling, one value at a time."""

import math
import re
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from sheetfeed import ColumnSpec, FeedSpec
from sheetfeed.functions.missing import MISSING_TOKENS

EXCEL_EPOCH = datetime(1899, 12, 30)
DATE_FORMATS = {
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d": "%Y-%m-%dT%H:%M:%S",
}


def get_cell(cells: list, position: int) -> str | None:
    value = cells[position] if position < len(cells) else None
    return None if value in MISSING_TOKENS else value


def parse_number(text: str | None) -> float | None:
    if text is None or set(text) - set("0123456789+-.eE \t\n\r\v\f"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def format_decimal(value: float) -> str:
    return format(Decimal(repr(value + 0.0)).normalize(), "f")


def parse_serial_date(text: str) -> float | None:
    days = None if set(text) - set("0123456789.") else parse_number(text)
    return days if days is not None and days < 106752 else None


def parse_timestamp(text: str) -> datetime | None:
    if (days := parse_serial_date(text)) is not None:
        return EXCEL_EPOCH + timedelta(seconds=math.floor(days * 86400 + 0.5))
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                timestamp = datetime.strptime(text, date_format)
            except ValueError:
                return None
            return timestamp if 1678 <= timestamp.year <= 2261 else None
    return None


def coerce(text: str | None, coercion: str) -> str | None:
    if text is None or coercion == "none":
        return text
    if coercion == "numeric":
        return (
            None if parse_number(text) is None else format_decimal(parse_number(text))
        )
    if coercion == "timestamp":
        return parse_timestamp(text) and str(parse_timestamp(text)).removesuffix(
            " 00:00:00"
        )
    if text in ("Y", "Yes", "TRUE", "True"):
        return "Y"
    return "N" if text in ("N", "No", "FALSE", "False") else None


def apply_rule(text: str, rule: str) -> str:
    value = parse_number(text)
    digits = "".join(filter(str.isdecimal, text))
    if rule == "number" and value is not None and value.is_integer():
        return str(int(value))
    if rule in ("number", "currency", "percent") and value is not None:
        return f"{value:.2f}"
    if rule == "date" and parse_serial_date(text) is not None:
        return str((EXCEL_EPOCH + timedelta(int(parse_serial_date(text)))).date())
    if rule == "phone" and len(digits) == 10:
        return "({}{}{}) {}{}{}-{}{}{}{}".format(*digits)
    if rule == "checkbox":
        checkbox_values = {
            "YES": "Y",
            "TRUE": "Y",
            "1": "Y",
            "NO": "N",
            "FALSE": "N",
            "0": "N",
        }
        return checkbox_values.get(text.upper(), text.upper())
    if rule in ("text", "plain_text"):
        escaped = (
            escape(text, {'"': "&quot;", "'": "&apos;"}) if rule == "text" else text
        )
        return escaped.translate(dict.fromkeys(set(range(32)) - {9, 10, 13})).strip()
    return {"email": text.strip().lower(), "email_trim": text.strip()}.get(rule, text)


def clean_cell(cells: list, column: ColumnSpec) -> str:
    coerced = coerce(get_cell(cells, column.position), column.coercion)
    return "" if coerced is None else apply_rule(coerced, column.rule)


def kept_records(numbered_rows: list[tuple[int, list]], spec: FeedSpec) -> list[tuple]:
    """Return ``(row number, key, values)`` for the first cleaned record of each key."""
    first_by_key = {}
    for row_no, cells in numbered_rows:
        values = [clean_cell(cells, column) for column in spec.loaded]
        first_by_key.setdefault(values[0], (row_no, values[0], values))
    return list(first_by_key.values())


def extract_labelled_rows(
    rows: list[list], spec: FeedSpec
) -> tuple[list[str], list[tuple[int, list]]]:
    """Return the column labels and numbered data rows of a header-driven sheet."""
    positions = range(min(max(map(len, rows)), spec.n_columns))
    names = [
        get_cell(rows[1] if rows[1:] else [], p) or f"Unnamed: {p}" for p in positions
    ]
    labels = [
        f"{n}.{names[:p].count(n)}" if n in names[:p] else n
        for p, n in enumerate(names)
    ]
    numbered_rows = list(enumerate(rows, 1))[spec.first_data_row - 1 :]
    return labels, [
        (row_no, [get_cell(cells, p) for p in positions])
        for row_no, cells in numbered_rows
    ]


def csv_line(values: list[str | None]) -> str:
    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    return ",".join(quote_field(value or "") for value in values)


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse the header and records character by character; return ``None`` for an invalid file."""
    records = []
    fields = [""]
    state = "start"
    i = 0
    line_start = 0
    while i < len(text):
        character, pair = text[i], text[i : i + 2]
        if state == "quoted":
            if character == '"' and pair != '""':
                state = "plain"
            else:
                fields[-1] += character
                i += pair == '""'
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == "\n" or pair == "\r\n":
            records += [fields] * (i > line_start)
            i += pair == "\r\n"
            fields, state, line_start = [""], "start", i + 1
        else:
            fields[-1] += character
            state = "plain"
        i += 1
    records += [fields] * (i > line_start)
    is_valid = (
        records and state != "quoted" and max(map(len, records)) == len(records[0])
    )
    return records if is_valid else None
