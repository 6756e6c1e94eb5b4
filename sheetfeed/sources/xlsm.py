"""Read cell values from the first sheet of an XML workbook (ECMA-376, SpreadsheetML)."""

import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from sheetfeed.sources.office import SparseRows, format_number_text, find_workbook_parts

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format code that are literals or set a colour, condition or locale.
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^]]*]')
# Escape sequences for characters that are invalid in XML; surrogates are left escaped.
CHARACTER_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)


def xlsm_rows(package: ZipFile) -> SparseRows:
    """Stream the first sheet's rows, using cached formula results and skipping error cells."""
    main, related = find_workbook_parts(package, ".xml")
    workbook = ElementTree.XML(package.read(main))
    first_sheet = workbook.find("{*}sheets/{*}sheet")
    sheet_part = next(
        related[rel_id] for name, rel_id in first_sheet.items() if name.endswith("}id")
    )
    date1904_flags = {
        settings.get("date1904") for settings in workbook.iterfind("{*}workbookPr")
    }
    epoch = EPOCH_1904 if date1904_flags & {"1", "true"} else EPOCH_1900
    shared_strings = [
        _extract_text(item, ns)
        for item, ns in _iter_elements(package, related.get("sharedStrings"), "si")
    ]
    date_styles = _read_date_styles(package, related.get("styles"))

    def decode_cell(cell: Element, ns: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(ns + "v")
        if cell_type == "inlineStr":
            return "".join(_extract_text(item, ns) for item in cell.findall(ns + "is"))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in date_styles
            return (
                _format_serial_date(float(raw_value), epoch)
                if is_date
                else format_number_text(float(raw_value))
            )
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return f"{datetime.fromisoformat(raw_value):%Y-%m-%d %H:%M:%S}"
        return _unescape(raw_value)

    row_no = 0
    for row, ns in _iter_elements(package, sheet_part, "row"):
        row_no = int(row.get("r", row_no + 1))
        column, values = -1, {}
        for cell in row.findall(ns + "c"):
            address = cell.get("r")
            column = _column_index(address) if address else column + 1
            if text := decode_cell(cell, ns):
                values[column] = text
        yield row_no, values


def _iter_elements(
    package: ZipFile, part: str | None, name: str
) -> Iterator[tuple[Element, str]]:
    """Yield each ``name`` element with its namespace prefix, clearing the element after use."""
    if part is None:
        return
    with package.open(part) as stream:
        suffix = "}" + name
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(name)
                element.clear()


def _extract_text(item: Element, ns: str) -> str:
    """Concatenate plain text and rich-text runs, excluding phonetic guides."""
    return _unescape(
        "".join(run.findtext(ns + "t", "") for run in (item, *item.findall(ns + "r")))
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return CHARACTER_ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _read_date_styles(package: ZipFile, part: str | None) -> set[str]:
    if part is None:
        return set()
    styles = ElementTree.XML(package.read(part))
    is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", ""))
        is_date[custom_format.get("numFmtId")] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(i)
        for i, style in enumerate(cell_formats)
        if is_date.get(style.get("numFmtId"))
    }


def _format_serial_date(days: float, epoch: datetime) -> str | None:
    try:
        return (epoch + timedelta(seconds=round(days * 86400))).isoformat(" ")
    except (OverflowError, ValueError):
        return format_number_text(days)


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
