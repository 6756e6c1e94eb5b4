"""Naive reference reader for the test workbooks. It shares no code with the library's reader."""

import html
import re
import struct
from collections.abc import Iterator
from datetime import timedelta
from io import BytesIO
from zipfile import BadZipFile, ZipFile

from sheetfeed import FeedSpec
from tests.support.plain import EXCEL_EPOCH, format_decimal
from tests.support.tables import read_table_rows


def read_matched_sheets(
    data_dir: str, spec: FeedSpec
) -> Iterator[tuple[dict, str, list[list] | None]]:
    """Yield ``(file, status, rows)`` for each workbook that matches the feed."""
    for file in read_table_rows(data_dir, "workbook_files"):
        name = file["file_name"]
        if file["folder"] != "Shared Documents" or spec.name_token not in name:
            continue
        if not name.lower().endswith(spec.name_endings or ""):
            continue
        rows = decode(
            file["content"], name[-4:].lower() if spec.reader == "by_ending" else "xlsb"
        )
        if rows is None:
            yield file, "unreadable" if file["content"] else "no_content", None
        else:
            yield file, (
                "ok" if rows and len(rows[0]) >= spec.min_width else "too_narrow"
            ), rows


def read_valid_sheets(data_dir: str, spec: FeedSpec) -> list[tuple[dict, list[list]]]:
    return [
        (file, rows)
        for file, status, rows in read_matched_sheets(data_dir, spec)
        if status == "ok"
    ]


def decode(content: bytes | None, file_format: str) -> list[list] | None:
    """Return the first sheet as equal-length rows of cell text, or ``None`` if it is unreadable."""
    try:
        package = ZipFile(BytesIO(content or b""))
        cells = {
            position: text for position, text in READERS[file_format](package) if text
        }
    except (BadZipFile, KeyError):
        return None
    n_rows, width = (
        max((position[i] + 1 for position in cells), default=0) for i in (0, 1)
    )
    return [
        [cells.get((row, column)) for column in range(width)] for row in range(n_rows)
    ]


def _read_first_sheet(package: ZipFile, extension: str, rel_id: str) -> bytes:
    rels_xml = package.read(f"xl/_rels/workbook.{extension}.rels").decode()
    return package.read(
        "xl/" + re.search(f'Id="{rel_id}"[^>]*Target="([^"]*)"', rels_xml)[1]
    )


def _iter_xlsm_cells(package: ZipFile) -> Iterator:
    def extract_text(xml: str) -> str:
        joined = html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))
        return re.sub("_x(00[01].)_", lambda match: chr(int(match[1], 16)), joined)

    rel_id = re.search('r:id="(.*?)"', package.read("xl/workbook.xml").decode())[1]
    shared_strings = package.read("xl/sharedStrings.xml").decode().split("<si>")[1:]
    cell_pattern = r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>'
    for column_letters, row, attributes, inner_xml in re.findall(
        cell_pattern, _read_first_sheet(package, "xml", rel_id).decode(), re.DOTALL
    ):
        value = "".join(re.findall("<v>([^<]*)</v>", inner_xml))
        if 't="inlineStr"' in attributes or 't="e"' in attributes:
            text = extract_text(inner_xml)
        elif 't="s"' in attributes:
            text = extract_text(shared_strings[int(value)])
        elif 't="str"' in attributes:
            text = html.unescape(value)
        elif 't="b"' in attributes:
            text = str(value == "1")
        elif " s=" in attributes:
            text = str(EXCEL_EPOCH + timedelta(seconds=round(float(value) * 86400)))
        else:
            text = format_decimal(float(value))
        column = sum(
            (ord(letter) - 64) * 26**i
            for i, letter in enumerate(reversed(column_letters))
        )
        yield (int(row) - 1, column - 1), text


def _iter_xlsb_cells(package: ZipFile) -> Iterator:
    def iter_records(data: bytes) -> Iterator[tuple[int, bytes]]:
        stream = BytesIO(data)

        def read_varint() -> int:
            byte = stream.read(1)[0]
            return byte if byte < 128 else byte - 128 + 128 * read_varint()

        while stream.tell() < len(data):
            yield read_varint(), stream.read(read_varint())

    def decode_int32(data: bytes) -> int:
        return int.from_bytes(data[:4], "little", signed=True)

    def decode_wide_string(data: bytes) -> str:
        return data[4 : 4 + 2 * decode_int32(data)].decode("utf-16-le")

    def decode_double(data: bytes) -> str:
        return format_decimal(struct.unpack("<d", data[:8])[0])

    def decode_rk_number(data: bytes) -> str:
        truncated_double = struct.unpack(
            "<d", bytes([0, 0, 0, 0, data[0] & 252]) + data[1:4]
        )[0]
        value = decode_int32(data) // 4 if data[0] & 2 else truncated_double
        return format_decimal(value / (100 if data[0] & 1 else 1))

    sheet_record = next(
        data
        for record_type, data in iter_records(package.read("xl/workbook.bin"))
        if record_type == 156
    )
    string_records = iter_records(package.read("xl/sharedStrings.bin"))
    shared_strings = [
        decode_wide_string(data[1:])
        for record_type, data in string_records
        if record_type == 19
    ]
    decoders = {
        2: decode_rk_number,
        5: decode_double,
        6: decode_wide_string,
        8: decode_wide_string,
        9: decode_double,
    }
    decoders |= {
        4: lambda data: str(bool(data[0])),
        7: lambda data: shared_strings[decode_int32(data)],
    }
    row = 0
    for record_type, data in iter_records(
        _read_first_sheet(package, "bin", decode_wide_string(sheet_record[8:]))
    ):
        if record_type == 0:
            row = decode_int32(data)
        elif record_type in decoders:
            yield (row, decode_int32(data)), decoders[record_type](data[8:])


READERS = {"xlsm": _iter_xlsm_cells, "xlsb": _iter_xlsb_cells}
