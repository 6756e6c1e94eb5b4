"""Read cell values from the first sheet of a binary workbook (MS-XLSB).

Dates are left as serial day numbers.
"""

from collections.abc import Iterator
from io import BufferedReader
from struct import unpack_from
from zipfile import ZipFile

from sheetfeed.sources.office import SparseRows, format_number_text, find_workbook_parts

# MS-XLSB record types. A cell record holds its column, its style and, from byte 8, its value.
ROW = 0
COMPACT_NUMBER = 2
BOOLEAN = 4
NUMBER = 5
TEXT = 6
SHARED_TEXT = 7
FORMULA_TEXT = 8
FORMULA_NUMBER = 9
FORMULA_BOOLEAN = 10
SHARED_ITEM = 19
RICH_TEXT = 62
END_OF_CELLS = 146
TAB = 156


def xlsb_rows(package: ZipFile) -> SparseRows:
    """Stream the first sheet's rows, using cached formula results and skipping error cells."""
    main, related = find_workbook_parts(package, ".bin")
    sheet_rel_ids = [
        _decode_wide_string(data, 8)
        for record_type, data in _iter_records(package, main)
        if record_type == TAB
    ]
    string_records = _iter_records(package, related.get("sharedStrings"))
    shared_strings = [
        _decode_wide_string(data, 1)
        for record_type, data in string_records
        if record_type == SHARED_ITEM
    ]

    row_no, values, is_complete = 0, {}, False
    for record_type, data in _iter_records(package, related[sheet_rel_ids[0]]):
        if record_type == ROW:
            yield row_no, values
            row_no = unpack_from("<I", data)[0] + 1
            values = {}
        elif text := _decode_cell(record_type, data, shared_strings):
            values[unpack_from("<I", data)[0]] = text
        elif record_type == END_OF_CELLS:
            is_complete = True
    if not is_complete:
        raise ValueError("the sheet ends before its last row")
    yield row_no, values


def _decode_cell(
    record_type: int, data: bytes, shared_strings: list[str]
) -> str | None:
    if record_type == SHARED_TEXT:
        return shared_strings[unpack_from("<I", data, 8)[0]]
    if record_type == COMPACT_NUMBER:
        return format_number_text(_decode_rk_number(unpack_from("<i", data, 8)[0]))
    if record_type in (NUMBER, FORMULA_NUMBER):
        return format_number_text(unpack_from("<d", data, 8)[0])
    if record_type in (TEXT, FORMULA_TEXT):
        return _decode_wide_string(data, 8)
    if record_type in (BOOLEAN, FORMULA_BOOLEAN):
        return str(data[8] != 0)
    return _decode_wide_string(data, 9) if record_type == RICH_TEXT else None


def _decode_rk_number(packed: int) -> float:
    """Decode an RK number: a 30-bit integer if bit 1 is set, else the high 30 bits of a double.

    If bit 0 is set, the value is divided by 100.
    """
    if packed & 2:
        value = float(packed >> 2)
    else:
        value = unpack_from(
            "<d", (packed >> 2 << 34).to_bytes(8, "little", signed=True)
        )[0]
    return value / 100 if packed & 1 else value


def _decode_wide_string(data: bytes, offset: int) -> str:
    length = unpack_from("<I", data, offset)[0]
    return unpack_from(f"{2 * length}s", data, offset + 4)[0].decode(
        "utf-16-le", "replace"
    )


def _iter_records(package: ZipFile, part: str | None) -> Iterator[tuple[int, bytes]]:
    """Yield each record's type and payload. Type and size are varints with seven bits per byte."""
    if part is None:
        return
    with BufferedReader(package.open(part), 2**16) as stream:
        read = stream.read
        while first_byte := read(1):
            record_type = (
                first_byte[0]
                if first_byte[0] < 0x80
                else first_byte[0] & 0x7F | read(1)[0] << 7
            )
            size = shift = 0
            while (byte := read(1)[0]) & 0x80 and shift < 21:
                size, shift = size | (byte & 0x7F) << shift, shift + 7
            size |= byte << shift
            data = read(size)
            if len(data) < size:
                raise ValueError(f"{part} ends inside a record")
            yield record_type, data
