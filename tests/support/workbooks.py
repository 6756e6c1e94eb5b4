"""Build minimal workbooks. Items are on the first tab, which is stored as ``sheet2``."""

import struct
from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell styles 1 and 2 are date formats. Style 3 is numeric, although it contains date format letters.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def xlsm(rows: list[list]) -> bytes:
    """Build an XLSM workbook from rows of strings, numbers and booleans (at most 26 columns)."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = "".join(f"_x{ord(c):04X}_" if c < " " else c for c in escape(value))
            return f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        return f'<c r="{address}" t="{"b" if isinstance(value, bool) else "n"}"><v>{+value}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{row_no}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return build_xlsm(
        "".join(render_row(row_no, values) for row_no, values in enumerate(rows, 1))
    )


def build_xlsm(rows: str, shared_strings: str = "", settings: str = "") -> bytes:
    sheets_xml = '<sheets><sheet name="Items" r:id="rId2"/><sheet name="Lists" r:id="rId1"/></sheets>'
    parts = {
        "workbook": ("workbook", settings + sheets_xml),
        "worksheets/sheet1": (
            "worksheet",
            "<sheetData><row><c><v>1</v></c></row></sheetData>",
        ),
        "worksheets/sheet2": ("worksheet", f"<sheetData>{rows}</sheetData>"),
        "sharedStrings": ("sst", shared_strings),
        "styles": ("styleSheet", STYLES_XML),
    }
    documents = {
        name: f'<{root} xmlns="{SPREADSHEETML_NS}" xmlns:r="{RELATIONSHIPS_NS}">{inner_xml}</{root}>'.encode()
        for name, (root, inner_xml) in parts.items()
    }
    return _build_workbook_zip("xml", documents)


def xlsb(rows: list[list]) -> bytes:
    """Build an XLSB workbook from rows of strings, numbers and booleans."""
    records = []
    for index, values in enumerate(rows):
        records.append(encode_row_record(index))
        for column, value in enumerate(values):
            if isinstance(value, str):
                records.append(encode_cell_record(6, column, encode_wide_string(value)))
            elif isinstance(value, bool):
                records.append(encode_cell_record(4, column, bytes([value])))
            elif value is not None:
                records.append(encode_cell_record(5, column, struct.pack("<d", value)))
    return build_xlsb(b"".join(records) + encode_record(146))


def build_xlsb(sheet_data: bytes, shared_strings: bytes = b"") -> bytes:
    sheet_records = b"".join(
        encode_record(
            156, bytes(8) + encode_wide_string(rel_id) + encode_wide_string("Tab")
        )
        for rel_id in ("rId2", "rId1")
    )
    parts = {
        "worksheets/sheet1": encode_record(146),
        "worksheets/sheet2": sheet_data,
        "sharedStrings": shared_strings,
    }
    return _build_workbook_zip("bin", {"workbook": sheet_records} | parts)


def encode_record(record_type: int, data: bytes = b"") -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    return encode_varint(record_type) + encode_varint(len(data)) + data


def encode_row_record(index: int) -> bytes:
    return encode_record(0, struct.pack("<I", index) + bytes(13))


def encode_cell_record(record_type: int, column: int, value: bytes) -> bytes:
    return encode_record(record_type, struct.pack("<II", column, 0) + value)


def encode_wide_string(text: str) -> bytes:
    encoded = text.encode("utf-16-le")
    return struct.pack("<I", len(encoded) // 2) + encoded


def _build_workbook_zip(extension: str, parts: dict[str, bytes]) -> bytes:
    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="rId{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}.{extension}"/>'
            for n, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    workbook_rels = [
        ("worksheet" if "/" in name else name, name)
        for name in parts
        if name != "workbook"
    ]
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        package.writestr(
            "_rels/.rels", render_relationships(("officeDocument", "/xl/workbook"))
        )
        package.writestr(
            f"xl/_rels/workbook.{extension}.rels", render_relationships(*workbook_rels)
        )
        for name, data in parts.items():
            package.writestr(f"xl/{name}.{extension}", data)
    return buffer.getvalue()
