"""Tests for XLSM and XLSB parsing and for scanning the landing folder."""

import struct

import pytest

from sheetfeed.quality.files import find_matched_files
from sheetfeed.sources.folder import scan_folder
from sheetfeed.sources.workbooks import ROWS_PER_CHUNK, scan_workbooks
from tests.support.specs import FEEDS
from tests.support.tables import assert_same_rows, create_df
from tests.support.workbooks import (
    encode_cell_record,
    build_xlsb,
    build_xlsm,
    encode_record,
    encode_row_record,
    encode_wide_string,
    xlsb,
    xlsm,
)


def scan_workbook_files(spark, files):
    """Parse ``{name: content}`` workbooks and map each name to its error message or rows."""
    decoded_df = scan_workbooks(
        create_df(spark, "file_name string, content binary", files.items())
    )
    result = {}
    for row in decoded_df.orderBy("sheet_row").collect():
        if row.sheet_row == 0:
            result[row.file_name] = row.error or []
        else:
            result[row.file_name].append(row.cells)
            assert row.sheet_row == len(result[row.file_name])
    return result


def test_parses_xlsm_cell_types(spark):
    expected = {
        '<c t="s"><v>0</v></c>': " N/A ",
        '<c t="s"><v>1</v></c>': "rich text",
        '<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>': "a\rb_x0041_",
        '<c t="inlineStr"><is><t></t></is></c>': None,
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c s="1"/>': None,
        '<c t="str"><f>A1</f><v>stored</v></c>': "stored",
        '<c t="b"><v>0</v></c>': "False",
        "<c><f>1+1</f><v>2.0</v></c>": "2",
        "<c><v>1.5E-7</v></c>": "0.00000015",
        "<c><v>1E+21</v></c>": "1" + "0" * 21,
        '<c s="1"><v>45292</v></c>': "2024-01-01 00:00:00",
        '<c s="2"><v>45292.3</v></c>': "2024-01-01 07:12:00",
        '<c s="3"><v>45292</v></c>': "45292",
        '<c s="1"><v>20240115</v></c>': "20240115",
        '<c t="d"><v>2024-01-15T08:00:00</v></c>': "2024-01-15 08:00:00",
    }
    shared_strings = (
        "<si><t> N/A </t></si>"
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>phonetic guide</t></rPh></si>"
    )
    rows = (
        f"<row>{''.join(expected)}</row>"
        '<row r="3"><c r="AB3"><v>1</v></c></row><row r="9"><c r="ZZ9" s="1"/></row>'
    )
    date1904_workbook = build_xlsm(
        '<row><c s="1"><v>1</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert scan_workbook_files(
        spark, {"a.xlsm": build_xlsm(rows, shared_strings), "b.XLSM": date1904_workbook}
    ) == {
        "a.xlsm": [list(expected.values()), [], [None] * 27 + ["1"]],
        "b.XLSM": [["1904-01-02 00:00:00"]],
    }


def test_parses_xlsb_cell_types(spark):
    formula = bytes(10)
    expected = {
        (1, b""): None,
        (2, struct.pack("<i", -5 << 2 | 2)): "-5",
        (2, struct.pack("<i", 1234 << 2 | 3)): "12.34",
        (2, struct.pack("<d", -45292.75)[4:]): "-45292.75",
        (3, b"\x07"): None,
        (4, b"\x01"): "True",
        (5, struct.pack("<d", 0.1 + 0.2)): "0.30000000000000004",
        (5, struct.pack("<d", -0.0)): "0",
        (6, encode_wide_string("")): None,
        (6, encode_wide_string("🔩" * 16_000)): "🔩" * 16_000,
        (7, struct.pack("<I", 1)): "second",
        (8, encode_wide_string("stored") + formula): "stored",
        (9, struct.pack("<d", 2) + formula): "2",
        (10, b"\x00" + formula): "False",
        (11, b"\x07" + formula): None,
        (62, b"\x01" + encode_wide_string("rich") + bytes(8)): "rich",
    }
    cells = b"".join(
        encode_cell_record(record_type, i, data)
        for i, (record_type, data) in enumerate(expected)
    )
    shared_strings = encode_record(
        19, b"\x00" + encode_wide_string("first")
    ) + encode_record(19, b"\x01" + encode_wide_string("second") + bytes(8))
    content = build_xlsb(
        encode_row_record(1) + cells + encode_row_record(7) + encode_record(146),
        shared_strings,
    )
    assert scan_workbook_files(spark, {"a.xlsb": content}) == {
        "a.xlsb": [[], list(expected.values())]
    }


def test_preserves_row_order_across_chunks(spark):
    rows = [[str(n)] for n in range(2 * ROWS_PER_CHUNK + 1)]
    files = {"a.xlsb": xlsb(rows), "a.xlsm": xlsm(rows)}
    assert scan_workbook_files(spark, files) == dict.fromkeys(files, rows)


def test_corrupt_workbook_returns_error_and_no_rows(spark):
    # These workbooks are synthetic and intentionally corrupt.
    row = encode_row_record(0) + encode_cell_record(6, 0, encode_wide_string("sound"))
    corrupt_files = {
        "null.xlsb": None,
        "empty.xlsm": b"",
        "text.xlsb": b"moved to the other folder",
        "cut.xlsm": xlsm([["a"]])[:-40],
        "other format.xlsb": xlsm([["a"]]),
        "other format.xlsm": xlsb([["a"]]),
        "other ending.xlsx": xlsm([["a"]]),
        "no end.xlsb": build_xlsb(row),
        "cut record.xlsb": build_xlsb(row[:-1]),
        "far row.xlsb": build_xlsb(
            row
            + encode_row_record(2**31)
            + encode_cell_record(4, 0, b"1")
            + encode_record(146)
        ),
        "unknown text.xlsm": build_xlsm(
            '<row><c><v>1</v></c></row><row><c t="s"><v>4</v></c></row>'
        ),
        "broken markup.xlsm": build_xlsm("<row><c><v>1</v></c></row>" * 3000 + "<row>"),
    }
    results = scan_workbook_files(spark, corrupt_files | {"good.xlsb": xlsb([["a"]])})
    assert results.pop("good.xlsb") == [["a"]]
    assert {name for name, result in results.items() if isinstance(result, str)} == set(
        corrupt_files
    )


@pytest.mark.parametrize("prefilter", [None, FEEDS])
def test_scan_folder_preserves_special_characters_in_file_names(
    spark, tmp_path, prefilter
):
    folder = tmp_path / "Shared [50%] Documents"
    (folder / "Old").mkdir(parents=True)
    names = [
        "NORTH ITEMS 50% a+b %20.xlsb",
        "~$SOUTH ITEMS dépôt.XLSM",
        "EAST MASTER [1].txt",
    ]
    for name in [
        *names,
        "north items.xlsb",
        "NORTH ITEMS.xlsx",
        "Old/NORTH ITEMS.xlsb",
    ]:
        (folder / name).write_bytes(b"abc")
    matched_df = find_matched_files(
        scan_folder(spark, str(folder), prefilter), FEEDS
    ).drop("file_id")
    assert_same_rows(
        matched_df,
        [
            ("north", names[0], 3, "NORTH ITEMS 50% a+b %20.csv", 1),
            ("south", names[1], 3, names[1], 1),
            ("east", names[2], 3, names[2], 1),
            ("west", names[2], 3, names[2], 1),
        ],
    )


def test_scan_folder_skips_files_deleted_after_listing(spark, tmp_path):
    for name in ("stays.xlsb", "goes.xlsb"):
        (tmp_path / name).write_bytes(b"abc")
    files_df = scan_folder(spark, str(tmp_path))
    (tmp_path / "goes.xlsb").unlink()
    assert_same_rows(files_df.select("file_name", "content"), [("stays.xlsb", b"abc")])
