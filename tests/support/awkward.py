"""Small synthetic test tables in which nearly every row is an edge case."""

from datetime import timedelta
from random import Random

from sheetfeed import FeedSpec
from sheetfeed.functions.missing import MISSING_TOKENS
from sheetfeed.operators.sheets import ROWS_PER_BLOCK
from tests.support import plain, workbooks
from tests.support.specs import CONFIG_TABLES, EAST, ITEM_COLUMNS, NORTH, SOUTH, labels
from tests.support.tables import utc_timestamp

KEYS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "12",
    "012",
    "12.0",
    " 7",
    "1.001",
    "1.004",
    "2.999",
    "0.001",
    "1e3",
    "0",
    "-0",
    "-0.001",
    "-4",
    "TBD",
    "N/A",
    "",
    "\xa0",
    None,
]
NUMBERS = [
    "5",
    "007",
    "+3",
    " 12.0\n",
    "12E3",
    "2.5",
    "2.50",
    "2.675",
    "0.125",
    "0.375",
    "1.005",
    ".5",
    "5.",
    "-0",
    "-0.001",
    "1e-7",
    "1234567.891",
    "0.13043478260869565",
    "123456789012345678",
    "919059891422965.9",
    "1,200",
    "$5",
    "25%",
    "1d",
    "1f",
    "0x1F",
    "1_000",
    "Infinity",
    "1e999",
]
DATES = [
    "45292",
    "45292.75",
    "45361.1042",
    "45292.9999999",
    "0",
    "60",
    "106751",
    "106752",
    "1.2.3",
    ".",
    "20240115",
    "-5",
    " 45292",
    "1/15/2024",
    "01/05/2024",
    "2/30/2024",
    "1/1/1677",
    "2024-01-15",
    "2024-1-5",
    "2024-03-10 02:30:00",
    "2024-01-15T00:00:00",
    "2024-01-15 24:00:00",
    "2262-01-01",
]
TEXTS = [
    "Y",
    "Yes",
    "yes",
    "YES",
    "True",
    "FALSE",
    "No",
    "1",
    " yes ",
    "maybe",
    "straße",
    "none",
    " NA",
    "425.555.0123",
    "tel: 4255550123",
    "+1 425 555 0123",
    "4255550123.0",
    "４２５５５５０１２３",
    "\t Buyer@Example.COM\n",
    "\xa0É@x.example\x85",
    " A&B <1> ",
    "3\" 5'",
    "&amp;",
    "a]]>b",
    "C:\\x",
    "\x01 a\x0bb \x1f",
    "a\tb\r\nc",
    "a\x7f",
    "予備 🔩",
    "\N{ZERO WIDTH SPACE}",
    " ",
    'say "a,b"',
]
CELLS = [*NUMBERS, *DATES, *TEXTS, *MISSING_TOKENS, None, None, None]
FILE_NAMES = [
    (NORTH, "NORTH ITEMS a.xlsb"),
    (NORTH, "NORTH ITEMS 50% a+b.XLSM"),
    (NORTH, "NORTH ITEMS vs SOUTH ITEMS.xlsm"),
    (NORTH, "NORTH ITEMS c.xlsx"),
    (NORTH, "north items d.xlsb"),
    (SOUTH, "SOUTH ITEMS dépôt.xlsb.xlsb"),
    (SOUTH, "SOUTH ITEMS T&D.xlsm"),
    (EAST, "EAST MASTER a.xlsb"),
    (EAST, "EAST MASTER b.txt"),
    (EAST, "EAST MASTER [c].xlsb"),
    (EAST, "Price list.xlsb"),
]
RESPONSES = [
    *["<errcode>0</errcode><num_recs_added>7</num_recs_added>"] * 4,
    *["<errcode>0</errcode><num_records_deleted>003</num_records_deleted>"] * 3,
    "<errcode>0</errcode><num_recs_added>?</num_recs_added><num_recs_added>2</num_recs_added>",
    f"<errcode>0</errcode><num_recs_added>{'9' * 20}</num_recs_added>",
    "<errcode>2</errcode><errtext>a\nb</errtext><errtext>Bad\rfield</errtext></errtext>",
    "<errcode>2</errcode><errtext></errtext>",
    *("<ERRCODE>0</ERRCODE>", "not xml", "", None),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    versions, rows = _generate_archive(rng)
    return CONFIG_TABLES | {
        "sheet_files": versions,
        "sheet_rows": rows,
        "workbook_files": _generate_workbooks(rng),
        "staged_files": _generate_exports(rng),
        "hosted_records": _generate_hosted_records(rng),
        "load_receipts": _generate_receipts(rng, len(versions)),
    }


def _generate_sheet(rng: Random, spec: FeedSpec) -> list[list]:
    """Generate a sheet with ragged rows, and sometimes header drift or too few columns."""
    header = labels(spec)
    for _ in range(rng.choice([0, 0, 1, 2])):
        position = rng.randrange(len(header))
        new_label = rng.choice(
            [None, "N/A", "Notes", f" {header[position]}".upper(), header[-1]]
        )
        header[position : position + rng.randrange(2)] = [new_label] * rng.randrange(2)
    rows = [["Item master", None], header]
    for _ in range(rng.choice([0, 1, 8, 25, 25])):
        n_cells = rng.choice([0, 2, *[spec.n_columns - 1] * 6, spec.n_columns + 1])
        rows.append([rng.choice(KEYS), *rng.choices(CELLS, k=n_cells)])
        rows += rng.choice([[], [], [], [], [[]], [rows[-1]]])
    return [cells[:4] for cells in rows] if rng.random() < 0.1 else rows


def _generate_archive(rng: Random) -> tuple[list, list]:
    paths = [("Shared Documents", spec, name) for spec, name in FILE_NAMES]
    paths += [
        ("Shared Documents", spec, f"Copy of {name}") for spec, name in FILE_NAMES
    ]
    paths.append(("Shared Documents/Old", *FILE_NAMES[0]))
    file_ids = rng.sample(range(len(paths) * 5), len(paths) * 5)
    versions = []
    rows = [(999, 2, ["unlisted"])]
    latest_sheets = {}
    for folder, spec, name in paths:
        modified_at = utc_timestamp(1) - timedelta(days=20)
        for _ in range(5):
            file_id = file_ids.pop()
            days = rng.choice([0, 20, 31, 90, 150])
            modified_at += timedelta(days=days, hours=rng.randrange(2))
            seen_at = modified_at + timedelta(days=rng.choice([0, 0, 80]))
            error = "workbook is encrypted" if rng.random() < 0.08 else None
            versions.append(
                (file_id, folder, name, modified_at, seen_at, rng.random() < 0.1, error)
            )
            if spec not in latest_sheets or rng.random() < 0.35:
                row_step = rng.choice([1, 1, 2, ROWS_PER_BLOCK // 3])
                numbered_rows = enumerate(_generate_sheet(rng, spec), 1)
                latest_sheets[spec] = {
                    n if n < 5 else n * row_step: cells for n, cells in numbered_rows
                }
            elif rng.random() < 0.6:
                latest_sheets[spec] = {
                    n: c for n, c in latest_sheets[spec].items() if rng.random() < 0.9
                }
            if rng.random() < 0.95:
                rows += [
                    (file_id, n, cells) for n, cells in latest_sheets[spec].items()
                ]
    return rng.sample(versions, len(versions)), rng.sample(rows, len(rows))


def _generate_workbooks(rng: Random) -> list:
    files = []
    for copy_no in range(3):
        for spec, name in FILE_NAMES:
            write = workbooks.xlsm if name.lower().endswith(".xlsm") else workbooks.xlsb
            files.append(
                (
                    "Shared Documents",
                    f"{copy_no} {name}",
                    write(_generate_sheet(rng, spec)),
                )
            )
    valid_workbook = workbooks.xlsb(_generate_sheet(rng, EAST))
    invalid_workbooks = [
        None,
        b"",
        b"moved",
        valid_workbook[: len(valid_workbook) // 2],
        workbooks.xlsm([["x"]]),
    ]
    for n, content in enumerate(
        [*invalid_workbooks, workbooks.xlsb([]), workbooks.xlsb([["banner only"]])]
    ):
        files.append(("Shared Documents", f"EAST MASTER NORTH ITEMS {n}.xlsb", content))
    files.append(("Shared Documents", f"EAST MASTER {'é' * 200}.xlsb", valid_workbook))
    files.append(("Shared Documents/Old", "EAST MASTER a.xlsb", valid_workbook))
    return [
        (n, folder, name, utc_timestamp(1), content)
        for n, (folder, name, content) in enumerate(files)
    ]


def _generate_exports(rng: Random) -> list:
    exports = []
    for spec in (NORTH, EAST, SOUTH) * 4:
        rows = [
            labels(spec),
            *(cells[: spec.n_columns] for cells in _generate_sheet(rng, spec)[2:]),
        ]
        exports.append(
            (spec.name, rng.choice(["\n", "\r\n"]).join(map(plain.csv_line, rows)))
        )
    valid_csv = exports[0][1]
    malformed_csvs = [
        "",
        "\r\n\n",
        valid_csv + '\n1,"open',
        valid_csv + "\n" + "," * 20,
        "x" + valid_csv + "\n1",
    ]
    exports += [("north", text) for text in malformed_csvs] + [
        ("west", "a\n1\n"),
        ("nowhere", "a\n1\n"),
    ]
    return [
        (n, feed, f"{n}.csv", utc_timestamp(1), text)
        for n, (feed, text) in enumerate(exports)
    ]


def _generate_hosted_records(rng: Random) -> list:
    words = "BOLT nut Kit steel 10 FT red blue S47 copper forged".split()
    part_numbers = [
        f"{prefix}{n:04d}" for n in range(60) for prefix in ("AB-", "ab ")
    ] + ["123456"]
    stock_numbers = [
        f"{zeros}{n}" for n in (*range(120), 123456) for zeros in ("", " 00")
    ]
    invalid_ids = [None, "", "N/A", "PENDING", "A1", "1.0"] * 30
    records = []
    for record_id in rng.sample(range(-20, 1000), 300):
        record = {name: rng.choice(CELLS) for name in ITEM_COLUMNS} | {
            "record_id": record_id,
            "feed": rng.choice(["north", "east", "south"] * 5 + ["west"]),
            "loaded_at": utc_timestamp(rng.randint(1, 3)),
            "mdm_sort": rng.choice([*KEYS, "77", "3.0"]),
            "long_description": ", ".join(rng.choices(words, k=rng.randrange(12)))
            or None,
            "sim": rng.choice(stock_numbers + invalid_ids),
            "manufacturer_part_no": rng.choice(part_numbers + invalid_ids),
            "quoted_mfr_part_number": rng.choice(part_numbers + invalid_ids[:6]),
            "direct_equal": rng.choice(["Y", "Y", "Y", "y", None]),
            "vendor_code": rng.choice(["7", " 007", "8", "0", "x9", "1" * 25, None]),
        }
        records.append(record)
    return records + [
        record | {"record_id": 2000 + n} for n, record in enumerate(records[:30])
    ]


def _generate_receipts(rng: Random, n_versions: int) -> list:
    receipts = []
    for receipt_id in rng.sample(range(5000), 1500):
        kind = rng.choice(["purge", "import", "import", "batch", "batch"])
        feed = "west" if kind == "batch" else rng.choice(["north", "east", "south"])
        sent_at = utc_timestamp(rng.randint(1, 12)) + timedelta(
            seconds=rng.choice([0, 299.9, 300, 3600.5])
        )
        cycle_id = rng.randrange(2 if kind == "batch" else 90)
        file_id = rng.choice([None, *range(n_versions)])
        batch_no = rng.choice([None, 1, 1, 2, 3, 5000, 9000])
        status = rng.choice([200] * 7 + [201, 503, None])
        size = rng.choice([None, 2, 7])
        response = rng.choice(RESPONSES)
        request = receipt_id, cycle_id, feed, kind, file_id, batch_no, size
        receipts.append((*request, sent_at, sent_at, status, response))
    return receipts + receipts[:100]
