"""Test coercions and format rules on fixed examples and against a Python reference on generated text."""

from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfeed.functions import identifiers, missing, names, text
from sheetfeed.functions.receipts import parse_import_receipt, parse_purge_receipt
from sheetfeed.plans.rules import COERCIONS, RULES, clean_cell
from tests.support import plain
from tests.support.awkward import CELLS, KEYS
from tests.support.tables import create_df

RULE_FUNCTIONS = (
    RULES
    | COERCIONS
    | {
        "missing_to_null": missing.missing_to_null,
        "missing_to_blank": missing.missing_to_blank,
        "xml_field": text.clean_xml_string,
        "output_name": names.derive_output_name,
        "numeric_code": identifiers.numeric_code,
        "part_key": identifiers.part_key,
    }
)
# For each function: ({input: expected output}, [inputs returned unchanged]).
RULE_TEST_CASES = {
    "missing_to_null": (
        {"N/A": None, "nan": None, "": None},
        ["banana", "none", " NA"],
    ),
    "missing_to_blank": ({None: "", "NaN": ""}, ["banana"]),
    "numeric": (
        {
            "007": "7",
            "1e3": "1000",
            "-0": "0",
            "7.50": "7.5",
            "1e-7": "0.0000001",
            "1d": None,
        }
        | {
            "2e23": "2" + "0" * 23,
            "5e-324": "0." + "0" * 323 + "5",
            "1,000": None,
            "1e999": None,
        },
        ["1.004", "-12", "0.13043478260869565"],
    ),
    "timestamp": (
        {
            "1/15/2024": "2024-01-15",
            "45292": "2024-01-01",
            "45292.3": "2024-01-01 07:12:00",
        }
        | {"2024-01-15T00:00:00": "2024-01-15", "2/30/2024": None, "20240115": None},
        ["2024-01-15", "2024-03-10 02:30:00"],
    ),
    "strict": (
        {"Yes": "Y", "True": "Y", "No": "N", "yes": None, "1": None},
        ["Y", "N"],
    ),
    "date": (
        {
            "45292.75": "2024-01-01",
            "0": "1899-12-30",
            "60": "1900-02-28",
            "106751": "2192-04-08",
        },
        ["106752", "1.2.3", "-5", " 45292", "45292\n", "2024-01-15 00:00:00"],
    ),
    "number": (
        {" 12.0 ": "12", "00123": "123", "12E3": "12000", "-0": "0"}
        | {"2.999": "3.00", "2.675": "2.67"},
        ["1,200", "1d", "Infinity"],
    ),
    "currency": (
        {
            "5": "5.00",
            "0.125": "0.12",
            "0.375": "0.38",
            "1.005": "1.00",
            "-0.001": "-0.00",
        }
        | {"1234567.891": "1234567.89", "-919059891422965.9": "-919059891422965.88"},
        ["$5", "1,200"],
    ),
    "percent": ({"0.256": "0.26", "25": "25.00"}, ["25%"]),
    "checkbox": (
        {"yes": "Y", "1": "Y", "0": "N", "maybe": "MAYBE", " yes ": " YES "},
        ["1.0"],
    ),
    "phone": (
        {"tel: 425.555.0123": "(425) 555-0123"},
        ["+1 425 555 0123", "555-0123", "4255550123.0", "(425) 555-0123"],
    ),
    "email": ({"\t Buyer@Example.COM\xa0": "buyer@example.com"}, ["not an address"]),
    "email_trim": ({" Buyer@Example.COM ": "Buyer@Example.COM"}, []),
    "text": (
        {
            " A&B <1> ": "A&amp;B &lt;1&gt;",
            "3\" 5'": "3&quot; 5&apos;",
            "&amp;": "&amp;amp;",
        }
        | {"\x01 a\x0bb ": "ab"},
        ["a\tb\nc", "a\x7f", "a" + " " * 32_000 + "b"],
    ),
    "plain_text": ({" A&B\x01 ": "A&B"}, ["<1>"]),
    "xml_field": ({" <b>A&B</b> ": " bA&amp;B/b ", "5'": "5&#x27;"}, [" a "]),
    "output_name": ({"a.xlsb.xlsb": "a.csv.csv"}, ["a.XLSB", "a.xlsm"]),
    "numeric_code": ({" 0070": "70", "000": None, "7.0": None, "７": None}, ["9" * 30]),
    "part_key": (
        {"ab-12 34": "AB1234", "PENDING": None, "A-123": None, "ßßß1": None},
        ["123456"],
    ),
}


@pytest.mark.parametrize("name", RULE_TEST_CASES)
def test_rule_returns_expected_values(spark, name):
    changed, unchanged = RULE_TEST_CASES[name]
    expected = changed | {value: value for value in unchanged}
    cells_df = create_df(spark, "cell string", zip(expected))
    assert (
        dict(cells_df.select("cell", RULE_FUNCTIONS[name](F.col("cell"))).collect())
        == expected
    )


@pytest.fixture(scope="module")
def assert_cleaned_like_plain_python(spark):
    coercion_rule_pairs = [(coercion, rule) for coercion in COERCIONS for rule in RULES]
    cleaned = F.transform(
        F.array("cell"),
        lambda cell: F.array(
            *[clean_cell(cell, *pair) for pair in coercion_rule_pairs]
        ),
    )

    def assert_matches_reference(cells):
        # At or above this magnitude, only the leading digits of a formatted number are defined.
        in_range = [cell for cell in cells if abs(plain.parse_number(cell) or 0) < 1e18]
        results = (
            create_df(spark, "cell string", zip(in_range))
            .select("cell", cleaned[0])
            .collect()
        )
        for cell, values in results:
            for (coercion, rule), value in zip(coercion_rule_pairs, values):
                coerced = plain.coerce(cell, coercion)
                expected = "" if coerced is None else plain.apply_rule(coerced, rule)
                assert value == expected, (cell, coercion, rule)

    return assert_matches_reference


def test_edge_cases_and_rounding_ties_match_reference(assert_cleaned_like_plain_python):
    rng = Random(1)
    ties = [f"{n / 1000:.3f}" for n in range(-2005, 2005, 10)]
    doubles = [
        repr(rng.uniform(-1, 1) * 10 ** rng.randint(-9, 16)) for _ in range(2000)
    ]
    assert_cleaned_like_plain_python([*filter(None, CELLS + KEYS), *ties, *doubles])


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text("0123456789+-.eE/: T", max_size=12)
        | st.text(st.characters(max_codepoint=0x17F)),
        min_size=200,
    )
)
def test_generated_cells_match_reference(assert_cleaned_like_plain_python, cells):
    assert_cleaned_like_plain_python(cells)


def test_parses_hosted_service_responses(spark):
    success_xml = "<errcode>0</errcode>"
    expected = {
        (200, success_xml + "<num_recs_added>7</num_recs_added>"): (
            True,
            7,
            None,
            None,
        ),
        (200, success_xml + "<num_records_deleted>3</num_records_deleted>"): (
            True,
            None,
            None,
            3,
        ),
        (201, success_xml + f"<num_recs_added>{'9' * 19}</num_recs_added>"): (
            True,
            None,
            None,
            None,
        ),
        (200, "<errtext>a\n</errtext><errtext>Bad id</errtext>"): (
            False,
            None,
            "Bad id",
            None,
        ),
        (200, "<errtext></errtext>"): (False, None, "", None),
        (200, "not xml"): (False, None, None, None),
        (500, success_xml + "<errtext>x</errtext>"): (False, None, None, None),
        (None, None): (False, None, None, None),
    }
    response_cols = F.col("status"), F.col("response")
    parsed_df = create_df(spark, "status int, response string", expected).select(
        *response_cols,
        parse_import_receipt(*response_cols),
        parse_purge_receipt(*response_cols),
    )
    assert {
        row[:2]: (*row[2], row[3].n_deleted) for row in parsed_df.collect()
    } == expected
