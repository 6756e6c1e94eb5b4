from dataclasses import replace

import pytest

from sheetfeed import ColumnSpec, FeedSet, SpecError
from sheetfeed.sources.config import read_feeds
from tests.support.specs import FEEDS, NORTH


@pytest.mark.parametrize(
    ("column", "complaint"),
    [
        ((1, "New", "new", 99), "repeated positions"),
        ((8, "New", "LOW_COST", 99), "repeated column names"),
        ((8, "New", "new", 6), "repeated field numbers"),
        ((8, "New", "new", 99, "guess"), "unknown coercion"),
        ((8, "New", "new", 99, "none", "fancy"), "unknown format rule"),
        ((8, "New", "Cust. ID #", 99), "only letters"),
        ((8, "New", "sheet_row", 99), "reserved"),
        ((-1, "New", "new", 99), "negative"),
    ],
)
def test_invalid_column_spec_is_rejected(column, complaint):
    with pytest.raises(SpecError, match=complaint):
        replace(NORTH, columns=(*NORTH.columns, ColumnSpec(*column)))


def test_feed_requires_key_column_and_unique_valid_name():
    with pytest.raises(SpecError, match="mdm_sort"):
        replace(NORTH, columns=NORTH.columns[1:])
    with pytest.raises(SpecError, match="repeated feed names"):
        FeedSet([NORTH, NORTH])
    with pytest.raises(SpecError, match="folder"):
        replace(NORTH, name="../north")


def test_multiple_unloaded_columns_are_allowed():
    unloaded_columns = ColumnSpec(8, "A", "a", 0), ColumnSpec(9, "B", "b", 0)
    assert (
        replace(NORTH, columns=NORTH.columns + unloaded_columns).loaded == NORTH.columns
    )


def test_specs_are_read_from_config_tables(spark, awkward_dir):
    assert set(read_feeds(spark, awkward_dir)) == set(FEEDS)
