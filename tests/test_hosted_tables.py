"""Tests for polling and typed publishing on realistic tables, against a pure-Python reference."""

import re

from sheetfeed.functions.text import XML_ENTITIES
from sheetfeed.jobs.typed import publish_typed_items
from sheetfeed.sources.config import read_feeds
from tests.support import plain
from tests.support.tables import assert_same_rows, read_table_rows


def parse_typed_value(text, rule):
    """Return the index of the output array for the rule's type and the parsed value (or None)."""
    if rule in ("number", "currency", "percent"):
        return 0, plain.parse_number(text)
    if rule == "date":
        return (
            1,
            text and plain.parse_timestamp(text) and plain.parse_timestamp(text).date(),
        )
    if rule == "checkbox":
        return 2, text and {"Y": True, "N": False}.get(plain.apply_rule(text, rule))
    if rule == "text" and text:
        entity_to_char = {entity: char for char, entity in XML_ENTITIES.items()}
        return 3, re.sub(
            "|".join(entity_to_char), lambda match: entity_to_char[match[0]], text
        )
    return 3, text


def test_publish_typed_items_matches_reference(spark, any_dir):
    feeds = read_feeds(spark, any_dir).positional
    expected = []
    for row in read_table_rows(any_dir, "hosted_records"):
        if row["feed"] in feeds.names:
            values_by_type = [[], [], [], []]
            unparsed_columns = []
            for column in feeds[row["feed"]].loaded:
                text = plain.get_cell([(row[column.name] or "").strip()], 0)
                type_index, value = parse_typed_value(text, column.rule)
                values_by_type[type_index].append(value)
                unparsed_columns += [column.name] * (text is not None and value is None)
            expected.append(
                (row["record_id"], row["feed"], *values_by_type, unparsed_columns)
            )
    assert_same_rows(publish_typed_items(spark, any_dir), expected)
