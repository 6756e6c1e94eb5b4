"""Tests for repeated-passage removal, checked against a brute-force sliding-window reference."""

import hashlib
import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfeed.llm import anchors, queries
from sheetfeed.llm.repeats import remove_repeats
from sheetfeed.llm.suffix_arrays import longest_previous_factors
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_ragged_texts,
)
from tests.support.tables import assert_same_rows, read_table_rows


def reference_removal(rows, n=50):
    """Yield the id, removed byte ranges and remaining bytes of each row."""
    seen, rows = set(), [(doc_id, (text or "").encode()) for doc_id, text in rows]
    yield from ((None, [], data) for doc_id, data in rows if doc_id is None)
    for doc_id, group in groupby(
        sorted(row for row in rows if row[0] is not None), lambda r: r[0]
    ):
        doc_windows = set()
        for _, data in group:
            mask = bytearray(len(data))
            for start in range(len(data) - n + 1):
                doc_windows.add(window := data[start : start + n])
                if window in seen:
                    mask[start : start + n] = b"x" * n
            spans = [match.span() for match in re.finditer(b"x+", mask)]
            yield doc_id, spans, bytes(
                byte for byte, is_removed in zip(data, mask) if not is_removed
            )
        seen |= doc_windows


def assert_removal_matches_reference(spark, rows, n=50, **options):
    result = remove_repeats(make_docs_df(spark, rows), n, **options).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], row.kept) for row in result
    ]
    assert_same_rows(actual, reference_removal(rows, n))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab\0", max_size=14)),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([1, 2, 3, 4, 7]),
)
def test_previous_factors_are_longest_matches_in_earlier_documents(
    passages, min_length
):
    def longest_match_length(doc_id, suffix):
        earlier_texts = [text for other_id, text in passages if other_id < doc_id]
        lengths = range(
            min_length, min(len(suffix), 2 ** (min_length - 1).bit_length()) + 1
        )
        return max(
            (n for n in lengths if any(suffix[:n] in text for text in earlier_texts)),
            default=0,
        )

    doc_ids, texts = zip(*passages)
    factors = longest_previous_factors(
        make_ragged_texts(*texts), np.array(doc_ids), min_length
    )
    expected = [
        longest_match_length(doc_id, text[i:])
        for doc_id, text in passages
        for i in range(len(text))
    ]
    assert factors.tolist() == expected


def test_edge_case_rows_and_matches_at_minimum_length(spark):
    line = prose(40, "line")
    rows = [
        *make_edge_case_rows(),
        (100, line),
        (101, f"<{line[:49]}>{line[60:110]}<{line[5:30]}"),
        (102, line[30:]),
        (102, line[30:]),
        (None, line),
        (103, "ab" * 30_000),
        (104, "é" * 30 + "è"),
        (105, "é" * 30 + "ê"),
        (2**63 - 1, line + line),
    ]
    assert_removal_matches_reference(spark, rows, block_bytes=2**18)


@pytest.mark.parametrize("n", [3, 12, 50])
def test_texts_spliced_from_shared_sources(spark, no_broadcasts, n):
    rng = Random(n)
    sources = ["".join(rng.choices("abc ", k=300)) for _ in range(4)]

    def sample_substring():
        start = rng.randrange(300)
        return rng.choice(sources)[start : start + rng.randrange(120)]

    rows = [
        (
            rng.randrange(250),
            sample_substring() + sample_substring() + sample_substring(),
        )
        for _ in range(300)
    ]
    assert_removal_matches_reference(spark, rows, n, block_bytes=4000)


def test_passage_exceeding_max_routed_occurrences(spark):
    passage = prose(14, "passage")
    n_docs = anchors.MAX_ROUTED_OCCURRENCES + 100
    rows = [
        (-n, f"{prose(2, n, 9)} {passage} {prose(3, -n, 9)}") for n in range(n_docs)
    ]
    assert_removal_matches_reference(spark, rows, block_bytes=2**18)


def test_removal_preserves_character_boundaries_and_extra_columns(spark):
    shared = "x" * 60
    docs_df = make_docs_df(spark, [(1, f"á{shared}é"), (2, f"š{shared}è")])
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("row", "key_id", "kept", "a.b")}
    )
    result_df = (
        remove_repeats(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .drop("text", "removed")
    )
    assert_same_rows(result_df, [(2, "row", "key_id", "a.b", "šè".encode())])


def test_empty_table_and_texts_shorter_than_window(spark):
    assert_removal_matches_reference(spark, [])
    assert_removal_matches_reference(spark, [(1, "short"), (2, None)])


def test_repeated_passages_query_matches_reference(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in reference_removal(rows)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
