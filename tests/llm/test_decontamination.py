"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from sheetfeed.llm import queries
from sheetfeed.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import make_docs_df, make_edge_case_rows, prose, words
from tests.support.tables import assert_same_rows, create_df, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(rows, items, overlap):
    for item_id, item_tokens in ((row_id, split(text)) for row_id, text in items):
        window_size = min(len(item_tokens), overlap.window)
        tolerance = overlap.tolerance(window_size)
        for doc_id, doc_tokens in ((row_id, split(text)) for row_id, text in rows):
            matches = [
                (i, n_mismatches)
                for i in range(len(doc_tokens) - window_size + 1)
                for j in range(len(item_tokens) - window_size + 1)
                for n_mismatches in [
                    sum(
                        a != b
                        for a, b in zip(
                            doc_tokens[i : i + window_size], item_tokens[j:]
                        )
                    )
                ]
                if n_mismatches <= tolerance
            ]
            if matches:
                starts, mismatch_counts = zip(*matches)
                yield doc_id, item_id, min(starts), max(starts) + window_size - 1, min(
                    mismatch_counts
                )


def test_matches_up_to_two_substitutions_at_any_position(spark):
    item_tokens = words(13, "item")
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join("other" if i in p else word for i, word in enumerate(item_tokens))
        for p in substitutions
    ]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, " ".join(item_tokens))])
    overlaps_df = find_benchmark_overlaps(
        make_docs_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert_same_rows(
        overlaps_df,
        [(n, 1, 0, 12, len(p)) for n, p in enumerate(substitutions) if len(p) < 3],
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(11, 2, ("###-#",))], ids=["three", "one"]
)
def test_matches_reference_on_small_vocabulary(spark, no_broadcasts, overlap):
    rng = Random(0)
    items = [(n, prose(n, n, 2)) for n in (0, 3, 6, 7, 9, 12, 13, 14, 20)]
    rows = [(n, prose(rng.randrange(40), -n, 2)) for n in range(60)]
    overlaps_df = find_benchmark_overlaps(
        make_docs_df(spark, rows), create_df(spark, ITEMS_SCHEMA, items), overlap
    )
    assert_same_rows(overlaps_df, reference_overlaps(rows, items, overlap))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("######",))


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark):
    item_text = prose(20, "item")
    leaked_text = f"Before. {item_text.upper().replace(' ', ', ')} After."
    leaked_rows = [(50, leaked_text), (50, leaked_text), (None, leaked_text)]
    docs_df = make_docs_df(spark, [*make_edge_case_rows(), *leaked_rows]).withColumns(
        {"count": F.lit(7), "seed": F.lit(8)}
    )
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item_text), (1, item_text), (None, item_text), (2, None), (3, "")],
    )
    expected = [
        (*row, 7, 8, row in leaked_rows, 2 * (row in leaked_rows))
        for row in [*make_edge_case_rows(), *leaked_rows]
    ]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, 7, 8) for row in make_edge_case_rows()],
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert flag_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_flags_documents_containing_benchmark_text(spark, data_dir):
    def get_ngrams(row, n):
        return set(zip(*(split(row["text"])[i:] for i in range(n))))

    docs, items = (
        read_table_rows(data_dir, name) for name in ("documents", "benchmark")
    )
    exact_match_ids, candidate_ids = (
        {
            doc["doc_id"]
            for doc in docs
            if not benchmark_ngrams.isdisjoint(get_ngrams(doc, n))
        }
        for n in (13, 4)
        for benchmark_ngrams in [set().union(*(get_ngrams(item, n) for item in items))]
    )
    result = queries.benchmark_contamination(spark, data_dir).collect()
    assert len(result) == len(docs)
    assert (
        set()
        < exact_match_ids
        <= {row.doc_id for row in result if row.contaminated}
        <= candidate_ids
    )
