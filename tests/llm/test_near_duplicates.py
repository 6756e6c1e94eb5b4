"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfeed.llm import near_duplicates, queries
from sheetfeed.llm.minhash import SimilarityConfig, prune_candidate_pairs
from sheetfeed.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import make_docs_df, make_edge_case_rows, prose, words
from tests.support.plain_graphs import find_components
from tests.support.tables import assert_same_rows, read_table_rows


def shingles(text):
    tokens = (text or "").lower().encode().split()
    return frozenset(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def reference_similar_pairs(shingle_sets, threshold=0.8):
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if min(len(a), len(b)) / max(len(a), len(b)) >= threshold:
            n_shared = len(a & b)
            if (similarity := n_shared / (len(a) + len(b) - n_shared)) >= threshold:
                yield i, j, similarity


def reference_clusters(rows):
    edges = [
        pair[:2]
        for pair in reference_similar_pairs([shingles(text) for _, text in rows])
    ]
    components = find_components([*edges, *((i, i) for i in range(len(rows)))])
    degrees = Counter(i for edge in edges for i in edge)
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in components if components[j] == components[i]]
        yield doc_id, min((n for n in ids if n is not None), default=None), len(
            ids
        ), degrees[i]


def make_near_duplicate_rows():
    """Build many edits of one text, a chain of sliding windows, and pairs at the threshold."""
    base = words(100, "base")
    long = words(400, "chain")
    short = words(14, "short")
    edits = [
        [*base[: n % 100], f"edit{n}", *base[n % 100 + 1 + n % 3 :]] for n in range(150)
    ]
    chain = [long[start : start + 100] for start in range(0, 300, 9)]
    texts = [*edits, base, base, *chain, short, short[:12], short[:11]]
    return [(1000 - n, " ".join(text)) for n, text in enumerate(texts)]


def test_pruning_drops_dissimilar_pairs_early_and_keeps_pairs_at_threshold():
    min_matches = SimilarityConfig().fewest_matches()
    rng = np.random.default_rng(0)
    n_pairs, n_hashes = 20_000, max(min_matches)
    for similarity, n_rounds, n_expected in (
        (0.8, 6, n_pairs),
        (0.05, 1, 0),
        (0.4, 6, 0),
    ):
        mismatches = rng.random((n_pairs, n_hashes)) >= similarity
        signatures = np.vstack([np.zeros(n_hashes), mismatches]).astype(np.uint8)
        first_rounds = dict(list(min_matches.items())[:n_rounds])
        left, _ = prune_candidate_pairs(
            signatures, np.zeros(n_pairs, int), np.arange(n_pairs) + 1, first_rounds
        )
        assert len(left) == n_expected


def test_clusters_match_reference_when_groups_span_many_cells(spark, no_broadcasts):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (None, prose(100, "base").upper()),
    ]
    clusters_df = cluster_near_duplicates(make_docs_df(spark, rows), cell_sets=16)
    assert_same_rows(clusters_df, reference_clusters(rows))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_pairs_have_exact_jaccard_similarity(spark, threshold):
    id_by_shingles = {
        shingles(text): doc_id for doc_id, text in make_near_duplicate_rows()
    }
    ids = list(id_by_shingles.values())
    expected = [
        (*sorted((ids[i], ids[j])), s)
        for i, j, s in reference_similar_pairs(id_by_shingles, threshold)
    ]
    docs_df = make_docs_df(spark, make_near_duplicate_rows())
    assert_same_rows(
        find_similar_pairs(docs_df, SimilarityConfig(threshold), cell_sets=40), expected
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    a, b = prose(100, "a"), prose(100, "b")
    rows = [
        (3, a),
        (2, f"{a} more"),
        (2, f"{a} more"),
        (2, b),
        (None, b),
        (7, None),
        (8, ""),
    ]
    docs_df = make_docs_df(spark, rows).withColumns(
        {"row": F.lit(1), "digest": F.lit("own")}
    )
    expected = [(2, f"{a} more"), (2, b), (7, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, 1, "own") for row in expected]
    )


def test_large_groups_are_clustered_without_comparing_all_cell_pairs(
    spark, monkeypatch
):
    def make_variants(base, n):
        return [[*base[: i % 200], f"edit{i}", *base[i % 200 + 1 :]] for i in range(n)]

    # One text connects the first two groups. The third shares LSH bands with them, but no edge.
    long = words(400, "long")
    groups = [
        text for start in (0, 30, 70) for text in make_variants(long[start:][:200], 200)
    ]
    shifted_texts = [long[start:][:200] for start in (15, 88, 106, 150)]
    rows = [(-n, " ".join(text)) for n, text in enumerate([*groups, *shifted_texts])]
    tile_counts = []
    original_links = near_duplicates._links

    def count_tiles(docs, members, tiles, similarity):
        tile_counts.append(tiles.count())
        return original_links(docs, members, tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_links", count_tiles)
    deduplicated_df = drop_near_duplicates(
        make_docs_df(spark, rows), cell_sets=16
    ).select("doc_id")
    cluster_ids = {cluster_id for _, cluster_id, _, _ in reference_clusters(rows)}
    assert_same_rows(deduplicated_df, zip(cluster_ids))
    assert len(cluster_ids) == 3 and len(tile_counts) == 2

    tile_counts.clear()
    single_group = [
        (n, " ".join(text)) for n, text in enumerate(make_variants(long[:200], 1600))
    ]
    assert_same_rows(
        drop_near_duplicates(make_docs_df(spark, single_group), cell_sets=16),
        single_group[:1],
    )
    # Comparing all pairs of the 100 cells would take 5,050 tiles.
    assert sum(tile_counts) <= 200


def test_near_duplicate_links_query_matches_reference(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_links(spark, data_dir), reference_clusters(rows)
    )
