"""Tests for top-k search, checked against brute-force scoring of every vector."""

import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetfeed.llm import queries
from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.top_k import ImpactIndex, to_fixed_point, top_k_inner_products
from tests.support.tables import assert_same_rows, read_table_rows


def clamped_dot_product(query, vector):
    return min(max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1)


def reference_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-clamped_dot_product(query, vector), n)
            for n, vector in vectors
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def build_impact_index(vectors):
    return ImpactIndex(
        np.arange(len(vectors)), Ragged.of(pa.array(vectors, pa.list_(pa.int64())))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(2**62), 2**62), max_size=4),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_index_search_is_exact_with_ties_zeros_large_values_and_ragged_vectors(
    vectors, k
):
    expected = [
        hit[2:]
        for hit in reference_top_k([(0, vectors[0])], list(enumerate(vectors)), k)
    ]
    assert (
        list(zip(*build_impact_index(vectors).search(np.array(vectors[0], int), k, 0)))
        == expected
    )


def test_most_vectors_are_pruned_before_rescoring():
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 32)).astype(int)
    candidates = build_impact_index(list(vectors)).possible_members(
        vectors[0], 10, np.arange(4000) > 0
    )
    assert 10 <= len(candidates) <= 250


def test_edge_case_rows_across_many_shards(spark):
    valid_rows = [(n % 37, [n % 5 / 4, -0.3, n % 3 - 1.0][: n % 4]) for n in range(60)]
    valid_rows += [*valid_rows[:3], (40, [1e7]), (41, [-1e15, 2.0])]
    invalid_vectors = [None, [None], [math.nan], [1.0, math.inf], [1e30]]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 100)]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    fixed_point_col = to_fixed_point(F.col("vector"), 1024)
    vectors_df = vectors_df.withColumns(
        {"vector": fixed_point_col, "shard": F.lit("x")}
    )
    vectors = [
        (n, tuple(math.floor(1024 * x) for x in vector)) for n, vector in valid_rows
    ]
    for k in (3, 100):
        result_df = top_k_inner_products(vectors_df, vectors_df, k, shard_components=30)
        assert_same_rows(result_df, reference_top_k(set(vectors), vectors, k))
    assert top_k_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_k_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_nearest_embeddings_query_matches_reference(spark, data_dir):
    rows = read_table_rows(data_dir, "embeddings")
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in rows
    ]
    query_vectors = [vector for vector in vectors if vector[0] % 100 == 0]
    assert_same_rows(
        queries.nearest_embeddings(spark, data_dir),
        reference_top_k(query_vectors, vectors, 10),
    )
