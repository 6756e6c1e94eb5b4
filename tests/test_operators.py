"""Tests that the block-wise and pre-filtered operators match their naive implementations."""

from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetfeed.history.overlaps import find_overlapping_files
from sheetfeed.operators import sheets
from sheetfeed.operators.graph import connected_components, shortest_paths
from sheetfeed.operators.headers import make_unique_labels
from sheetfeed.operators.ordering import with_running_totals, with_adjacent_rows
from sheetfeed.operators.similarity import find_similar_sets
from tests.support import plain_graphs
from tests.support.tables import assert_same_rows, create_df

EDGE_SCHEMA = "src bigint, dst bigint"


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(1)
    times = rng.sample(range(-500, 500), 300)
    rows = [(rng.choice("aaab"), time, rng.randint(-3, 9)) for time in times]
    return create_df(
        spark, "key string, time int, amount int", [*rows, ("alone", 0, 1)]
    )


def test_running_totals_match_window_functions(events):
    window = Window.partitionBy("key")
    running_sum = F.sum("amount").over(window.orderBy("time"))
    total = F.sum("amount").over(window)
    expected_df = events.select("*", running_sum, total)
    result_df = with_running_totals(
        events, ["key"], F.floor(events.time / 16), ["time"], sum=events.amount
    )
    assert_same_rows(result_df, expected_df)


def test_adjacent_rows_match_lag_and_lead(events, set_conf):
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    window = Window.partitionBy("key").orderBy("time")
    time_struct = F.struct("time")
    window_exprs = F.row_number(), F.lag(time_struct), F.lead(time_struct)
    expected_df = events.select("*", *[expr.over(window) for expr in window_exprs])
    result_df = with_adjacent_rows(events, ["key"], ["time"])
    assert sorted(result_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("size", [1, 7, 1000, None])
def test_batches_are_consecutive_across_gaps_and_blocks(spark, size):
    rng = Random(2)
    file_row_numbers = [
        sorted(rng.sample(range(5 * sheets.ROWS_PER_BLOCK), n)) for n in (1, 1000, 2001)
    ]
    expected = [
        ("west", file_id, sheet_row, i // size + 1 if size else 1)
        for file_id, row_numbers in enumerate([*file_row_numbers, [3, 2**40]])
        for i, sheet_row in enumerate(row_numbers)
    ]
    shuffled_rows = rng.sample(expected, len(expected))
    rows_df = create_df(
        spark, "feed string, file_id bigint, sheet_row bigint", shuffled_rows
    )
    assert_same_rows(sheets.assign_batches(rows_df, size), expected)


def test_labels_are_made_unique(spark):
    cases = [
        (
            ["A", None, "N/A", " A"],
            ["A", "Unnamed: 1", "Unnamed: 2", " A", "Unnamed: 4"],
        ),
        (["A", "B", "A", "A", "cut"], ["A", "B", "A.1", "A.2"]),
        (["A", "A", "A.1", "A.1.1"], ["A", "A.1", "A.1.2", "A.1.1"]),
        (None, ["Unnamed: 0"]),
    ]
    headers_df = create_df(
        spark, "header array<string>, width int", [(h, len(r)) for h, r in cases]
    )
    labels_df = headers_df.select(make_unique_labels(F.col("header"), F.col("width")))
    assert_same_rows(labels_df, [(expected,) for _, expected in cases])


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(3)
    chain_edges = list(pairwise(rng.sample(range(1000), 1000)))
    star_edges = [(5000, leaf) for leaf in range(2000, 2500)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)
    ]
    edges = [(a, b) for a, b in chain_edges + star_edges + random_edges * 2 if a != b]
    components_df = connected_components(create_df(spark, EDGE_SCHEMA, edges)).rows
    result_df = components_df.select(
        "node", F.min("node").over(Window.partitionBy("leader"))
    )
    assert_same_rows(result_df, plain_graphs.find_components(edges).items())


def test_shortest_paths_through_chains_shortcuts_and_cycles(spark):
    rng = Random(4)
    edges = [*pairwise(range(70)), (3, 30), (69, 60), (5, 5)]
    edges += [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(80)]
    result_df = shortest_paths(create_df(spark, EDGE_SCHEMA, [*edges, (None, 1)]))
    assert_same_rows(result_df, plain_graphs.shortest_paths(edges))


def test_graph_operators_handle_empty_edge_list(spark):
    assert connected_components(create_df(spark, EDGE_SCHEMA, [])).rows.isEmpty()
    assert shortest_paths(create_df(spark, EDGE_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "across"), [(0.8, None), (0.5, "side"), (1.0, None)]
)
def test_similarity_join_finds_all_matching_pairs(spark, threshold, across):
    rng = Random(5)
    vocabulary = [f"t{n}" for n in range(160)]
    token_sets = [set()]
    for size in (1, 2, 3, 4, 5, 9, 10, 11, 16, 22, 24, 27, 37, 90, 100, 110):
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(12):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 5))
            token_sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(vocabulary, rng.randint(0, 1 + size // 8)),
                }
            )
    rows = [(n, n % 3 == 0, list(tokens)) for n, tokens in enumerate(token_sets)]
    tokens_df = create_df(spark, "id bigint, side boolean, tokens array<string>", rows)
    expected = [
        (a, b, similarity)
        for a, b, similarity in plain_graphs.find_similar_pairs(
            dict(enumerate(token_sets)), threshold
        )
        if not across or rows[a][1] != rows[b][1]
    ]
    assert expected
    assert_same_rows(find_similar_sets(tokens_df, threshold, across), expected)


def test_file_overlaps_with_duplicates_subsets_and_boilerplate(spark):
    rng, contents = Random(6), []
    for _ in range(60):
        source_rows = sorted(rng.choice(contents)) if contents else []
        copied_rows = rng.sample(source_rows, rng.randint(0, len(source_rows)))
        random_rows = [f"row {rng.randrange(300)}" for _ in range(rng.randrange(6))]
        contents += [{"boilerplate", *copied_rows, *random_rows}] * rng.choice(
            [1, 1, 1, 3]
        )
    rows = [
        (file_id, [None, text, *rng.choice([[], ["N/A"], ["", None]])])
        for file_id, content in enumerate(contents)
        for text in [*content, *content, None]
    ]
    expected = [
        (a, b, len(rows_a), len(rows_b), len(rows_a & rows_b))
        for (a, rows_a), (b, rows_b) in combinations(enumerate(contents), 2)
        if 2 * len(rows_a & rows_b) >= min(len(rows_a), len(rows_b))
    ]
    result_df = find_overlapping_files(
        create_df(spark, "file_id bigint, cells array<string>", rows)
    )
    assert_same_rows(result_df, expected)
