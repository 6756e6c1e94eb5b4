"""Properties of the plans that decide whether a job still works on very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from sheetfeed.history import overlaps
from sheetfeed.operators import graph, sheets, similarity
from sheetfeed.operators.lookups import BROADCAST_SETTING, HOT_KEY_SETTING, Lookup
from sheetfeed.operators.ordering import with_range_blocks
from sheetfeed.operators.pairs import join_in_tiles
from sheetfeed.operators.sheets import (
    ROWS_PER_BLOCK,
    join_blocks,
    kept_records,
    renumber_rows,
)
from sheetfeed.quality.duplicates import count_duplicates_per_sheet
from sheetfeed.quality.files import match_feed_files, unclaimed_files
from sheetfeed.sources.archive import Archive, read_archive
from tests.support.specs import FEEDS
from tests.support.tables import assert_same_rows, utc_timestamp, create_df


@pytest.fixture
def plan_of(capsys):
    def explain(result):
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sixteen_tasks(set_conf, no_broadcasts):
    set_conf(HOT_KEY_SETTING, "100")
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.enabled", "false")


def get_max_partition_fraction(result):
    sizes = [row[1] for row in result.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_keep_first_drops_repeats_before_its_only_shuffle(spark, awkward_dir, plan_of):
    archive = read_archive(spark, awkward_dir)
    plan = plan_of(kept_records(archive.data_rows(), archive.feeds))
    steps = re.findall(r"^\(\d+\) (Exchange|WindowGroupLimit)$", plan, re.MULTILINE)
    assert steps == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_a_job_on_keys_shuffles_no_other_cells(
    spark, awkward_dir, no_broadcasts, plan_of
):
    plan = plan_of(count_duplicates_per_sheet(read_archive(spark, awkward_dir)))
    shuffled = re.findall(r"^\(\d+\) Exchange\n(Input.*)", plan, re.MULTILINE)
    assert shuffled and not any("cells" in columns for columns in shuffled)


def test_a_report_on_names_does_not_read_the_content(spark, awkward_dir, plan_of):
    plan = plan_of(unclaimed_files(spark, awkward_dir))
    assert "content" not in re.search("ReadSchema.*", plan)[0]


def test_folder_and_token_are_tested_by_the_scan(spark, awkward_dir, plan_of):
    pushed = re.search(
        "PushedFilters.*", plan_of(match_feed_files(spark, awkward_dir))
    )[0]
    assert "EqualTo(folder" in pushed and "StringContains(file_name" in pushed


def test_a_table_is_broadcast_by_its_real_size_and_not_its_compressed_size(
    spark, set_conf
):
    set_conf(BROADCAST_SETTING, "100000")
    text = F.lit("x" * 1000)
    table = Lookup.of(
        spark.range(1000).withColumns({"text": text, "texts": F.array(text)})
    )
    assert [table.select(name).is_small for name in table.rows.columns] == [
        True,
        False,
        False,
    ]


def test_keys_that_fit_a_broadcast_filter_rows_before_the_shuffle(
    spark, set_conf, plan_of
):
    set_conf(BROADCAST_SETTING, "100")
    blocks = create_df(
        spark, "file_id bigint, block bigint, text string", [(1, 0, "x" * 200)]
    )
    joined = join_blocks(
        create_df(spark, "sheet_rows", [(1, 3), (2, 3)]), Lookup.of(blocks)
    )
    assert re.search(
        "SortMergeJoin.*BroadcastHashJoin LeftSemi", plan_of(joined), re.DOTALL
    )
    assert_same_rows(joined, [(1, 3, None, "x" * 200)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_a_salted_join_is_exact_and_spreads_hot_keys(spark, sixteen_tasks, how):
    key = "elt(int(id % 3) + 1, 'hot', NULL, id % 50) AS key"
    facts = spark.range(12_000).selectExpr("id", key)
    table = create_df(
        spark, "key string, n int", [("hot", 1), ("hot", 2), ("8", 3), (None, 4)]
    )
    joined = Lookup.of(table).join(facts, ["key"], how, salt_by="id")
    assert_same_rows(joined, facts.join(table, "key", how))
    assert get_max_partition_fraction(joined) < 0.2


def test_a_tiled_join_is_exact(spark, sixteen_tasks):
    left = spark.range(900).selectExpr(
        "nullif(least(id % 9, id % 5), 4) AS key", "id % 700 AS a"
    )
    right = spark.range(300).selectExpr("least(id % 200, 2) AS key", "id AS b")
    assert_same_rows(join_in_tiles(left, right, "key"), left.join(right, "key"))


@pytest.mark.parametrize(
    "module", [similarity, overlaps, graph], ids=lambda each: each.__name__
)
def test_no_task_makes_most_of_the_pairs_of_one_key(
    spark, sixteen_tasks, monkeypatch, module
):
    shares = []

    def measured_join(*arguments):
        joined = join_in_tiles(*arguments)
        if not shares:
            shares.append((joined.count(), get_max_partition_fraction(joined)))
        return joined

    monkeypatch.setattr(module, "join_in_tiles", measured_join)
    ids = spark.range(1, 301)
    if module is similarity:
        tokens = "array_append(split('a b c d e f g h i', ' '), string(id)) AS tokens"
        n_pairs = similarity.find_similar_sets(
            ids.selectExpr("id", tokens), 0.8
        ).count()
    elif module is overlaps:
        cells = "explode(array(array('shared'), array(string(id)))) AS cells"
        n_pairs = overlaps.find_overlapping_files(
            ids.selectExpr("id AS file_id", cells)
        ).count()
    else:
        edges = ids.selectExpr("stack(2, id, 0L, 0L, -id) AS (src, dst)")
        n_pairs = graph.shortest_paths(edges).filter("hops = 2 AND src < -dst").count()
    ((n_joined, share),) = shares
    assert n_joined >= n_pairs == 300 * 299 // 2
    assert share < 0.2


def test_a_burst_at_one_moment_is_cut_into_even_blocks(spark, sixteen_tasks):
    burst = spark.range(10_000).withColumns(
        {"feed": F.lit("north"), "sent_at": F.lit(utc_timestamp(1))}
    )
    blocks = (
        with_range_blocks(burst, ["feed"], ["sent_at", "id"]).groupBy("block").count()
    )
    assert blocks.agg(F.max("count")).first()[0] < 2000


def test_one_very_long_sheet_is_spread_over_the_tasks(spark, sixteen_tasks):
    version = (
        1,
        "Shared Documents",
        "EAST MASTER",
        utc_timestamp(1),
        utc_timestamp(1),
        False,
    )
    rows = spark.range(128 * ROWS_PER_BLOCK).selectExpr(
        "1L AS file_id", "id AS sheet_row", "array_repeat(string(id), 6) AS cells"
    )
    archive = Archive(
        create_df(spark, "sheet_files", [version]), rows, FEEDS.positional
    )
    for result in (
        archive.data_rows(),
        archive.kept_records(),
        renumber_rows(archive.data_rows()),
    ):
        assert get_max_partition_fraction(result) < 0.2


def test_a_preview_sorts_only_the_cells_that_it_shows(spark, monkeypatch):
    n_sorted, first_rows = [], sheets.first_rows

    def count_and_sort(rows, *arguments):
        if "cells" in rows.columns:
            n_sorted.append(rows.count())
        return first_rows(rows, *arguments)

    monkeypatch.setattr(sheets, "first_rows", count_and_sort)
    places = {1: range(500, 2, -1), 2: range(3, 90_000, 5000), 3: [7]}
    rows = [
        ("north", file_id, n, [str(n)]) for file_id in places for n in places[file_id]
    ]
    schema = "feed string, file_id bigint, sheet_row bigint, cells array<string>"
    heads = sheets.preview_head(create_df(spark, schema, rows), FEEDS.only("north"))
    expected = [(f, *row) for f in places for row in enumerate(sorted(places[f])[:5])]
    assert_same_rows(heads.select("file_id", "row_no", "sheet_row"), expected)
    assert sum(n_sorted) == len(expected)
