"""Run every query on empty tables and on edge-case rows with potentially colliding column names."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetfeed.llm import queries
from tests.llm.support import prose
from tests.support.tables import make_arrow_table

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]
COLLIDING_COLUMNS = (
    "row key_id key_hash count counts tokens n_tokens n_chars held_out score rank digest block "
    "shard start spans kept removed host page path blocks layout vector grade rating keep seed a.b"
).split()
TEXT = prose(40, "text")
ROWS = [
    (0, TEXT),
    (0, TEXT),
    (0, "other"),
    (1, ""),
    (2, None),
    (None, TEXT),
    (None, None),
]


def make_edge_case_tables():
    ids = [doc_id for doc_id, _ in ROWS]
    embeddings = pa.array([text and [0.5, len(text)] or None for _, text in ROWS])
    return {
        "documents": make_arrow_table("doc_id bigint, text string", ROWS),
        "benchmark": make_arrow_table("item_id bigint, text string", ROWS),
        "pages": make_arrow_table(
            "page_id bigint, html string, url string, text string", ROWS
        ),
        "labels": make_arrow_table(
            "doc_id bigint, quality int, toxic int", zip(ids, ids, ids[::-1])
        ),
        "embeddings": pa.table({"vec_id": ids, "embedding": embeddings}),
    }


@pytest.mark.parametrize("n_rows", [0, len(ROWS)])
def test_every_query_returns_expected_row_count(spark, tmp_path, n_rows):
    for name, table in make_edge_case_tables().items():
        for column in COLLIDING_COLUMNS:
            table = table.append_column(column, pa.repeat("own", len(table)))
        pq.write_table(table[:n_rows], tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
    # All valid vectors share one id, and nearest-neighbour search excludes the query's own id.
    expected = [
        0 if query is queries.nearest_embeddings else n_rows for query in QUERIES
    ]
    assert list(map(len, results)) == expected and len(QUERIES) == 10
