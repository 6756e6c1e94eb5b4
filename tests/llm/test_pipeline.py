"""Tests for the corpus pipeline, using a small corpus with one targeted case per stage."""

import hashlib

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import prose
from tests.support.tables import make_arrow_table, assert_same_rows, create_df

SCHEMAS = {
    # The last columns deliberately collide with column names the operators use internally.
    "documents": "doc_id bigint, text string, n_chars bigint, kept string, row int, key_id int",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_data_dir(path, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_its_target_case(spark, tmp_path):
    clean = {n: prose(150, n, 300) for n in range(40)}
    junk = {n: prose(150, n, 300).replace(" ", "$$$ ") for n in range(40, 60)}
    passage = clean[1][:300]
    benchmark_text = prose(20, "item", 300)
    unique_text = prose(200, "own", 300)
    stage_cases = {
        70: f"{clean[0]} w1",
        71: f"{passage}{unique_text}",
        72: f"{prose(90, 72, 300)} {benchmark_text}",
    }
    edge_cases = [
        (None, prose(99, "no id", 300)),
        (2, clean[2]),
        (80, prose(200_000, "long", 300)),
    ]
    input_dir = write_data_dir(
        tmp_path,
        documents=[
            *(clean | junk | stage_cases).items(),
            *edge_cases,
            (81, None),
            (82, ""),
        ],
        labels=[
            *((n, int(n in clean), 0) for n in range(5, 55)),
            (81, 1, 0),
            (3, None, None),
        ],
        benchmark=[(1, benchmark_text), (2, None)],
    )
    expected = [
        *clean.items(),
        (71, unique_text),
        edge_cases[0],
        edge_cases[2],
        (81, ""),
    ]
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "decoded_sha256"),
        digests,
    )


def test_passage_removal_preserves_schema_and_recomputes_n_chars(spark):
    line = "é" * 30
    rows = [(1, line, 30), (2, f"{line}è!", 32), (3, f"{line} ", 31), (4, None, None)]
    docs_df = create_df(
        spark, SCHEMAS["documents"], [(*row, "own", 1, 2) for row in rows]
    )
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df, [(*row, "own", 1, 2) for row in (rows[0], (2, "è!", 2), rows[3])]
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).collect() == []
