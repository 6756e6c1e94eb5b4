"""Test reading CSV exports against a character-by-character reference parser."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from sheetfeed.jobs.exports import import_staged_csv, read_staged_csv
from sheetfeed.sinks.table import Table
from sheetfeed.sources.chunks import (
    CHUNK_BYTES,
    split_texts_into_chunks,
    align_to_record_boundaries,
)
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.exports import ExportReader
from tests.support import plain
from tests.support.specs import FEEDS, labels
from tests.support.tables import assert_same_rows, create_df, read_table_rows


def build_chunks(spark, texts, chunk_bytes):
    files = [
        {"file_id": n, "feed": "north", "csv_text": text}
        for n, text in enumerate(texts)
    ]
    return split_texts_into_chunks(create_df(spark, "staged_files", files), chunk_bytes)


def build_exports(spark, texts, feeds=None, chunk_bytes=CHUNK_BYTES):
    return ExportReader(build_chunks(spark, texts, chunk_bytes), feeds)


def get_reference_rows(file_id, text):
    header, *records = plain.parse_csv_records(text) or [[]]
    return [
        (
            file_id,
            record_no,
            [plain.get_cell(fields, position) for position in range(len(header))],
        )
        for record_no, fields in enumerate(records, 1)
    ]


def test_all_short_special_character_sequences_match_reference(spark):
    bodies = [
        "".join(chars) for n in range(6) for chars in product('a,"\r\n', repeat=n)
    ]
    texts = bodies + [f"x,y\n{body}" for body in bodies]
    expected = [
        row for n, text in enumerate(texts) for row in get_reference_rows(n, text)
    ]
    assert_same_rows(build_exports(spark, texts).records().drop("feed"), expected)


def test_long_fields_and_large_files_are_not_truncated(spark):
    text = "a,b\n" + '"' + '""x\r\n' * 50_000 + '",007\n' + "1, \\é \n" * 20_000
    assert_same_rows(
        build_exports(spark, [text]).records().drop("feed"), get_reference_rows(0, text)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 4])
def test_handles_arbitrary_chunk_boundaries(spark, chunk_bytes):
    texts = ['\n\r\n"a\n",b\r\n"""\n,é"x"y,"\r\n"\n\nz"\n,""\r\n\r', "a\n", 'a\n1\n"2']
    expected = [
        row for n, text in enumerate(texts) for row in get_reference_rows(n, text)
    ]
    assert_same_rows(
        build_exports(spark, texts, None, chunk_bytes).records().drop("feed"), expected
    )


def test_large_export_is_parsed_across_partitions(spark):
    text = "a,b\n" + "".join(f'{n},"two\nlines"\n' for n in range(20_000))
    aligned_df = align_to_record_boundaries(build_chunks(spark, [text], 20_000))
    partition_sizes = (
        aligned_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(text) / 3
    records_df = build_exports(spark, [text], None, 20_000).records()
    assert_same_rows(records_df.drop("feed"), get_reference_rows(0, text))


@pytest.mark.parametrize("chunk_bytes", [2, CHUNK_BYTES])
def test_rejections_include_reason(spark, chunk_bytes):
    reason_by_text = {
        "\n\r\n": "no_header",
        '"a\n1': "unclosed_quote",
        'a\n1\n"2""\n': "unclosed_quote",
        "a,b\n1\n1,2,\n3": "overlong_record",
        "a\n1": "header_mismatch",
    }
    rejections_df = build_exports(
        spark, reason_by_text, FEEDS, chunk_bytes
    ).rejections()
    assert_same_rows(
        rejections_df.select("file_id", "reason"), enumerate(reason_by_text.values())
    )


def test_read_staged_csv_matches_reference(spark, any_dir):
    files = read_table_rows(any_dir, "staged_files")
    expected = [
        row
        for file in files
        for row in get_reference_rows(file["file_id"], file["csv_text"])
    ]
    assert_same_rows(read_staged_csv(spark, any_dir), expected)


def test_importing_twice_appends_each_valid_file_once(spark, any_dir, tmp_path):
    feeds = read_feeds(spark, any_dir).positional
    expected = []
    for file in read_table_rows(any_dir, "staged_files"):
        header, *records = plain.parse_csv_records(file["csv_text"]) or [[]]
        if file["feed"] in feeds.names and header == labels(feeds[file["feed"]]):
            cleaned_records = plain.kept_records(
                list(enumerate(records, 1)), feeds[file["feed"]]
            )
            expected += [
                (file["file_id"], record_no, file["feed"], *record)
                for record_no, *record in cleaned_records
            ]
    import_staged_csv(spark, any_dir, str(tmp_path))
    assert_same_rows(import_staged_csv(spark, any_dir, str(tmp_path)), expected)
    n_hosted = len(read_table_rows(any_dir, "hosted_records"))
    assert Table(spark, f"{tmp_path}/target").read().count() == n_hosted + len(expected)
