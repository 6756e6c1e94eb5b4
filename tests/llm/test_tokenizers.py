"""Check token counts against greedy matching, and BPE and token files against public libraries."""

import hashlib
import re
import string
import struct
import zlib
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetfeed.llm import queries, words
from sheetfeed.llm.byte_bpe import ByteBpe, merge_pairs
from sheetfeed.llm.pretokenizer import Pretokenizer
from sheetfeed.llm.token_counts import LongestMatchAutomaton, WordPieces, count_tokens
from sheetfeed.llm.token_files import (
    TokenFileLayout,
    LibraryEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)
from sheetfeed.llm.vocabularies import PieceCache, read_ranks, resolve_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_ragged_texts,
)
from tests.support.tables import assert_same_rows, read_table_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_TEXTS = [
    "".join(chars) for n in range(6) for chars in product("sl1' \n.é\xa0", repeat=n)
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer_json():
    return resolve_tokenizer_file(queries.TOKENIZER_JSON)


def encode_with_library(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def count_greedy_tokens(word, pieces, max_piece_length=70):
    start, n_tokens, vocabulary = 0, 0, pieces.initial
    while start < len(word):
        ends = range(min(start + max_piece_length, len(word)), start, -1)
        start = next((end for end in ends if word[start:end] in vocabulary), None)
        if start is None:
            return 0
        n_tokens, vocabulary = n_tokens + 1, pieces.continuing
    return n_tokens


def reference_counts(text, pieces):
    punctuation = re.escape(string.punctuation)
    text_words = regex.findall(rf"[{punctuation}]|[^\s{punctuation}]+", text or "")
    counts = [count_greedy_tokens(word.encode(), pieces) for word in text_words]
    return len(counts), sum(count or 1 for count in counts), counts.count(0)


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_automaton_count_matches_greedy_tokenization(vocabulary, word):
    pieces = WordPieces.from_marked(vocabulary)
    automaton = LongestMatchAutomaton(pieces.initial, pieces.continuing)
    assert automaton.count(word.encode()) == count_greedy_tokens(word.encode(), pieces)


def test_token_counts_for_edge_case_rows(spark):
    pieces = WordPieces.from_marked(
        ["w", "w1", "ab", "##ab", "##aba", "##1", "##12", "!", "café"]
    )
    counts_df = make_docs_df(spark, make_edge_case_rows()).select(
        "doc_id", count_tokens("text", pieces).alias("n")
    )
    expected = [
        (doc_id, *reference_counts(text, pieces))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n.*"), expected)
    assert make_docs_df(spark, []).select(count_tokens("text", pieces)).collect() == []


def test_token_counts_query_matches_reference(spark, data_dir):
    pieces = WordPieces.from_rank_file(resolve_tokenizer_file(queries.RANK_FILE))
    docs = read_table_rows(data_dir, "documents")
    expected = [(doc["doc_id"], *reference_counts(doc["text"], pieces)) for doc in docs]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("pattern", "kind"),
    [(r"\p{L}", words.LETTER), (r"\p{N}", words.NUMBER), (r"\s", words.BLANK)],
)
def test_character_classes_match_tiktoken_for_every_code_point(pattern, kind):
    all_chars = "".join(
        chr(c) for c in range(words.N_CODE_POINTS) if not 0xD800 <= c < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    data = make_ragged_texts(all_chars).values
    matching_bytes = data[words.character_classes(data) == kind]
    assert matching_bytes.tolist() == matcher.encode_ordinary(all_chars)


def test_pretokenizer_matches_reference_regex():
    texts = [*SHORT_TEXTS, *EDGE_CASE_TEXTS[1:]]
    pieces = Pretokenizer().split(make_ragged_texts(*texts)).to_binary().to_pylist()
    assert pieces == [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(max_examples=300, deadline=None)
@given(st.text("aenthé", min_size=1, max_size=60))
def test_pairs_merge_in_rank_order(ranks, encoding, word):
    assert merge_pairs(word.encode(), ranks) == encoding.encode_ordinary(word)


def test_piece_cache_stays_correct_after_eviction():
    cache = PieceCache(
        lambda misses: pa.array(map(list, misses.to_pylist()), pa.list_(pa.int32())),
        500,
    )
    for seed in range(5):
        texts = make_ragged_texts(prose(100, seed, 80), "", "x")
        ids = cache.encode(texts, Pretokenizer().split(texts))
        assert [row.tolist() for row in ids] == [row.tolist() for row in texts]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, encoding):
    bpe, expected = ByteBpe(ranks), []
    for doc_id, text in make_edge_case_rows():
        ids = encoding.encode_ordinary(text or "")
        offsets = [0, *accumulate(map(len, encoding.decode_tokens_bytes(ids)))][:-1]
        expected.append((doc_id, ids, offsets, (text or "").encode()))
    encoded_df = make_docs_df(spark, make_edge_case_rows()).select(
        "doc_id", bpe.encode("text").alias("text")
    )
    assert_same_rows(
        encoded_df.select("doc_id", "text.*", bpe.decode("text.token_ids")), expected
    )
    assert (
        make_docs_df(spark, []).select(bpe.round_trip(bpe.encode("text"))).collect()
        == []
    )


def test_decode_handles_ranges_invalid_ids_and_invalid_utf8(spark, ranks):
    bpe = ByteBpe(ranks)
    # These bytes are deliberately not UTF-8.
    invalid_utf8 = b"\x80a \xe2\x80 \xff\xf7\xbf\xbf\xbf\xed\xa0\x80 \xc3"
    encoded_df = spark.range(1).select(bpe.encode(F.lit("one two three")).alias("e"))
    decoded_df = encoded_df.select(
        bpe.decode_between(F.col("e"), F.lit(3), F.lit(7)),
        bpe.decode(F.array(F.lit(-1), F.lit(None), F.lit(ranks[b"a"]), F.lit(10**6))),
        bpe.decode(F.lit(None).cast("array<int>")),
        bpe.decode(bpe.encode(F.lit(invalid_utf8).cast("string"))["token_ids"]),
    )
    assert_same_rows(decoded_df, [(b" two", b"a", b"", invalid_utf8)])


def test_byte_bpe_round_trip_query_matches_reference(spark, data_dir, encoding):
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        ids = encoding.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize("name", [queries.TOKENIZER_JSON, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    path = resolve_tokenizer_file(name)
    texts = [
        *SHORT_TEXTS[::3],
        *EDGE_CASE_TEXTS[1:],
        "a<|endof",
        "text|>b  <|endoftext|>c",
    ]
    ids = LibraryEncoder(path.read_text(encoding="utf-8")).encode(
        make_ragged_texts(*texts)
    )
    assert [row.tolist() for row in ids] == encode_with_library(path, texts)


def test_token_files_round_trip_edge_case_rows_in_order(
    spark, tokenizer_json, tmp_path
):
    docs_df = make_docs_df(spark, make_edge_case_rows()).withColumns(
        {"start": F.lit("own"), "shard": F.lit(None)}
    )
    write_token_files(
        docs_df, f"{tmp_path}/out", tokenizer_json, metadata=["start", "text"]
    )
    rows = read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
    doc_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*doc_ids, None]
    assert_same_rows(
        [(row.doc_id, row.metadata.text) for row in rows], make_edge_case_rows()
    )
    expected = encode_with_library(tokenizer_json, [row.metadata.text for row in rows])
    assert [row.token_ids for row in rows] == [[*ids, 0] for ids in expected]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )

    all_tokens = [token for row in rows for token in row.token_ids]
    for start, stop in ((0, 1), (3, 90), (len(all_tokens) - 30, 2**40), (5, 5)):
        parts = (
            read_token_range(spark, f"{tmp_path}/out", start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for part in parts for token in part.token_ids] == all_tokens[
            start:stop
        ]


def test_empty_table_writes_empty_token_files(spark, tokenizer_json, tmp_path):
    write_token_files(make_docs_df(spark, []), f"{tmp_path}/out", tokenizer_json)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []


@pytest.mark.parametrize(
    ("name", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_use_requested_parquet_layout(
    spark, tokenizer_json, tmp_path, capsys, name, stored_as
):
    docs_df = make_docs_df(spark, [(n, prose(300, n)) for n in range(400)])
    layout = TokenFileLayout(name, row_group_bytes=2**15, page_bytes=2**12)
    write_token_files(docs_df, f"{tmp_path}/out", tokenizer_json, layout=layout)
    for file in Path(tmp_path).glob("out/tokens/*.parquet"):
        footer = pq.read_metadata(file)
        ids_column = footer.row_group(0).column(footer.num_columns - 1)
        assert footer.num_row_groups > 1
        assert (
            stored_as in ids_column.encodings
            and ids_column.has_column_index
            and ids_column.has_offset_index
        )
    filtered_df = read_token_files(spark, f"{tmp_path}/out").filter("doc_id = 7")
    filtered_df.select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_token_file_index_query_matches_reference(spark, data_dir, tokenizer_json):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    )
    ids_with_eos = [
        [*ids, 0]
        for ids in encode_with_library(tokenizer_json, [text for _, text in docs])
    ]
    starts = accumulate(map(len, ids_with_eos), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(packed(ids)))
        for (doc_id, _), start, ids in zip(docs, starts, ids_with_eos)
    ]
    assert_same_rows(queries.token_file_index(spark, data_dir), expected)
