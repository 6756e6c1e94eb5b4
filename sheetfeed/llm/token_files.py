"""Store a tokenized corpus as Parquet list columns, laid out for selective reads.

``<path>/tokens`` has one row per document, sorted by ``doc_id`` within and across its files
(*shards*). Row groups and pages are small and indexed, so a filter on documents or positions
skips most of them. Column pruning keeps reads of counts or metadata from scanning the token ids.
``<path>/shards`` holds the global start offset of each shard and is written last.
"""

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetfeed.llm.arrays import Ragged, bounded_slices, offsets_from_lengths
from sheetfeed.llm.corpus import DOC_KEY, key_columns, materialize_lookup
from sheetfeed.llm.tasks import (
    WorkerSingleton,
    ragged_udf,
    streaming_udf,
    to_struct_array,
)
from sheetfeed.llm.vocabularies import ENCODING_BATCH_BYTES, PieceCache
from sheetfeed.llm.words import valid_utf8_bytes
from sheetfeed.sources.tables import literal_path

BYTES_PER_LIBRARY_CALL = 4096


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet row group and page sizes, and the token id encoding (``dictionary`` or ``delta``).

    Dictionary encoding suits ordinary text. Delta encoding suits ids close to their neighbours.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            # With dictionary encoding disabled, the v2 writer delta-encodes integers.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large, so check the page size more often than the default of every 100 rows.
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": 64,
            "maxRecordsPerFile": 0,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: Path | str,
    end_id: int = 0,
    metadata: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory.

    A null or empty text yields only ``end_id``. Rows are not deduplicated. Rows with the same
    ``doc_id`` are ordered by a hash of their text, and null ids sort last. The columns listed in
    ``metadata`` are stored in a struct of that name. Each shuffle partition becomes one shard.
    """
    encoder = WorkerSingleton(
        LibraryEncoder, Path(tokenizer_json).read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        shard_offset = 0
        for batch in batches:
            for texts in Ragged.of(batch).parts(ENCODING_BATCH_BYTES):
                ids = encoder.get().encode(texts)
                terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
                rows = Ragged(terminated_ids, offsets_from_lengths(ids.lengths + 1))
                offsets = shard_offset + rows.offsets[:-1]
                shard_offset += len(terminated_ids)
                yield to_struct_array(
                    offset=offsets, n_tokens=rows.lengths, token_ids=rows.to_list()
                )

    encode_udf = streaming_udf(
        encode, "struct<offset:bigint,n_tokens:bigint,token_ids:array<int>>"
    )
    metadata_cols = {"metadata": F.struct(*metadata)} if metadata else {}
    keyed_docs = docs.withColumns(metadata_cols).select(
        "doc_id", "text", *metadata_cols, *key_columns()
    )
    sorted_docs = keyed_docs.repartitionByRange(*DOC_KEY).sortWithinPartitions(*DOC_KEY)
    tokens = sorted_docs.select(
        "doc_id", *metadata_cols, encode_udf(valid_utf8_bytes("text")).alias("encoded")
    )
    tokens = tokens.select(
        F.spark_partition_id().alias("shard"), "doc_id", "encoded.*", *metadata_cols
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    written_tokens = docs.sparkSession.read.parquet(f"{literal_path(path)}/tokens")
    shards = written_tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards.withColumn("start", running_total - F.col("n_tokens")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)``, plus ``metadata`` if present.

    ``start`` is the global token offset. Filters on ``doc_id`` are pushed down to the page indexes.
    """
    return _with_start_offsets(spark.read.parquet(f"{literal_path(path)}/tokens"), path)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read ``(doc_id, start, token_ids)`` for the global token positions in ``[start, stop)``."""
    row_start = F.col("start")
    row_end = F.col("start") + F.col("n_tokens")
    overlaps_range = F.greatest(row_start, F.lit(start)) < F.least(row_end, F.lit(stop))
    shards = spark.read.parquet(f"{literal_path(path)}/shards").filter(overlaps_range)
    shard = F.struct("shard", "start")
    first_shard, last_shard = shards.agg(F.min(shard), F.max(shard)).first()
    tokens = spark.read.parquet(f"{literal_path(path)}/tokens")
    if first_shard is None:
        tokens = tokens.limit(0)
    else:
        starts_before_stop = (F.col("shard") < last_shard.shard) | (
            F.col("offset") < stop - last_shard.start
        )
        tokens = tokens.filter(
            F.col("shard").between(first_shard.shard, last_shard.shard)
            & starts_before_stop
        )
    slice_start = F.greatest(row_start, F.lit(start))
    slice_length = (F.least(row_end, F.lit(stop)) - slice_start).cast("int")
    sliced_ids = F.slice(
        "token_ids", (slice_start - row_start).cast("int") + 1, slice_length
    ).alias("token_ids")
    return (
        _with_start_offsets(tokens, path)
        .filter(overlaps_range)
        .select("doc_id", slice_start.alias("start"), sliced_ids)
    )


def ids_crc32(token_ids: Column) -> Column:
    """Return the unsigned CRC-32 of the token ids, serialized as little-endian 32-bit integers."""

    def compute_checksums(ids: Ragged) -> pa.Array:
        return pa.array([zlib.crc32(row.astype("<u4")) for row in ids], pa.int64())

    return ragged_udf(compute_checksums, "bigint")(token_ids)


class LibraryEncoder:
    """Encode text with the ``tokenizers`` library, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split there and
    each distinct piece is encoded once and cached. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._can_cut = _is_plain_byte_level(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: Ragged) -> Ragged:
        if self._can_cut:
            return self._cache.encode(texts, self._cut(texts))
        strings = texts.to_binary().view(pa.string()).to_pylist()
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return Ragged.of(pa.array(ids, pa.list_(pa.int32())))

    def _cut(self, texts: Ragged) -> Ragged:
        """Split only at boundaries determined by ASCII, to be independent of the Unicode version."""
        data = texts.values
        is_visible = (data > ord(" ")) & (data < 0x7F)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[1:-1] |= is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        for token in self._added_tokens:
            for match in re.finditer(re.escape(token), data.data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[texts.offsets] = True
        return Ragged(data, np.flatnonzero(is_boundary))

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        strings = pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [], np.zeros(len(pieces), np.int64)
        for batch_slice in bounded_slices(
            Ragged.of(pieces).lengths, BYTES_PER_LIBRARY_CALL
        ):
            batch = strings[batch_slice]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths[batch_slice] = np.bincount(encoding.word_ids, minlength=len(batch))
        values = np.fromiter(chain.from_iterable(ids), np.int32)
        return Ragged(values, offsets_from_lengths(lengths)).to_list()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )


def _with_start_offsets(tokens: DataFrame, path: str) -> DataFrame:
    shards = tokens.sparkSession.read.parquet(f"{literal_path(path)}/shards")
    joined = materialize_lookup(shards.select("shard", "start")).join(
        tokens, ["shard"], salt_by="offset"
    )
    payload_cols = [
        name for name in tokens.columns if name not in ("shard", "doc_id", "offset")
    ]
    return joined.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), *payload_cols
    )
