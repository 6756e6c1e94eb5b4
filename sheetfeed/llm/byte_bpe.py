"""Byte-level BPE encoding and decoding using a vocabulary's merge ranks.

Each batch of texts is pre-tokenized into pieces with vectorized operations. Token ids are cached
per worker, so only pieces that miss the cache go through pair merging.
"""

import hashlib
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import Ragged, offsets_from_lengths
from sheetfeed.llm.pretokenizer import Pretokenizer
from sheetfeed.llm.tasks import (
    WorkerSingleton,
    ragged_udf,
    streaming_udf,
    to_struct_array,
    utf8_bytes,
)
from sheetfeed.llm.vocabularies import ENCODING_BATCH_BYTES, PieceCache, read_ranks

ENCODED_TYPE = "struct<token_ids:array<int>,byte_offsets:array<int>>"
ROUND_TRIP_TYPE = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,token_ids:array<int>>"


class ByteBpe:
    """Column functions for one vocabulary. Special-token strings are treated as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._codec = WorkerSingleton(BpeCodec, dict(ranks))

    @classmethod
    def from_rank_file(cls, path: Path | str) -> "ByteBpe":
        return cls(read_ranks(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of ``token_ids`` and their starting ``byte_offsets``.

        Both arrays are empty for a null or empty text.
        """
        codec = self._codec

        def encode_batch(texts: Ragged) -> pa.StructArray:
            ids = codec.get().encode(texts)
            byte_offsets = codec.get().byte_offsets(ids)
            return to_struct_array(
                token_ids=ids.to_list(), byte_offsets=byte_offsets.to_list()
            )

        return ragged_udf(encode_batch, ENCODED_TYPE, ENCODING_BATCH_BYTES)(
            utf8_bytes(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping nulls and out-of-vocabulary ids."""
        codec = self._codec
        decode_udf = ragged_udf(
            lambda ids: codec.get().decode(ids).to_binary(), "binary"
        )
        return decode_udf(F.array_compact(token_ids))

    def decode_between(self, encoded: Column, start: Column, end: Column) -> Column:
        """Decode only the tokens whose byte offset is in ``[start, end)``."""
        offsets = encoded["byte_offsets"]
        return self.decode(
            F.filter(
                encoded["token_ids"],
                lambda _, i: (offsets[i] >= start) & (offsets[i] < end),
            )
        )

    def round_trip(self, encoded: Column) -> Column:
        """Return ``token_ids``, ``n_tokens`` and checksums for the output of :meth:`encode`.

        ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes
        the decoded bytes, so it equals the digest of the original text.
        """
        codec = self._codec

        def compute_digests(
            batches: Iterator[pa.StructArray],
        ) -> Iterator[pa.StructArray]:
            for batch in batches:
                ids = Ragged.of(batch.field("token_ids"))
                yield to_struct_array(
                    n_tokens=ids.lengths,
                    ids_sha256=_sha256(Ragged(ids.values.astype("<u4"), ids.offsets)),
                    decoded_sha256=_sha256(codec.get().decode(ids)),
                    token_ids=ids.to_list(),
                )

        return streaming_udf(compute_digests, ROUND_TRIP_TYPE)(encoded)


class BpeCodec:
    """Encodes and decodes batches within one worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # Reserve one extra, empty entry for all out-of-vocabulary ids.
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._ranks = ranks
        self._tokens = pa.array(tokens, pa.large_binary())
        self._token_lengths = Ragged.of(self._tokens).lengths.astype(np.int32)
        self._pretokenizer, self._cache = Pretokenizer(), PieceCache(self._merge_all)

    def encode(self, texts: Ragged) -> Ragged:
        return self._cache.encode(texts, self._pretokenizer.split(texts))

    def decode(self, ids: Ragged) -> Ragged:
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = Ragged.of(self._tokens.take(lookup_ids))
        return Ragged(tokens.values, tokens.offsets[ids.offsets])

    def byte_offsets(self, ids: Ragged) -> Ragged:
        batch_offsets = offsets_from_lengths(self._token_lengths[ids.values]).astype(
            np.int32
        )
        text_starts = np.repeat(batch_offsets[ids.offsets[:-1]], ids.lengths)
        return Ragged(batch_offsets[:-1] - text_starts, ids.offsets)

    def _merge_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        merged = [merge_pairs(piece, self._ranks) for piece in pieces.to_pylist()]
        return pa.array(merged, pa.list_(pa.int32()))


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is in the vocabulary.

    A heap keeps this at ``O(n log n)``, even for a piece of a million bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    n, get_rank = len(piece), ranks.get
    # Parts form a doubly linked list. A part merged into its left neighbour has its end set to 0.
    part_ends = list(range(1, n + 2))
    prev_starts = list(range(-1, n))
    heap = [
        (r, i, i + 2)
        for i in range(n - 1)
        if (r := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = part_ends[start]
        if not middle or part_ends[middle] != end:
            continue
        part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < n and (rank := get_rank(piece[start : part_ends[end]])) is not None:
            heappush(heap, (rank, start, part_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_ends[:n]) if end]


def _sha256(rows: Ragged) -> pa.StringArray:
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())
