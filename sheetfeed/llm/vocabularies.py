"""Vocabulary file loading for public tokenizers, and a cache of encoded text pieces."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetfeed.llm.arrays import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 40 * 2**20
# Each batch scans the whole cache once, so batches are larger here than elsewhere.
ENCODING_BATCH_BYTES = 4 * 2**20


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PieceCache:
    """Cache the token ids of text pieces, calling ``encode`` only on cache misses.

    Above ``max_bytes``, the newer half is evicted, since frequent pieces tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Ragged, pieces: Ragged) -> Ragged:
        """Return each text's token ids, given the same bytes split into separately encoded pieces."""
        dict_encoded = pc.dictionary_encode(pieces.to_binary())
        slots = self._slots(dict_encoded.dictionary)
        ids = Ragged.of(self._ids.take(slots).take(dict_encoded.indices))
        while (
            len(self._ids) and self._pieces.nbytes + self._ids.nbytes > self._max_bytes
        ):
            n_retained = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        return Ragged(
            ids.values, ids.offsets[pieces.offsets.searchsorted(texts.offsets)]
        )

    def _slots(self, distinct_pieces: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any that are missing."""
        # Build the hash table on the batch and probe with the cache; the reverse is far larger.
        batch_indices = pc.index_in(self._pieces, distinct_pieces)
        slots = np.full(len(distinct_pieces), -1)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(distinct_pieces.take(misses))]
        )
        self._pieces = pa.concat_arrays([self._pieces, distinct_pieces.take(misses)])
        # Arrow's memory pool would otherwise retain the cache's old buffers.
        pa.default_memory_pool().release_unused()
        return slots
