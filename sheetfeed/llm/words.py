"""Character classification and word splitting for batches of UTF-8 text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import (
    Ragged,
    mix64,
    offsets_from_lengths,
    concat_ranges,
    sliding_uint64,
)
from sheetfeed.llm.tasks import utf8_bytes

LETTER, NUMBER, OTHER, BLANK = range(4)

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
N_CODE_POINTS = 0x110000
REPLACEMENT_CHARACTER = 0xFFFD


@dataclass(frozen=True)
class Words:
    """Maximal runs of word bytes in ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: Ragged) -> "Words":
        """Split texts into words on ASCII whitespace."""
        data = texts.values
        return cls._of(
            texts, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )

    @classmethod
    def alphanumeric(cls, texts: Ragged) -> "Words":
        """Split texts into runs of letters and numbers, dropping punctuation."""
        return cls._of(texts, character_classes(texts.values) <= NUMBER)

    @classmethod
    def _of(cls, texts: Ragged, in_word: np.ndarray) -> "Words":
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return cls(
            texts.values,
            in_word,
            starts,
            lengths,
            np.searchsorted(starts, texts.offsets),
        )

    def spellings(self) -> pa.BinaryArray:
        return Ragged(
            self.data[self.in_word], offsets_from_lengths(self.lengths)
        ).to_binary()

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of all the bytes of each word, grouped by text."""
        windows = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return mix64((windows[starts] << unused_bits) ^ mix64(remaining_bytes))

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return Ragged(hashes, self.offsets)


def valid_utf8_bytes(text: Column | str) -> Column:
    """Return the UTF-8 bytes with invalid sequences replaced, as :func:`lower_case` requires."""
    return utf8_bytes(F.make_valid_utf8(text))


def lower_case(texts: Ragged) -> Ragged:
    return Ragged.of(pc.utf8_lower(texts.to_binary().view(pa.string())))


def character_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the character class of the code point it belongs to."""
    class_by_byte = np.full(256, OTHER, np.uint8)
    class_by_byte[:128] = _classify_code_points(np.arange(128))
    classes = np.frombuffer(bytearray(data).translate(class_by_byte), np.uint8)
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = character_widths(data[lead_indices])
    code_points = data[lead_indices] & (0x7F >> widths)
    is_valid = lead_indices + widths <= len(data)
    for i in range(1, 4):
        continuation_bytes = data.take(lead_indices + i, mode="clip")
        is_valid &= (widths <= i) | (continuation_bytes & 0xC0 == 0x80)
        code_points = np.where(
            widths > i, code_points << 6 | continuation_bytes & 0x3F, code_points
        )
    is_surrogate = code_points >> 11 == 0xD800 >> 11
    code_points[is_surrogate | (code_points >= N_CODE_POINTS)] = REPLACEMENT_CHARACTER
    lead_indices = lead_indices[is_valid]
    widths = widths[is_valid]
    code_points = code_points[is_valid]
    dict_encoded = pc.dictionary_encode(pa.array(code_points))
    multibyte_classes = _classify_code_points(dict_encoded.dictionary.to_numpy())[
        dict_encoded.indices.to_numpy()
    ]
    classes[concat_ranges(lead_indices, widths)] = np.repeat(multibyte_classes, widths)
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    is_letter = pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)
    is_number = pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)
    conditions = [is_letter, is_number, np.isin(code_points, WHITESPACE_CODE_POINTS)]
    return np.select(conditions, [LETTER, NUMBER, BLANK], OTHER).astype(np.uint8)
