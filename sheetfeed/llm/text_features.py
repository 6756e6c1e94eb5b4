"""Feature hashing for text: sparse vectors of word, stem, token shape and repetition features."""

import numpy as np

from sheetfeed.llm.arrays import (
    Ragged,
    mix64,
    offsets_from_lengths,
    run_offsets,
    sliding_uint64,
)
from sheetfeed.llm.words import Words, lower_case

WORD, STEM, SHAPE, REPETITION = (np.uint64(kind << 56) for kind in range(4))
# Individual inflected forms are too rare to learn, so word prefixes are features too. Stem length
# varies by word, so several prefix lengths are emitted and the model learns which matter.
STEM_BYTES = (4, 5, 6, 7)
# Smoothing term added to a text's word count, so that short texts get less extreme frequencies.
PRIOR_WORDS = 20
# A feature's value saturates at 1 once it reaches this relative frequency in the text.
SATURATION_FREQUENCIES = {WORD: 1 / 40, STEM: 1 / 40, SHAPE: 1 / 4}
# Repetition rates are thermometer-encoded over this many equal-width bins.
REPETITION_STEPS = 10
REPEATED_RUN_WORDS = 3


def extract_hashed_features(texts: Ragged, hash_bits: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices (below ``2**hash_bits``) and their values (0 to 1)."""
    words = Words.alphanumeric(lower_case(texts))
    word_hashes = words.hashes()
    shapes = _token_shapes(Words.between_spaces(texts))
    stems_by_length = (_extract_stems(words, n_bytes) for n_bytes in STEM_BYTES)
    bin_rows, bins = _repetition_features(word_hashes)
    feature_groups = [
        _frequency_features(word_hashes, word_hashes.lengths, WORD, hash_bits),
        *(
            _frequency_features(stems, word_hashes.lengths, STEM, hash_bits)
            for stems in stems_by_length
        ),
        _frequency_features(shapes, shapes.lengths, SHAPE, hash_bits),
        (bin_rows, _feature_indices(bins, REPETITION, hash_bits), np.ones(len(bins))),
    ]
    rows, features, values = map(np.concatenate, zip(*feature_groups, strict=True))
    order = np.argsort(rows, kind="stable")
    offsets = offsets_from_lengths(np.bincount(rows, minlength=len(texts)))
    return Ragged(features[order].astype(np.int32), offsets), values[order].astype(
        np.float32
    )


def _feature_indices(
    terms: np.ndarray, namespace: np.uint64, hash_bits: int
) -> np.ndarray:
    return (
        mix64(terms.astype(np.uint64) ^ namespace) >> np.uint64(64 - hash_bits)
    ).view(np.int64)


def _frequency_features(
    terms: Ragged, n_words: np.ndarray, namespace: np.uint64, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, index and scaled term frequency of each distinct feature in each row."""
    keys = np.sort(
        terms.row_of_values() << hash_bits
        | _feature_indices(terms.values, namespace, hash_bits)
    )
    group_offsets = run_offsets(keys)
    rows, features = np.divmod(keys[group_offsets[:-1]], 2**hash_bits)
    frequencies = np.diff(group_offsets) / (n_words[rows] + PRIOR_WORDS)
    return (
        rows,
        features,
        np.sqrt(np.minimum(frequencies / SATURATION_FREQUENCIES[namespace], 1)),
    )


def _extract_stems(words: Words, n_bytes: int) -> Ragged:
    """Return the first ``n_bytes`` (at most 8) of each word that is at least that long."""
    is_long_enough = words.lengths >= n_bytes
    prefixes = sliding_uint64(words.data)[words.starts[is_long_enough]]
    return Ragged(
        prefixes & np.uint64(256**n_bytes - 1),
        offsets_from_lengths(is_long_enough)[words.offsets],
    )


def _token_shapes(tokens: Words) -> Ragged:
    """Encode each token's first and last two bytes, mapping letters and digits to their class."""
    byte_classes = np.arange(256, dtype=np.uint32)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")
    last = tokens.starts + tokens.lengths - 1
    positions = tokens.starts, np.maximum(last - 1, tokens.starts), last
    shapes = sum(
        byte_classes[tokens.data[position]] << 8 * i
        for i, position in enumerate(positions)
    )
    return Ragged(shapes, tokens.offsets)


def _repetition_features(word_hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(rows, bins)`` reached by the rates of adjacent word repeats and repeated n-grams."""
    rows = word_hashes.row_of_values()
    hashes = word_hashes.values
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    n_ngrams = max(len(hashes) - REPEATED_RUN_WORDS + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for i in range(REPEATED_RUN_WORDS):
        ngram_hashes = ngram_hashes * np.uint64(31) + hashes[i : i + n_ngrams]
    keys = rows[:n_ngrams] << 32 | (ngram_hashes >> np.uint64(32)).view(np.int64)
    keys = np.sort(keys[rows[:n_ngrams] == rows[REPEATED_RUN_WORDS - 1 :]])
    repeat_rows = rows[1:][is_adjacent_repeat], keys[1:][keys[1:] == keys[:-1]] >> 32
    counts = np.column_stack(
        [np.bincount(r, minlength=len(word_hashes)) for r in repeat_rows]
    )
    rates = counts / (word_hashes.lengths[:, None] + PRIOR_WORDS)
    meets_threshold = rates[:, :, None] * REPETITION_STEPS >= np.arange(
        1, REPETITION_STEPS
    )
    return np.nonzero(meets_threshold.reshape(len(word_hashes), -1))
