"""Suffix, LCP and longest-previous-factor arrays for a batch of passages.

Among suffixes from earlier documents, the one with the longest common prefix with a given suffix
is its nearest predecessor or successor in suffix order (Crochemore and Ilie, IPL 2008).
"""

import numpy as np

from sheetfeed.llm.arrays import Ragged


def longest_previous_factors(
    passages: Ragged, doc_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, for each byte, the longest match length in any passage with a smaller document id.

    Factors never cross passage boundaries. Lengths below ``min_length`` are reported as 0. Lengths
    are capped at the next power of two, since longer factors are covered by those that follow.
    """
    # Shift byte values up by 1 to reserve 0 as the passage terminator.
    symbols = np.insert(passages.values.astype(np.int64) + 1, passages.offsets[1:], 0)
    passage_ends = np.repeat(np.flatnonzero(symbols == 0), passages.lengths + 1)
    suffix_array, lcp = build_suffix_array(symbols, min_length)
    lcp = np.minimum(lcp, passage_ends[suffix_array] - suffix_array)
    suffix_doc_ids = np.repeat(doc_ids, passages.lengths + 1)[suffix_array]
    previous_lcp = _lcp_with_previous_smaller(suffix_doc_ids, lcp, min_length)
    next_lcp = _lcp_with_previous_smaller(
        suffix_doc_ids[::-1], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    factors = np.empty_like(suffix_array)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors[symbols > 0]


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and return it with its LCP array.

    Suffixes are compared only up to ``depth`` symbols, rounded up to a power of two.
    """
    n = len(symbols)
    # ranks[j] orders the suffixes by their first 2**j symbols. Positions past the end have rank 0.
    ranks = [symbols]
    while 2 ** (len(ranks) - 1) < depth:
        if int(ranks[-1].max()) >= n:
            ranks[-1] = _ranks(ranks[-1])
        step = 2 ** (len(ranks) - 1)
        pair_ranks = ranks[-1].astype(np.int64) * (int(ranks[-1].max()) + 1)
        pair_ranks[:-step] += ranks[-1][step:]
        ranks.append(pair_ranks)
    suffix_array, sorted_ranks = _sort_with_indices(ranks[-1])

    lcp = np.full(n, 2 ** (len(ranks) - 1))
    mismatches = np.flatnonzero(sorted_ranks[1:] != sorted_ranks[:-1])
    left = suffix_array[mismatches]
    right = suffix_array[mismatches + 1]
    for level in reversed(range(len(ranks) - 1)):
        is_equal = ranks[level].take(left, mode="clip") == ranks[level].take(
            right, mode="clip"
        )
        left = left + (is_equal << level)
        right = right + (is_equal << level)
    lcp[0], lcp[mismatches + 1] = 0, left - suffix_array[mismatches]
    return suffix_array, lcp


def _lcp_with_previous_smaller(
    doc_ids: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller document id.

    Uses vectorized pointer jumping: each suffix adopts its predecessor's pointer while that
    predecessor's id is not smaller and they still share at least ``min_length`` symbols.
    """
    pointers = np.arange(-1, len(doc_ids) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[doc_ids[pointers[active]] >= doc_ids[active]]):
        predecessors = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[predecessors])
        pointers[active] = pointers[predecessors]
        active = active[min_lcp[active] >= min_length]
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order, sorted_keys = _sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(
        np.append(sorted_keys[0] > 0, sorted_keys[1:] != sorted_keys[:-1])
    )
    return ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    Indices are packed into the keys when they fit, since a value sort is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (2**index_bits - 1), packed >> index_bits
