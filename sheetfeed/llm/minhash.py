"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from sheetfeed.llm.arrays import (
    Ragged,
    mix64,
    odd_hash_multipliers,
    offsets_from_lengths,
    concat_ranges,
)
from sheetfeed.llm.tasks import to_struct_array
from sheetfeed.llm.words import Words, lower_case

SKETCH_TYPE = (
    "struct<digest:binary,n_shingles:bigint,signature:binary,bands:array<bigint>>"
)
HASHES_PER_ROUND = 32
# Fewer hashes per band cause too many false positives, so are used only to stay within MAX_BANDS.
MAX_BAND_HASHES, MAX_BANDS = 5, 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if their shingles' Jaccard similarity reaches ``threshold``.

    A shingle is ``shingle_words`` consecutive lower-cased, whitespace-separated words. A shorter or
    empty text is a single shingle. ``tolerance`` bounds the probability that a pair at the
    threshold shares no LSH band, and is the posterior probability below which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.tolerance < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of hashes per band."""
        for hashes_per_band in range(MAX_BAND_HASHES, 0, -1):
            miss_probability = 1 - self.threshold**hashes_per_band
            n_bands = (
                math.ceil(math.log(self.tolerance, miss_probability))
                if miss_probability
                else 1
            )
            if n_bands <= MAX_BANDS:
                break
        return n_bands, hashes_per_band

    def fewest_matches(self) -> dict[int, int]:
        """Map each number of hashes compared to the minimum matches needed to remain a candidate.

        Under a uniform prior, ``m`` matches of ``n`` give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold ``t`` is P[Binomial(n + 1, t) <= m].
        """
        t = Fraction(self.threshold).limit_denominator(10**6)
        n_hashes = math.prod(self.banding())
        min_matches = {}
        for n in (*range(HASHES_PER_ROUND, n_hashes, HASHES_PER_ROUND), n_hashes):
            binomial_pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(binomial_pmf)
            )
        return min_matches

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        t = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * t.denominator >= union_size * t.numerator

    def shingles(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.between_spaces(lower_case(texts)).hashes()
        counts = np.maximum(words.lengths - self.shingle_words + 1, 1)
        padded_offsets = offsets_from_lengths(counts + self.shingle_words - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.lengths)] = words.values
        n = len(padded) - self.shingle_words + 1
        sums = sum(
            padded[i : i + n] * m
            for i, m in enumerate(odd_hash_multipliers(self.shingle_words))
        )
        hashes = Ragged(
            mix64(sums[concat_ranges(padded_offsets[:-1], counts)]),
            offsets_from_lengths(counts),
        )
        for row in hashes:
            row.sort()
        is_first = np.append(True, hashes.values[1:] != hashes.values[:-1])
        is_first[hashes.offsets[:-1]] = True
        return Ragged(
            hashes.values[is_first],
            offsets_from_lengths(Ragged(is_first, hashes.offsets).sums()),
        )

    def sketch(self, texts: Ragged) -> pa.StructArray:
        """Return each text's ``SKETCH_TYPE``. Its 128-bit digest identifies the whole shingle set.

        The signature keeps one byte per hash. Byte collisions can only inflate a pair's match count.
        """
        shingles, (n_bands, hashes_per_band) = self.shingles(texts), self.banding()
        starts = shingles.offsets[:-1]
        shingles_u32 = shingles.values.astype(np.uint32)
        multipliers = odd_hash_multipliers(n_bands * hashes_per_band, seed=1).astype(
            np.uint32
        )
        min_hashes = np.column_stack(
            [np.minimum.reduceat(shingles_u32 * m, starts) for m in multipliers]
        )
        hashes = mix64(min_hashes + (np.arange(len(multipliers)) << 32))
        bands = (
            hashes.reshape(len(texts), n_bands, hashes_per_band)
            .sum(axis=2)
            .view(np.int64)
        )
        digest_halves = [
            np.add.reduceat(x, starts)
            for x in (shingles.values, mix64(shingles.values))
        ]
        return to_struct_array(
            digest=_matrix_to_ragged(np.column_stack(digest_halves)).to_binary(),
            n_shingles=shingles.lengths,
            signature=_matrix_to_ragged(hashes.astype(np.uint8)).to_binary(),
            bands=_matrix_to_ragged(bands).to_list(),
        )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures in rounds and return the pairs that have enough matches in every round.

    This is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
    """
    n_matches = np.zeros(len(left), np.int32)
    n_compared = 0
    for n, required_matches in min_matches.items():
        if not len(left):
            break
        hashes = signatures[:, n_compared:n]
        n_matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.uint8)
        keep = n_matches >= required_matches
        left = left[keep]
        right = right[keep]
        n_matches = n_matches[keep]
        n_compared = n
    return left, right


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
