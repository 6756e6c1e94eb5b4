"""Find training documents that overlap a benchmark, allowing for word substitutions.

A *spaced seed* hashes only the words of a span that a fixed mask selects, so it tolerates
substitutions at the other positions. Benchmark seeds are joined with document seeds, and each hit
is verified by comparing the surrounding words. A size-capped Bloom filter drops seeds that cannot
match before the join; it affects only the cost, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import Ragged, odd_hash_multipliers
from sheetfeed.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_by_key,
    key_columns,
    materialize_lookup,
    expand_row_with,
)
from sheetfeed.llm.tasks import iter_text_batches
from sheetfeed.llm.words import Words, lower_case, valid_utf8_bytes
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.partitioning import ensure_parallelism

SEED_SCHEMA = "seed bigint, position int, n_words int, context array<bigint>"
PADDING_WORD = 0
# The Bloom filter has a few 64-bit cells per seed, up to 32 MiB. A seed sets three bits of one cell.
FILTER_CELLS_PER_SEED, MAX_FILTER_CELLS = 4, 2**22
BLOOM_BIT_SHIFTS = (8, 14, 20)
SEEDS_PER_BATCH = 2**15


@dataclass(frozen=True)
class OverlapConfig:
    """An overlap is ``window`` consecutive words of which at most ``max_substitutions`` differ.

    Words are lower-cased alphanumeric runs. In a mask, ``#`` marks a hashed word and ``-`` an
    ignored one. The masks must detect every overlap, wherever its substitutions occur.

    A benchmark item shorter than the window must match in full, with only as many substitutions as
    the masks are guaranteed to tolerate. An item shorter than every mask is not evidence of
    contamination and never matches.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("######", "#####-#", "##-####")

    def __post_init__(self) -> None:
        if self.reach + self.window > 63:
            raise ValueError(f"a window of {self.window} words is too long")
        if self.tolerance(self.window) < self.max_substitutions:
            raise ValueError(f"these masks would miss some overlaps: {self}")

    @property
    def reach(self) -> int:
        """The maximum distance, in words, from the start of a window to a seed it contains."""
        return self.window - min(map(len, self.masks))

    def hashed_words(self) -> list[list[int]]:
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]

    def tolerance(self, n_words: int) -> int:
        """Return the most substitutions in ``n_words`` that always leave a seed intact, or -1."""
        seeds = [
            {start + i for i in word_offsets}
            for mask, word_offsets in zip(self.masks, self.hashed_words(), strict=True)
            for start in range(n_words - len(mask) + 1)
        ]
        for n in range(self.max_substitutions + 1):
            for substituted in combinations(range(n_words), n):
                if not any(seed.isdisjoint(substituted) for seed in seeds):
                    return n - 1
        return self.max_substitutions


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, first_word, last_word, n_substitutions)`` per overlapping pair.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``first_word`` and ``last_word`` are
    zero-based positions spanning all overlaps with that item, and ``n_substitutions`` is the
    minimum across those overlaps. Duplicate input rows produce a single output row.
    """
    return _find_overlaps(docs, benchmark, overlap).drop(*DOC_KEY)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the count of distinct overlapping item ids.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts on either side
    never match, and a null ``item_id`` counts as one id.
    """
    item_counts = _find_overlaps(docs, benchmark, overlap).groupBy(*DOC_KEY).count()
    n_items = F.coalesce("count", F.lit(0))
    joined_df = join_by_key(docs, materialize_lookup(item_counts), "left")
    return expand_row_with(joined_df, contaminated=n_items > 0, n_items=n_items)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` would not flag, unchanged."""
    contaminated_keys = (
        _find_overlaps(docs, benchmark, overlap).select(*DOC_KEY).distinct()
    )
    return join_by_key(docs, materialize_lookup(contaminated_keys), "anti").select(
        "row.*"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    text = valid_utf8_bytes("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("bigint"), text).distinct()
    extract_all_seeds = partial(_extract_seeds, overlap=overlap)
    item_seeds = items.mapInArrow(extract_all_seeds, f"item_id bigint, {SEED_SCHEMA}")
    seed_lookup = materialize_lookup(item_seeds).select(
        "seed", "item_id", n_item_words="n_words", expected="context"
    )

    texts = ensure_parallelism(
        docs.select(*key_columns(), F.col("doc_id").cast("bigint"), text)
    )
    extract_candidate_seeds = partial(
        extract_all_seeds, bloom=_build_bloom_filter(seed_lookup)
    )
    doc_seeds = texts.mapInArrow(
        extract_candidate_seeds, f"{DOC_KEY_SCHEMA}, doc_id bigint, {SEED_SCHEMA}"
    )
    hits = seed_lookup.join(doc_seeds, ["seed"], salt_by="key_hash")
    windows = _verify_windows(hits, overlap)
    return windows.groupBy(*DOC_KEY, "doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("n_substitutions").alias("n_substitutions"),
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    overlap: OverlapConfig,
    bloom: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed that passes the Bloom filter, with its context and non-text columns."""
    context_offsets = np.arange(-overlap.reach, overlap.window)
    for batch, texts in iter_text_batches(batches):
        words = Words.alphanumeric(lower_case(texts)).hashes()
        for positions, seeds in _hash_seeds(words, overlap, bloom):
            row_indices = words.row_at(positions)
            row_starts = words.offsets[row_indices]
            row_ends = words.offsets[row_indices + 1]
            context_indices = positions[:, None] + context_offsets
            context = words.values.take(context_indices, mode="clip").view(np.int64)
            context[
                (context_indices < row_starts[:, None])
                | (context_indices >= row_ends[:, None])
            ] = PADDING_WORD
            passthrough = batch.drop_columns("text").take(row_indices)
            seed_columns = {
                "seed": seeds.view(np.int64),
                "position": (positions - row_starts).astype(np.int32),
                "n_words": (row_ends - row_starts).astype(np.int32),
                "context": Ragged(
                    context.ravel(),
                    np.arange(len(positions) + 1) * len(context_offsets),
                ).to_list(),
            }
            yield pa.record_batch(
                dict(zip(passthrough.column_names, passthrough.columns)) | seed_columns
            )


def _hash_seeds(
    words: Ragged, overlap: OverlapConfig, bloom: Broadcast | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of the seeds that do not cross a text boundary."""
    for mask_index, word_offsets in enumerate(overlap.hashed_words()):
        n = max(len(words.values) - word_offsets[-1], 0)
        multipliers = odd_hash_multipliers(len(word_offsets), seed=mask_index)
        seeds = sum(
            words.values[i : i + n] * m
            for i, m in zip(word_offsets, multipliers, strict=True)
        )
        positions = (
            np.arange(n) if bloom is None else _probe_bloom_filter(seeds, bloom.value)
        )
        positions = positions[
            positions + word_offsets[-1] < words.offsets[words.row_at(positions) + 1]
        ]
        for start in range(0, len(positions), SEEDS_PER_BATCH):
            batch_positions = positions[start : start + SEEDS_PER_BATCH]
            yield batch_positions, seeds[batch_positions]


def _build_bloom_filter(seed_lookup: Lookup) -> Broadcast:
    n_cells = min(FILTER_CELLS_PER_SEED * seed_lookup.rows.count(), MAX_FILTER_CELLS)
    index_bits = max(n_cells - 1, 1).bit_length()
    cell_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in BLOOM_BIT_SHIFTS
    )
    nonzero_cells = (
        seed_lookup.rows.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(2**index_bits, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return seed_lookup.rows.sparkSession.sparkContext.broadcast(cells)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds whose bits are all set in the Bloom filter."""
    seed_cells = cells[(seeds >> (65 - len(cells).bit_length())).view(np.int64)]
    positions = np.flatnonzero(seed_cells)
    for shift in BLOOM_BIT_SHIFTS:
        positions = positions[
            seed_cells[positions] >> (seeds[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _verify_windows(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the windows around each hit that fit in both texts and meet the substitution limit."""

    def build_word_bitmask(predicate_template: str) -> Column:
        positions = range(overlap.reach + overlap.window)
        return F.expr(
            " | ".join(
                f"if({predicate_template.format(i)}, {2**i}L, 0L)" for i in positions
            )
        )

    window_length = F.least("n_item_words", F.lit(overlap.window))
    tolerances = F.lit([overlap.tolerance(n) for n in range(overlap.window + 1)])
    hit_bitmasks = hits.select(
        *DOC_KEY,
        "doc_id",
        "item_id",
        "position",
        window_length.alias("length"),
        build_word_bitmask(
            f"context[{{0}}] = {PADDING_WORD} OR expected[{{0}}] = {PADDING_WORD}"
        ).alias("absent"),
        build_word_bitmask("context[{0}] != expected[{0}]").alias("different"),
    )
    windows = hit_bitmasks.withColumn(
        "shift", F.explode(F.lit(list(range(overlap.reach + 1))))
    )

    def count_bits_in_window(bitmask_col: str) -> Column:
        return F.bit_count(
            F.expr(f"shiftright({bitmask_col}, shift) & (shiftleft(1L, length) - 1)")
        )

    first_word = F.col("position") - overlap.reach + F.col("shift")
    in_bounds_windows = windows.filter(count_bits_in_window("absent") == 0).withColumns(
        {
            "first_word": first_word,
            "last_word": first_word + F.col("length") - 1,
            "n_substitutions": count_bits_in_window("different"),
        }
    )
    return in_bounds_windows.filter(
        F.col("n_substitutions") <= F.get(tolerances, "length")
    )
