"""Exact top-k inner product search over an impact-ordered index.

Vectors are hash-partitioned into shards, and each query block is searched against every shard. A
shard's index has one posting *segment* per dimension and quantised value. A query processes the
highest-impact segments first (score-at-a-time; Anh and Moffat, SIGIR 2006). An upper bound on the
remaining segments and the quantisation error safely prunes most vectors from the top k.
The remaining candidates are rescored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import (
    Ragged,
    offsets_from_lengths,
    concat_ranges,
    run_offsets,
)
from sheetfeed.operators.ordering import first_rows
from sheetfeed.workspace import materialize_with_aggregates

SHARD_COMPONENTS = 2**20
QUERY_BLOCK_COMPONENTS = 2**14
IMPACT_LEVELS = 32
# Fractions of a query's postings after which to check for early termination.
CHECKPOINTS = (0.5, 0.7, 0.8, 0.9, 1.0)
# Terminate once at most this fraction of the shard, or at most k vectors, remain as candidates.
RESCORE_FRACTION = 1 / 16
MIN_SCORE, MAX_SCORE = -(2**63), 2**63 - 1

HITS_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, or null if it is non-finite or overflows."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, convert)


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring vectors per query.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties
    go to the smaller id. Shorter vectors are treated as zero-padded. Queries are deduplicated,
    but duplicate vectors match once per row. Rows with a null id, vector or component are
    ignored. Scores are clamped to the bigint range.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    shards, n_shards = _assign_shards(
        _filter_valid_vectors(vectors), "shard", shard_components
    )
    blocks, n_blocks = _assign_shards(
        _filter_valid_vectors(queries).distinct(), "block", QUERY_BLOCK_COMPONENTS
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.zeros((4, 0), np.int64)]
        if len(block) and len(shard):
            index = ImpactIndex(shard["vec_id"].to_numpy(), Ragged.of(shard["vector"]))
            query_cols = (
                block["row"].to_numpy(),
                block["vec_id"].to_numpy(),
                Ragged.of(block["vector"]),
            )
            for row, query_id, query in zip(*query_cols, strict=True):
                ids_and_scores = index.search(query, k, query_id)
                hits.append(
                    np.stack(np.broadcast_arrays(row, query_id, *ids_and_scores))
                )
        return pa.table(
            list(np.hstack(hits)), ["query_row", "query_id", "vec_id", "score"]
        )

    # The search is CPU-bound, so fix the partition count to stop AQE from coalescing by size.
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(4 * n_shards * n_blocks, max(16 * n_cores, n_shards))

    def replicate(df: DataFrame, col_name: str, n_replicas: int) -> DataFrame:
        replicated = df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.repartition(n_tasks, "shard", "block")

    query_groups = replicate(blocks, "shard", n_shards).groupBy("shard", "block")
    vector_groups = replicate(shards, "block", n_blocks).groupBy("shard", "block")
    hits = query_groups.cogroup(vector_groups).applyInArrow(search_shard, HITS_SCHEMA)
    top_hits = first_rows(hits, ["query_row"], [F.desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", (F.col("row_no") + 1).alias("rank"), "vec_id", "score"
    )


class ImpactIndex:
    """Inverted index of a shard's non-zero components, segmented by dimension and quantised value."""

    def __init__(self, ids: np.ndarray, vectors: Ragged) -> None:
        self._ids, self._vectors = ids, vectors
        self._dimensions = concat_ranges(
            np.zeros(len(vectors), np.int64), vectors.lengths
        )
        self._width = int(vectors.lengths.max())
        nonzero_indices = np.flatnonzero(vectors.values)
        values = vectors.values[nonzero_indices]
        dimensions = self._dimensions[nonzero_indices]
        levels = values // (np.abs(values).max(initial=0) // IMPACT_LEVELS + 1)
        order = np.lexsort((levels, dimensions))
        segment_offsets = run_offsets(dimensions[order], levels[order])
        self._postings = Ragged(
            vectors.row_of_values()[nonzero_indices[order]], segment_offsets
        )
        self._segment_dimensions = dimensions[order][segment_offsets[:-1]]
        segment_min = np.minimum.reduceat(values[order], segment_offsets[:-1]).astype(
            float
        )
        segment_max = np.maximum.reduceat(values[order], segment_offsets[:-1]).astype(
            float
        )
        # Each posting's exact value lies within its segment's impact +/- error.
        self._impacts = (segment_max + segment_min) / 2
        self._errors = (segment_max - segment_min) / 2

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors, excluding ``exclude_id``."""
        query = np.pad(query[: self._width], (0, max(self._width - len(query), 0)))
        candidates = self.possible_members(query, k, self._ids != exclude_id)
        scores = self._exact_scores(query, candidates)
        # Sort descending with bitwise NOT, because negation would overflow at MIN_SCORE.
        top_indices = np.lexsort((self._ids[candidates], ~scores))[:k]
        return self._ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, is_allowed: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the allowed rows that cannot be pruned from the top ``k``."""
        if np.count_nonzero(is_allowed) <= k:
            return np.flatnonzero(is_allowed)
        weights = query[self._segment_dimensions].astype(float)
        contributions = weights * self._impacts
        errors = np.abs(weights) * self._errors
        # The most each segment can still change a score; once processed, only its error remains.
        residual_bounds = np.abs(contributions) + errors
        order = np.argsort(-residual_bounds)[: np.count_nonzero(residual_bounds)]
        lengths = self._postings.lengths
        cumulative_postings = np.cumsum(lengths[order])
        split_points = cumulative_postings.searchsorted(
            np.multiply(CHECKPOINTS[:-1], cumulative_postings.max(initial=0))
        )

        partial_scores = np.where(is_allowed, 0.0, -np.inf)
        tolerance = 1e-12 * residual_bounds.sum()
        for segments in np.split(order, split_points):
            postings = concat_ranges(
                self._postings.offsets[segments], lengths[segments]
            )
            increments = np.repeat(contributions[segments], lengths[segments])
            partial_scores += np.bincount(
                self._postings.values[postings], increments, len(partial_scores)
            )
            residual_bounds[segments] = errors[segments]
            # A vector is in at most one segment per dimension.
            dimension_bounds = np.zeros(self._width)
            np.maximum.at(dimension_bounds, self._segment_dimensions, residual_bounds)
            upper_bounds = np.maximum(
                partial_scores + (dimension_bounds.sum() + tolerance), MIN_SCORE
            )
            threshold = self._exact_scores(
                query, np.argpartition(partial_scores, -k)[-k:]
            ).min()
            candidates = np.flatnonzero(is_allowed & (upper_bounds >= threshold))
            if len(candidates) <= max(k, RESCORE_FRACTION * len(partial_scores)):
                break
        return candidates

    def _exact_scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        offsets = self._vectors.offsets
        lengths = offsets[rows + 1] - offsets[rows]
        components = concat_ranges(offsets[rows], lengths)
        values = self._vectors.values[components]
        weights = query[self._dimensions[components]]
        if np.abs(values).astype(float) @ np.abs(weights) > MAX_SCORE / 2:
            values = values.astype(object)
            weights = weights.astype(object)
        scores = Ragged(values * weights, offsets_from_lengths(lengths)).sums()
        return scores.clip(MIN_SCORE, MAX_SCORE).astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    return valid_df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _assign_shards(
    df: DataFrame, col_name: str, shard_size: int
) -> tuple[DataFrame, int]:
    """Add row ids and hash rows into shards of about ``shard_size`` components; return (df, count)."""
    with_row_ids = df.withColumn("row", F.monotonically_increasing_id())
    materialized, totals = materialize_with_aggregates(
        with_row_ids, {"size": F.sum(F.size("vector") + 1)}
    )
    n_shards = math.ceil((totals["size"] or 1) / shard_size)
    return (
        materialized.withColumn(
            col_name, F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")
        ),
        n_shards,
    )
