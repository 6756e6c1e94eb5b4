"""A Jaccard self-join on word shingles, with Bayesian candidate pruning.

1. Documents with identical shingles are deduplicated into one *set*.
2. Sets that share a MinHash band are candidates. They are partitioned into *cells* of bounded size,
   and two cells that share a band form a *tile*. Every candidate pair is in exactly one tile, so a
   large near-duplicate group is spread over many tasks and its pairs are never materialized as rows.
3. In each tile, signatures are compared a few hashes at a time, and a pair is pruned as soon as it
   is too unlikely to reach the threshold.
4. Shingles are fetched only for the remaining sets, whose pairs are then verified exactly.

When only cluster membership is needed, a large near-duplicate group is first connected by comparing
adjacent cells in a ring, and its other internal tiles are skipped. This makes its cost linear in
its size rather than quadratic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import Ragged, run_offsets
from sheetfeed.llm.corpus import (
    DOC_KEY,
    join_by_key,
    key_columns,
    materialize_lookup,
    releasing_shuffles,
)
from sheetfeed.llm.minhash import SKETCH_TYPE, SimilarityConfig, prune_candidate_pairs
from sheetfeed.llm.tasks import ragged_udf, rebatch_by_group
from sheetfeed.llm.words import valid_utf8_bytes
from sheetfeed.operators.graph import connected_components
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.pairs import join_in_tiles
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.workspace import materialize

# Approximate upper bounds on the number of sets and shingles per cell.
CELL_SETS, CELL_SHINGLES = 512, 2**19
# For groups of up to this many cells, an all-pairs comparison is cheaper than a ring pass first.
MAX_UNCONNECTED_CELLS = 8
# Maximum number of entries in each chunk of the set-by-shingle matrix multiplication.
MAX_MATRIX_ENTRIES = 2**22

TILE_KEY = ["cell", "other_cell"]
CANDIDATE_SCHEMA = (
    "cell bigint, other_cell bigint, set_ids array<bigint>, partners array<binary>"
)
LINK_SCHEMA = "src bigint, dst bigint, n_links bigint"


@dataclass(frozen=True)
class VerifiedTile:
    """A tile's sets and their square similarity matrix, which stores each linked pair once."""

    set_ids: np.ndarray
    first_ids: np.ndarray
    n_copies: np.ndarray
    similarities: np.ndarray


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, n_links)`` for every row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates.
    A cluster is a connected component of these links, and ``class_id`` is its smallest ``doc_id``.
    Every row counts as a document, even if its id is null or duplicated. Null texts and texts
    without words are treated as duplicates of each other.
    """
    with releasing_shuffles(docs.sparkSession):
        sketches = _compute_sketches(docs, similarity)
        sets = _distinct_shingle_sets(sketches)
        members = _assign_cells(_assign_leaders(sets), cell_sets)
        links = _links(docs, members, _build_tiles(members), similarity)
        return _assign_clusters(sketches, sets, links).drop(*DOC_KEY, "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the smallest ``doc_id``, breaking ties by hash.

    Clusters and edge cases are handled as in :func:`cluster_near_duplicates`.
    """
    with releasing_shuffles(docs.sparkSession):
        sketches = _compute_sketches(docs, similarity)
        sets = _distinct_shingle_sets(sketches)
        links = _find_spanning_links(docs, sets, similarity, cell_sets)
        clusters = _assign_clusters(sketches, sets, links).filter("class_size > 1")
        duplicates = (
            clusters.groupBy(*DOC_KEY, "is_first")
            .count()
            .filter("NOT is_first OR count > 1")
        )
        keys_to_drop = materialize_lookup(duplicates.drop("count"))
        tied_keys = materialize_lookup(
            keys_to_drop.rows.filter("is_first").select(*DOC_KEY)
        )
    deduped = join_by_key(docs, keys_to_drop.select(*DOC_KEY), "anti")
    if not tied_keys.is_empty:
        tied_rows = join_by_key(docs, tied_keys, "semi")
        deduped = deduped.union(
            keep_first(tied_rows, DOC_KEY, [F.xxhash64(F.col("row").cast("string"))])
        )
    return deduped.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Return ``(doc_id_a, doc_id_b, similarity)`` for each similar pair of distinct shingle sets.

    Each set is identified by its smallest ``doc_id``, or by the maximum bigint if all its ids are null.
    """

    def extract_pairs(tile: VerifiedTile) -> dict[str, np.ndarray]:
        left, right = np.nonzero(tile.similarities)
        min_ids, max_ids = np.sort(
            [tile.first_ids[left], tile.first_ids[right]], axis=0
        )
        return {
            "doc_id_a": min_ids,
            "doc_id_b": max_ids,
            "similarity": tile.similarities[left, right],
        }

    schema = "doc_id_a bigint, doc_id_b bigint, similarity double"
    with releasing_shuffles(docs.sparkSession):
        members = _assign_cells(
            _assign_leaders(
                _distinct_shingle_sets(_compute_sketches(docs, similarity))
            ),
            cell_sets,
        )
        candidates = _generate_candidates(
            docs, members, _build_tiles(members), similarity
        )
    return candidates.mapInArrow(
        partial(_verify_tiles, similarity=similarity, report=extract_pairs), schema
    )


def _assign_clusters(
    sketches: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each sketched row's cluster, its link count, and whether it is first in its cluster."""
    leaders = connected_components(links.select("src", "dst")).rows.toDF(
        "set_id", "leader"
    )
    link_counts = links.groupBy(F.col("src").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    link_stats = materialize_lookup(link_counts.join(leaders.hint("merge"), "set_id"))
    sets_with_links = sets.join(link_stats.hinted, "set_id", "left")
    members = materialize(
        sets_with_links.filter(
            F.col("leader").isNotNull() | (F.col("n_copies") > 1)
        ).select(
            "digest",
            "first",
            "n_copies",
            F.coalesce("leader", "set_id").alias("leader"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    clusters = members.groupBy("leader").agg(
        F.min("first").alias("head"), F.sum("n_copies").alias("class_size")
    )
    by_digest = materialize_lookup(clusters).join(members, ["leader"], salt_by="digest")
    by_digest = materialize_lookup(
        by_digest.select("digest", "head", "class_size", "n_links")
    )
    canonical_doc = F.coalesce("head", F.struct(*DOC_KEY, "doc_id"))
    return by_digest.join(sketches, ["digest"], "left", salt_by="key_hash").select(
        *DOC_KEY,
        "doc_id",
        canonical_doc["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (canonical_doc.dropFields("doc_id") == F.struct(*DOC_KEY)).alias("is_first"),
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = ragged_udf(similarity.sketch, SKETCH_TYPE)(valid_utf8_bytes("text")).alias(
        "sketch"
    )
    sketched = ensure_parallelism(docs.select("doc_id", "text")).select(
        *key_columns(), "doc_id", sketch
    )
    return materialize(sketched.select(*DOC_KEY, "doc_id", "sketch.*"))


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    sets = sketches.groupBy("digest", "n_shingles", "signature", "bands").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
    )
    return materialize(sets.withColumn("set_id", F.monotonically_increasing_id()))


def _assign_leaders(sets: DataFrame) -> DataFrame:
    """Return the sets that share a band, with the smallest ``set_id`` in their buckets as ``leader``."""
    set_bands = sets.select("set_id", F.explode("bands").alias("band"))
    buckets = set_bands.groupBy("band").agg(
        F.min("set_id").alias("leader"), F.count("*").alias("n")
    )
    collisions = materialize_lookup(buckets.filter("n > 1").drop("n")).join(
        set_bands, ["band"], salt_by="set_id"
    )
    leaders = materialize_lookup(
        collisions.groupBy("set_id").agg(F.min("leader").alias("leader"))
    )
    columns = [
        "set_id",
        "first.key_id",
        "first.key_hash",
        "n_copies",
        "n_shingles",
        "signature",
    ]
    return sets.join(leaders.hinted, "set_id").select(
        "leader", "digest", *columns, "bands"
    )


def _assign_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Hash-partition each leader's sets into ``n_cells`` cells, adding ``part`` and ``cell`` columns."""
    large_groups = materialize_lookup(
        sets.groupBy("leader").agg(_count_cells(cell_sets)).filter("n_cells > 1")
    )
    assigned = large_groups.join(sets, ["leader"], "left", salt_by="set_id").fillna(
        {"n_cells": 1}
    )
    assigned = assigned.withColumn("part", F.pmod(F.xxhash64("digest"), "n_cells"))
    return materialize(assigned.withColumn("cell", F.xxhash64("leader", "part")))


def _count_cells(cell_sets: int) -> Column:
    """Return an aggregate expression for the number of cells a group of sets needs."""
    load_factors = F.count("*") / cell_sets, F.sum("n_shingles") / CELL_SHINGLES
    return F.ceil(F.greatest(*load_factors)).alias("n_cells")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a band, plus each cell paired with itself."""
    bands = materialize(
        members.select(F.explode("bands").alias("band"), "cell").distinct()
    )
    collisions = join_in_tiles(bands, bands.toDF("band", "other_cell"), "band")
    pairs = collisions.filter(F.col("cell") < F.col("other_cell")).select(*TILE_KEY)
    return materialize(pairs.union(members.select("cell", "cell")).distinct())


def _find_spanning_links(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig, cell_sets: int
) -> DataFrame:
    """Return enough links to connect every cluster, skipping only redundant links within a *core*.

    A core is a large group of sets already connected by verified links between adjacent cells.
    """
    members = _assign_cells(_assign_leaders(sets), cell_sets)
    skewed_members = members.filter(F.col("n_cells") > MAX_UNCONNECTED_CELLS)
    if skewed_members.isEmpty():
        return _links(docs, members, _build_tiles(members), similarity)
    next_cell = F.xxhash64("leader", (F.col("part") + 1) % F.col("n_cells"))
    ring_tiles = skewed_members.select(
        "cell", F.explode(F.array("cell", next_cell)).alias("other_cell")
    )
    ring_links = _links(
        docs, skewed_members, materialize(ring_tiles.distinct()), similarity
    )

    with_cores = members.join(
        _find_cores(skewed_members, ring_links, cell_sets).hinted, "set_id", "left"
    )
    regrouped = with_cores.withColumn("leader", F.coalesce("core", "leader")).drop(
        "n_cells"
    )
    members = _assign_cells(regrouped, cell_sets)
    return ring_links.union(
        _links(docs, members, _build_tiles_outside_cores(members), similarity)
    )


def _find_cores(members: DataFrame, links: DataFrame, cell_sets: int) -> Lookup:
    """Return ``(set_id, core)`` for connected components larger than a cell. Core ids are negative."""
    components = connected_components(links.select("src", "dst")).rows.toDF(
        "set_id", "core"
    )
    sizes = members.select("set_id", "n_shingles")
    component_members = materialize(sizes.join(components.hint("merge"), "set_id"))
    cores = (
        component_members.groupBy("core")
        .agg(_count_cells(cell_sets))
        .filter("n_cells > 1")
    )
    core_members = materialize_lookup(cores).join(
        component_members, ["core"], "semi", salt_by="set_id"
    )
    return materialize_lookup(
        core_members.select("set_id", F.bitwise_not("core").alias("core"))
    )


def _build_tiles_outside_cores(members: DataFrame) -> DataFrame:
    """Like :func:`_build_tiles`, but skip tiles within a core and expand its other tiles to all its cells."""
    tiles = _build_tiles(members.withColumn("cell", F.coalesce("core", "cell")))
    cores = materialize_lookup(
        members.filter(F.col("core").isNotNull()).select("core", "cell").distinct()
    )
    for join_key, salt_key in (TILE_KEY, reversed(TILE_KEY)):
        core_cells = cores.select(**{join_key: "core"}, inner_cell="cell")
        tiles = core_cells.join(tiles, [join_key], "left", salt_by=salt_key)
        tiles = tiles.filter("inner_cell IS NULL OR cell != other_cell")
        tiles = materialize(
            tiles.withColumn(join_key, F.coalesce("inner_cell", join_key)).select(
                *TILE_KEY
            )
        )
    return tiles


def _links(
    docs: DataFrame, members: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    verify = partial(_verify_tiles, similarity=similarity, report=_summarize_links)
    candidates = _generate_candidates(docs, members, tiles, similarity)
    return materialize(candidates.mapInArrow(verify, LINK_SCHEMA))


def _generate_candidates(
    docs: DataFrame, members: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that remain after pruning, with their shingles, sorted within each tile."""
    sorted_sets = F.sort_array(
        F.collect_list(F.struct("set_id", "n_shingles", "signature"))
    )
    cells = materialize_lookup(members.groupBy("cell").agg(sorted_sets.alias("sets")))
    other_cells = cells.select(other_cell="cell", other_sets="sets")
    tiles = cells.join(ensure_parallelism(tiles), ["cell"], salt_by="other_cell")
    tiles = other_cells.join(tiles, ["other_cell"], salt_by="cell")
    prune_tiles = partial(
        _prune_tiles, similarity=similarity, fewest=similarity.fewest_matches()
    )
    pruned = tiles.mapInArrow(prune_tiles, CANDIDATE_SCHEMA)
    tile_sets = pruned.select(
        *TILE_KEY, F.posexplode(F.arrays_zip("set_ids", "partners"))
    )
    tile_sets = materialize(
        tile_sets.select(*TILE_KEY, "pos", "col.*").withColumnRenamed(
            "set_ids", "set_id"
        )
    )

    candidate_sets = members.join(
        tile_sets.select("set_id").distinct().hint("merge"), "set_id"
    )
    texts = join_by_key(
        docs,
        materialize_lookup(candidate_sets.select(*DOC_KEY, "set_id", "n_copies")),
        "inner",
    )
    shingles_udf = ragged_udf(
        lambda batch: similarity.shingles(batch).to_binary(), "binary"
    )
    shingled = texts.select(
        "set_id",
        "key_id",
        "n_copies",
        shingles_udf(valid_utf8_bytes("row.text")).alias("shingles"),
    )
    candidates = tile_sets.join(shingled.distinct().hint("merge"), "set_id")
    return candidates.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "pos")


def _prune_tiles(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    fewest: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    """Yield, per tile, the sets still in a candidate pair, each with a bitmap of its partners among them."""
    for batch in batches:
        sides = batch["sets"], batch["other_sets"]
        set_lists = pa.concat_arrays(sides)
        sets, offsets = set_lists.flatten(), set_lists.offsets.to_numpy()
        set_ids, sizes = (
            sets.field("set_id").to_numpy(),
            sets.field("n_shingles").to_numpy(),
        )
        signatures = Ragged.of(sets.field("signature")).values.reshape(len(sets), -1)
        records = []
        for row, tile in enumerate(batch.select(TILE_KEY).to_pylist()):
            is_diagonal = tile["cell"] == tile["other_cell"]
            other_row = row if is_diagonal else len(batch) + row
            a, b = (np.arange(offsets[i], offsets[i + 1]) for i in (row, other_row))
            min_sizes, max_sizes = (
                f.outer(sizes[a], sizes[b]) for f in (np.minimum, np.maximum)
            )
            left, right = np.nonzero(
                similarity.is_reached(min_sizes, max_sizes) & np.less.outer(a, b)
            )
            left, right = prune_candidate_pairs(signatures, a[left], b[right], fewest)
            if len(left):
                paired_indices = np.union1d(left, right)
                is_pair = np.zeros((len(paired_indices), len(paired_indices)), bool)
                is_pair[
                    paired_indices.searchsorted(left),
                    paired_indices.searchsorted(right),
                ] = True
                partners = [bits.tobytes() for bits in np.packbits(is_pair, axis=1)]
                records.append(
                    tile | {"set_ids": set_ids[paired_indices], "partners": partners}
                )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch],
    similarity: SimilarityConfig,
    report: Callable[[VerifiedTile], dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarities and yield the output of ``report`` for each tile with links."""
    for table in rebatch_by_group(batches, *TILE_KEY):
        shingles = Ragged.of(table["shingles"])
        shingles = Ragged(shingles.values.view(np.uint64), shingles.offsets // 8)
        partners = Ragged.of(table["partners"])
        columns = [table[name].to_numpy() for name in ("set_id", "key_id", "n_copies")]
        tile_offsets = run_offsets(*(table[name].to_numpy() for name in TILE_KEY))
        for rows in map(slice, tile_offsets, tile_offsets[1:]):
            sets = shingles[rows]
            bits = partners[rows].values.reshape(len(sets), -1)
            is_pair = np.unpackbits(bits, axis=1, count=len(sets)).view(bool)
            n_shared = _count_shared_shingles(
                sets, is_pair.any(axis=1), is_pair.any(axis=0)
            )
            n_union = np.add.outer(sets.lengths, sets.lengths) - n_shared
            is_link = is_pair & similarity.is_reached(n_shared, n_union)
            if is_link.any():
                tile = VerifiedTile(
                    *(c[rows] for c in columns), is_link * n_shared / n_union
                )
                yield pa.record_batch(report(tile))


def _count_shared_shingles(
    sets: Ragged, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the shingles each left set shares with each right set by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    shingle_counts = np.diff(run_offsets(sets.values[order]))
    set_indices = sets.row_of_values()[order][
        np.repeat(shingle_counts > 1, shingle_counts)
    ]
    inverted_index = Ragged(
        set_indices, np.append(0, np.cumsum(shingle_counts[shingle_counts > 1]))
    )
    n_shared = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = MAX_MATRIX_ENTRIES // len(sets)
    for start in range(0, len(inverted_index), chunk_size):
        chunk = inverted_index[start : min(start + chunk_size, len(inverted_index))]
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.row_of_values()] = 1
        n_shared[np.ix_(is_left, is_right)] += (
            incidence[is_left] @ incidence[is_right].T
        ).astype(np.int64)
    return n_shared


def _summarize_links(tile: VerifiedTile) -> dict[str, np.ndarray]:
    """Return each linked set's count of linked documents and an edge to its component root in the tile."""
    is_link = (tile.similarities + tile.similarities.T) > 0
    n = len(is_link)
    roots, prev_roots = np.arange(n), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        np.minimum.at(roots, prev_roots, np.where(is_link, prev_roots, n).min(axis=1))
        roots = roots[roots]
    has_link = is_link.any(axis=1)
    return {
        "src": tile.set_ids[has_link],
        "dst": tile.set_ids[roots[has_link]],
        "n_links": is_link[has_link] @ tile.n_copies,
    }
