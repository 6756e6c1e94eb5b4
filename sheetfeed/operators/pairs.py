"""A many-to-many join for keys that may be skewed on both sides.

Each key produces the Cartesian product of its left and right rows. Spark's skew join optimization
does not help, because it detects skew from input sizes and here it is the output that is large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_SETTING,
    Lookup,
    setting,
)

# Tiles are hash-partitioned across tasks, which balances the load only when there are many tasks.
TASKS_PER_CORE = 4


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Compute ``left.join(right, key)``, distributing each hot key's output across many tasks.

    A key with more than ``spark.sheetfeed.hotKeyRows`` pairs is split into a grid of tiles of about
    that size. Each left row is replicated across one grid row and each right row across one grid
    column, so every pair is produced in exactly one tile. Both inputs are read twice, so they
    should be materialized or cheap to recompute.
    """
    grids = Lookup.of(_compute_tile_grids(left, right, key))
    if grids.is_empty:
        return left.join(right.hint("merge"), key)
    spark = left.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        row_hash = F.xxhash64(*df.columns)
        n_buckets, n_replicas = (
            F.coalesce(f"_n{axis}s", F.lit(1)) for axis in (hash_axis, replica_axis)
        )
        tiled = grids.join(df, [key], "left", salt_by=row_hash).select(
            *df.columns,
            F.pmod(row_hash, n_buckets).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_axis),
        )
        return tiled.repartition(n_partitions, key, "_row", "_column")

    tiled_left = assign_tiles(left, "_row", "_column")
    tiled_right = assign_tiles(right, "_column", "_row")
    return tiled_left.join(tiled_right.hint("merge"), [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _compute_tile_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the grid dimensions for each key that needs more than one tile."""
    pairs_per_tile = setting(left, HOT_KEY_SETTING, DEFAULT_HOT_KEY_ROWS)
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    n_tiles = F.col("n_left").cast("double") * F.col("n_right") / pairs_per_tile

    def compute_n_splits(count_column: str, other_count_column: str) -> Column:
        """Aim for square tiles to minimize replication, but leave a small side unsplit."""
        return F.ceil(
            F.least(
                F.sqrt(n_tiles * F.col(count_column) / F.col(other_count_column)),
                n_tiles,
            )
        )

    return key_counts.filter(F.col(key).isNotNull() & (n_tiles > 1)).select(
        key,
        compute_n_splits("n_left", "n_right").alias("_n_rows"),
        compute_n_splits("n_right", "n_left").alias("_n_columns"),
    )
