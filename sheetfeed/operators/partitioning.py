"""Repartitioning helpers for work whose cost Spark cannot estimate from data size."""

from pyspark.sql import DataFrame


def ensure_parallelism(
    df: DataFrame, source_df: DataFrame | None = None, splits_per_core: int = 1
) -> DataFrame:
    """Repartition expensive per-row work across all cores if the input has too few splits.

    Pass the underlying table as ``source_df`` when ``df`` is not itself a plain scan.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df.repartition(n_cores) if n_splits < splits_per_core * n_cores else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for work that is I/O-bound or multiplies the row count.

    Uses one partition per core, since AQE would otherwise coalesce small partitions into one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
