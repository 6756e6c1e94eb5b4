"""Materialize intermediate results in shared cluster storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["_ScratchFolder"] | None] = ContextVar(
    "scratch", default=None
)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def root_and_path(self) -> tuple[str, str]:
        """Return the file system's root URI and the directory's absolute path within it."""
        uri = self._files.makeQualified(self._root).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/", uri.getPath()

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def touch(self, name: str) -> None:
        self._files.create(self._hadoop_path(self._root, name), False).close()


class _ScratchFolder(Folder):
    """A temporary directory owned by this run, deleted at application exit or earlier."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetfeed-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    rows_per_file: int = 0,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size
    statistics. ``rows_per_file`` splits each task's output into multiple files, so that it can be
    read in parallel without a shuffle.
    """
    spark = df.sparkSession
    folder = _ScratchFolder(spark)
    writer = df.write.options(maxRecordsPerFile=rows_per_file, **options)
    writer.parquet(folder.path, partitionBy=partition_by)
    folder.remove_at_exit()
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return named aggregates computed in the same pass."""
    observed_df, observation = observe(df, aggregates)
    return materialize(observed_df), observation.get


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also count all rows, or only those matching ``where``."""
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized_df, metrics = materialize_with_aggregates(df, {"n_rows": count_expr})
    return materialized_df, metrics["n_rows"]


def observe(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` of named aggregates, populated on first write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metric_exprs), observation


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
