"""Read a landing folder into the ``workbook_files`` schema.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, so a reload would
silently purge those workbooks' rows. Instead, the folder is listed directly and the executors read
the bytes. Both steps use Arrow file systems, such as local, HDFS and S3.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.operators.files import has_feed_token
from sheetfeed.plans.spec import LANDING_FOLDER, FeedSet
from sheetfeed.workspace import Folder

BYTES_PER_TASK = 32 * 2**20
LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
    }
)


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder as Spark would, and return its Arrow file system and path within it."""
    root, path = Folder(spark, folder).root_and_path()
    # Arrow treats an object store's bucket as the first path component.
    filesystem, bucket = fs.FileSystem.from_uri(root)
    return filesystem, bucket.rstrip("/") + path


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files non-recursively as ``(file_id, folder, file_name, modified_at, n_bytes, path)``.

    ``file_id`` is a hash of the path, so it is stable when a file is touched or edited.
    """
    filesystem, path = resolve_filesystem(spark, folder)
    entries = [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.is_file
    ]
    rows = [
        {"path": e.path, "modified_at": e.mtime, "n_bytes": e.size} for e in entries
    ]
    n_tasks = math.ceil(sum(entry.size for entry in entries) / BYTES_PER_TASK)
    n_tasks = min(
        max(n_tasks, spark.sparkContext.defaultParallelism), len(entries) or 1
    )
    listing = spark.createDataFrame(pa.Table.from_pylist(rows, LISTING_SCHEMA))
    return listing.repartition(n_tasks).select(
        F.xxhash64("path").alias("file_id"),
        F.lit(LANDING_FOLDER).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "modified_at",
        "n_bytes",
        "path",
    )


def scan_folder(
    spark: SparkSession, folder: str, feeds: FeedSet | None = None
) -> DataFrame:
    """Read the folder's files, optionally only those whose name has a token from ``feeds``.

    Files are opened only if ``content`` is evaluated. A file deleted between listing and reading
    is skipped.
    """
    filesystem, _ = resolve_filesystem(spark, folder)

    def files_exist(paths: pa.Array) -> pa.Array:
        return pa.array(
            [e.is_file for e in filesystem.get_file_info(paths.to_pylist())], pa.bool_()
        )

    listing = list_folder(spark, folder)
    if feeds:
        listing = listing.filter(has_feed_token(F.col("file_name"), feeds))
    existing = listing.filter(F.arrow_udf(files_exist, "boolean")("path"))
    return existing.withColumn(
        "content", read_bytes(filesystem, F.col("path"), F.lit(0))
    ).drop("path")


def read_bytes(
    filesystem: fs.FileSystem, path: Column, offset: Column, n_bytes: int | None = None
) -> Column:
    """Read up to ``n_bytes`` from ``offset`` (default: to EOF), or null if the file is missing."""

    def read_range(request: dict) -> bytes | None:
        try:
            with filesystem.open_input_file(request["path"]) as file:
                file.seek(request["offset"])
                return file.read(n_bytes)
        except FileNotFoundError:
            return None

    def read_ranges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                pa.array([read_range(request)], pa.binary())
                for request in batch.to_pylist()
            )

    return F.arrow_udf(read_ranges, "binary")(
        F.struct(path.alias("path"), offset.alias("offset"))
    )
