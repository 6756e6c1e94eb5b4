"""Read a staging folder via its manifest, since subfolders are named only by feed and file ID."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.operators.partitioning import repartition_by_keys
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.sinks.table import PublishedFolder
from sheetfeed.sources.chunks import CHUNK_BYTES, read_file_chunks
from sheetfeed.sources.folder import resolve_filesystem
from sheetfeed.sources.tables import read_table

FILE_STATS_SCHEMA = "struct<n_records:bigint,n_bytes:bigint,content_sha256:string>"


class StagingArea:
    """Reads the CSV outputs most recently published to a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        locations = PublishedFolder(spark, folder).locations()
        if not locations:
            raise FileNotFoundError(f"nothing has been staged in {folder}")
        self._files, self._path = resolve_filesystem(spark, folder)
        self._manifest = read_table(spark, locations[0], "manifest")

    def find(self, feed: str, output_name: str) -> DataFrame:
        """Look up a feed's outputs by exact name, as ``(feed, file_id, output_name, location)``.

        ``location`` is a directory, relative to the staging folder, whose only CSV is the output.
        """
        return self._manifest.filter(
            (F.col("feed") == feed) & (F.col("output_name") == output_name)
        )

    def chunks(self) -> DataFrame:
        """Read the outputs as chunks, ready for import."""
        listing = self._listing().withColumnRenamed("output_name", "file_name")
        return read_file_chunks(listing, self._files)

    def measured(self) -> DataFrame:
        """Return the manifest with ``n_records``, ``n_bytes`` and ``content_sha256`` per output."""
        filesystem = self._files

        def compute_stats(paths: pa.Array) -> pa.Array:
            return pa.array(
                [_compute_file_stats(filesystem, path) for path in paths.to_pylist()]
            )

        with_stats = self._listing().withColumn(
            "found", F.arrow_udf(compute_stats, FILE_STATS_SCHEMA)("path")
        )
        return with_stats.select(*SHEET_KEYS, "output_name", "found.*", "location")

    def _listing(self) -> DataFrame:
        """Return the manifest with the ``path`` and ``n_bytes`` of each location's part file."""
        filesystem, root = self._files, self._path

        def find_part_file(location: str) -> dict:
            entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{location}"))
            (part,) = (
                entry for entry in entries if entry.base_name.startswith("part-")
            )
            return {"path": part.path, "n_bytes": part.size}

        def find_part_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(list(map(find_part_file, batch.to_pylist())))
                for batch in batches
            )

        part_file_udf = F.arrow_udf(
            find_part_files, "struct<path:string,n_bytes:bigint>"
        ).asNondeterministic()
        with_files = repartition_by_keys(self._manifest, *SHEET_KEYS).withColumn(
            "file", part_file_udf("location")
        )
        return with_files.select(*self._manifest.columns, "file.*")


def _compute_file_stats(filesystem: fs.FileSystem, path: str) -> dict:
    """Compute a CSV file's record count, size and SHA-256 checksum, reading it in chunks.

    A line feed ends a record only if it is preceded by an even number of quotes.
    """
    digest = hashlib.sha256()
    n_bytes = 0
    n_quotes = 0
    n_lines = 0
    with filesystem.open_input_file(path) as file:
        while chunk := file.read(CHUNK_BYTES):
            data = np.frombuffer(chunk, np.uint8)
            quotes, line_feeds = (np.flatnonzero(data == ord(char)) for char in '"\n')
            n_lines += int(
                np.count_nonzero((n_quotes + quotes.searchsorted(line_feeds)) % 2 == 0)
            )
            n_bytes, n_quotes = n_bytes + len(chunk), n_quotes + len(quotes)
            digest.update(chunk)
    return {
        "n_records": n_lines - 1,
        "n_bytes": n_bytes,
        "content_sha256": digest.hexdigest(),
    }
