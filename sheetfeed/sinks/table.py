"""Atomic writes on plain files, so readers never see partial output.

Overwriting a folder in place deletes the old data before the new data exists. Instead, every write
goes to a new subfolder, ``<number>.<replace|append>.<tag>``, and is then committed with a marker
file. The current snapshot is the latest committed replace plus all later appends. This module never
deletes data, but the owner may clean up superseded writes. Concurrent writers to the same output
are not supported.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetfeed.sources.tables import literal_path
from sheetfeed.workspace import Folder

COMMIT_MARKER = "_PUBLISHED"
WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})\.(?P<mode>replace|append)\.(?P<tag>.+)"
)
DEFAULT_TAG = "data"


class PublishedFolder:
    """A folder of sequentially numbered atomic writes, in any file format."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def publish(
        self,
        write: Callable[[str], None],
        mode: str = "replace",
        tag: str = DEFAULT_TAG,
    ) -> str:
        """Call ``write`` with a new location, commit it on success and return the location."""
        sequence_no = (
            max((int(match["number"]) for match in self._writes()), default=0) + 1
        )
        subfolder = f"{sequence_no:08d}.{mode}.{tag}"
        write(f"{self.path}/{subfolder}")
        self._folder.touch(f"{subfolder}/{COMMIT_MARKER}")
        return f"{self.path}/{subfolder}"

    def locations(self) -> list[str]:
        """Return the subfolders that make up the current snapshot, newest first."""
        active_locations = []
        for match in filter(self._is_published, reversed(self._writes())):
            active_locations.append(f"{self.path}/{match.string}")
            if match["mode"] == "replace":
                break
        return active_locations

    def superseded(self) -> list[str]:
        """Return the subfolders older than the latest replace, which new readers do not need."""
        oldest_active = min(self.locations(), default="")
        all_locations = (f"{self.path}/{match.string}" for match in self._writes())
        return [location for location in all_locations if location < oldest_active]

    def tagged(self, tag: str) -> list[str]:
        """Return the committed subfolders with this tag."""
        tagged_writes = (match for match in self._writes() if match["tag"] == tag)
        return [
            f"{self.path}/{match.string}"
            for match in filter(self._is_published, tagged_writes)
        ]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, so that a rerun can skip it."""
        return bool(self.tagged(tag))

    def _writes(self) -> list[re.Match]:
        return [
            match
            for name in self._folder.names()
            if (match := WRITE_NAME_PATTERN.fullmatch(name))
        ]

    def _is_published(self, match: re.Match) -> bool:
        return self._folder.has(f"{match.string}/{COMMIT_MARKER}")


class Table(PublishedFolder):
    """A Parquet table with atomic writes. Holds the ``initial`` rows, if any, until first written."""

    write_options: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        super().__init__(spark, path)
        self._initial = initial
        self._written_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        return self._initial is not None or bool(self.locations())

    def read(self, locations: list[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given ``locations``. Later writes do not affect it."""
        locations = self.locations() if locations is None else locations
        if locations:
            schema = self._written_schemas.get(locations[0])
            return self.spark.read.load(
                list(map(literal_path, locations)), "parquet", schema
            )
        if self._initial is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._initial

    def read_tag(self, tag: str) -> DataFrame:
        """Read the rows written under this tag."""
        return self.read(self.tagged(tag))

    def replace(self, rows: DataFrame, tag: str = DEFAULT_TAG) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, "replace", tag)

    def append(self, rows: DataFrame, tag: str = DEFAULT_TAG) -> str:
        """Append rows with the table's schema and return their location. Idempotent when tagged."""
        if tag != DEFAULT_TAG and (existing_locations := self.tagged(tag)):
            return existing_locations[0]
        if self._initial is not None and not self.locations():
            return self._write(self._initial.unionByName(rows), "replace", tag)
        return self._write(rows, "append", tag)

    def _write(self, rows: DataFrame, mode: str, tag: str) -> str:
        def write_parquet(location: str) -> None:
            rows.write.options(**self.write_options).parquet(location)
            self._written_schemas = {location: rows.schema}

        return self.publish(write_parquet, mode, tag)


class PayloadTable(Table):
    """A table of request bodies. Each can be several megabytes, so row groups are kept small."""

    write_options = {
        "parquet.block.size": str(8 * 2**20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "8",
        "parquet.enable.dictionary#body": "false",
    }


def publish(rows: DataFrame, path: str, table_cls: type[Table] = Table) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = table_cls(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
