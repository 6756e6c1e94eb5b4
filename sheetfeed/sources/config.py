"""Load feed specs from two Parquet configuration tables or from a JSON file."""

import json
from pathlib import Path

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from sheetfeed.plans.spec import ColumnSpec, FeedSet, FeedSpec
from sheetfeed.sources.tables import read_table


def read_feeds(spark: SparkSession, data_dir: str) -> FeedSet:
    """Load feeds from the ``feed_specs`` and ``feed_columns`` tables.

    Both are safe to collect to the driver because they do not grow with data volume.
    """
    specs = read_table(spark, data_dir, "feed_specs").select(
        F.struct("*").alias("spec")
    )
    columns = read_table(spark, data_dir, "feed_columns").select(
        F.struct("*").alias("column")
    )
    rows = specs.unionByName(columns, allowMissingColumns=True).collect()
    column_rows = sorted(row.column for row in rows if row.column)
    return FeedSet(
        _build_feed_spec(
            spec, [column for column in column_rows if column.feed == spec.feed]
        )
        for spec in sorted(row.spec for row in rows if row.spec)
    )


def feeds_from_json(path: str) -> FeedSet:
    """Load feeds from a local JSON file holding a list of objects with :class:`FeedSpec` fields."""
    specs = []
    for entry in json.loads(Path(path).read_text(encoding="utf-8")):
        columns = [ColumnSpec(**column) for column in entry.pop("columns", [])]
        columns.sort(key=lambda column: column.position)
        suffixes = tuple(entry.pop("name_endings", []))
        specs.append(FeedSpec(**entry, name_endings=suffixes, columns=tuple(columns)))
    return FeedSet(specs)


def _build_feed_spec(spec: Row, columns: list[Row]) -> FeedSpec:
    return FeedSpec(
        name=spec.feed,
        name_token=spec.name_token,
        n_columns=spec.n_columns,
        min_width=spec.min_width,
        name_endings=tuple(spec.name_endings),
        reader=spec.reader,
        first_data_row=spec.first_data_row,
        dedup_stage=spec.dedup_stage,
        load_mode=spec.load_mode,
        columns=tuple(
            ColumnSpec(
                c.col_pos,
                c.col_label,
                c.col_name,
                c.field_no,
                c.coercion,
                c.format_rule,
            )
            for c in columns
        ),
    )
