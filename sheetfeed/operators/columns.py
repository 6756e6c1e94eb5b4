"""Conversions between the ``item_values`` array used by jobs and the named columns in tables."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetfeed.functions.expressions import reusable, case_when
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.cleaning import (
    ColumnSelector,
    all_columns,
    column_attribute,
    loaded_columns,
)
from sheetfeed.plans.spec import ITEM_KEY_COLUMN, FeedSet, SpecError

# Column metadata key for the target field number of each feed that loads the column.
FIELD_NUMBERS_KEY = "field_numbers"


def to_named_columns(records: DataFrame, feeds: FeedSet) -> DataFrame:
    """Replace ``mdm_sort`` and ``item_values`` with the union of all feeds' item columns.

    Each column is null for feeds that do not load it, and carries its field numbers as metadata.
    """
    when_clauses: dict[str, str] = defaultdict(str)
    for feed_no, spec in enumerate(feeds):
        for index, column in enumerate(spec.loaded):
            when_clauses[column.name] += f" WHEN {feed_no} THEN {index}"
    item_exprs = [
        f"get(item_values, CASE _feed_no{clauses} END) AS `{name}`"
        for name, clauses in when_clauses.items()
    ]
    other_columns = [
        f"`{name}`"
        for name in records.columns
        if name not in (ITEM_KEY_COLUMN, "item_values")
    ]
    feed_no = feeds.setting(lambda spec: feeds.names.index(spec.name))
    wide_df = records.withColumn("_feed_no", feed_no).selectExpr(
        *other_columns, *item_exprs
    )
    return with_field_numbers(wide_df, feeds)


def with_field_numbers(rows: DataFrame, feeds: FeedSet) -> DataFrame:
    """Attach the feeds' field numbers to the item columns as metadata, which Parquet preserves."""
    annotated_columns = _columns_with_field_numbers(feeds)
    return rows.select(
        *[annotated_columns.get(name, f"`{name}`") for name in rows.columns]
    )


def item_values(feeds: FeedSet) -> Column:
    """Build an array of a stored row's loaded columns, which is empty if its feed has none."""
    arrays_by_feed = {
        spec.name: F.expr(
            f"array({', '.join(f'`{column.name}`' for column in spec.loaded)})"
        )
        for spec in feeds.positional
    }
    return case_when(
        F.col("feed"), arrays_by_feed, F.array().cast("array<string>")
    ).alias("item_values")


def conform_to_target(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Align rows with the target schema, matching item columns by field number and others by name.

    Unmatched target columns are filled with null. Raises ``SpecError`` if a source column does
    not map to exactly one target column.
    """
    if {f.name: f.metadata for f in rows.schema} == {
        f.name: f.metadata for f in target_schema
    }:
        return rows.selectExpr(*[f"`{name}`" for name in target_schema.names])
    target_names = {
        field_key: field.name
        for field in target_schema
        for field_key in field.metadata.get(FIELD_NUMBERS_KEY, {}).items()
    }
    exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in target_schema
    }
    for field in rows.schema:
        field_keys = field.metadata.get(FIELD_NUMBERS_KEY, {}).items()
        matched_names = {target_names.get(field_key) for field_key in field_keys} or {
            field.name
        }
        if len(matched_names) > 1 or not matched_names <= exprs.keys():
            raise SpecError(f"the target has no single field for column {field.name}")
        exprs[matched_names.pop()] = f"`{field.name}`"
    return rows.select(
        *[
            F.expr(exprs[f.name]).alias(f.name, metadata=f.metadata)
            for f in target_schema
        ]
    )


def explode_cells(
    data_rows: DataFrame, feeds: FeedSet, selector: ColumnSelector = all_columns
) -> DataFrame:
    """Return ``(feed, file_id, index, value)`` per row and selected column, even for absent cells.

    Exploding positions instead of cells compiles into the scan stage and avoids copying arrays.
    """
    positions = F.posexplode(column_attribute(feeds, selector, "position")).alias(
        "index", "position"
    )
    exploded = data_rows.select(*SHEET_KEYS, "cells", positions)
    return exploded.select(
        *SHEET_KEYS, "index", F.get("cells", "position").alias("value")
    )


def explode_values(rows: DataFrame, values: Column, *id_columns: str) -> DataFrame:
    """Explode ``values`` into rows of ``id_columns``, a zero-based ``index`` and ``value``.

    ``posexplode_outer`` stops Spark from inferring a non-empty filter that recomputes ``values``.
    """
    elements = F.posexplode_outer("values").alias("index", "value")
    exploded = rows.select(*id_columns, values.alias("values")).select(
        *id_columns, elements
    )
    return exploded.filter(F.col("index").isNotNull())


def map_field_ids(
    records: DataFrame, feeds: FeedSet, selector: ColumnSelector = loaded_columns
) -> DataFrame:
    """Return one ``(field_no, field_value)`` row per non-empty value.

    ``selector`` identifies the columns that ``item_values`` holds.
    """
    field_no = F.get(column_attribute(feeds, selector, "field_no"), "index").alias(
        "field_no"
    )
    return (
        explode_values(records, F.col("item_values"), *SHEET_KEYS, "sheet_row")
        .select(*SHEET_KEYS, "sheet_row", field_no, F.col("value").alias("field_value"))
        .filter((F.col("field_value") != "") & (F.col("field_no") > 0))
    )


@reusable
def _columns_with_field_numbers(feeds: FeedSet) -> dict[str, Column]:
    field_numbers: dict[str, dict[str, int]] = defaultdict(dict)
    for spec in feeds:
        for column in spec.loaded:
            field_numbers[column.name][spec.name] = column.field_no
    return {
        name: F.col(name).alias(name, metadata={FIELD_NUMBERS_KEY: by_feed})
        for name, by_feed in field_numbers.items()
    }
