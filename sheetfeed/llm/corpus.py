"""Helpers for keying corpus documents, and for materializing and joining per-document results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup

# Ids may be null or duplicated, so the join key combines the id with a content hash.
DOC_KEY = ["key_id", "key_hash"]
DOC_KEY_SCHEMA = "key_id bigint, key_hash bigint"
NULL_ID = 2**63 - 1

# These tables have narrow rows, which take several times their measured size in a hash table.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns.

    The key is never null, sorts by ``doc_id`` with nulls last, and is equal for duplicate rows.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID)).alias("key_id"),
        F.xxhash64(doc_id, "text").alias("key_hash"),
    ]


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def join_by_key(docs: DataFrame, results: Lookup, how: str) -> DataFrame:
    """Join :func:`keyed_rows` with a lookup table that has at most one row per ``DOC_KEY``."""
    return keyed_rows(docs).join(results.hinted, DOC_KEY, how)


def expand_row_with(joined_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing any of the same name."""
    names = [
        name
        for name in joined_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    row_columns = [F.col("row")[name].alias(name) for name in names]
    # In a single select, Spark could resolve a name in a new column to one of the row's fields.
    computed_df = joined_df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    return computed_df.select(*row_columns, *new_columns)


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize ``df`` and measure its size, so that it is broadcast only if it is small."""
    return Lookup.of(df, BROADCAST_THRESHOLD_BYTES)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up a step's shuffle files as soon as its result is materialized."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
