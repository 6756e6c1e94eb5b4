"""Target table maintenance: backup, purge, upsert and reload preview."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.encoding import import_csv_line
from sheetfeed.functions.numbers import parse_number
from sheetfeed.operators.columns import item_values
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.plans.cleaning import column_attribute, loaded_columns
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sinks.csv_files import write_feed_csv
from sheetfeed.sinks.table import Table, publish
from sheetfeed.sinks.target import (
    has_positive_key,
    hosted_rows,
    purge_where,
    target_rows,
)
from sheetfeed.sources.archive import Archive, read_archive
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize, new_scratch_path

ITEM_KEY_COLUMNS = ["feed", "key_value"]


def purge(target: Table) -> DataFrame:
    """Delete the rows with a positive key, and return ``(feed, n_deleted)``."""
    existing = target.read()
    target.replace(purge_where(existing, has_positive_key()))
    return existing.groupBy("feed").agg(
        F.count_if(has_positive_key()).alias("n_deleted")
    )


def upsert(archive: Archive, target: Table) -> None:
    """Upsert the archive's latest record per feed and positive key into the target.

    All existing rows with a matching key are replaced by one row with their lowest ``record_id``.
    The ``outcome`` column records whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    incoming = materialize(archive.newest_records().drop("modified_at"))
    existing = target.read().withColumn(
        "key_value", parse_number(F.col(ITEM_KEY_COLUMN))
    )
    existing_keys = existing.groupBy(*ITEM_KEY_COLUMNS).agg(
        F.min("record_id").alias("record_id")
    )
    matched_keys = Lookup.of(
        existing_keys.join(incoming.hint("merge"), ITEM_KEY_COLUMNS, "semi")
    )
    unmatched = matched_keys.join(
        existing, ITEM_KEY_COLUMNS, "anti", salt_by=F.struct("origin_id", "sheet_row")
    )
    retained = unmatched.withColumn("outcome", F.lit("kept"))
    upserted = (
        target_rows(incoming, archive.feeds)
        .drop("record_id")
        .join(
            matched_keys.hinted.withColumn("outcome", F.lit("updated")),
            ITEM_KEY_COLUMNS,
            "left",
        )
        .withColumn("outcome", F.coalesce("outcome", F.lit("inserted")))
    )
    target.replace(
        retained.unionByName(upserted, allowMissingColumns=True).drop("key_value")
    )


def compute_change_set(archive: Archive, target: DataFrame) -> DataFrame:
    """Return the positive keys a reload would insert, update or delete, with changed columns."""
    feeds = archive.feeds
    incoming = archive.newest_records().select(
        *ITEM_KEY_COLUMNS, "file_id", F.col("item_values").alias("new")
    )
    existing = target.filter(
        F.col("feed").isin(feeds.names) & has_positive_key()
    ).select(
        "feed",
        parse_number(F.col(ITEM_KEY_COLUMN)).alias("key_value"),
        "record_id",
        "loaded_at",
        item_values(feeds).alias("old"),
    )
    latest_existing = keep_first(
        existing, ITEM_KEY_COLUMNS, [F.desc("loaded_at"), F.desc("record_id")]
    )
    changed_columns = F.filter(
        column_attribute(feeds, loaded_columns, "name"),
        lambda name, i: (F.get("new", i) != F.coalesce(F.get("old", i), F.lit("")))
        & (name != ITEM_KEY_COLUMN),
    )
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    diff = incoming.join(latest_existing, ITEM_KEY_COLUMNS, "full").select(
        *ITEM_KEY_COLUMNS,
        change_kind.alias("change_kind"),
        F.when(change_kind == "update", F.array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
        "record_id",
        "file_id",
    )
    return diff.filter(~F.col("changed_columns").eqNullSafe(""))


def encode_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up ``hosted_records`` as CSV in the import dialect, and return each record's line."""
    feeds = read_feeds(spark, data_dir).positional
    hosted = read_table(spark, data_dir, "hosted_records").filter(
        F.col("feed").isin(feeds.names)
    )
    lines = hosted.select(
        "record_id", "feed", import_csv_line(item_values(feeds)).alias("line")
    )
    write_feed_csv(lines, feeds, f"{out_dir or new_scratch_path(spark, 'backup')}/csv")
    return lines


def purge_keyed_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a reload's purge step on a copy of ``hosted_records``, and return the remaining rows."""
    out_dir = out_dir or new_scratch_path(spark, "purge")
    target = Table(
        spark, f"{out_dir}/target", read_table(spark, data_dir, "hosted_records")
    )
    publish(purge(target), f"{out_dir}/report")
    return target.read().select("record_id", "feed", "loaded_at", ITEM_KEY_COLUMN)


def upsert_hosted_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the current sheets into a copy of ``hosted_records``, without emptying it first."""
    archive = read_archive(spark, data_dir).current()
    hosted = hosted_rows(read_table(spark, data_dir, "hosted_records"), archive.feeds)
    target = Table(
        spark, f"{out_dir or new_scratch_path(spark, 'upsert')}/target", hosted
    )
    upsert(archive, target)
    return target.read().select(
        "feed",
        "outcome",
        "origin_id",
        "sheet_row",
        "record_id",
        ITEM_KEY_COLUMN,
        item_values(archive.feeds),
    )


def refresh_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what reloading ``hosted_records`` from the current sheets would change."""
    hosted = read_table(spark, data_dir, "hosted_records")
    return compute_change_set(read_archive(spark, data_dir).current(), hosted)
