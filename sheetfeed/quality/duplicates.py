"""Reports on duplicate keys within a sheet, across sheets and accumulating in the target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import sha256_digest
from sheetfeed.functions.numbers import parse_number
from sheetfeed.functions.text import strip_to_null
from sheetfeed.operators.audit import count_duplicates
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.sheets import (
    SHEET_KEYS,
    clean_rows,
    filter_by_item_key,
    with_item_key,
)
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sinks.target import RECORD_COLUMNS, has_positive_key, purge_where
from sheetfeed.sources.archive import VERSION_ORDER, Archive, read_archive
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize


def count_duplicates_per_sheet(archive: Archive) -> DataFrame:
    """Count the rows read, removed and remaining for each accepted version, including empty ones."""
    sheets = archive.accepted().select(*SHEET_KEYS)
    return sheets.join(
        count_duplicates(archive.keyed_rows()), SHEET_KEYS, "left"
    ).fillna(0)


def find_discarded_rows(archive: Archive) -> DataFrame:
    """Return each dropped duplicate with its earlier ``kept_row`` and the number of differing values.

    Only rows with duplicate keys are cleaned. They are matched to the kept row with a join instead
    of a window because of key skew: a single key, such as the blank one, can cover much of a sheet.
    """
    archive, row_keys = archive.measured_with_keys()
    feeds = archive.feeds
    key_cols = [*SHEET_KEYS, ITEM_KEY_COLUMN]
    duplicate_keys = Lookup.of(
        row_keys.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
    )
    duplicate_rows = archive.rows_at(
        duplicate_keys.join(row_keys, key_cols, "semi", salt_by="sheet_row")
    )
    cleaned_rows = materialize(clean_rows(with_item_key(duplicate_rows, feeds), feeds))
    first_occurrences = Lookup.of(keep_first(cleaned_rows, key_cols, ["sheet_row"]))
    kept_rows = first_occurrences.select(
        *key_cols, kept_row="sheet_row", kept="item_values"
    )
    dropped_rows = kept_rows.join(cleaned_rows, key_cols, salt_by="sheet_row").filter(
        "sheet_row > kept_row"
    )
    n_differing = F.size(
        F.filter("item_values", lambda value, i: value != F.get("kept", i))
    )
    return dropped_rows.select(
        *SHEET_KEYS,
        "sheet_row",
        ITEM_KEY_COLUMN,
        "kept_row",
        n_differing.alias("n_differing"),
    )


def find_key_conflicts(archive: Archive) -> DataFrame:
    """Return the keys found in multiple files, with the number of distinct records for each."""
    records = filter_by_item_key(
        archive.kept_digests("modified_at"), F.col(ITEM_KEY_COLUMN) != ""
    )
    variants = records.groupBy("feed", ITEM_KEY_COLUMN, "content").agg(
        F.count("*").alias("n_files"), F.max(F.struct(*VERSION_ORDER)).alias("newest")
    )
    key_stats = variants.groupBy("feed", ITEM_KEY_COLUMN).agg(
        F.sum("n_files").alias("n_files"),
        F.count("*").alias("n_variants"),
        F.max("newest")["file_id"].alias("newest_file_id"),
    )
    return key_stats.filter(F.col("n_files") > 1)


def count_unpurgeable_records(hosted_records: DataFrame) -> DataFrame:
    """Count unpurgeable records per feed and kind of invalid key, with first and last load times."""
    item_cols_sql = ", ".join(
        f"`{name}`" for name in hosted_records.columns if name not in RECORD_COLUMNS
    )
    item_values = F.transform(
        F.expr(f"array({item_cols_sql})"), lambda value: F.coalesce(value, F.lit(""))
    )
    numeric_key = parse_number(F.col(ITEM_KEY_COLUMN))
    key_kind = (
        F.when(strip_to_null(F.col(ITEM_KEY_COLUMN)).isNull(), "blank")
        .when(numeric_key == 0, "zero")
        .when(numeric_key < 0, "negative")
        .otherwise("text")
    )
    unpurgeable_records = purge_where(hosted_records, has_positive_key()).select(
        "feed",
        key_kind.alias("key_kind"),
        sha256_digest(item_values).alias("content"),
        "loaded_at",
    )
    return unpurgeable_records.groupBy("feed", "key_kind").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("content").alias("n_distinct"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows keep-first deduplication removes from each archived sheet."""
    return count_duplicates_per_sheet(read_archive(spark, data_dir))


def dropped_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archived rows dropped by deduplication and how many values differ from the kept row."""
    return find_discarded_rows(read_archive(spark, data_dir))


def cross_file_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that a reload would duplicate because they appear in multiple current sheets."""
    return find_key_conflicts(read_archive(spark, data_dir).current())


def unpurgeable_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unpurgeable records that accumulate in ``hosted_records`` with every reload."""
    return count_unpurgeable_records(read_table(spark, data_dir, "hosted_records"))
