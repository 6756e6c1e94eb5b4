"""Compute each feed's catalog size at the end of every month."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfeed.functions.dates import utc_date
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.spec import ITEM_KEY_COLUMN
from sheetfeed.sources.archive import (
    PATH_KEYS,
    Archive,
    latest_first_order,
    read_archive,
)
from sheetfeed.sources.tables import create_literal_table

DEFAULT_YEAR = 2024
MONTHS = range(1, 13)


def compute_month_end_counts(archive: Archive, year: int) -> DataFrame:
    """Count the accepted sheets, records and keys in effect per feed and month end (UTC).

    Each key has one counter column per month, which avoids exploding the records by month.
    """
    effective_archive = archive.with_versions(
        _with_effective_months(archive.versions, year)
    )
    range_cols = ["first_month", "last_month"]
    sheet_months_df = effective_archive.accepted().select(
        "feed", F.explode(F.sequence(*range_cols)).alias("month")
    )
    file_counts_df = sheet_months_df.groupBy("feed", "month").agg(
        F.count("*").alias("n_files")
    )

    records_df = (
        effective_archive.keyed_rows(*range_cols)
        .select(*SHEET_KEYS, ITEM_KEY_COLUMN, *range_cols)
        .distinct()
    )
    key_counts_df = records_df.groupBy("feed", ITEM_KEY_COLUMN).agg(
        *[
            F.expr(f"count_if({m} BETWEEN first_month AND last_month) AS in_{m}")
            for m in MONTHS
        ]
    )
    totals_sql = ", ".join(
        f"({m} AS month, sum(in_{m}) AS n_records, count_if(in_{m} > 0 AND {ITEM_KEY_COLUMN} <> '') AS n_keys)"
        for m in MONTHS
    )
    feed_totals_df = key_counts_df.groupBy("feed").agg(
        F.expr(f"array({totals_sql})").alias("months")
    )

    spark = archive.versions.sparkSession
    feed_names = archive.feeds.names
    calendar_df = create_literal_table(
        spark, product(feed_names, MONTHS), "feed string, month int"
    )
    month_end = F.last_day(F.make_date(F.lit(year), "month", F.lit(1))).alias(
        "month_end"
    )
    return (
        calendar_df.join(file_counts_df, ["feed", "month"], "left")
        .join(
            feed_totals_df.select("feed", F.inline("months")), ["feed", "month"], "left"
        )
        .select("feed", month_end, "n_files", "n_records", "n_keys")
        .fillna(0)
    )


def month_end_catalog_size(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return each feed's sheet, record and distinct key counts at every month end of the year."""
    return compute_month_end_counts(read_archive(spark, data_dir), year)


def _with_effective_months(versions_df: DataFrame, year: int) -> DataFrame:
    """Keep versions in effect at a month end of the year; add ``first_month`` and ``last_month``."""
    modified_date = utc_date(F.col("modified_at"))
    first_month = F.month(F.greatest(modified_date, F.lit(date(year, 1, 1))))
    dated_df = versions_df.filter(F.year(modified_date) <= year).withColumn(
        "first_month", first_month
    )
    monthly_latest_df = keep_first(
        dated_df, [*PATH_KEYS, "first_month"], latest_first_order()
    )
    window = Window.partitionBy(*PATH_KEYS).orderBy("first_month")
    return monthly_latest_df.withColumn(
        "last_month", F.lead(F.col("first_month") - 1, 1, 12).over(window)
    )
