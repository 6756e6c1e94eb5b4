"""Column-level data profiling."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.dates import utc_date
from sheetfeed.functions.missing import is_missing
from sheetfeed.functions.numbers import coerce_numeric
from sheetfeed.operators.columns import explode_cells, explode_values
from sheetfeed.plans.cleaning import ColumnSelector, all_columns, loaded_columns
from sheetfeed.plans.spec import FeedSet, FeedSpec
from sheetfeed.sources.archive import Archive, read_archive
from sheetfeed.sources.tables import create_literal_table

PRICE_COLUMNS = ("sugg_sell_price", "low_cost", "quoted_price", "list_price")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Relative standard deviation of distinct counts, low enough to make a 5% error very unlikely.
DISTINCT_COUNT_RSD = 0.01


def profile_values(records: DataFrame, feeds: FeedSet) -> DataFrame:
    """Profile each loaded column of cleaned records: fill, cardinality, max length and mode."""
    values = explode_values(records, F.col("item_values"), "feed")
    value_counts = values.groupBy("feed", "index", "value").count()
    frequency = F.col("count")
    is_filled = F.col("value") != ""
    profile = value_counts.groupBy("feed", "index").agg(
        F.sum(frequency).alias("n_records"),
        F.sum(F.when(is_filled, frequency)).alias("n_filled"),
        F.count_if(is_filled).alias("n_distinct"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_filled, F.struct(-frequency, "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_filled, frequency)).alias("top_count"),
    )
    return _fill_missing_column_stats(profile, feeds, loaded_columns)


def estimate_distinct_counts(data_rows: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return the non-missing cell count and approximate distinct count of each column."""
    cells = explode_cells(data_rows, feeds)
    estimates = (
        cells.filter(~is_missing(F.col("value")))
        .groupBy("feed", "index")
        .agg(
            F.count("*").alias("n_present"),
            F.approx_count_distinct("value", DISTINCT_COUNT_RSD).alias(
                "approx_distinct"
            ),
        )
    )
    return _fill_missing_column_stats(estimates, feeds, all_columns)


def compute_monthly_quantiles(
    archive: Archive, columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Compute counts and quantiles of raw numbers per feed, column and UTC modification month."""
    archive = archive.with_columns(
        lambda spec: [c for c in spec.columns if c.name in columns]
    )
    numeric_columns = {}
    for name in columns:
        position = archive.feeds.setting(partial(_find_column_position, name))
        numeric_columns[name] = coerce_numeric(F.get("cells", position))
    month = F.trunc(utc_date(F.col("modified_at")), "month").alias("month_start")
    aggregations = [
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        ).alias(name)
        for name in columns
    ]
    rows = archive.data_rows("modified_at").withColumns(numeric_columns)
    monthly_stats = rows.groupBy("feed", month).agg(*aggregations)
    unpivoted = monthly_stats.unpivot(
        ["feed", "month_start"], list(columns), "col_name", "summary"
    )
    return unpivoted.filter(F.col("summary.n") > 0).select(
        "feed",
        "col_name",
        "month_start",
        F.col("summary.n").alias("n_values"),
        *[F.get("summary.at", i).alias(name) for i, name in enumerate(QUANTILES)],
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column that a reload from the current sheets would write."""
    archive = read_archive(spark, data_dir).current()
    return profile_values(archive.kept_records(), archive.feeds)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality across the archive to distinguish free text from code lists."""
    archive = read_archive(spark, data_dir)
    return estimate_distinct_counts(archive.data_rows(), archive.feeds)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price and cost quantiles to help detect wrong units and swapped columns."""
    return compute_monthly_quantiles(read_archive(spark, data_dir))


def _find_column_position(name: str, spec: FeedSpec) -> int | None:
    return next(
        (column.position for column in spec.columns if column.name == name), None
    )


def _fill_missing_column_stats(
    stats: DataFrame, feeds: FeedSet, column_selector: ColumnSelector
) -> DataFrame:
    """Resolve ``(feed, index)`` to column names and zero-fill columns that have no statistics."""
    columns = create_literal_table(
        stats.sparkSession,
        [
            (spec.name, i, column.name)
            for spec in feeds
            for i, column in enumerate(column_selector(spec))
        ],
        "feed string, index int, col_name string",
    )
    return columns.join(stats, ["feed", "index"], "left").drop("index").fillna(0)
