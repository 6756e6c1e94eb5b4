"""Vendor master data and cost comparisons, derived from the item records of all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.identifiers import numeric_code
from sheetfeed.functions.numbers import parse_number
from sheetfeed.functions.text import strip_to_null
from sheetfeed.operators.voting import resolve_by_majority_vote
from sheetfeed.sources.tables import read_table


def build_vendor_master(records: DataFrame) -> DataFrame:
    """Resolve the name and quote contact for each vendor number by majority vote."""
    keyed_records = records.withColumn("vendor_no", numeric_code(F.col("vendor_code")))
    vendors = resolve_by_majority_vote(
        keyed_records.filter(F.col("vendor_no").isNotNull()),
        "vendor_no",
        vendor_name=strip_to_null(F.col("vendor_name")),
        quote_contact_phone=strip_to_null(F.col("quote_contact_phone")),
        quote_contact_email=F.lower(strip_to_null(F.col("quote_contact_email"))),
    )
    return vendors.withColumnRenamed("n_vendor_name", "n_names").drop(
        "n_quote_contact_phone", "n_quote_contact_email"
    )


def compute_cost_ranges(records: DataFrame) -> DataFrame:
    """Return the range of per-feed minimum costs for each stock number priced by multiple feeds."""
    costs = records.select(
        numeric_code(F.col("sim")).alias("stock_no"),
        "feed",
        parse_number(F.col("low_cost")).alias("cost"),
    ).filter(F.col("stock_no").isNotNull() & (F.col("cost") > 0))
    min_cost_per_feed = costs.groupBy("stock_no", "feed").agg(
        F.min("cost").alias("cost")
    )
    cost_ranges = min_cost_per_feed.groupBy("stock_no").agg(
        F.count("*").alias("n_feeds"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.min(F.struct("cost", "feed"))["feed"].alias("cheapest_feed"),
        (F.max("cost") / F.min("cost")).alias("cost_ratio"),
    )
    return cost_ranges.filter(F.col("n_feeds") > 1)


def vendor_contact_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical name and quote contact per vendor in ``hosted_records``."""
    return build_vendor_master(read_table(spark, data_dir, "hosted_records"))


def cross_feed_cost_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare costs across feeds for each stock number in ``hosted_records``."""
    return compute_cost_ranges(read_table(spark, data_dir, "hosted_records"))
