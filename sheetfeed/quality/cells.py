"""Profile the results of each coercion and format rule on the archived cells.

Cells are aggregated before conversion, so a rule runs once per distinct value in a column.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.dates import coerce_timestamp
from sheetfeed.functions.expressions import case_when
from sheetfeed.functions.missing import is_missing, missing_to_blank
from sheetfeed.functions.numbers import coerce_numeric
from sheetfeed.operators.columns import explode_cells, explode_values
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans import cleaning
from sheetfeed.plans.rules import RULES, CellFunction, coerce_cell
from sheetfeed.plans.spec import ColumnSpec, FeedSet, FeedSpec
from sheetfeed.sources.archive import Archive, read_archive

CELL_COUNT_COLUMNS = ["feed", "col_name", "raw", "n_cells"]


def count_cells(
    archive: Archive,
    column_filter: Callable[[ColumnSpec], bool],
    where: CellFunction | None = None,
) -> DataFrame:
    """Return ``(feed, col_name, raw, n_cells, rule)`` for matching columns; null cells count as ``''``."""

    def select_columns(spec: FeedSpec) -> list[ColumnSpec]:
        return list(filter(column_filter, spec.columns))

    pruned_archive = archive.with_feeds(
        FeedSet(filter(select_columns, archive.feeds))
    ).with_columns(select_columns)
    feeds = pruned_archive.feeds
    rows = pruned_archive.data_rows()
    cells = explode_cells(rows, feeds, select_columns)
    if where:
        cells = cells.filter(where(F.col("value")))
    value_counts = cells.groupBy(
        "feed", "index", F.coalesce("value", F.lit("")).alias("raw")
    ).count()
    return value_counts.select(
        "feed",
        F.get(cleaning.column_attribute(feeds, select_columns, "name"), "index").alias(
            "col_name"
        ),
        "raw",
        F.col("count").alias("n_cells"),
        F.get(cleaning.column_attribute(feeds, select_columns, "rule"), "index").alias(
            "rule"
        ),
    )


def evaluate_coercion(
    archive: Archive, coercion: str, parser: CellFunction | None = None
) -> DataFrame:
    """Return the distinct values of the columns that use ``coercion``, with their ``coerced`` text.

    If ``parser`` is given, its result is included as ``parsed``.
    """
    raw = F.col("raw")
    parsed_cols = [parser(raw).alias("parsed")] if parser else []
    value_counts = count_cells(archive, lambda column: column.coercion == coercion)
    return value_counts.select(
        *CELL_COUNT_COLUMNS, *parsed_cols, coerce_cell(raw, coercion).alias("coerced")
    )


def evaluate_rules(archive: Archive, *rules: str) -> DataFrame:
    """Return the distinct values of the columns that use these rules, ``formatted`` without coercion."""
    value_counts = count_cells(archive, lambda column: column.rule in rules)
    normalized_counts = value_counts.withColumn("cell", missing_to_blank(F.col("raw")))
    cell = F.col("cell")
    formatted = case_when(
        F.col("rule"), {rule: RULES[rule](cell) for rule in rules}, cell
    )
    return normalized_counts.select(*CELL_COUNT_COLUMNS, formatted.alias("formatted"))


def find_rule_exceptions(archive: Archive) -> DataFrame:
    """Return the cells that fail coercion (``wiped``) or that a rule cannot parse (``unparsed``)."""
    feeds = archive.feeds
    problems = cleaning.detect_column_problems(feeds)
    cells = explode_values(
        archive.data_rows(), problems, *SHEET_KEYS, "sheet_row", "cells"
    )
    col_name, position = (
        F.get(
            cleaning.column_attribute(feeds, cleaning.all_columns, attribute), "index"
        )
        for attribute in ("name", "position")
    )
    return cells.filter(F.col("value").isNotNull()).select(
        *SHEET_KEYS,
        "sheet_row",
        col_name.alias("col_name"),
        F.get("cells", position).alias("raw"),
        F.col("value").alias("problem"),
    )


def missing_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each missing-value token per column."""
    token_counts = count_cells(
        read_archive(spark, data_dir), lambda _: True, where=is_missing
    )
    return token_counts.select(
        "feed", "col_name", F.col("raw").alias("token"), "n_cells"
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strict parsing results for keys, quantities and prices."""
    return evaluate_coercion(read_archive(spark, data_dir), "numeric", coerce_numeric)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strict parsing results for serial, ISO and US-format dates."""
    return evaluate_coercion(
        read_archive(spark, data_dir), "timestamp", coerce_timestamp
    )


def coerce_strict_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which yes/no spellings the strict mapping accepts and which it rejects."""
    return evaluate_coercion(read_archive(spark, data_dir), "strict")


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date cells, with serial dates formatted as ISO dates."""
    return evaluate_rules(read_archive(spark, data_dir), "date")


def format_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantities formatted as integers or with two decimal places."""
    return evaluate_rules(read_archive(spark, data_dir), "number")


def format_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prices and percentages formatted with two decimal places."""
    return evaluate_rules(read_archive(spark, data_dir), "currency", "percent")


def format_checkboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yes/no cells normalized to ``Y`` and ``N``."""
    return evaluate_rules(read_archive(spark, data_dir), "checkbox")


def format_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phone and fax numbers, with ten-digit numbers normalized to a standard format."""
    return evaluate_rules(read_archive(spark, data_dir), "phone")


def format_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report email addresses, trimmed and, if the spec requires it, lowercased."""
    return evaluate_rules(read_archive(spark, data_dir), "email", "email_trim")


def format_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free text sanitized for the XML import."""
    return evaluate_rules(read_archive(spark, data_dir), "text")


def rule_exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid cells in the current sheets for their owners to correct."""
    return find_rule_exceptions(read_archive(spark, data_dir).current())
