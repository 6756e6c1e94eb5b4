"""Publish the all-string targets as typed tables of numbers, dates, booleans and unescaped text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.dates import coerce_timestamp
from sheetfeed.functions.expressions import select_cells, case_when
from sheetfeed.functions.flags import format_checkbox
from sheetfeed.functions.missing import missing_to_null
from sheetfeed.functions.numbers import coerce_numeric
from sheetfeed.functions.text import strip, unescape_xml
from sheetfeed.operators.columns import item_values
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.plans.cleaning import column_attribute, loaded_columns
from sheetfeed.plans.spec import FeedSet, FeedSpec
from sheetfeed.sinks.table import PublishedFolder
from sheetfeed.sources.config import read_feeds
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize, new_scratch_path

# Maps each format rule to its value type. Unlisted rules default to text.
TYPE_BY_RULE = {
    "number": "number",
    "currency": "number",
    "percent": "number",
    "date": "date",
    "checkbox": "flag",
}
PARSERS = {
    "number": coerce_numeric,
    "date": lambda text: coerce_timestamp(text).cast("date"),
    "flag": lambda text: case_when(
        format_checkbox(text), {"Y": True, "N": False}, F.lit(None)
    ),
    "text": lambda text: text,
}


def build_typed_records(hosted: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return ``record_id``, ``feed``, a ``<type>_values`` array per value type, and ``unparsed``.

    Missing values become null. Values that fail to parse also become null, and are listed in
    ``unparsed`` with their ``col_name`` and ``raw`` text. Records of other feeds are excluded.
    """
    rules = column_attribute(feeds, loaded_columns, "rule")
    column_names = column_attribute(feeds, loaded_columns, "name")

    def unescape_text(value: Column, rule: Column) -> Column:
        return F.when(
            (rule == "text") & value.contains("&"), unescape_xml(value)
        ).otherwise(value)

    def get_positions(value_type: str) -> Column:
        return feeds.setting(
            lambda spec: _column_positions(spec, value_type), "array<int>"
        )

    def find_unparsed_positions(value_type: str) -> Column:
        parsed = F.col(f"{value_type}_values")
        texts = F.col("texts")
        return F.filter(
            get_positions(value_type),
            lambda pos, i: parsed[i].isNull() & texts[pos].isNotNull(),
        )

    feed_records = ensure_parallelism(hosted).filter(F.col("feed").isin(feeds.names))
    normalized_values = F.transform(F.transform("item_values", strip), missing_to_null)
    text_df = feed_records.select("record_id", "feed", item_values(feeds))
    text_df = text_df.withColumn(
        "texts", F.zip_with(normalized_values, rules, unescape_text)
    )
    typed_arrays = {
        f"{value_type}_values": F.transform(
            select_cells(F.col("texts"), get_positions(value_type)), parse
        )
        for value_type, parse in PARSERS.items()
    }
    unparsed = F.transform(
        F.sort_array(F.concat(*map(find_unparsed_positions, PARSERS))),
        lambda pos: F.struct(
            column_names[pos].alias("col_name"), F.get("item_values", pos).alias("raw")
        ),
    )
    return text_df.withColumns(typed_arrays).select(
        "record_id", "feed", *typed_arrays, unparsed.alias("unparsed")
    )


def publish_typed_tables(hosted: DataFrame, feeds: FeedSet, path: str) -> DataFrame:
    """Publish ``feeds/<feed>`` for every feed and ``unparsed`` together; return the records."""
    records = materialize(build_typed_records(hosted, feeds))

    def write_tables(location: str) -> None:
        for spec in feeds:
            select_exprs = {
                pos: f"{value_type}_values[{i}] AS `{spec.loaded[pos].name}`"
                for value_type in PARSERS
                for i, pos in enumerate(_column_positions(spec, value_type))
            }
            feed_df = records.filter(F.col("feed") == spec.name)
            feed_df = feed_df.selectExpr(
                "record_id", *(select_exprs[pos] for pos in sorted(select_exprs))
            )
            feed_df.write.parquet(f"{location}/feeds/{spec.name}")
        unparsed = records.select("record_id", "feed", F.inline("unparsed"))
        unparsed.write.parquet(f"{location}/unparsed")

    PublishedFolder(hosted.sparkSession, path).publish(write_tables)
    return records


def publish_typed_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``hosted_records`` as one typed table per feed, and return the values by type."""
    hosted = read_table(spark, data_dir, "hosted_records")
    feeds = read_feeds(spark, data_dir)
    records = publish_typed_tables(
        hosted, feeds.positional, out_dir or new_scratch_path(spark, "typed")
    )
    return records.withColumn("unparsed_columns", F.col("unparsed.col_name")).drop(
        "unparsed"
    )


def _column_positions(spec: FeedSpec, value_type: str) -> list[int]:
    column_types = (TYPE_BY_RULE.get(column.rule, "text") for column in spec.loaded)
    return [
        pos for pos, column_type in enumerate(column_types) if column_type == value_type
    ]
