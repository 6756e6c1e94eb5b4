"""UTF-8 CSV sinks with headers. Lines are pre-encoded for full control over the CSV dialect."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.functions.encoding import csv_line, import_csv_line
from sheetfeed.functions.expressions import collection_literal
from sheetfeed.functions.names import derive_output_name
from sheetfeed.operators.partitioning import repartition_by_keys
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.cleaning import all_columns, coerce_columns, column_attribute
from sheetfeed.plans.spec import FeedSet
from sheetfeed.sinks.table import PublishedFolder
from sheetfeed.sources.intake import WorkbookIntake
from sheetfeed.threads import side_by_side


def build_staging_lines(intake: WorkbookIntake) -> DataFrame:
    """Build ``(feed, file_id, line_no, output_name, line)`` staging CSV rows for valid workbooks.

    Line 0 is the header. Rows are shaped and coerced, but neither formatted nor deduplicated.
    """
    output_name = derive_output_name(F.col("file_name")).alias("output_name")
    data_line_no = F.col("sheet_row") - intake.feeds.setting(
        lambda spec: spec.first_data_row - 1
    )

    def encode_lines(rows: DataFrame, line_no: Column, values: Column) -> DataFrame:
        line = csv_line(values).alias("line")
        return rows.select(*SHEET_KEYS, line_no.alias("line_no"), output_name, line)

    parts = []
    if feeds := intake.feeds.positional:
        valid_files = intake.statuses().filter(
            (F.col("status") == "ok") & F.col("feed").isin(feeds.names)
        )
        parts.append(
            encode_lines(
                valid_files, F.lit(0), column_attribute(feeds, all_columns, "label")
            )
        )
        parts.append(
            encode_lines(intake.data_rows(), data_line_no, coerce_columns(feeds))
        )
    if intake.feeds.header_driven:
        parts.append(encode_lines(intake.labels(), F.lit(0), F.col("labels")))
        parts.append(
            encode_lines(
                intake.labelled_records(), data_line_no, F.map_values("record")
            )
        )
    return reduce(DataFrame.union, parts)


def write_staging_csv(intake: WorkbookIntake, path: str) -> None:
    """Publish one CSV per feed and valid workbook, plus a manifest of their exact output names.

    Output names are not always valid file names, so output is partitioned by feed and file id.
    A single task streams each workbook, whose size is bounded by the workbook format's row limit.
    """
    lines = repartition_by_keys(build_staging_lines(intake), *SHEET_KEYS)

    def write_manifest(location: str) -> None:
        path_template = f"{location.rpartition('/')[2]}/csv/feed=%s/file_id=%d"
        manifest = (
            intake.statuses()
            .filter(F.col("status") == "ok")
            .select(
                *SHEET_KEYS,
                derive_output_name(F.col("file_name")).alias("output_name"),
                F.format_string(path_template, *SHEET_KEYS).alias("location"),
            )
        )
        manifest.write.parquet(f"{location}/manifest.parquet")

    def write(location: str) -> None:
        write_csv_files = partial(_write_lines, lines, SHEET_KEYS, f"{location}/csv")
        side_by_side(
            lines.sparkSession, write_csv_files, partial(write_manifest, location)
        )

    PublishedFolder(lines.sparkSession, path).publish(write)


def write_feed_csv(lines: DataFrame, feeds: FeedSet, path: str) -> None:
    """Publish ``(feed, line)`` rows partitioned by feed, with the feed's header in every file.

    Each task prepends the headers to its first row, which avoids a shuffle.
    """
    feed_labels = [
        {"feed": spec.name, "labels": [c.label for c in spec.loaded]} for spec in feeds
    ]
    headers = F.transform(
        collection_literal(
            feed_labels, "array<struct<feed:string,labels:array<string>>>"
        ),
        lambda header: F.struct(
            header["feed"].alias("feed"),
            F.lit(0).alias("line_no"),
            import_csv_line(header["labels"]).alias("line"),
        ),
    )
    data_line = F.array(F.struct("feed", F.lit(1).alias("line_no"), "line"))
    # The lower 33 bits of this id hold the row number within the partition.
    flagged_lines = lines.withColumn(
        "is_first", F.monotonically_increasing_id() % 2**33 == 0
    )
    with_headers = F.when(F.col("is_first"), F.concat(headers, data_line)).otherwise(
        data_line
    )
    write = partial(
        _write_lines, flagged_lines.select(F.inline(with_headers)), ["feed"]
    )
    PublishedFolder(lines.sparkSession, path).publish(write)


def _write_lines(lines: DataFrame, folders: list[str], location: str) -> None:
    sorted_lines = lines.sortWithinPartitions(*folders, "line_no").select(
        *folders, "line"
    )
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(*folders).text(
        location
    )
