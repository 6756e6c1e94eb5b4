"""Read the Parquet tables of a data folder, each stored as a ``<name>.parquet`` file or folder."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sheetfeed.functions.expressions import collection_literal

# `hosted_records` is omitted because its item columns are derived from the feed specs.
SCHEMAS = {
    "feed_specs": (
        "feed string, name_token string, name_endings array<string>, reader string, "
        "first_data_row int, n_columns int, min_width int, dedup_stage string, load_mode string"
    ),
    "feed_columns": (
        "feed string, col_pos int, col_label string, col_name string, field_no int, "
        "coercion string, format_rule string"
    ),
    "workbook_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, content binary"
    ),
    "sheet_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, "
        "seen_at timestamp, is_removal boolean, read_error string"
    ),
    "sheet_rows": "file_id bigint, sheet_row bigint, cells array<string>",
    "staged_files": (
        "file_id bigint, feed string, file_name string, staged_at timestamp, csv_text string"
    ),
    "load_receipts": (
        "receipt_id bigint, cycle_id bigint, feed string, request_kind string, file_id bigint, "
        "batch_no int, n_records bigint, sent_at timestamp, logged_at timestamp, "
        "status_code int, response string"
    ),
}

# By default a file stream ignores a new file whose modification time is over a week old.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's current contents as a batch DataFrame."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Read the table as a stream of the Parquet files added to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_trigger, **MAX_FILE_AGE_OPTIONS
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{literal_path(data_dir)}/{{{name}.parquet}}")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Inline a few rows, such as settings or totals, in the query plan to avoid a Python worker."""
    row_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    literal = collection_literal(row_dicts, ArrayType(row_type).simpleString())
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)
