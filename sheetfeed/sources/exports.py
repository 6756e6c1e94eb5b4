"""Parse CSV exports with a header row into text records, numbered in file order.

Spark's CSV source cannot read from a column, number records or reject a whole file. Instead, each
export is split into records with a single regular expression, and the records are then split into
fields in parallel across the cluster. A large export is first split into pieces on record
boundaries. Each piece gets a copy of the header and is parsed as a standalone export.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import resize_array
from sheetfeed.functions.missing import missing_to_null
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.plans.cleaning import all_columns, column_attribute
from sheetfeed.plans.spec import FeedSet
from sheetfeed.sources.chunks import (
    EXPORT_COLUMNS,
    read_file_chunks,
    split_texts_into_chunks,
    align_to_record_boundaries,
)
from sheetfeed.sources.folder import list_folder, resolve_filesystem
from sheetfeed.workspace import materialize, materialize_and_count

# A field may start with a quoted part. All quantifiers are possessive, so matching stays linear.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
LINE_END_PATTERN = r"(?:\r?\n|\z)"
FIRST_RECORD_PATTERN = (
    rf"\A(?:\r?\n)*+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+){LINE_END_PATTERN}"
)
# Matches the record starting at the end of the previous match, if it has at most %d delimiters.
NEXT_RECORD_TEMPLATE = (
    rf"\G{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,%d}}+{LINE_END_PATTERN}"
)
ONLY_EMPTY_LINES_PATTERN = r"\A(?:\r?\n)*+\z"
HEADER_ERRORS = UNKNOWN_FEED, HEADER_MISMATCH = "unknown_feed", "header_mismatch"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()


def scan_export_folder(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a folder of one feed's UTF-8 CSV files as chunks, stripping byte order marks."""
    listing = list_folder(spark, folder).withColumn("feed", F.lit(feed))
    chunks = read_file_chunks(listing, resolve_filesystem(spark, folder)[0])
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = (F.col("chunk_no") == 0) & (
        F.substring("chunk", 1, bom_length) == BYTE_ORDER_MARK
    )
    return chunks.withColumn(
        "chunk", F.substr("chunk", has_bom.cast("int") * bom_length + 1)
    )


def split_fields(record: Column) -> Column:
    """Split a well-formed record, with or without its line terminator, into unquoted fields."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({FIELD_PATTERN})")
    )
    return F.transform(fields, unquote)


class ExportReader:
    """Splits exports into records once, on construction. Accepts chunks or ``staged_files`` rows.

    A whole file is rejected if it has no header, an unclosed quote or a record with more fields
    than its header. If ``feeds`` is given, the header must also match its feed's labels exactly.
    """

    def __init__(self, files: DataFrame, feeds: FeedSet | None = None) -> None:
        chunks = (
            split_texts_into_chunks(ensure_parallelism(files))
            if "csv_text" in files.columns
            else files
        )
        is_multi_chunk = F.col("n_chunks") > 1
        first_chunks = chunks.filter(F.col("chunk_no") == 0).select(
            *EXPORT_COLUMNS,
            "n_chunks",
            F.when(~is_multi_chunk, F.col("chunk").cast("string")).alias("text"),
        )
        lines, n_multi_chunk = materialize_and_count(
            _lines(first_chunks, feeds).hint("rebalance"), is_multi_chunk
        )
        self._lines = lines.filter(~is_multi_chunk).drop("n_chunks")
        if n_multi_chunk:
            self._lines = self._lines.unionByName(
                _parse_multi_chunk_exports(chunks.filter(is_multi_chunk), feeds)
            )

    def rejections(self) -> DataFrame:
        """Return ``(file_id, feed, file_name, reason)`` for each rejected file."""
        rejected = self._lines.filter(F.col("reason").isNotNull())
        return rejected.select("file_id", "feed", "file_name", "reason")

    def records(self) -> DataFrame:
        """Return ``(file_id, feed, record_no, cell_values)``, null-padded to the header width."""
        values = F.transform(split_fields(F.col("line")), missing_to_null)
        parsed = self._lines.filter(F.col("no") > 0).withColumn("values", values)
        return parsed.select(
            "file_id",
            "feed",
            F.col("no").cast("bigint").alias("record_no"),
            resize_array(F.col("values"), F.col("n_fields")).alias("cell_values"),
        )


def _lines(texts: DataFrame, feeds: FeedSet | None) -> DataFrame:
    """Explode each ``text`` into records with a 0-based ``no``, or one row with a ``reason``."""
    header = split_fields(F.regexp_extract("text", FIRST_RECORD_PATTERN, 1))
    # Matching stops at the first record that is malformed or has too many fields.
    record_pattern = F.format_string(NEXT_RECORD_TEMPLATE, F.size("header") - 1)
    validated = (
        texts.withColumn("header", header)
        .withColumn("lines", F.regexp_extract_all("text", record_pattern, 0))
        .withColumns({"reason": _rejection_reason(feeds), "n_fields": F.size("header")})
    )
    records = F.filter("lines", lambda line: ~line.isin("", "\n", "\r\n"))
    numbered = F.posexplode_outer(F.when(F.col("reason").isNull(), records)).alias(
        "no", "line"
    )
    return validated.select(*texts.drop("text").columns, "reason", "n_fields", numbered)


def _parse_multi_chunk_exports(chunks: DataFrame, feeds: FeedSet | None) -> DataFrame:
    """Apply :func:`_lines` to each piece, then resolve record numbers and rejections per export."""
    export_keys = ["file_id", "feed"]
    piece_no = F.col("piece_no")
    pieces = align_to_record_boundaries(chunks)
    sort_key = F.struct(F.col("text").rlike(ONLY_EMPTY_LINES_PATTERN), piece_no)
    candidate = F.struct(
        piece_no, F.regexp_extract("text", FIRST_RECORD_PATTERN, 0).alias("header")
    )
    header_lookup = Lookup.of(
        pieces.groupBy(*export_keys).agg(F.min_by(candidate, sort_key).alias("opening"))
    )
    header = F.when(piece_no > F.col("opening.piece_no"), F.col("opening.header"))
    with_header = header_lookup.join(pieces, export_keys, salt_by="piece_no")
    with_header = with_header.filter(piece_no >= F.col("opening.piece_no"))
    with_header = with_header.select(
        *EXPORT_COLUMNS, piece_no, F.concat_ws("", header, "text").alias("text")
    )
    lines = materialize(_lines(with_header, feeds))

    # Header errors repeat in every piece, but a malformed record takes precedence over them.
    reason = F.col("reason")
    export_window = Window.partitionBy(*export_keys)
    error_priority = F.when(
        reason.isNotNull(), F.struct(reason.isin(*HEADER_ERRORS), piece_no)
    )
    piece_stats = (
        lines.groupBy(*export_keys, piece_no, reason)
        .agg(F.max("no").alias("n_records"))
        .select(
            *export_keys,
            piece_no,
            (
                F.sum("n_records").over(export_window.orderBy(piece_no))
                - F.col("n_records")
            ).alias("n_before"),
            F.min(error_priority).over(export_window)["piece_no"].alias("first_fault"),
        )
    )
    selected_pieces = Lookup.of(
        piece_stats.filter(F.coalesce("first_fault", piece_no) == piece_no)
    )
    selected_lines = lines.join(
        selected_pieces.hinted, [*export_keys, "piece_no"]
    ).filter(~F.col("no").eqNullSafe(0))
    record_no = (F.col("no") + F.col("n_before")).alias("no")
    return selected_lines.select(
        *EXPORT_COLUMNS, "reason", "n_fields", record_no, "line"
    )


def _rejection_reason(feeds: FeedSet | None) -> Column:
    text = F.col("text")
    matched = F.concat_ws("", "lines")
    unmatched = F.substr(text, F.length(matched) + 1)
    parse_error = F.when(
        unmatched.rlike(FIRST_RECORD_PATTERN), "overlong_record"
    ).otherwise("unclosed_quote")
    reason = F.when(
        text.isNull() | text.rlike(ONLY_EMPTY_LINES_PATTERN), "no_header"
    ).when(F.octet_length(matched) < F.octet_length(text), parse_error)
    if feeds is None:
        return reason
    labels = column_attribute(feeds.positional, all_columns, "label")
    reason = reason.when(labels.isNull(), UNKNOWN_FEED)
    return reason.when(F.col("header") != labels, HEADER_MISMATCH)
