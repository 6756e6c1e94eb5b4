"""Find workbooks with heavily overlapping rows.

This is an exact set-similarity join that avoids pairing all files that have a row in common:

1. Files with identical row sets are deduplicated to one representative.
2. Prefix filtering: a file that shares half of its rows with another must share a row from its
   rarer half, so only those rows generate candidate pairs. Boilerplate rows that appear in every
   workbook generate none.
3. The more frequent rows are then checked against the candidate pairs only.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import set_digest
from sheetfeed.functions.missing import is_missing
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.pairs import join_in_tiles
from sheetfeed.plans.spec import LABEL_ROW
from sheetfeed.sources.archive import is_readable, get_latest_versions
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize


def find_overlapping_files(rows_df: DataFrame) -> DataFrame:
    """Return file pairs that share at least half of the smaller file's distinct, non-empty rows."""
    digests_df = materialize(_distinct_row_digests(rows_df))
    files_df = materialize(
        digests_df.groupBy("file_id").agg(
            F.count("*").alias("n_rows"), set_digest(F.col("row")).alias("content")
        )
    )
    dedup_keys = ["content", "n_rows"]
    representatives = Lookup.of(
        files_df.groupBy(*dedup_keys).agg(F.min("file_id").alias("original"))
    )
    file_sizes = representatives.select("n_rows", file_id="original")
    self_pairs_df = file_sizes.rows.select("file_id", "file_id", "n_rows")
    pairs_df = _count_shared_rows(
        file_sizes.join(digests_df, ["file_id"], salt_by="row")
    ).union(self_pairs_df)
    duplicates_df = representatives.join(files_df, dedup_keys, salt_by="file_id")
    file_struct = F.struct("file_id", "n_rows").alias("copy")
    return _expand_duplicate_pairs(
        pairs_df, materialize(duplicates_df.select("original", file_struct))
    )


def overlapping_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping pairs, such as stale copies, among all current, readable workbooks."""
    versions_df = get_latest_versions(read_table(spark, data_dir, "sheet_files"))
    current_files = Lookup.of(versions_df.filter(is_readable()).select("file_id"))
    rows_df = read_table(spark, data_dir, "sheet_rows").filter(
        F.col("sheet_row") > LABEL_ROW
    )
    return find_overlapping_files(
        current_files.join(rows_df, ["file_id"], "semi", salt_by="sheet_row")
    )


def _distinct_row_digests(rows_df: DataFrame) -> DataFrame:
    """Return distinct ``(file_id, row)``; ``row`` hashes the non-missing cells and positions."""

    def serialize_cell(cell: Column, position: Column) -> Column:
        return F.when(
            ~is_missing(cell), F.concat_ws(":", position, F.octet_length(cell), cell)
        )

    non_empty_df = rows_df.filter(F.exists("cells", lambda cell: ~is_missing(cell)))
    row_digest = F.sha2(F.concat_ws(",", F.transform("cells", serialize_cell)), 256)
    return non_empty_df.select("file_id", row_digest.alias("row")).distinct()


def _count_shared_rows(digests_df: DataFrame) -> DataFrame:
    """Return ``(small, large, n_shared)`` for qualifying pairs, given ``(file_id, n_rows, row)``."""
    frequencies_df = (
        digests_df.groupBy("row")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    shared_df = materialize(
        Lookup.of(frequencies_df).join(digests_df, ["row"], salt_by="file_id")
    )
    small_df = (
        Lookup.of(_compute_frequency_thresholds(shared_df))
        .join(shared_df, ["file_id"], salt_by="row")
        .select(
            F.col("file_id").alias("small"),
            F.col("n_rows").alias("n_small"),
            "row",
            (F.col("n_holders") <= F.col("rare_up_to")).alias("is_rare"),
        )
    )
    small_df = materialize(small_df)
    large_df = shared_df.select(
        F.col("file_id").alias("large"), F.col("n_rows").alias("n_large"), "row"
    )

    pair_keys = ["small", "n_small", "large"]
    is_smaller = F.struct("n_small", "small") < F.struct("n_large", "large")
    rare_matches_df = join_in_tiles(small_df.filter("is_rare"), large_df, "row").filter(
        is_smaller
    )
    candidate_pairs = Lookup.of(rare_matches_df.groupBy(*pair_keys).count())
    probe_df = candidate_pairs.join(
        small_df.filter("NOT is_rare"), ["small", "n_small"], salt_by="row"
    )
    common_matches_df = probe_df.join(large_df.hint("merge"), ["large", "row"], "semi")
    matches_df = candidate_pairs.rows.union(
        common_matches_df.select(*pair_keys, F.lit(1))
    )
    pair_counts_df = matches_df.groupBy(*pair_keys).agg(
        F.sum("count").alias("n_shared")
    )
    return pair_counts_df.filter(2 * F.col("n_shared") >= F.col("n_small")).drop(
        "n_small"
    )


def _compute_frequency_thresholds(shared_df: DataFrame) -> DataFrame:
    """Compute ``rare_up_to`` per file: fewer than half of its rows occur in more files than that.

    A file is excluded if fewer than half of its rows occur in any other file.
    """
    histogram_df = shared_df.groupBy("file_id", "n_rows", "n_holders").count()
    window = Window.partitionBy("file_id").orderBy(F.desc("n_holders"))
    return (
        histogram_df.withColumn("n_as_common", F.sum("count").over(window))
        .filter(2 * F.col("n_as_common") >= F.col("n_rows"))
        .groupBy("file_id")
        .agg(F.max("n_holders").alias("rare_up_to"))
    )


def _expand_duplicate_pairs(pairs_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Expand pairs of representatives, including self-pairs, to all pairs of their duplicates."""
    small_duplicates_df = duplicates_df.toDF("small", "small_file")
    large_duplicates_df = duplicates_df.toDF("large", "large_file")
    small_expanded_df = join_in_tiles(
        materialize(pairs_df), small_duplicates_df, "small"
    )
    expanded_df = join_in_tiles(
        materialize(small_expanded_df), large_duplicates_df, "large"
    )
    is_canonical_pair = (F.col("small") != F.col("large")) | (
        F.col("small_file") < F.col("large_file")
    )
    file_a = F.least("small_file", "large_file")
    file_b = F.greatest("small_file", "large_file")
    return expanded_df.filter(is_canonical_pair).select(
        file_a["file_id"].alias("file_id_a"),
        file_b["file_id"].alias("file_id_b"),
        file_a["n_rows"].alias("n_rows_a"),
        file_b["n_rows"].alias("n_rows_b"),
        "n_shared",
    )
