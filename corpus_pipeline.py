"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last stage preserve the schema of
``docs``. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.llm.byte_bpe import ByteBpe
from sheetfeed.llm.corpus import releasing_shuffles
from sheetfeed.llm.decontamination import drop_contaminated
from sheetfeed.llm.near_duplicates import drop_near_duplicates
from sheetfeed.llm.quality import (
    grades_from_labels,
    select_by_quality,
    train_quality_model,
)
from sheetfeed.llm.queries import RANK_FILE
from sheetfeed.llm.repeats import remove_repeats
from sheetfeed.llm.vocabularies import resolve_tokenizer_file
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be junk or toxic than clean. Without labels, keep all rows."""
    ratings = grades_from_labels(read_table(spark, sf_dir, "labels"))
    return select_by_quality(docs, train_quality_model(docs, ratings))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop any document this leaves blank.

    Removal respects character boundaries, and ``n_chars`` is updated to match. Rows with no
    repeated passages pass through unchanged.
    """
    texts_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    deduped_df = remove_repeats(texts_df, whole_characters=True)
    text = F.col("kept").cast("string")
    is_unchanged = F.size("removed") == 0
    updated = F.col("original").withField("text", text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("original")).otherwise(updated)
    return deduped_df.filter(is_unchanged | text.rlike(r"\S")).select(
        F.inline(F.array(row))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text overlaps a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text."""
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_file(RANK_FILE))
    encoded_df = ensure_parallelism(docs).select(
        "doc_id", bpe.round_trip(bpe.encode("text")).alias("tokens")
    )
    return encoded_df.select("doc_id", "tokens.*")


STAGES = [
    ("quality_classifier", keep_clean),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
