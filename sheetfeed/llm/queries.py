"""Queries that run each operator with production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.llm.byte_bpe import ByteBpe
from sheetfeed.llm.decontamination import flag_contaminated
from sheetfeed.llm.language_model import score_texts, train_language_model
from sheetfeed.llm.main_text import extract_main_text
from sheetfeed.llm.near_duplicates import cluster_near_duplicates
from sheetfeed.llm.quality import (
    CLEAN,
    MIN_PROBABILITY,
    grades_from_labels,
    train_quality_model,
)
from sheetfeed.llm.repeats import remove_repeats
from sheetfeed.llm.token_counts import WordPieces, count_tokens
from sheetfeed.llm.token_files import ids_crc32, read_token_files, write_token_files
from sheetfeed.llm.top_k import to_fixed_point, top_k_inner_products
from sheetfeed.llm.vocabularies import resolve_tokenizer_file
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_JSON = "byte_bpe_50k.json"
EMBEDDING_SCALE = 1024
N_NEIGHBOURS = 10
QUERY_EVERY = 100
N_FOLDS, HELD_OUT_FOLD = 7, 2


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    vocab = WordPieces.from_rank_file(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    counts = docs.select("doc_id", count_tokens("text", vocab).alias("counts"))
    return counts.select("doc_id", "counts.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained with one of seven folds held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    bpe = ByteBpe.from_rank_file(resolve_tokenizer_file(RANK_FILE, tokenizer_dir))
    encoded = docs.select("doc_id", bpe.round_trip(bpe.encode("text")).alias("tokens"))
    return encoded.select("doc_id", "tokens.*").drop("token_ids")


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by fixed-point inner product for every 100th id."""
    vector = to_fixed_point(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return top_k_inner_products(queries, vectors, N_NEIGHBOURS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, and count the benchmark items each one matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    path = out_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, resolve_tokenizer_file(TOKENIZER_JSON, tokenizer_dir))
    checksum = ids_crc32(F.col("token_ids")).alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep flag, score, expected grade and probability of being clean."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, grades_from_labels(read_table(spark, data_dir, "labels"))
    )
    rated = ensure_parallelism(docs).select(
        "doc_id", model.rate("text", CLEAN).alias("rating")
    )
    should_keep = F.col("rating.tail_probability") >= MIN_PROBABILITY
    return rated.select("doc_id", should_keep.alias("keep"), "rating.*")
