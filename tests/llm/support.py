"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sheetfeed.llm.arrays import Ragged
from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's 'twas they'll we'd 'RE ''s x'",
    "naïve café\xa0 ǅ İ ß 北京 東京　😀😀 ٣٤ ½ é end  ",
    "\x00nul\x1c\x1f\x7f\x85 <|endoftext|> $5,000.00!!!\n\n\nNew",
]


def make_ragged_texts(*texts: str) -> Ragged:
    return Ragged.of(pa.array(texts, pa.string()))


def make_docs_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, rows).repartition(n_partitions)


def words(n_words: int, seed: object, vocab_size: int = 5000) -> list[str]:
    rng = Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def prose(n_words: int, seed: object, vocab_size: int = 5000) -> str:
    return " ".join(words(n_words, seed, vocab_size))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and long texts, a duplicate, and reused, null and extreme IDs."""
    texts = [*EDGE_CASE_TEXTS, prose(200_000, "long"), "ab" * 20_000]
    duplicate_row = (50, "A row that comes twice. " * 3)
    edge_case_id_rows = [
        (50, "Another text under the same id"),
        (None, "No id"),
        (-(2**63), "Lowest"),
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *edge_case_id_rows]
