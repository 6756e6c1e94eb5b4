"""Score documents with a byte-level PPM model and a smoothed unigram baseline.

Both models are unpruned tables that grow with the training corpus. For scoring, a bounded number of
their most frequent entries is broadcast, so nearly all lookups happen map-side. The remaining words
and n-grams are joined with the full model.

Texts are ASCII-lower-cased. Their tokens are the words separated by ASCII whitespace, followed by
one end-of-text token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import Ragged, offsets_from_lengths
from sheetfeed.llm.corpus import materialize_lookup, releasing_shuffles
from sheetfeed.llm.ppm import MAX_ORDER, ContextTrie, extract_ngrams
from sheetfeed.llm.tasks import (
    ragged_udf,
    to_struct_array,
    iter_text_batches,
    utf8_bytes,
)
from sheetfeed.llm.words import Words
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.sources.tables import literal_path
from sheetfeed.workspace import materialize

DEFAULT_ORDER = 4
# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN = b""
# Maximum entries broadcast per table (words, n-grams), and maximum size of a broadcast word.
BROADCAST_ENTRIES = 2**19
BROADCAST_WORD_BYTES = 32
# Each batch costs one pass over the broadcast entries.
BATCH_BYTES = 2 * 2**20
# A task flushes its partial counts once it has buffered this many distinct words or n-grams.
MAX_BUFFERED_COUNTS = 2**20

COUNTS_SCHEMA = pa.schema({"word": pa.binary(), "gram": pa.int64(), "n": pa.int64()})
PARTIAL_SCORE_TYPE = (
    "struct<n_bytes:bigint,n_words:bigint,word_sum:double,gram_sum:double,"
    "other_words:array<binary>,other_grams:array<bigint>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The PPM trie and the ``(word, n)`` counts of all training tokens."""

    trie: ContextTrie
    words: Lookup

    def save(self, path: str) -> None:
        """Write the model's three tables as Parquet to a new directory."""
        tables = {
            "edges": self.trie.edges,
            "nodes": self.trie.nodes,
            "words": self.words,
        }
        for name, table in tables.items():
            table.rows.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        edges, nodes, words = (
            materialize_lookup(spark.read.parquet(f"{literal_path(path)}/{name}"))
            for name in ("edges", "nodes", "words")
        )
        longest_context = nodes.rows.agg(F.max("context")).first()[0] or 1
        return cls(ContextTrie(longest_context.bit_length() // 8, edges, nodes), words)


def train_language_model(docs: DataFrame, order: int = DEFAULT_ORDER) -> LanguageModel:
    """Train a model on the ``text`` column, with contexts of up to ``order`` bytes.

    Null texts are treated as empty, and duplicate rows are counted each time. With no input rows,
    all bytes are equally likely and the baseline assigns every token probability 1.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    texts = ensure_parallelism(docs.select(utf8_bytes("text").alias("text")))
    partial_counts = texts.mapInArrow(
        partial(_count_words_and_ngrams, order=order),
        "word binary, gram bigint, n bigint",
    )
    with releasing_shuffles(docs.sparkSession):
        counts = materialize(
            partial_counts.groupBy("word", "gram").agg(F.sum("n").alias("n"))
        )
        trie = ContextTrie.from_counts(counts.filter(F.col("gram").isNotNull()), order)
        return LanguageModel(
            trie, materialize_lookup(counts.filter(F.col("gram").isNull()).drop("gram"))
        )


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_entries: int = BROADCAST_ENTRIES
) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` (even if null or duplicated) and:

    - ``n_tokens``, the token count, and ``n_known``, how many of them were seen in training;
    - ``train_tokens``, the token count of the training corpus;
    - ``base_score``, the log10 probability of the tokens under add-one smoothed frequencies;
    - ``score``, the PPM log10 probability of the bytes and the end-of-text symbol;
    - ``bits_per_byte``, ``score`` as a code length, counting end-of-text as one byte.

    A null or empty text consists of only the end-of-text token.
    """
    spark, trie = docs.sparkSession, model.trie
    is_end_token = F.col("word") == END_TOKEN
    totals = model.words.rows.agg(
        F.sum("n"), F.count("*"), F.sum(F.when(is_end_token, F.col("n")))
    )
    n_train_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals.first())
    log_count = F.log10(F.col("n") + 1)

    short_words = model.words.rows.filter(
        F.octet_length("word") <= BROADCAST_WORD_BYTES
    )
    frequent = [
        _most_frequent(short_words, broadcast_entries)
        .select("word", log_count)
        .toArrow(),
        _most_frequent(trie.longest_edges(), broadcast_entries)
        .select("gram", "log_p")
        .toArrow(),
    ]
    score_batch = partial(
        _compute_partial_scores,
        order=trie.order,
        frequent=spark.sparkContext.broadcast(frequent),
    )
    partial_score_col = ragged_udf(score_batch, PARTIAL_SCORE_TYPE, BATCH_BYTES)(
        utf8_bytes("text")
    ).alias("part")
    with releasing_shuffles(spark):
        partial_scores = ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", partial_score_col
        )
        row_id = F.monotonically_increasing_id().alias("row")
        partial_scores = materialize(partial_scores.select(row_id, "doc_id", "part.*"))
        rare_words = partial_scores.select(
            "row", F.explode("other_words").alias("word")
        )
        rare_ngrams = partial_scores.select(
            "row", F.explode("other_grams").alias("gram")
        )
        ngram_scores = materialize_lookup(
            trie.log_probabilities(rare_ngrams.select("gram").distinct())
        )
    rare_word_sums = model.words.join(rare_words, ["word"], salt_by="row").groupBy(
        "row"
    )
    rare_word_sums = rare_word_sums.agg(
        F.count("*").alias("n_found"), F.sum(log_count).alias("word_rest")
    )
    rare_ngram_sums = ngram_scores.join(rare_ngrams, ["gram"], salt_by="row").groupBy(
        "row"
    )
    rare_ngram_sums = rare_ngram_sums.agg(F.sum("log_p").alias("gram_rest"))

    map_side_scores = partial_scores.withColumn(
        "n_settled", F.col("n_words") - F.size("other_words")
    )
    joined_df = map_side_scores.join(rare_word_sums.hint("merge"), "row", "left")
    joined_df = joined_df.join(rare_ngram_sums.hint("merge"), "row", "left")
    n_tokens = F.col("n_words") + 1
    score = F.col("gram_sum") + _coalesce_zero("gram_rest")
    log_count_sum = (
        F.col("word_sum") + _coalesce_zero("word_rest") + math.log10(n_end_tokens + 1)
    )
    return joined_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_settled") + _coalesce_zero("n_found") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        (-score * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _count_words_and_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word and n-gram counts within a task, flushing to keep memory bounded."""
    buffers = {
        name: (pa.array([], COUNTS_SCHEMA.field(name).type), np.zeros(0))
        for name in ("word", "gram")
    }

    def flush(name: str) -> pa.RecordBatch:
        keys, counts = buffers[name]
        buffers[name] = pa.array([], keys.type), counts[:0]
        columns = {
            field.name: pa.nulls(len(keys), field.type) for field in COUNTS_SCHEMA
        }
        return pa.record_batch(columns | {name: keys, "n": counts.astype(np.int64)})

    for _, texts in iter_text_batches(batches, BATCH_BYTES):
        texts = _ascii_lower_case(texts)
        tokens = [
            Words.between_spaces(texts).spellings(),
            pa.repeat(END_TOKEN, len(texts)),
        ]
        ngrams = [pa.array(extract_ngrams(texts, order).values)]
        for name, batch_keys in (("word", tokens), ("gram", ngrams)):
            keys, counts = buffers[name]
            encoded = pc.dictionary_encode(pa.concat_arrays([keys, *batch_keys]))
            batch_counts = np.bincount(
                encoded.indices[len(keys) :], minlength=len(encoded.dictionary)
            )
            buffers[name] = encoded.dictionary, batch_counts + np.pad(
                counts, (0, len(batch_counts) - len(keys))
            )
            if (
                len(batch_counts) >= MAX_BUFFERED_COUNTS
                or encoded.dictionary.nbytes > 32 * MAX_BUFFERED_COUNTS
            ):
                yield flush(name)
    yield from map(flush, buffers)


def _compute_partial_scores(
    texts: Ragged, order: int, frequent: Broadcast
) -> pa.StructArray:
    """Return ``PARTIAL_SCORE_TYPE``: sums over broadcast words and n-grams, plus unmatched ones."""
    texts = _ascii_lower_case(texts)
    words = Words.between_spaces(texts)
    ngrams = extract_ngrams(texts, order)
    word_sum, unmatched_words = _lookup_and_sum(
        words.spellings(), words.offsets, frequent.value[0]
    )
    ngram_sum, unmatched_ngrams = _lookup_and_sum(
        pa.array(ngrams.values), ngrams.offsets, frequent.value[1]
    )
    return to_struct_array(
        n_bytes=texts.lengths,
        n_words=np.diff(words.offsets),
        word_sum=word_sum,
        gram_sum=ngram_sum,
        other_words=unmatched_words,
        other_grams=unmatched_ngrams,
    )


def _lookup_and_sum(
    keys: pa.Array, offsets: np.ndarray, table: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Look up ``keys`` in ``table``; return each row's sum of matched values and unmatched keys."""
    values = table.column(1).take(pc.index_in(keys, table.column(0))).combine_chunks()
    is_missing = values.is_null().to_numpy(zero_copy_only=False)
    missing_offsets = offsets_from_lengths(Ragged(is_missing, offsets).sums()).astype(
        np.int32
    )
    sums = Ragged(values.fill_null(0.0).to_numpy(), offsets).sums()
    return sums, pa.ListArray.from_arrays(missing_offsets, keys.filter(is_missing))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``n``, using a histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("n")).alias("level")
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = np.cumsum([n_rows for _, n_rows in histogram]).searchsorted(
        limit, "right"
    )
    return counts.filter(
        bucket >= histogram[n_top_buckets - 1].level if n_top_buckets else F.lit(False)
    )


def _ascii_lower_case(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def _coalesce_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0))
