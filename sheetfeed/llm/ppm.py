"""Prediction by partial matching (PPM), with the context trie stored as a Spark table.

A byte is predicted from the longest context in which it was observed. Each longer context
*escapes*, with a count equal to its number of distinct bytes (method C; Moffat, 1990). The bytes
observed in that context are then *excluded* from the shorter one, since they would already have
been coded. Below the empty context, the remaining bytes are uniformly distributed.

Exclusion only rescales the shorter context's probabilities, so it is precomputed into each
context's escape probability during training, and scoring reduces to a sum of table entries.

A string of up to seven bytes is encoded as one integer: a leading 1 followed by its bytes. A *gram*
is an n-gram made of a context and the byte it predicts, and corresponds to an edge of the trie.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.llm.arrays import (
    Ragged,
    offsets_from_lengths,
    concat_ranges,
    sliding_uint64,
)
from sheetfeed.llm.corpus import materialize_lookup
from sheetfeed.operators.lookups import Lookup
from sheetfeed.workspace import materialize

MAX_ORDER = 6
N_SYMBOLS = 256
# This byte never occurs in UTF-8. It pads the context before a text and is the end-of-text symbol.
BOUNDARY = 0xFF


@dataclass(frozen=True)
class ContextTrie:
    """A trie of ``edges`` ``(gram, n, log_p)`` and ``nodes`` ``(context, log_escape)``. Logs are base 10."""

    order: int
    edges: Lookup
    nodes: Lookup

    @classmethod
    def from_counts(cls, counts: DataFrame, order: int) -> "ContextTrie":
        """Build the trie from ``(gram, n)`` counts of full-order n-grams."""
        length = F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("length")
        suffixes = counts.select("gram", "n", length).withColumn(
            "gram", _suffix("gram", "length")
        )
        edges = materialize(
            suffixes.groupBy("gram", "length").agg(F.sum("n").alias("n"))
        )
        edges = edges.withColumn("context", F.shiftright("gram", 8))
        # No key is skewed: an n-gram has at most 256 extensions and a context at most 256 n-grams.
        backoff_counts = edges.select(
            F.col("gram").alias("shorter"), F.col("n").alias("n_shorter")
        )
        with_backoff = edges.withColumn("shorter", _suffix("gram", "length - 1"))
        nodes = (
            with_backoff.join(backoff_counts.hint("merge"), "shorter", "left")
            .groupBy("context")
            .agg(
                F.count("*").alias("n_symbols"),
                (F.sum("n") + F.count("*")).alias("total"),
                F.sum("n_shorter").alias("n_excluded"),
                F.min(F.shiftright("shorter", 8)).alias("parent"),
            )
        )
        nodes = materialize(nodes)
        totals = nodes.select("context", "total").hint("merge")
        with_parents = nodes.join(
            totals.toDF("parent", "parent_total"), "parent", "left"
        )
        parent_total = F.coalesce("parent_total", F.lit(N_SYMBOLS))
        n_remaining = F.greatest(
            parent_total - F.coalesce("n_excluded", "n_symbols"), F.lit(1)
        )
        escape = F.col("n_symbols") / F.col("total") * parent_total / n_remaining
        log_p = F.log10(F.col("n") / F.col("total")).alias("log_p")
        return cls(
            order,
            materialize_lookup(
                edges.join(totals, "context").select("gram", "n", log_p)
            ),
            materialize_lookup(
                with_parents.select("context", F.log10(escape).alias("log_escape"))
            ),
        )

    def longest_edges(self) -> DataFrame:
        """Return the full-order edges, whose bytes are coded without an escape."""
        return self.edges.rows.filter(F.col("gram") >= N_SYMBOLS ** (self.order + 1))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return ``(gram, log_p)`` for distinct full-order n-grams, including those unseen in training."""
        edges = self.edges.select("gram", "log_p")
        joined = materialize(grams.join(edges.hinted, "gram", "left"))
        length = F.explode(F.sequence(F.lit(1), F.lit(self.order + 1))).alias("length")
        backoffs = joined.filter(F.col("log_p").isNull()).select(
            F.col("gram").alias("unseen"), length
        )
        backoffs = backoffs.withColumn("gram", _suffix("unseen", "length"))
        backoffs = backoffs.withColumn("context", F.shiftright("gram", 8))
        backoffs = edges.join(backoffs, ["gram"], "left", salt_by="unseen")
        backoffs = self.nodes.join(backoffs, ["context"], "left", salt_by="unseen")
        # Unseen contexts are skipped with no escape penalty.
        escape_log_p = F.sum(F.when(F.col("log_p").isNull(), F.col("log_escape")))
        match_log_p = F.max_by(
            "log_p", F.when(F.col("log_p").isNotNull(), F.col("length"))
        )
        log_p = F.coalesce(escape_log_p, F.lit(0.0)) + F.coalesce(
            match_log_p, -F.log10(F.lit(N_SYMBOLS))
        )
        return joined.filter(F.col("log_p").isNotNull()).union(
            backoffs.groupBy("unseen").agg(log_p)
        )


def extract_ngrams(texts: Ragged, order: int) -> Ragged:
    """Return one n-gram per byte of each text, plus one for its end-of-text symbol."""
    n_grams = texts.lengths + 1
    # Follow each text with its end symbol and a full context of boundary padding for the next text.
    padded = np.insert(texts.values, np.repeat(texts.offsets, order + 1), BOUNDARY)[1:]
    grams = sliding_uint64(padded, ">") >> np.uint64(8 * (7 - order))
    grams |= np.uint64(N_SYMBOLS ** (order + 1))
    ends = texts.offsets[1:] + (order + 1) * np.arange(len(texts)) + 1
    is_gram = np.ones(ends[-1] + order, bool)
    is_gram[concat_ranges(ends, np.full(len(texts), order))] = False
    return Ragged(
        grams[: len(is_gram)][is_gram].view(np.int64), offsets_from_lengths(n_grams)
    )


def _suffix(gram_col: str, length_expr: str) -> Column:
    """Return the integer encoding of an n-gram's last ``length_expr`` bytes."""
    sentinel_bit = F.expr(f"shiftleft(1L, 8 * ({length_expr}))")
    return F.col(gram_col).bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)
