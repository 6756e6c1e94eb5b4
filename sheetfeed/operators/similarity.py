"""An exact Jaccard similarity join over token sets.

It uses prefix filtering (Xiao et al., WWW 2008) with longer prefixes (Wang et al., SIGMOD 2012).
With tokens sorted by ascending frequency, two sets that share at least ``o`` tokens share ``k`` of
their first ``size - o + k``. These ``k``-token combinations are the join key instead of single
tokens, because in a large catalog even a description's rarest token is common, while a combination
is selective. There are no false negatives, and candidate lists are never truncated.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.pairs import join_in_tiles
from sheetfeed.workspace import materialize

# Tokens per signature, keyed by slack: how many more tokens a pair's larger set can have than its
# smaller set. More slack produces more combinations, so signatures must be shorter.
SIGNATURE_LENGTH_BY_MAX_SLACK = {3: 5, 8: 3, 24: 2}


def find_similar_sets(
    token_sets: DataFrame, threshold: float, across: str | None = None
) -> DataFrame:
    """Return ``(id_a, id_b, similarity)``, with ``id_a < id_b``, for pairs at or above ``threshold``.

    ``token_sets`` must have a unique ``id`` and an array of distinct ``tokens``; empty sets never
    match. If ``across`` names a boolean column, only sets with different values in it are paired.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    t = Fraction(threshold).limit_denominator(10**6)
    side = F.col(across) if across else F.lit(True)
    sorted_sets = Lookup.of(
        _sort_tokens_by_frequency(token_sets.select("id", side.alias("side"), "tokens"))
    )

    size = F.col("size")
    min_overlap_with_larger = _ceil_product(size, 2 * t / (1 + t))
    min_overlap_with_smaller = _ceil_product(size, t)
    smaller_sets = sorted_sets.rows.withColumn("k", _signature_length(size, t))
    signature_lengths = F.transform(
        F.sequence(min_overlap_with_smaller, size), lambda n: _signature_length(n, t)
    )
    larger_sets = sorted_sets.rows.withColumn(
        "k", F.explode(F.array_distinct(signature_lengths))
    )
    if across:
        larger_sets = larger_sets.withColumn("side", ~F.col("side"))
    small_signatures = _generate_signatures(smaller_sets, min_overlap_with_larger).toDF(
        "signature", "small", "n_small"
    )
    large_signatures = _generate_signatures(larger_sets, min_overlap_with_smaller).toDF(
        "signature", "large", "n_large"
    )
    candidates = materialize(
        join_in_tiles(small_signatures, large_signatures, "signature")
        .filter(F.struct("n_small", "small") < F.struct("n_large", "large"))
        .filter(F.col("n_small") >= _ceil_product(F.col("n_large"), t))
        .select("small", "large")
        .distinct()
    )
    for id_col, other_id_col in (("small", "large"), ("large", "small")):
        token_lookup = sorted_sets.select(
            **{id_col: "id", f"{id_col}_tokens": "tokens"}
        )
        candidates = token_lookup.join(candidates, [id_col], salt_by=other_id_col)
    intersection_size = F.size(F.array_intersect("small_tokens", "large_tokens"))
    union_size = F.size("small_tokens") + F.size("large_tokens") - intersection_size
    return candidates.filter(intersection_size >= _ceil_product(union_size, t)).select(
        F.least("small", "large").alias("id_a"),
        F.greatest("small", "large").alias("id_b"),
        (intersection_size / union_size).alias("similarity"),
    )


def _ceil_product(n: Column, factor: Fraction) -> Column:
    """Return ``ceil(n * factor)``, using integer arithmetic to avoid floating-point error."""
    scaled = n.cast("bigint") * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", scaled, F.lit(factor.denominator)).cast("int")


def _signature_length(smaller_size: Column, t: Fraction) -> Column:
    slack = F.floor(smaller_size / float(t)) - smaller_size
    length_cases = [
        F.when(slack <= max_slack, k)
        for max_slack, k in SIGNATURE_LENGTH_BY_MAX_SLACK.items()
    ]
    return F.least(
        F.coalesce(*length_cases, F.lit(1)),
        _ceil_product(smaller_size, 2 * t / (1 + t)),
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    tokens = token_sets.select("id", "side", F.explode("tokens").alias("token"))
    repeated_token_counts = Lookup.of(
        tokens.groupBy("token").count().filter(F.col("count") > 1)
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    tokens_with_counts = repeated_token_counts.join(
        tokens, ["token"], "left", salt_by="id"
    )
    return tokens_with_counts.groupBy("id", "side").agg(
        sorted_tokens.alias("tokens"), F.count("*").cast("int").alias("size")
    )


def _generate_signatures(token_sets: DataFrame, overlap: Column) -> DataFrame:
    """Return ``(signature, id, size)`` for every ``k``-token combination in each set's prefix."""
    signatures = token_sets.withColumns(
        {
            "slack": F.col("size") - overlap,
            "at": F.lit(-1),
            "signature": F.xxhash64("side", "k"),
        }
    )
    for n_selected in range(max(SIGNATURE_LENGTH_BY_MAX_SLACK.values())):
        next_positions = F.sequence(F.col("at") + 1, F.col("slack") + n_selected)
        signatures = signatures.withColumn(
            "at", F.explode_outer(F.when(F.col("k") > n_selected, next_positions))
        )
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", F.get("tokens", "at"))
        )
    return signatures.select("signature", "id", "size")
