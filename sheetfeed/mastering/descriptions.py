"""Fuzzy matching of items by description."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.identifiers import company_key
from sheetfeed.functions.numbers import parse_number
from sheetfeed.functions.text import token_set, unescape_xml
from sheetfeed.mastering.identity import with_clusters
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.ordering import keep_first
from sheetfeed.operators.similarity import find_similar_sets
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize

DUPLICATE_SIMILARITY = 0.8
MATCH_SIMILARITY = 0.65
# Weights of the match score, which is 1 when all three attributes match.
DESCRIPTION_WEIGHT = 0.7
MAKER_WEIGHT = 0.2
PRICE_WEIGHT = 0.1
# Prices match if they fall in the same or adjacent log-scale bands of this ratio.
PRICE_BAND_RATIO = 1.2


def find_similar_descriptions(
    records: DataFrame, threshold: float = DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return pairs of distinct token sets that meet the threshold, keyed by lowest ``record_id``."""
    tokenized = records.select(
        "record_id", token_set(F.col("long_description")).alias("tokens")
    )
    token_sets = tokenized.groupBy("tokens").agg(F.min("record_id").alias("id"))
    pairs = find_similar_sets(materialize(token_sets), threshold)
    return pairs.toDF("record_id_a", "record_id_b", "similarity")


def match_uncoded_records(
    records: DataFrame, threshold: float = MATCH_SIMILARITY
) -> DataFrame:
    """Match each record without a stock or part number to the most likely coded product.

    Candidates are all products with a description similarity of at least ``threshold``. They rank
    by highest ``score``, then lowest ``cluster_id``; both are null if there is no candidate.

    To avoid expanding all candidates per record, the best product is precomputed per description,
    manufacturer and price band, with null as a wildcard. Each record then joins on up to four keys.
    """
    items = materialize(
        with_clusters(records).select(
            "record_id",
            "cluster_id",
            F.col("code").isNotNull().alias("is_coded"),
            token_set(unescape_xml(F.col("long_description"))).alias("tokens"),
            company_key(unescape_xml(F.col("manufacturer"))).alias("maker"),
            _price_band().alias("band"),
        )
    )
    token_sets = Lookup.of(
        items.groupBy("is_coded", "tokens").agg(F.min("record_id").alias("id"))
    )
    keyed_items = token_sets.join(items, ["is_coded", "tokens"], salt_by="record_id")
    pairs = find_similar_sets(token_sets.rows, threshold, across="is_coded")
    candidates = Lookup.of(
        _select_best_candidates(keyed_items.filter("is_coded"), pairs)
    )
    uncoded_keys = _explode_by_evidence(
        keyed_items.filter("NOT is_coded").drop("cluster_id"), band_offsets=(0,)
    )

    same_manufacturer = F.col("evidence.maker").isNotNull()
    similar_price = F.col("evidence.band").isNotNull()
    score = (
        DESCRIPTION_WEIGHT * F.col("similarity")
        + MAKER_WEIGHT * same_manufacturer.cast("int")
        + PRICE_WEIGHT * similar_price.cast("int")
    )
    scored = candidates.join(
        uncoded_keys, ["id", "evidence"], "left", salt_by="record_id"
    ).select(
        "record_id",
        "cluster_id",
        "similarity",
        F.when(F.col("cluster_id").isNotNull(), same_manufacturer).alias(
            "same_manufacturer"
        ),
        F.when(F.col("cluster_id").isNotNull(), similar_price).alias("similar_price"),
        F.round(score, 6).alias("score"),
    )
    return keep_first(
        scored, ["record_id"], [F.desc("score"), "cluster_id", F.desc("similarity")]
    )


def similar_item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate descriptions in ``hosted_records``, as candidates for deduplication."""
    return find_similar_descriptions(read_table(spark, data_dir, "hosted_records"))


def match_uncoded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the ``hosted_records`` that have no usable code to a product that has one."""
    return match_uncoded_records(read_table(spark, data_dir, "hosted_records"))


def _select_best_candidates(coded_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the most similar product for each uncoded description ``id`` and ``evidence`` key."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, id_a, id_b, id_b, id_a) AS (id, uncoded)", "similarity"
    )
    candidates = (
        _explode_by_evidence(coded_items, band_offsets=(-1, 0, 1))
        .groupBy("id", "evidence")
        .agg(F.min("cluster_id").alias("cluster_id"))
        .join(symmetric_pairs, "id")
        .select(F.col("uncoded").alias("id"), "evidence", "cluster_id", "similarity")
    )
    return keep_first(
        candidates, ["id", "evidence"], [F.desc("similarity"), "cluster_id"]
    )


def _price_band() -> Column:
    """Return the log-scale band of the selling price, or null if it is not a positive number."""
    return F.floor(F.log(PRICE_BAND_RATIO, parse_number(F.col("sugg_sell_price"))))


def _explode_by_evidence(items: DataFrame, band_offsets: tuple[int, ...]) -> DataFrame:
    """Explode items to one row per ``evidence`` key: (manufacturer or null, price band or null)."""
    manufacturers = [F.lit(None), F.col("maker")]
    bands = [F.lit(None), *(F.col("band") + offset for offset in band_offsets)]
    join_keys = [
        F.struct(m.alias("maker"), b.alias("band"))
        for m, b in product(manufacturers, bands)
    ]
    return items.withColumn(
        "evidence", F.explode(F.array_distinct(F.array(*join_keys)))
    )
