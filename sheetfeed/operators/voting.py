"""Resolve conflicting attribute values across an entity's records by majority vote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_by_majority_vote(
    records: DataFrame, entity_col: str, **attributes: Column
) -> DataFrame:
    """Return one row per ``entity_col`` with the most frequent non-null value of each attribute.

    Ties are broken by the latest ``loaded_at``, then by the lowest value. The result also has
    ``n_records``, ``n_feeds`` and each attribute's distinct value count, ``n_<name>``. All
    attributes are counted in one pass, and both steps use partial aggregation before the shuffle.
    """
    unpivoted = F.posexplode(F.array("feed", *attributes.values())).alias(
        "attribute", "value"
    )
    value_counts = (
        records.select(entity_col, "loaded_at", unpivoted)
        .filter(F.col("value").isNotNull())
        .groupBy(entity_col, "attribute", "value")
        .agg(F.count("*").alias("n"), F.max(F.unix_micros("loaded_at")).alias("latest"))
    )
    sort_key = F.struct(-F.col("n"), -F.col("latest"), "value")
    is_feed = F.col("attribute") == 0
    agg_exprs = [
        F.sum(F.when(is_feed, F.col("n"))).alias("n_records"),
        F.count_if(is_feed).alias("n_feeds"),
    ]
    for index, name in enumerate(attributes, 1):
        is_attribute = F.col("attribute") == index
        agg_exprs.append(F.min(F.when(is_attribute, sort_key))["value"].alias(name))
        agg_exprs.append(F.count_if(is_attribute).alias(f"n_{name}"))
    return value_counts.groupBy(entity_col).agg(*agg_exprs)
