"""Entity resolution for products, and discovery of substitute parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.identifiers import numeric_code, part_key
from sheetfeed.functions.text import strip_to_null
from sheetfeed.operators.graph import connected_components, shortest_paths
from sheetfeed.operators.lookups import Lookup
from sheetfeed.operators.voting import resolve_by_majority_vote
from sheetfeed.sinks.table import publish
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize, new_scratch_path

MASTER_COLUMNS = (
    "manufacturer",
    "manufacturer_part_no",
    "long_description",
    "product_category",
    "uop",
)


def with_clusters(records: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the lowest linked ``record_id``) and ``cluster_size``.

    Also adds ``code``: the record's stock number, falling back to its part key, or null if neither.
    """
    # The prefix prevents a stock number from colliding with a part key.
    stock_code = F.concat(F.lit("#"), numeric_code(F.col("sim")))
    part_code = part_key(F.col("manufacturer_part_no"))
    code_pairs = records.groupBy(
        stock_code.alias("stock_code"), part_code.alias("part_code")
    ).agg(F.min("record_id").alias("first_record"), F.count("*").alias("n_records"))
    keyed_records = records.withColumn("code", F.coalesce(stock_code, part_code))
    clusters = _build_cluster_lookup(materialize(code_pairs))
    return clusters.join(
        keyed_records, ["code"], "left", salt_by="record_id"
    ).withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", "record_id"),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def build_golden_records(clustered: DataFrame) -> DataFrame:
    """Build one golden record per cluster, resolving each master column by majority vote."""
    attributes = {name: strip_to_null(F.col(name)) for name in MASTER_COLUMNS}
    merged = resolve_by_majority_vote(clustered, "cluster_id", **attributes)
    return merged.select("cluster_id", "n_records", "n_feeds", *MASTER_COLUMNS)


def find_substitutes(records: DataFrame) -> DataFrame:
    """Return each part's transitive substitutes via quoted direct equals, with minimum ``hops``."""
    edges = records.filter(F.col("direct_equal") == "Y").select(
        part_key(F.col("manufacturer_part_no")).alias("src"),
        part_key(F.col("quoted_mfr_part_number")).alias("dst"),
    )
    return shortest_paths(edges).toDF("part_key", "substitute_key", "hops")


def item_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``hosted_records`` transitively by shared stock and part numbers."""
    clustered = with_clusters(read_table(spark, data_dir, "hosted_records"))
    return clustered.select("record_id", "cluster_id", "cluster_size")


def golden_item_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one ``master`` record per product, and a record-to-cluster ``cross_reference``."""
    out_dir = out_dir or new_scratch_path(spark, "items")
    clustered = with_clusters(read_table(spark, data_dir, "hosted_records"))
    publish(clustered.select("record_id", "cluster_id"), f"{out_dir}/cross_reference")
    return publish(build_golden_records(clustered), f"{out_dir}/master")


def substitute_part_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive substitute parts implied by the quotes in ``hosted_records``."""
    return find_substitutes(read_table(spark, data_dir, "hosted_records"))


def _build_cluster_lookup(code_pairs: DataFrame) -> Lookup:
    """Build a ``(code, cluster_id, cluster_size)`` lookup from distinct stock and part code pairs.

    The graph has one node per code rather than per record, so common products do not inflate it.
    A code's node id is its lowest ``record_id``, which already merges codes that always co-occur
    and leaves few edges for the connected components step.
    """
    is_primary_code = F.col("code") == F.coalesce("stock_code", "part_code")
    endpoints = code_pairs.withColumn(
        "code", F.explode(F.array_compact(F.array("stock_code", "part_code")))
    )
    codes = Lookup.of(
        endpoints.groupBy("code").agg(
            F.min("first_record").alias("node"),
            F.sum(F.when(is_primary_code, F.col("n_records"))).alias("n_records"),
        )
    )
    stock_nodes = codes.select(stock_code="code", src="node")
    part_nodes = codes.select(part_code="code", dst="node")
    edges = stock_nodes.join(code_pairs, ["stock_code"], salt_by="first_record")
    edges = part_nodes.join(edges, ["part_code"], salt_by="first_record")
    components = connected_components(edges).hinted
    code_components = codes.rows.filter(F.col("n_records") > 0).join(
        components, "node", "left"
    )
    code_components = materialize(
        code_components.withColumn("leader", F.coalesce("leader", "node"))
    )
    cluster_stats = code_components.groupBy("leader").agg(
        F.min("node").alias("cluster_id"), F.sum("n_records").alias("cluster_size")
    )
    clustered = Lookup.of(cluster_stats).join(
        code_components, ["leader"], salt_by="code"
    )
    return Lookup.of(clustered.select("code", "cluster_id", "cluster_size"))
