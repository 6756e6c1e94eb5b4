"""Extract the main text of web pages using per-host majority voting.

Scoring a page in isolation is unreliable: its article may be short and its comments long. However,
a host's pages share a few templates. Each page therefore votes for the path of its highest-scoring
container, the votes are aggregated per host, and each page's text is extracted from the winning
paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.corpus import materialize_lookup, expand_row_with
from sheetfeed.llm.page_layout import CHILD_SCORE_WEIGHT, parse_layout
from sheetfeed.llm.tasks import ragged_udf, utf8_bytes
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.workspace import materialize

LAYOUT_TYPE = (
    "struct<blocks:array<string>,"
    "containers:array<struct<path:string,first:int,end:int,score:double,outer:int>>>"
)
HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# A path needs votes from this many distinct texts, and from a majority of the pages containing it.
MIN_VOTES = 2
# A path whose text is identical across this many distinct pages is template boilerplate.
MIN_TEMPLATE_PAGES = 5
HOST_PATH_KEY = ["host", "path"]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its main ``text`` in a DataFrame of ``(url, html, ...)``.

    Blocks are joined with newlines, with character references decoded and whitespace collapsed. A
    null, empty or boilerplate-only page yields an empty text. A page with no host or no winning
    path falls back to its own best container, with ties going to the innermost and last.
    Duplicate rows are all returned, but duplicate texts count as a single vote.
    """
    layouts = _parse_layouts(pages)
    containers = materialize(_flag_best_containers(_explode_containers(layouts)))
    article_paths = materialize_lookup(select_article_paths(containers))
    containers_with_votes = article_paths.join(
        containers, HOST_PATH_KEY, "left", salt_by="page"
    )
    selected_paths = containers_with_votes.groupBy("page").agg(
        F.max_by("path", F.struct("n_votes", "is_best", "score", "position")).alias(
            "path"
        ),
        F.collect_set(F.when(F.col("is_template"), F.col("path"))).alias(
            "template_paths"
        ),
    )
    joined_df = layouts.join(materialize_lookup(selected_paths).hinted, "page")
    article_indices = _block_indices(
        F.filter("containers", lambda c: c["path"] == F.col("path"))
    )
    template_containers = F.filter(
        "containers", lambda c: F.array_contains("template_paths", c["path"])
    )
    blocks = F.transform(
        F.array_except(article_indices, _block_indices(template_containers)),
        lambda i: F.get("blocks", i),
    )
    return expand_row_with(joined_df, text=F.array_join(blocks, "\n"))


def select_article_paths(containers: DataFrame) -> DataFrame:
    """Return ``(host, path, n_votes)`` for the paths that contain each host's articles."""
    votes = containers.where("host != '' AND NOT is_template").groupBy(
        *HOST_PATH_KEY, "page_digest"
    )
    votes = votes.agg(F.max(F.when(F.col("is_best"), F.col("digest"))).alias("vote"))
    vote_counts = votes.groupBy(*HOST_PATH_KEY).agg(
        F.count_distinct("vote").alias("n_votes"),
        (F.count("vote") / F.count("*")).alias("share"),
    )
    return vote_counts.where(
        (F.col("n_votes") >= MIN_VOTES) & (F.col("share") > 0.5)
    ).drop("share")


def _parse_layouts(pages: DataFrame) -> DataFrame:
    """Parse each page once and materialize its layout with a unique id and its other columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(LAYOUT_TYPE))

    def parse_batch(html_batch: Ragged) -> pa.StructArray:
        return pa.array(
            [parse_layout(str(h, "utf-8-sig", "replace")) for h in html_batch],
            arrow_type,
        )

    parsed_df = ensure_parallelism(pages).select(
        F.struct("*").dropFields("html").alias("row"),
        F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), HOST_PATTERN, 1).alias(
            "host"
        ),
        ragged_udf(parse_batch, LAYOUT_TYPE)(utf8_bytes("html")).alias("layout"),
    )
    page_id = F.monotonically_increasing_id().alias("page")
    return materialize(parsed_df.select(page_id, "row", "host", "layout.*"))


def _explode_containers(layouts: DataFrame) -> DataFrame:
    """Return one row per container, with digests of the container text and the page text."""
    hashed_df = layouts.withColumn(
        "hashes", F.transform("blocks", lambda block: F.xxhash64(block))
    )

    def with_digest(container: Column) -> Column:
        block_hashes = F.slice(
            "hashes", container["first"] + 1, container["end"] - container["first"]
        )
        return container.withField("digest", F.xxhash64(block_hashes))

    digests_df = hashed_df.select(
        "page",
        "host",
        F.xxhash64("hashes").alias("page_digest"),
        F.transform("containers", with_digest).alias("containers"),
    )
    exploded_df = digests_df.select(
        "*", F.posexplode("containers").alias("position", "container")
    )
    fields = [f"container.{name}" for name in ("path", "score", "outer", "digest")]
    return materialize(
        exploded_df.select("page", "host", "page_digest", "position", *fields)
    )


def _flag_best_containers(containers: DataFrame) -> DataFrame:
    """Add ``is_template``, and ``is_best`` for each page's top-scoring non-template container."""
    grouped_by_path = containers.where("host != ''").groupBy(*HOST_PATH_KEY)
    has_constant_text = F.min("digest") == F.max("digest")
    is_template = has_constant_text & (
        F.count_distinct("page_digest") >= MIN_TEMPLATE_PAGES
    )
    template_paths = materialize_lookup(
        grouped_by_path.agg(is_template.alias("is_template")).where("is_template")
    )
    flagged_df = template_paths.join(containers, HOST_PATH_KEY, "left", salt_by="page")
    # Template text should not contribute to the score of its parent container.
    template_scores = flagged_df.where("is_template").groupBy(
        "page", F.col("outer").alias("position")
    )
    template_scores = template_scores.agg(
        (CHILD_SCORE_WEIGHT * F.sum("score")).alias("lent")
    )
    flagged_df = flagged_df.join(
        template_scores.hint("merge"), ["page", "position"], "left"
    )
    flagged_df = flagged_df.withColumn(
        "score", F.col("score") - F.coalesce("lent", F.lit(0))
    )
    rank_window = Window.partitionBy("page").orderBy(
        "is_template", F.desc("score"), F.desc("position")
    )
    is_best = F.row_number().over(rank_window) == 1
    return flagged_df.fillna({"is_template": False}).withColumn("is_best", is_best)


def _block_indices(containers: Column) -> Column:
    """Return the indices of all blocks in the given containers."""
    non_empty = F.filter(containers, lambda c: c["end"] > c["first"])
    return F.flatten(
        F.transform(non_empty, lambda c: F.sequence(c["first"], c["end"] - 1))
    )
