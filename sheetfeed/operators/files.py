"""File-to-feed routing for any DataFrame with ``folder`` and ``file_name`` columns."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfeed.functions.expressions import reusable
from sheetfeed.functions.names import has_extension
from sheetfeed.plans.spec import LANDING_FOLDER, FeedSet, FeedSpec


@reusable
def takes(spec: FeedSpec) -> Column:
    """Check that the file is directly in the landing folder with the feed's token and extension."""
    file_name = F.col("file_name")
    in_landing_folder = F.col("folder") == LANDING_FOLDER
    return (
        in_landing_folder
        & file_name.contains(spec.name_token)
        & has_extension(file_name, spec.name_endings)
    )


@reusable
def taken_by_any(feeds: FeedSet) -> Column:
    """Check whether the file matches any feed. The redundant token check enables filter pushdown."""
    return has_feed_token(F.col("file_name"), feeds) & reduce(
        or_, map(takes, feeds), F.lit(False)
    )


def has_feed_token(file_name: Column, feeds: FeedSet) -> Column:
    """Check whether the file name contains any feed's token."""
    return reduce(
        or_, (file_name.contains(spec.name_token) for spec in feeds), F.lit(False)
    )


def matching_feed_names(feeds: FeedSet) -> Column:
    """Return an array of the names of the feeds that match the file."""
    matches = F.array(*[F.when(takes(spec), spec.name) for spec in feeds])
    return F.array_compact(matches.cast("array<string>"))


def assign_feeds(files: DataFrame, feeds: FeedSet) -> DataFrame:
    """Return one row per file and matching ``feed``."""
    return files.filter(taken_by_any(feeds)).withColumn(
        "feed", F.explode(matching_feed_names(feeds))
    )
