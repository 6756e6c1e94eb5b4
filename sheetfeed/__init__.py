"""Load item-master spreadsheets into tables with Spark, driven by one declarative spec per feed."""

import sys

from pyspark import cloudpickle

from sheetfeed.plans.spec import ColumnSpec, FeedSet, FeedSpec, SpecError

__all__ = ["ColumnSpec", "FeedSet", "FeedSpec", "SpecError"]

# Pickle the few functions used in Python tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
