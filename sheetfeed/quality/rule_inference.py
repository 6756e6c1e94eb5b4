"""Infer format rules for a feed's columns from the patterns their values match."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.contacts import TEN_DIGITS_PATTERN
from sheetfeed.functions.expressions import collection_literal
from sheetfeed.functions.missing import is_missing
from sheetfeed.operators.columns import explode_cells
from sheetfeed.operators.sheets import SHEET_KEYS
from sheetfeed.plans.cleaning import all_columns, column_attribute
from sheetfeed.plans.rules import RULES
from sheetfeed.sinks.table import publish
from sheetfeed.sources.archive import Archive, read_archive
from sheetfeed.workspace import materialize, new_scratch_path

MIN_CELLS = 10
DEFAULT_RULE = "text"
TREE_DEPTH = 10

# Order matters: each cell is classified by the first pattern it matches, if any.
CELL_PATTERNS = {
    "recent day count": r"\A[345][0-9]{4}(\.[0-9]+)?\z",
    "zero": r"\A0\z",
    "one": r"\A1\z",
    "small whole number": r"\A-?[1-9][0-9]?\z",
    "whole number": r"\A-?[1-9][0-9]{2,3}\z",
    "decimal": r"\A-?[0-9]*\.[0-9]{1,4}\z",
    "long decimal": r"\A-?[0-9]*\.[0-9]+\z",
    "ten digits": TEN_DIGITS_PATTERN,
    "code of digits": r"\A[0-9]+\z",
    "yes or no": r"(?i)\A(y|n|yes|no|true|false)\z",
    "written date": r"\A[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}\b",
    "address": r"\S@\S",
    "single letter": r"\A\p{L}\z",
    "words": r"\p{L}",
}
# One binary feature per pattern and threshold: whether that fraction of a column's cells match.
SHARE_THRESHOLDS = (0.05, 0.25, 0.5, 0.75, 0.95)


def build_column_examples(archive: Archive) -> DataFrame:
    """Build one labelled example per sheet column with at least ``MIN_CELLS`` non-missing cells.

    Each example has ``n_present``, ``actual_rule`` and the per-pattern counts in ``shapes``.
    """
    feeds = archive.feeds
    cells = explode_cells(archive.data_rows(), feeds)
    cell = F.col("value")
    pattern_index = F.coalesce(
        *[F.when(cell.rlike(p), i) for i, p in enumerate(CELL_PATTERNS.values())]
    )
    classified_cells = cells.filter(~is_missing(cell)).withColumn(
        "shape", pattern_index
    )
    pattern_counts = F.array(
        *[F.count_if(F.col("shape") == i) for i in range(len(CELL_PATTERNS))]
    )
    column_stats = classified_cells.groupBy(*SHEET_KEYS, "index").agg(
        F.count("*").alias("n_present"), pattern_counts.alias("shapes")
    )
    return column_stats.filter(F.col("n_present") >= MIN_CELLS).select(
        *SHEET_KEYS,
        F.get(column_attribute(feeds, all_columns, "name"), "index").alias("col_name"),
        "n_present",
        F.get(column_attribute(feeds, all_columns, "rule"), "index").alias(
            "actual_rule"
        ),
        "shapes",
    )


def predict_rules(train_examples: DataFrame, target_examples: DataFrame) -> DataFrame:
    """Fit a decision tree on ``train_examples`` and add ``predicted_rule`` to ``target_examples``.

    All features are binary, so training involves no sampling and is deterministic.
    """
    if train_examples.isEmpty():
        return target_examples.withColumn("predicted_rule", F.lit(DEFAULT_RULE))
    rules = collection_literal(list(RULES), "array<string>")
    label = (F.array_position(rules, F.col("actual_rule")) - 1).cast("double")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(RULES)}}
    training_data = train_examples.select(
        _build_feature_vector(), label.alias("label", metadata=label_metadata)
    )
    model = DecisionTreeClassifier(maxDepth=TREE_DEPTH, impurity="entropy", seed=0).fit(
        training_data
    )
    return model.transform(target_examples.select("*", _build_feature_vector())).select(
        *target_examples.columns,
        F.get(rules, F.col("prediction").cast("int")).alias("predicted_rule"),
    )


def evaluate_rule_predictions(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy alongside the majority-class baseline."""
    counts_by_rule = predictions.groupBy("actual_rule").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("predicted_rule") == F.col("actual_rule")).alias("n_right"),
    )
    return counts_by_rule.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_examples"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_rule_accuracy"),
    )


def infer_column_rules(
    spark: SparkSession,
    data_dir: str,
    known_feed: str = "north",
    new_feed: str = "south",
    out_dir: str | None = None,
) -> DataFrame:
    """Train on one feed's current sheets and predict rules for another, as when onboarding a feed.

    Accuracy against the new feed's spec is published to ``out_dir/accuracy``.
    """
    archive = read_archive(spark, data_dir, known_feed, new_feed).current()
    examples = materialize(build_column_examples(archive))
    feed = F.col("feed")
    predictions = predict_rules(
        examples.filter(feed == known_feed), examples.filter(feed == new_feed)
    )
    publish(
        evaluate_rule_predictions(predictions),
        f"{out_dir or new_scratch_path(spark, 'rules')}/accuracy",
    )
    return predictions.select(
        "file_id", "col_name", "n_present", "actual_rule", "predicted_rule"
    )


def _build_feature_vector() -> Column:
    def binarize(n_cells: Column) -> Column:
        return F.array(
            *[
                n_cells >= threshold * F.col("n_present")
                for threshold in SHARE_THRESHOLDS
            ]
        )

    flags = F.flatten(F.transform("shapes", binarize)).cast("array<double>")
    n_features = len(CELL_PATTERNS) * len(SHARE_THRESHOLDS)
    feature_metadata = {
        "attrs": {"binary": [{"idx": i} for i in range(n_features)]},
        "num_attrs": n_features,
    }
    return array_to_vector(flags).alias(
        "features", metadata={"ml_attr": feature_metadata}
    )
