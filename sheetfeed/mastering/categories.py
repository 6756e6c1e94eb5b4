"""Predict product categories from descriptions, to fill missing ones and flag miscategorised items.

The model is multinomial Naive Bayes, stored as two count tables, so it covers every category and
term in the training data. Scores are fixed-point integer sums, so they do not depend on the
order in which Spark aggregates them.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.functions.text import strip_to_null, unescape_xml
from sheetfeed.operators.lookups import Lookup
from sheetfeed.sinks.table import PublishedFolder, publish
from sheetfeed.sources.tables import read_table
from sheetfeed.workspace import materialize, new_scratch_path

SMOOTHING = 0.3
# Descriptions abbreviate words (GALV for GALVANIZED), so each word's stem is also used as a term.
STEM_LENGTH = 4
HOLDOUT_MODULUS = 5
LOG_SCALE = 10**9
# A tile pairs a group of texts with a band of categories. The sizes below are approximate targets.
TILE_KEYS = ["group", "band"]
TERMS_PER_GROUP, CATEGORIES_PER_BAND = 2**20, 2048


@dataclass(frozen=True)
class CategoryModel:
    """``terms`` has ``(term, category, n)``; ``categories`` has ``(category, n_rows, n_terms)``."""

    terms: DataFrame
    categories: DataFrame

    def save(self, path: str) -> None:
        self.terms.write.parquet(f"{path}/terms.parquet")
        self.categories.write.parquet(f"{path}/categories.parquet")


def with_data_role(records: DataFrame) -> DataFrame:
    """Return records that have a description, with ``actual_category`` and a ``data_role`` split."""
    category = strip_to_null(F.col("product_category"))
    role = (
        F.when(category.isNull(), "unlabelled")
        .when(F.col("record_id") % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    with_description = records.filter(
        strip_to_null(F.col("long_description")).isNotNull()
    )
    return with_description.select(
        "record_id",
        role.alias("data_role"),
        category.alias("actual_category"),
        "long_description",
    )


def train_model(train_df: DataFrame) -> CategoryModel:
    """Fit the model by counting the ``long_description`` terms for each ``actual_category``."""
    examples = materialize(
        train_df.select(F.col("actual_category").alias("category"), _terms())
    )
    pairs = examples.select(F.explode("terms").alias("term"), "category")
    category_aggs = F.count("*").alias("n_rows"), F.sum(F.size("terms")).alias(
        "n_terms"
    )
    return CategoryModel(
        materialize(pairs.groupBy("term", "category").agg(F.count("*").alias("n"))),
        materialize(examples.groupBy("category").agg(*category_aggs)),
    )


def score(records: DataFrame, model: CategoryModel) -> DataFrame:
    """Add ``predicted_category`` to records that have a ``record_id`` and a ``long_description``.

    Predicts the most likely category among those that share a term with the description. If none
    does, falls back to the most frequent category, or to null if the model is empty.
    """
    descriptions = records.select("long_description").distinct()
    texts = materialize(
        descriptions.select("*", _terms(), F.monotonically_increasing_id().alias("id"))
    )
    classified_texts = texts.join(_predict_categories(texts, model).hint("merge"), "id")
    predictions = Lookup.of(
        classified_texts.select("long_description", "predicted_category")
    )
    scored = predictions.join(
        records, ["long_description"], "left", salt_by="record_id"
    )
    majority_class = model.categories.agg(
        F.min(F.struct(-F.col("n_rows"), "category"))["category"]
    )
    predicted = F.coalesce("predicted_category", F.lit(majority_class.first()[0]))
    return scored.select(*records.columns, predicted.alias("predicted_category"))


def load_model(spark: SparkSession, path: str) -> CategoryModel:
    """Load the latest model published at ``path``, for scoring subsequent loads."""
    location = PublishedFolder(spark, path).locations()[0]
    return CategoryModel(
        *(read_table(spark, location, name) for name in ("terms", "categories"))
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ``(n_holdout, accuracy)`` on the holdout set."""
    is_correct = F.col("predicted_category").eqNullSafe(F.col("actual_category"))
    return predictions.filter(F.col("data_role") == "holdout").agg(
        F.count("*").alias("n_holdout"), F.avg(is_correct.cast("int")).alias("accuracy")
    )


def predict_product_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``model``, its ``accuracy``, and ``predictions`` for records with a description."""
    out_dir = out_dir or new_scratch_path(spark, "categories")
    records = with_data_role(read_table(spark, data_dir, "hosted_records"))
    model = train_model(records.filter(F.col("data_role") == "train"))
    PublishedFolder(spark, f"{out_dir}/model").publish(model.save)
    predictions = publish(
        score(records, model).drop("long_description"), f"{out_dir}/predictions"
    )
    publish(holdout_accuracy(predictions), f"{out_dir}/accuracy")
    return predictions


def _predict_categories(texts: DataFrame, model: CategoryModel) -> DataFrame:
    """Return ``(id, predicted_category)`` for texts with at least one in-vocabulary term.

    Common words occur in nearly every category, so scoring is close to a cross join of texts and
    categories. Scores are computed per tile, and each tile emits only the top score for each text.
    """
    n_terms = texts.agg(F.sum(F.size("terms"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_groups = max(ceil(n_terms / TERMS_PER_GROUP), n_cores)
    n_bands = max(ceil(model.categories.count() / CATEGORIES_PER_BAND), 1)
    exploded_bands = F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))).alias("band")

    grouped_texts = texts.select(
        "id", "terms", F.pmod(F.hash("id"), F.lit(n_groups)).alias("group")
    )
    vocabulary = Lookup.of(model.terms.select("term").distinct())
    group_terms = grouped_texts.select(
        "group", F.explode("terms").alias("term")
    ).distinct()
    known_terms = materialize(group_terms.join(vocabulary.hinted, "term"))
    categories = model.categories.select(
        "category",
        F.pmod(F.hash("category"), F.lit(n_bands)).alias("band"),
        _scaled_log(F.col("n_rows")).alias("prior"),
        _scaled_log(F.col("n_terms") / SMOOTHING + vocabulary.rows.count()).alias(
            "cost"
        ),
    )
    gains = model.terms.withColumn(
        "gain", _scaled_log(1 + F.col("n") / SMOOTHING)
    ).drop("n")
    weights = Lookup.of(categories).join(gains, ["category"], salt_by="term")
    group_weights = known_terms.join(weights.hint("merge"), "term")
    weights_and_vocab = group_weights.unionByName(
        known_terms.select("*", exploded_bands), allowMissingColumns=True
    )

    text_tiles, weight_tiles = (
        df.repartition(n_groups * n_bands, *TILE_KEYS).groupBy(*TILE_KEYS)
        for df in (grouped_texts.select("*", exploded_bands), weights_and_vocab)
    )
    tile_predictions = text_tiles.cogroup(weight_tiles).applyInArrow(
        _predict_tile, "id bigint, log_odds bigint, category string"
    )
    top_category = F.min(F.struct(-F.col("log_odds"), "category"))["category"]
    return tile_predictions.groupBy("id").agg(top_category.alias("predicted_category"))


def _predict_tile(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Return each text's most likely category among those sharing a term with it; ties break by name.

    A category's score is its ``prior``, minus ``cost`` per in-vocabulary term, plus each matching
    term's ``gain``. Rows of ``weights`` with a null category list the vocabulary across all bands.
    """
    vocabulary = weights["term"].filter(weights["category"].is_null())
    term_weights = weights.drop_null().sort_by("category")
    weight_term_ids = pc.index_in(term_weights["term"], vocabulary).to_numpy()
    gains, priors, costs = (
        term_weights[name].to_numpy() for name in ("gain", "prior", "cost")
    )
    category_ends = np.cumsum(
        pc.value_counts(term_weights["category"]).field("counts").to_numpy()
    )

    vocab_indices = pc.index_in(pc.list_flatten(texts["terms"]), vocabulary)
    text_indices = (
        pc.list_parent_indices(texts["terms"])
        .filter(vocab_indices.is_valid())
        .to_numpy()
    )
    term_ids = vocab_indices.drop_null().to_numpy().astype(np.intp)
    rows, text_starts, n_known_terms = np.unique(
        text_indices, return_index=True, return_counts=True
    )

    best_scores = np.full(len(rows), np.iinfo(np.int64).min)
    best_indices = np.full(len(rows), -1)
    for start, end in zip([0, *category_ends], category_ends):
        gain_by_term = np.zeros(len(vocabulary), np.int64)
        gain_by_term[weight_term_ids[start:end]] = gains[start:end]
        total_gain = np.add.reduceat(gain_by_term[term_ids], text_starts)
        log_odds = priors[start] + total_gain - n_known_terms * costs[start]
        is_better = (total_gain > 0) & (log_odds > best_scores)
        best_scores[is_better], best_indices[is_better] = log_odds[is_better], start
    has_prediction = best_indices >= 0
    ids = texts["id"].take(rows[has_prediction])
    categories = term_weights["category"].take(best_indices[has_prediction])
    return pa.table(
        {"id": ids, "log_odds": best_scores[has_prediction], "category": categories}
    )


def _scaled_log(value: Column) -> Column:
    return F.floor(F.ln(value) * LOG_SCALE)


def _terms() -> Column:
    text = F.upper(unescape_xml(F.coalesce("long_description", F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    stems = F.regexp_extract_all(text, F.lit(rf"(\p{{L}}{{{STEM_LENGTH}}})\p{{L}}*"))
    suffixed_stems = F.transform(stems, lambda stem: F.concat(stem, F.lit("-")))
    return F.array_distinct(F.concat(words, suffixed_stems)).alias("terms")
