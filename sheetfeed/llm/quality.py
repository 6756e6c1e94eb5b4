"""Train an ordinal regression model on document ratings, and filter documents by predicted quality.

The model is fitted on a bounded sample of the rated documents. Its size is bounded by the number of
hashed features, so it is broadcast and documents are scored without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfeed.llm import ordinal
from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.corpus import materialize_lookup
from sheetfeed.llm.tasks import ragged_udf, to_struct_array
from sheetfeed.llm.text_features import extract_hashed_features
from sheetfeed.llm.words import valid_utf8_bytes
from sheetfeed.operators.partitioning import ensure_parallelism
from sheetfeed.sources.tables import literal_path
from sheetfeed.workspace import materialize_with_aggregates

HASH_BITS = 22
# Training sample limits: a hard cap on rated documents and an approximate cap on non-zero features.
MAX_EXAMPLES, MAX_ENTRIES = 20_000, 8_000_000
DEFAULT_PENALTY = 0.25
MIN_PROBABILITY = 0.5

JUNK, TOXIC, CLEAN = range(3)
RATING_TYPE = "struct<score:double,expected_grade:double,tail_probability:double>"
MODEL_SCHEMA = (
    "hash_bits int, grades array<double>, thresholds array<double>, features array<int>, "
    "weights array<double>"
)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: ascending grades, a threshold for each but the first, and sparse weights."""

    hash_bits: int
    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def rate(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct column of a text's ``score``, ``expected_grade`` and ``tail_probability``.

        ``tail_probability`` is the probability of ``min_grade`` or higher. Null text is treated as
        empty and scores 0. A model trained on no ratings returns a null ``expected_grade`` and a
        ``tail_probability`` of 1, so every text passes.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(vars(self))

        def rate_texts(texts: Ragged) -> pa.StructArray:
            return QualityModel(**broadcast_model.value).rate_batch(texts, min_grade)

        return ragged_udf(rate_texts, RATING_TYPE)(valid_utf8_bytes(text))

    def rate_batch(self, texts: Ragged, min_grade: float) -> pa.StructArray:
        """Rate an in-memory batch of texts. See :meth:`rate`."""
        weights = np.zeros(2**self.hash_bits)
        grades = np.array(self.grades)
        weights[self.features] = self.weights
        score = ordinal.scores(*extract_hashed_features(texts, self.hash_bits), weights)
        if not self.grades:
            null_grades = pa.nulls(len(texts), pa.float64())
            ones = np.ones(len(texts))
            return to_struct_array(
                score=score, expected_grade=null_grades, tail_probability=ones
            )
        tail_probs = ordinal.sigmoid(
            score[:, None] - [-np.inf, *self.thresholds, np.inf]
        )
        return to_struct_array(
            score=score,
            expected_grade=-np.diff(tail_probs) @ grades,
            tail_probability=tail_probs[:, grades.searchsorted(min_grade)],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        spark.createDataFrame([vars(self)], MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(**spark.read.parquet(literal_path(path)).first().asDict())


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Derive ``(doc_id, grade)`` from the ``quality`` and ``toxic`` flags; null if undetermined.

    Low-quality text is ``JUNK`` regardless of toxicity. Other text is ``TOXIC`` or ``CLEAN``.
    """
    is_good = F.col("quality") != 0
    is_toxic = F.col("toxic") != 0
    grade = (
        F.when(~is_good, JUNK)
        .when(is_good & is_toxic, TOXIC)
        .when(is_good & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    hash_bits: int = HASH_BITS,
    penalty: float = DEFAULT_PENALTY,
) -> QualityModel:
    """Fit a model on a hash-based sample of the ``(doc_id, grade)`` ratings.

    The sample has at most ``max_examples`` ratings, and is downsampled further if its texts have
    more than ``max_entries`` features in total. Ratings with a null id, a null grade or no matching
    document are ignored. Duplicate rows count once; distinct grades or texts for one id each count.
    """
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sample = materialize_lookup(
        valid_ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(max_examples)
    )
    texts = sample.join(
        ensure_parallelism(docs.select("doc_id", "text")), ["doc_id"], salt_by="text"
    )
    vector_type = "struct<features:array<int>,values:array<float>>"
    vectorize = ragged_udf(partial(_vectors, hash_bits=hash_bits), vector_type)
    sample_hash = F.xxhash64("doc_id", "text", "grade").alias("lot")
    vectors = texts.select(
        sample_hash, "grade", vectorize(valid_utf8_bytes("text")).alias("vector")
    )
    deduplicated = vectors.select("lot", "grade", "vector.*").distinct()
    materialized, totals = materialize_with_aggregates(
        deduplicated, {"n": F.sum(F.size("features") + 1)}
    )
    is_sampled = F.pmod("lot", F.lit(totals["n"] or 1)) < max_entries
    grades, examples = _collect_examples(materialized.filter(is_sampled))
    pa.default_memory_pool().release_unused()
    weights, thresholds = ordinal.fit(examples, 2**hash_bits, penalty)
    nonzero = np.flatnonzero(weights)
    model_params = (
        array.tolist() for array in (grades, thresholds, nonzero, weights[nonzero])
    )
    return QualityModel(hash_bits, *model_params)


def select_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float = CLEAN,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Filter to rows whose probability of ``min_grade`` or higher is at least ``min_probability``."""
    return docs.filter(
        model.rate("text", min_grade)["tail_probability"] >= min_probability
    )


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, ordinal.Examples]:
    """Collect the distinct grades and the examples, in an order independent of partitioning."""
    table = sample.orderBy("lot").toArrow()
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    features, values = (Ragged.of(table[name]) for name in ("features", "values"))
    return grades, ordinal.Examples(features, values.values, levels)


def _vectors(texts: Ragged, hash_bits: int) -> pa.StructArray:
    features, values = extract_hashed_features(texts, hash_bits)
    return to_struct_array(
        features=features.to_list(), values=Ragged(values, features.offsets).to_list()
    )
