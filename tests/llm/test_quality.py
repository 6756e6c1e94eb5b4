"""Tests for the ordinal quality model: fitting, held-out accuracy and edge cases."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetfeed.llm import ordinal, quality, queries
from sheetfeed.llm.arrays import Ragged
from sheetfeed.llm.quality import CLEAN, JUNK, TOXIC, QualityModel, train_quality_model
from sheetfeed.llm.text_features import extract_hashed_features
from sheetfeed.sources.tables import read_table
from tests.llm.support import (
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_ragged_texts,
)
from tests.support.tables import assert_same_rows, create_df

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng, n = np.random.default_rng(0), 20_000
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    values = rng.random((n, 3))
    levels = thresholds.searchsorted(values @ weights + rng.logistic(size=n))
    features = Ragged(np.tile(np.arange(3), n), np.arange(n + 1) * 3)
    fitted = ordinal.fit(
        ordinal.Examples(features, values.ravel(), levels), 3, penalty=0.25
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_feature_on_one_side_of_threshold_is_penalised_least():
    # Feature 0 is in every row, 1 in the lowest level, 2 in a single row and 3 in none.
    rows = [[0, 1]] * 10 + [[0]] * 19 + [[0, 2]]
    features = Ragged.of(pa.array(rows))
    examples = ordinal.Examples(
        features, np.ones(len(features.values)), np.arange(30) // 10
    )
    constant, predictive, rare, absent = examples.one_sidedness(4)
    assert predictive == pytest.approx(np.log(31) / 2) and rare == pytest.approx(
        np.log(4) / 2
    )
    assert constant == absent == 0


@pytest.mark.parametrize("stem", ["gorb", "gorbl", "górbl", "gorblax"])
def test_model_generalises_to_unseen_suffixes_for_any_stem_length(stem):
    def make_text(n):
        # Benign words differ from the stem only in its last letter, and every suffix is unique.
        prefix = stem if n % 2 else f"{stem[:-1]}q"
        return f"{prose(60, n, 50)} {prefix}{chr(0x4E00 + n) if n < 100 else n}"

    train_features, test_features = (
        extract_hashed_features(
            make_ragged_texts(*map(make_text, range(start, start + 100))), 20
        )
        for start in (0, 100)
    )
    levels = 1 - np.arange(100) % 2
    weights, (threshold,) = ordinal.fit(
        ordinal.Examples(*train_features, levels), 2**20, quality.DEFAULT_PENALTY
    )
    assert np.array_equal(ordinal.scores(*test_features, weights) > threshold, levels)


def test_grades_are_derived_from_label_flags(spark):
    grades = {
        (1, 0): CLEAN,
        (1, 1): TOXIC,
        (0, 1): JUNK,
        (0, None): JUNK,
        (1, None): None,
    }
    rows = [(n, *flags) for n, flags in enumerate(grades)]
    labels_df = create_df(spark, "doc_id bigint, quality int, toxic int", rows)
    assert_same_rows(quality.grades_from_labels(labels_df), enumerate(grades.values()))


def test_held_out_documents_are_filtered_by_grade(spark, data_dir, tmp_path):
    input_dir = str(Path(data_dir).with_name("sf0.1"))
    docs_df = read_table(spark, input_dir, "documents")
    ratings_df = quality.grades_from_labels(read_table(spark, input_dir, "labels"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    train_quality_model(docs_df, ratings_df.filter(~is_held_out)).save(
        spark, f"{tmp_path}/model"
    )
    model = QualityModel.load(spark, f"{tmp_path}/model")
    assert model.thresholds[0] < model.thresholds[1]

    held_out_df = docs_df.join(ratings_df.filter(is_held_out), "doc_id")
    scored_df = held_out_df.withColumn("r", model.rate("text", CLEAN))
    is_kept = (F.col("r.tail_probability") >= quality.MIN_PROBABILITY).cast("int")
    means = (
        scored_df.groupBy("grade")
        .agg(F.avg(is_kept), F.avg("r.expected_grade"))
        .collect()
    )
    for grade, keep_rate, expected_grade in means:
        assert keep_rate > 0.99 if grade == CLEAN else keep_rate < 0.08
        assert expected_grade == pytest.approx(grade, abs=0.2)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, prose(30, n) + " awful" * (n % 3)) for n in range(90)]
    ratings_df = create_df(
        spark, RATINGS_SCHEMA, [(n, 5 - 2 * (n % 3)) for n in range(90)]
    )
    model_a, model_b = (
        train_quality_model(
            make_docs_df(spark, rows * n, n),
            ratings_df,
            max_examples=60,
            max_entries=3000,
        )
        for n in (1, 4)
    )
    assert model_a == model_b and model_a.grades == [1, 3, 5]
    assert (
        len(
            train_quality_model(
                make_docs_df(spark, rows), ratings_df, max_examples=1
            ).grades
        )
        == 1
    )


@pytest.mark.parametrize(
    ("ratings", "keeps"),
    [
        ([], True),
        ([(1, CLEAN), (None, JUNK), (2, None), (999, JUNK)], True),
        ([(0, JUNK)], False),
    ],
)
def test_edge_case_rows_with_fewer_than_two_grades(spark, ratings, keeps):
    docs_df = make_docs_df(spark, make_edge_case_rows()).withColumn(
        "grade", F.lit("own")
    )
    model = train_quality_model(docs_df, create_df(spark, RATINGS_SCHEMA, ratings))
    assert_same_rows(
        quality.select_by_quality(docs_df, model), docs_df if keeps else []
    )


def test_quality_grades_query_agrees_with_labels(spark, data_dir):
    ratings_df = quality.grades_from_labels(read_table(spark, data_dir, "labels"))
    rows = (
        queries.quality_grades(spark, data_dir)
        .join(ratings_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    is_correct = [
        row.keep == (row.grade == CLEAN) for row in rows if row.grade is not None
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
