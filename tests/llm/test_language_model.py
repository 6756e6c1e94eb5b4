"""Test PPM scores and the unigram baseline against a pure-Python reference model."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from sheetfeed.llm import queries
from sheetfeed.llm.language_model import (
    DEFAULT_ORDER,
    LanguageModel,
    score_texts,
    train_language_model,
)
from tests.llm.support import make_docs_df, make_edge_case_rows, prose
from tests.support.tables import read_table_rows


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.contexts = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in self.tokens(text))
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for start in range(order + 1):
                self.contexts[ngram[start:-1]][ngram[-1]] += count
        self.probability = cache(self.probability)
        self.n_tokens = self.words.total()

    def tokens(self, text):
        return [*(text or "").encode().lower().split(), "the end"]

    def grams(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return (padded[i : i + self.order + 1] for i in range(len(padded) - self.order))

    def probability(self, ngram):
        probability, excluded = 1, set()
        for start in range(self.order + 1):
            if counts := self.contexts.get(ngram[start:-1]):
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                ) + len(counts)
                if ngram[-1] in counts:
                    return probability * counts[ngram[-1]] / total
                probability *= len(counts) / total
                excluded |= counts.keys()
        return probability / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[token] for token in self.tokens(text)]
        unigram_log_prob = sum(
            math.log10((c + 1) / (self.n_tokens + len(self.words) + 1)) for c in counts
        )
        ppm_log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return (
            len(counts),
            sum(c > 0 for c in counts),
            self.n_tokens,
            unigram_log_prob,
            ppm_log_prob,
        )


def assert_scores(result_df, rows, reference_model):
    def sort_by_doc_id(scored_rows):
        return sorted((str(doc_id), *scores) for doc_id, *scores in scored_rows)

    expected = sort_by_doc_id(
        (doc_id, *reference_model.scores(text)) for doc_id, text in rows
    )
    actual = sort_by_doc_id(result_df.drop("held_out", "bits_per_byte").collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize("context", [b"ab", b"ra", b"zb", b"zz"])
def test_probabilities_sum_to_one_with_escapes_and_exclusions(context):
    reference_model = ReferenceModel(["abracadabra"], 2)
    assert sum(
        reference_model.probability(context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)


def test_saved_model_scores_edge_case_rows_with_low_broadcast_limit(
    spark, no_broadcasts, tmp_path
):
    train_rows = [
        (1, prose(300, 1, 50)),
        (2, "Abracadabra É"),
        (2, "Abracadabra É"),
        (3, None),
    ]
    train_language_model(make_docs_df(spark, train_rows), order=6).save(
        f"{tmp_path}/model"
    )
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    rows = [*make_edge_case_rows(), *train_rows]
    reference_model = ReferenceModel([text for _, text in train_rows], 6)
    assert_scores(
        score_texts(make_docs_df(spark, rows), model, broadcast_entries=20),
        rows,
        reference_model,
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_docs_df(spark, []), order=0)
    rows = [(1, "a b"), (2, None)]
    assert_scores(
        score_texts(make_docs_df(spark, rows), model), rows, ReferenceModel([], 0)
    )
    assert score_texts(make_docs_df(spark, []), model).collect() == []


def test_scores_match_reference_on_documents_table(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], DEFAULT_ORDER
    )
    result_df = queries.language_model_scores(spark, data_dir)
    assert_scores(result_df, rows, reference_model)
    held_out_rows = result_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.bits_per_byte for row in held_out_rows) / len(held_out_rows) < 3
