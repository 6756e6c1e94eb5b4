"""Test that approximations and model predictions stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from sheetfeed.quality import profiles, rule_inference
from sheetfeed.sinks.table import Table
from sheetfeed.sources.archive import read_archive
from sheetfeed.workspace import materialize
from tests.support.tables import fetch_query_rows, assert_same_rows


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    exact = fetch_query_rows(
        any_dir,
        """
        SELECT feed, col_name, count(raw), count(DISTINCT raw)
        FROM feed_columns LEFT JOIN (FROM raw_cells ANTI JOIN missing_tokens ON token = raw)
        USING (feed, col_name) GROUP BY ALL
        """,
    )
    estimates = sorted(profiles.approx_column_cardinality(spark, any_dir).collect())
    for estimate, (*exact_fields, n_distinct) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert list(estimate[:3]) == exact_fields
        assert abs(estimate.approx_distinct - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    exact = fetch_query_rows(
        any_dir,
        f"""
        SELECT feed, col_name, date_trunc('month', make_timestamp(epoch_us(modified_at)))::DATE,
            list(number ORDER BY number)
        FROM raw_cells JOIN read_texts USING (raw)
        WHERE number IS NOT NULL AND col_name IN {profiles.PRICE_COLUMNS} GROUP BY ALL
        """,
    )
    estimates = sorted(profiles.approx_price_quantiles(spark, any_dir).collect())
    for estimate, (*group_key, values) in zip(estimates, sorted(exact), strict=True):
        assert list(estimate[:4]) == [*group_key, len(values)]
        for name, quantile in profiles.QUANTILES.items():
            value = estimate[name]
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_inferred_rules_beat_majority_class_baseline(spark, data_dir, tmp_path):
    predictions_df = rule_inference.infer_column_rules(
        spark, data_dir, out_dir=str(tmp_path)
    )
    examples = fetch_query_rows(
        data_dir,
        """
        SELECT file_id, col_name, count(*) AS n, format_rule
        FROM raw_cells ANTI JOIN missing_tokens ON token = raw
        WHERE feed = 'south' AND is_current GROUP BY ALL HAVING n >= 10
        """,
    )
    assert_same_rows(predictions_df.drop("predicted_rule"), examples)
    accuracy = predictions_df.filter("predicted_rule = actual_rule").count() / len(
        examples
    )
    report = Table(spark, f"{tmp_path}/accuracy").read().first()
    assert report.accuracy == accuracy > 0.8 > report.commonest_rule_accuracy


def test_predictions_are_independent_of_partitioning_and_default_to_text(
    spark, awkward_dir
):
    examples_df = materialize(
        rule_inference.build_column_examples(read_archive(spark, awkward_dir))
    )
    train_df = examples_df.filter("feed = 'north'")
    test_df = examples_df.filter("feed = 'south'")
    assert_same_rows(
        *(
            rule_inference.predict_rules(train_df.repartition(n), test_df)
            for n in (1, 5)
        )
    )
    untrained_predictions_df = rule_inference.predict_rules(train_df.limit(0), test_df)
    assert_same_rows(
        untrained_predictions_df.select("predicted_rule").distinct(), [("text",)]
    )
