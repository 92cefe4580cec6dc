import random
import statistics

import pytest

from eventclass.operators import metrics
from eventclass.operators.relational import create_local_df
from eventclass.schema import CLASS_COLUMN
from tests.support.brute_force import area_under_roc
from tests.support.comparison import assert_rows


def _make_scored_df(spark, rows):
    return create_local_df(
        spark, rows, f"{CLASS_COLUMN} int, fraud_score double, amount double"
    )


@pytest.fixture(scope="module")
def tied_scores():
    rng = random.Random(0)
    return [
        (label, round(rng.random() * 0.7 + 0.3 * label, 1), 1.0)
        for label in rng.choices([0, 0, 0, 1], k=300)
    ]


def test_ranking_quality_matches_pairwise_brute_force(spark, tied_scores):
    precisions = [
        statistics.fmean(
            label for label, other_score, _ in tied_scores if other_score >= score
        )
        for is_fraud, score, _ in tied_scores
        if is_fraud
    ]
    expected = (
        300,
        len(precisions),
        area_under_roc(row[:2] for row in tied_scores),
        statistics.fmean(precisions),
    )
    assert_rows(
        metrics.ranking_quality(_make_scored_df(spark, tied_scores)), [expected]
    )


def test_auc_standard_error_matches_brute_force_delong(spark, tied_scores):
    by_class = [[row[:2] for row in tied_scores if row[0] == label] for label in (0, 1)]
    placements = [
        [area_under_roc([row, *by_class[1 - row[0]]]) for row in rows]
        for rows in by_class
    ]
    variance = sum(statistics.variance(values) / len(values) for values in placements)
    interval = metrics.ranking_interval(_make_scored_df(spark, tied_scores)).first()
    assert interval.standard_error == pytest.approx(variance**0.5)
    assert interval.auc_low < interval.roc_auc < interval.auc_high


def test_ranking_metrics_are_null_for_single_class(spark):
    assert_rows(
        metrics.ranking_quality(_make_scored_df(spark, [(1, 0.2, 1.0), (1, 0.9, 1.0)])),
        [(2, 2, None, None)],
    )


def test_threshold_is_inclusive_after_rounding_to_six_decimals(spark):
    sweep_df = metrics.sweep_thresholds(
        _make_scored_df(spark, [(1, 0.0699996, 10.0), (0, 0.29, 5.0)])
    )
    expected = [
        (percent, (percent <= 7) + (percent <= 29), 10.0 * (percent <= 7))
        for percent in range(101)
    ]
    assert_rows(
        sweep_df.select("threshold_pct", "flagged_rows", "caught_amount"), expected
    )


def test_cheapest_threshold_maximises_savings_net_of_review_cost(spark):
    rows = [
        (1, 0.9, 100.0),
        (0, 0.8, 999.0),
        (1, 0.7, 30.0),
        (0, 0.6, 1.0),
        (1, 0.5, 15.0),
    ]
    assert_rows(
        metrics.cheapest_threshold(_make_scored_df(spark, rows), 10.0),
        [(0.7, 3, 2, 130.0, 100.0)],
    )


def test_budget_cutoff_does_not_split_tied_scores(spark):
    rows = [(1, 0.9, 1.0), (0, 0.9, 1.0), *[(0, 0.1, 1.0)] * 8]
    captures_df = metrics.capture_within_budgets(
        _make_scored_df(spark, rows), [1000, 2000]
    )
    assert_rows(
        captures_df, [(1000, None, 0, 0, 0.0, None), (2000, 0.9, 2, 1, 1.0, 5.0)]
    )


def test_nothing_is_flagged_if_every_threshold_loses_money(spark):
    rows = [
        ("loses", 0, 0.9, 1.0),
        ("loses", 1, 0.5, 3.0),
        ("pays", 0, 0.9, 1.0),
        ("pays", 1, 0.5, 30.0),
    ]
    scored_df = create_local_df(
        spark,
        rows,
        f"model string, {CLASS_COLUMN} int, fraud_score double, amount double",
    )
    expected = [("loses", None, 0, 0, 0.0, 0.0), ("pays", 0.5, 2, 1, 30.0, 20.0)]
    assert_rows(metrics.cheapest_threshold(scored_df, 5.0, "model"), expected)
