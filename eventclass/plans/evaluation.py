"""Evaluation of saved models on labeled historical transactions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, stddev_pop, when

from eventclass.functions.times import period_no
from eventclass.model.catalog import ModelCatalog
from eventclass.model.scoring import (
    fraud_score,
    predicted_class,
    score_with_models,
    with_predictions,
)
from eventclass.operators import metrics
from eventclass.operators.scaling import fit_scaler
from eventclass.plans.inputs import read_usable_transactions
from eventclass.schema import CLASS_COLUMN

_AMOUNT_EDGES = (10, 50, 100, 500, 1000)
# Cost of reviewing one flagged transaction, in the currency of ``amount``.
_REVIEW_COST = 5.0
# Fractions of all transactions, in basis points (0.1% to 10%).
_REVIEW_BUDGETS_BP = (10, 50, 100, 200, 500, 1000)


def _evaluate_models(
    spark: SparkSession, data_dir: str, metric: Callable[..., DataFrame], *arguments
) -> DataFrame:
    """Score the transactions with every model and apply ``metric``. Its extra ``arguments`` must group by model."""
    transactions_df = read_usable_transactions(spark, data_dir, spread=True)
    return score_with_models(
        transactions_df,
        ModelCatalog(spark, data_dir).in_groups(),
        lambda scored_df: metric(scored_df, *arguments),
    )


def _include_all_models(
    spark: SparkSession, data_dir: str, figures: DataFrame
) -> DataFrame:
    """Left join all models to their metrics so that each has a row even if no transactions were scored."""
    return (
        ModelCatalog(spark, data_dir)
        .models()
        .select("model_id")
        .join(figures, "model_id", "left")
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each saved model."""
    counts_df = _evaluate_models(spark, data_dir, metrics.confusion_counts, "model_id")
    return metrics.with_precision_recall_f1(
        _include_all_models(spark, data_dir, counts_df).fillna(0)
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each saved model."""
    metrics_df = _evaluate_models(spark, data_dir, metrics.ranking_quality, "model_id")
    return _include_all_models(spark, data_dir, metrics_df).fillna(
        0, ["row_count", "fraud_rows"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transactions flagged and fraud detected by the latest model at each alert threshold."""
    forest = ModelCatalog(spark, data_dir).latest()
    return metrics.sweep_thresholds(
        with_predictions(read_usable_transactions(spark, data_dir), forest)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with observed fraud rates. Class weighting makes the scores overestimate them."""
    return _evaluate_models(spark, data_dir, metrics.calibration, "model_id")


def model_decay_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's recall and missed fraud amount over 30-day periods to detect when retraining is needed."""
    return _evaluate_models(
        spark, data_dir, metrics.losses, "model_id", period_no().alias("period_no")
    )


def model_recall_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall and missed fraud amount per amount bucket, as large false negatives dominate losses.

    ``amount_from`` is the bucket's lower bound. The first bucket also includes refunds, which have negative amounts.
    """
    bucket_cases = [
        when(col("amount") >= edge, edge) for edge in reversed(_AMOUNT_EDGES)
    ]
    amount_from = coalesce(*bucket_cases, lit(0)).alias("amount_from")
    return _evaluate_models(spark, data_dir, metrics.losses, "model_id", amount_from)


def ranking_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each model's ROC AUC to distinguish real improvements from sampling noise."""
    intervals_df = _evaluate_models(
        spark, data_dir, metrics.ranking_interval, "model_id"
    )
    return _include_all_models(spark, data_dir, intervals_df).fillna(
        0, ["row_count", "fraud_rows"]
    )


def alert_cost_optimum(
    spark: SparkSession, data_dir: str, review_cost: float = _REVIEW_COST
) -> DataFrame:
    """Find the alert threshold that maximizes each model's net savings: detected fraud amount minus review costs."""
    return _evaluate_models(
        spark, data_dir, metrics.cheapest_threshold, review_cost, "model_id"
    )


def review_budget_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's fraud capture when analysts can review only a fixed fraction of transactions."""
    return _evaluate_models(
        spark, data_dir, metrics.capture_within_budgets, _REVIEW_BUDGETS_BP, "model_id"
    )


def double_scaling_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that change if a client standardizes features that the model then standardizes again."""
    forest = ModelCatalog(spark, data_dir).latest()
    transactions_df = read_usable_transactions(spark, data_dir)
    prescaled_features = fit_scaler(transactions_df, stddev_pop)
    predictions_df = transactions_df.select(
        CLASS_COLUMN,
        predicted_class(forest, fraud_score(forest)).alias("raw"),
        predicted_class(forest, fraud_score(forest, prescaled_features)).alias(
            "prescaled"
        ),
    )
    return predictions_df.groupBy(CLASS_COLUMN).agg(
        count("*").alias("row_count"),
        F.sum("raw").alias("flagged_raw"),
        F.sum("prescaled").alias("flagged_prescaled"),
        count_if(col("raw") != col("prescaled")).alias("changed_rows"),
    )
