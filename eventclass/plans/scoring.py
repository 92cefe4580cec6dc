"""Plans for parsing requests and for scoring requests and historical transactions with saved models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from eventclass.functions.features import (
    extract_feature,
    feature_vector,
    has_finite_features,
    unpack_vector,
)
from eventclass.functions.numbers import to_millionths
from eventclass.functions.times import utc_day, utc_week
from eventclass.jobs.scoring import score_logged_requests, score_transactions
from eventclass.model.calibration import fit_calibrator
from eventclass.model.catalog import ModelCatalog
from eventclass.model.forest import Forest
from eventclass.model.scoring import fraud_score, predicted_class, with_predictions
from eventclass.operators.drift import input_drift, score_drift
from eventclass.operators.quantiles import approximate_quantiles
from eventclass.operators.relational import (
    with_column_no_pushdown,
    top_n_per_key,
    create_local_df,
)
from eventclass.operators.requests import (
    filter_valid_requests,
    validate_requests,
    filter_rejected_requests,
    count_retries_by_caller,
)
from eventclass.plans.inputs import (
    read_request_log,
    read_usable_transactions,
    read_valid_requests,
)
from eventclass.runtime.workspace import new_folder
from eventclass.schema import FEATURES
from eventclass.sources.tables import read_table

_REVIEW_LIST_LENGTH = 5
_ALERT_PERCENTILES = (50, 90, 95, 99)
_CHANGED_ANSWER = "request_id bigint, old_class int, new_class int, old_score double, new_score double"


def _read_distinct_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid requests, deduplicating first because parsing does not shrink rows that keep all 30 features."""
    return filter_valid_requests(
        validate_requests(read_table(spark, data_dir, "score_requests").distinct())
    )


def _score_valid_requests(
    spark: SparkSession, data_dir: str, forest: Forest, *columns: Column | str
) -> DataFrame:
    """Return each valid request's ID, ``columns`` and score, deduplicating after projection when rows are narrow."""
    scored = with_predictions(
        read_valid_requests(spark, data_dir), forest, col("features")
    )
    return scored.select("request_id", *columns, "fraud_score").distinct()


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed columns, mapping values to feature names by position."""
    requests = _read_distinct_valid_requests(spark, data_dir)
    return requests.selectExpr(
        "request_id", "received_at", "caller", *unpack_vector("features")
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests that fail validation, with the rejection reason."""
    return filter_rejected_requests(
        validate_requests(read_request_log(spark, data_dir))
    ).distinct()


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries per caller. A request resent under a new ID is scored and counted again."""
    return count_retries_by_caller(read_table(spark, data_dir, "score_requests"))


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score logged requests with the latest model, returning a rejection status for invalid ones."""
    forest = ModelCatalog(spark, data_dir).latest()
    responses = score_logged_requests(
        read_request_log(spark, data_dir), forest, new_folder(spark, "responses")
    )
    return responses.select(
        "request_id", "status", "prediction", "predicted_class", "fraud_score"
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction whose features are all finite, using the latest model."""
    transactions = read_table(spark, data_dir, "card_txns").drop("batch_id")
    return score_transactions(
        transactions,
        ModelCatalog(spark, data_dir).latest(),
        new_folder(spark, "predictions"),
    )


def batch_smoke_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch's first transaction with all-finite features as if it were a scoring request."""
    transactions = read_table(spark, data_dir, "card_txns").filter(
        has_finite_features()
    )
    # One aggregate per feature keeps this a hash aggregate; min_by on an array would force a sort aggregate.
    first_values = [expr(f"min_by({name}, txn_id) AS {name}") for name in FEATURES]
    first_txns = transactions.groupBy("batch_id").agg(
        F.min("txn_id").alias("txn_id"), *first_values
    )
    requests = first_txns.select(
        "batch_id", "txn_id", feature_vector().alias("features")
    )
    return with_predictions(
        requests, ModelCatalog(spark, data_dir).latest(), col("features")
    ).drop("prediction")


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose predicted class differs between the latest and previous models."""
    forests = dict(zip(["new", "old"], ModelCatalog(spark, data_dir).newest(2)))
    if len(forests) < 2:
        return create_local_df(spark, [], _CHANGED_ANSWER)
    versions = ["old", "new"]
    scores = struct(
        *(
            fraud_score(forests[v], col("features")).alias(f"{v}_score")
            for v in versions
        )
    )
    classes = [
        predicted_class(forests[v], col(f"scores.{v}_score")).alias(f"{v}_class")
        for v in versions
    ]
    scored = with_column_no_pushdown(
        read_valid_requests(spark, data_dir), "scores", scores
    )
    predictions = scored.select("request_id", *classes, "scores.*")
    return predictions.filter(col("old_class") != col("new_class")).distinct()


def top_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five highest-scoring requests per UTC day for review, using the latest model."""
    forest = ModelCatalog(spark, data_dir).latest()
    day = utc_day("received_at").alias("request_day")
    scored = _score_valid_requests(
        spark, data_dir, forest, day, extract_feature("features", "amount")
    )
    order_by = [to_millionths(col("fraud_score")).desc(), "request_id"]
    top_requests = top_n_per_key(scored, ["request_day"], order_by, _REVIEW_LIST_LENGTH)
    return top_requests.select(
        "request_day",
        col("rank").alias("risk_rank"),
        "request_id",
        "amount",
        "fraud_score",
    )


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each caller's score quantiles, for setting alert thresholds that fit a review budget."""
    scored = _score_valid_requests(
        spark, data_dir, ModelCatalog(spark, data_dir).latest(), "caller"
    )
    return approximate_quantiles(
        scored, "caller", "fraud_score", 100, _ALERT_PERCENTILES
    ).select(
        "caller",
        col("cut_no").alias("quantile_pct"),
        col("row_count").alias("request_count"),
        col("value").alias("score_value"),
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each caller's feature distributions with the training data to detect drift or incorrect scaling."""
    return input_drift(
        read_usable_transactions(spark, data_dir, spread=True),
        _read_distinct_valid_requests(spark, data_dir),
    )


def score_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly score distributions with the historical baseline to detect drift before labels are available."""
    forest = ModelCatalog(spark, data_dir).latest()
    week = utc_week("received_at").alias("week_start")
    requests = _score_valid_requests(spark, data_dir, forest, week, "predicted_class")
    return score_drift(
        with_predictions(read_usable_transactions(spark, data_dir), forest),
        requests,
        "week_start",
    )


def calibrated_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each valid request's score against historical fraud rates and compute its expected loss."""
    forest = ModelCatalog(spark, data_dir).latest()
    calibrator = fit_calibrator(
        with_predictions(read_usable_transactions(spark, data_dir), forest)
    )
    calibrated = calibrator.transform(
        _score_valid_requests(
            spark, data_dir, forest, extract_feature("features", "amount")
        )
    )
    return calibrated.withColumn(
        "expected_loss", col("fraud_probability") * col("amount")
    )
