"""Explainability reports for saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventclass.model import explanation
from eventclass.model.catalog import ModelCatalog
from eventclass.model.scoring import fraud_score, predicted_class
from eventclass.operators.relational import with_column_no_pushdown
from eventclass.plans.inputs import read_usable_transactions, read_valid_requests
from eventclass.settings import TrainingSettings
from eventclass.sources.tables import read_table

_FOREST_SIZES = (1, 5, 10, 20, 50, 100)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each saved model: its stages, trees, nodes and depth."""
    catalog = ModelCatalog(spark, data_dir)
    return explanation.describe_models(catalog.models(), catalog.trees())


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for each saved forest from the weighted decrease in Gini impurity."""
    return explanation.gini_importance(ModelCatalog(spark, data_dir).trees())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the latest model's error on historical transactions when each feature is permuted."""
    forest = ModelCatalog(spark, data_dir).latest()
    row_estimate = read_table(spark, data_dir, "card_txns").count()
    transactions_df = read_usable_transactions(spark, data_dir)
    return explanation.compute_permutation_importance(
        transactions_df, forest, TrainingSettings().seed, row_estimate
    )


def explain_flagged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature score contributions for each request flagged by the latest model."""
    forest = ModelCatalog(spark, data_dir).latest()
    scored_df = with_column_no_pushdown(
        read_valid_requests(spark, data_dir),
        "fraud_score",
        fraud_score(forest, col("features")),
    )
    flagged_df = scored_df.filter(predicted_class(forest, col("fraud_score")) == 1)
    contributions_df = explanation.explain_scores(
        flagged_df.select("request_id", "features", "fraud_score").distinct(), forest
    )
    return contributions_df.select(
        "request_id",
        "feature",
        "feature_value",
        "contribution",
        "base_score",
        "fraud_score",
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the latest model's predictions converge as trees are added, to assess whether fewer would suffice."""
    forest = ModelCatalog(spark, data_dir).latest()
    return explanation.evaluate_forest_sizes(
        read_usable_transactions(spark, data_dir), forest, _FOREST_SIZES
    )
