"""Preprocessing steps between transaction validation and model fitting, each exposed as a DataFrame for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventclass.functions.features import (
    feature_columns,
    feature_name,
    feature_vector,
    has_finite_features,
)
from eventclass.operators.quantiles import approximate_quantiles
from eventclass.operators.row_validation import unpivot_features
from eventclass.operators.scaling import (
    compute_feature_moments,
    fit_scaler,
    preprocess_per_group,
)
from eventclass.operators.screening import find_best_splits
from eventclass.operators.splitting import with_side
from eventclass.operators.weighting import (
    compute_class_frequencies,
    with_labels,
    with_weights,
)
from eventclass.plans.inputs import read_usable_transactions
from eventclass.schema import CLASS_COLUMN
from eventclass.settings import TrainingSettings
from eventclass.sources.tables import read_with_inferred_schema, read_table

_DEFAULTS = TrainingSettings()


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance: row count and inverse frequency per class, including null and unknown classes."""
    return compute_class_frequencies(read_table(spark, data_dir, "card_txns"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each transaction by its inverse class frequency. Fails if class 0 or 1 is absent."""
    return (
        read_table(spark, data_dir, "card_txns")
        .select("txn_id", CLASS_COLUMN)
        .transform(with_weights)
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = _DEFAULTS.test_fraction,
    seed: int = _DEFAULTS.seed,
) -> DataFrame:
    """Deterministically assign each usable transaction to the train or test split."""
    split_df = with_side(
        read_usable_transactions(spark, data_dir), ["txn_id"], test_fraction, seed
    )
    return split_df.select("txn_id", "batch_id", CLASS_COLUMN, "side")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all columns except the class and IDs into a vector, keeping rows where every feature is finite."""
    transactions = read_with_inferred_schema(spark, data_dir, "card_txns")
    features = feature_columns(transactions.columns, ["txn_id", "batch_id"])
    return transactions.filter(has_finite_features(features)).select(
        "txn_id", feature_vector(features).alias("features")
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics: each feature's mean and sample standard deviation over the usable transactions."""
    moments = compute_feature_moments(read_usable_transactions(spark, data_dir))
    return moments.select(
        feature_name(col("feature_no")).alias("feature"), *moments.columns
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the features of every usable transaction."""
    transactions = read_usable_transactions(spark, data_dir)
    return transactions.select(
        "txn_id", CLASS_COLUMN, fit_scaler(transactions).alias("scaled_features")
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's class as a label index, ordered by descending class frequency."""
    return with_labels(read_table(spark, data_dir, "card_txns")).select(
        "txn_id", CLASS_COLUMN, "label"
    )


def prepare_each_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, label and scale each batch independently, as a single-file training run would."""
    prepared = preprocess_per_group(
        read_usable_transactions(spark, data_dir), "batch_id"
    )
    return prepared.select(
        "txn_id", "batch_id", CLASS_COLUMN, "weight", "label", "scaled_features"
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold with the highest class-weighted Gini gain for each feature."""
    return find_best_splits(
        read_usable_transactions(spark, data_dir, spread=True), _DEFAULTS.max_bins
    )


def feature_bin_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges per feature, the candidate split thresholds for tree training."""
    num_bins = _DEFAULTS.max_bins
    feature_values = unpivot_features(
        read_usable_transactions(spark, data_dir, spread=True)
    )
    return approximate_quantiles(
        feature_values, "feature_no", "value", num_bins, range(1, num_bins)
    ).select(
        feature_name(col("feature_no")).alias("feature"),
        col("cut_no").alias("edge_no"),
        "row_count",
        col("value").alias("edge_value"),
    )
