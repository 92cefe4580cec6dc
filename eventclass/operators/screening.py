"""Univariate feature screening for fraud detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventclass.functions.features import feature_name
from eventclass.operators.quantiles import exact_quantiles
from eventclass.operators.relational import top_n_per_key
from eventclass.operators.row_validation import unpivot_features
from eventclass.schema import CLASS_COLUMN

_GAIN_DECIMALS = 9


def _weighted_gini_impurity(
    fraud_fraction: Column, non_fraud_fraction: Column
) -> Column:
    """Return a node's Gini impurity times its weight fraction, given its fractions of two equally weighted classes."""
    return fraud_fraction * non_fraud_fraction / (fraud_fraction + non_fraud_fraction)


def find_best_splits(df: DataFrame, num_bins: int) -> DataFrame:
    """Find each feature's split with the highest class-weighted Gini gain, using ``num_bins`` equal-frequency bins."""
    candidates_df = exact_quantiles(
        unpivot_features(df, CLASS_COLUMN), num_bins, range(1, num_bins)
    ).filter(
        (col("left_rows") < col("row_count"))
        & col("fraud_rows").between(1, col("row_count") - 1)
    )
    fraud_cdf = col("left_frauds") / col("fraud_rows")
    non_fraud_cdf = (col("left_rows") - col("left_frauds")) / (
        col("row_count") - col("fraud_rows")
    )
    gains_df = candidates_df.withColumn(
        "gain",
        0.5
        - _weighted_gini_impurity(fraud_cdf, non_fraud_cdf)
        - _weighted_gini_impurity(1 - fraud_cdf, 1 - non_fraud_cdf),
    )
    best_splits_df = top_n_per_key(
        gains_df, ["feature_no"], [F.round("gain", _GAIN_DECIMALS).desc(), "value"], 1
    )
    feature = feature_name(col("feature_no")).alias("feature")
    return best_splits_df.select(
        feature, col("value").alias("threshold"), "gain", "left_rows", "left_frauds"
    )
