"""Standard scaling with DataFrame operations: fit means and standard deviations, then apply them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    stddev_samp,
    struct,
    when,
    zip_with,
)

from eventclass.functions.features import feature_vector
from eventclass.operators.row_validation import unpivot_features
from eventclass.runtime.workspace import materialize
from eventclass.schema import CLASS_COLUMN, FEATURES

StddevFunction = Callable[[str], Column]


def _moment_aggs(deviation: StddevFunction) -> list[Column]:
    # Merging partial aggregates can give a constant column a tiny nonzero variance, which scaling would amplify.
    std = when(F.min("value") == F.max("value"), 0.0).otherwise(deviation("value"))
    return [count("*").alias("row_count"), avg("value").alias("mean"), std.alias("std")]


def compute_feature_moments(
    df: DataFrame, *group_cols: str, deviation: StddevFunction = stddev_samp
) -> DataFrame:
    """Compute ``row_count``, ``mean`` and ``std`` per group and ``feature_no``. Constant features get std exactly 0."""
    return (
        unpivot_features(df, *group_cols)
        .groupBy(*group_cols, "feature_no")
        .agg(*_moment_aggs(deviation))
    )


def fit_scaler(df: DataFrame, deviation: StddevFunction = stddev_samp) -> Column:
    """Eagerly fit a scaler on ``df`` and return the scaled feature vector expression, with statistics as literals."""
    feature_stats = sorted(
        compute_feature_moments(df, deviation=deviation)
        .select("feature_no", "mean", "std")
        .collect()
    )
    scaled_exprs = [
        (
            f"({FEATURES[feature_no]} - double('{mean!r}')) / double('{std!r}')"
            if std
            else "0D"
        )
        for feature_no, mean, std in feature_stats
    ]
    return expr(f"array({', '.join(scaled_exprs)})").cast("array<double>")


def _fit_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return one row of class counts and scaler statistics for each group that has both classes."""
    moments_df = (
        unpivot_features(df, group_col, CLASS_COLUMN)
        .groupBy(group_col, "feature_no")
        .agg(F.sum(CLASS_COLUMN).alias("fraud_rows"), *_moment_aggs(stddev_samp))
    )
    return (
        moments_df.filter(col("fraud_rows").between(1, col("row_count") - 1))
        .groupBy(group_col, "row_count", "fraud_rows")
        .agg(sort_array(collect_list(struct("feature_no", "mean", "std"))).alias("fit"))
        .select(
            group_col,
            "row_count",
            "fraud_rows",
            col("fit.mean").alias("means"),
            col("fit.std").alias("stds"),
        )
    )


def preprocess_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``weight``, ``label`` and ``scaled_features``, fitted independently for each group.

    Groups missing a class are dropped. The statistics are aggregated and materialized before being joined back, so they
    are broadcast if their actual size allows; otherwise adaptive query execution splits skewed groups across tasks.
    """
    group_stats_df = materialize(_fit_per_group(df, group_col), "group-fits")
    fraud_count = col("fraud_rows")
    row_count = col("row_count")
    majority_class = (fraud_count * 2 > row_count).cast("int")
    centered = zip_with(feature_vector(), "means", lambda value, mean: value - mean)
    scaled = zip_with(
        centered, "stds", lambda value, std: when(std > 0, value / std).otherwise(0.0)
    )
    return df.join(group_stats_df, group_col).select(
        *df.columns,
        (
            row_count
            / when(col(CLASS_COLUMN) == 1, fraud_count).otherwise(
                row_count - fraud_count
            )
        ).alias("weight"),
        (col(CLASS_COLUMN) != majority_class).cast("double").alias("label"),
        scaled.alias("scaled_features"),
    )
