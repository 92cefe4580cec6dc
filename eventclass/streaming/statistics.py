"""Running statistics per 30-day period over a stream of labelled transactions.

State is only a few values per period, so no watermark is needed and late rows always count toward their own period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
)

from eventclass.functions.features import feature_name, is_trainable
from eventclass.functions.times import period_no
from eventclass.operators.scaling import compute_feature_moments
from eventclass.runtime.storage import join_uri
from eventclass.schema import CLASS_COLUMN
from eventclass.sinks.tables import KeyedTable
from eventclass.streaming.job import StreamJob

_WEIGHTS_SCHEMA = f"period_no bigint, {CLASS_COLUMN} int, row_count bigint, period_rows bigint, weight double"
_MOMENTS_SCHEMA = (
    "period_no bigint, feature_no int, row_count bigint, mean double, std double"
)


def _filter_usable_with_period(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.filter(is_trainable()).withColumn("period_no", period_no())


class ClassWeightTracker(StreamJob):
    """Maintains class counts and inverse-frequency weights per period."""

    output_mode = "update"

    def __init__(self, transactions_df: DataFrame, uri: str):
        # Both classes share one state row, so a new row of either class updates both weights.
        class_counts = array(
            count_if(col(CLASS_COLUMN) == 0), count_if(col(CLASS_COLUMN) == 1)
        )
        weights_df = (
            _filter_usable_with_period(transactions_df)
            .groupBy("period_no")
            .agg(class_counts.alias("counts"), count("*").alias("period_rows"))
            .select(
                "period_no",
                posexplode("counts").alias(CLASS_COLUMN, "row_count"),
                "period_rows",
            )
            .filter(col("row_count") > 0)
            .withColumn("weight", col("period_rows") / col("row_count"))
        )
        table = KeyedTable(
            transactions_df.sparkSession,
            join_uri(uri, "weights"),
            _WEIGHTS_SCHEMA,
            ["period_no", CLASS_COLUMN],
        )
        super().__init__(weights_df, uri, table)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)


class MomentTracker(StreamJob):
    """Maintains the mean and sample standard deviation of each feature per period."""

    output_mode = "update"

    def __init__(self, transactions_df: DataFrame, uri: str):
        table = KeyedTable(
            transactions_df.sparkSession,
            join_uri(uri, "moments"),
            _MOMENTS_SCHEMA,
            ["period_no", "feature_no"],
        )
        super().__init__(
            compute_feature_moments(
                _filter_usable_with_period(transactions_df), "period_no"
            ),
            uri,
            table,
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, label)

    def drift_from(self, means: Sequence[float], stds: Sequence[float]) -> DataFrame:
        """Return feature drift from a model's scaler, normalized by ``stds``. Drift is null where that value is 0."""
        feature_no = col("feature_no")
        scaler_mean = lit(list(means))[feature_no]
        scaler_std = lit(list(stds))[feature_no]
        return self.result().select(
            "period_no",
            feature_name(feature_no).alias("feature"),
            "row_count",
            "mean",
            "std",
            try_divide(col("mean") - scaler_mean, scaler_std).alias("mean_shift"),
            try_divide("std", scaler_std).alias("std_ratio"),
        )
