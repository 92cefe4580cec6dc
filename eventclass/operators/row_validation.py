"""Data quality checks for transactions already loaded into a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    expr,
    forall,
    isnan,
    isnull,
    posexplode,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from eventclass.functions.features import (
    feature_name,
    feature_vector,
    is_trainable,
    filter_names_by_flags,
    quoted,
    unpack_vector,
)
from eventclass.functions.numbers import is_finite, strip, texts_to_doubles
from eventclass.operators.relational import with_column_no_pushdown
from eventclass.schema import CLASS_COLUMN


def unpivot_features(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot features to long format: one row per input row and feature, with ``feature_no`` and ``value``.

    Aggregating in long format generates one small loop, whereas 30 separate columns would generate more code than
    the JVM compiles. The extra rows are partially aggregated within the task that produces them.
    """
    vectors_df = df.select(*id_cols, feature_vector().alias("vector"))
    return vectors_df.select(
        *vectors_df.columns[:-1], posexplode("vector").alias("feature_no", "value")
    )


def cast_to_double(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the feature columns to double without raising on invalid values.

    An unparsable value becomes null and its column is listed in ``failed_features``. Blanks become null, unreported.
    """
    text_cols = [
        name
        for name in features
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    raw_values = expr(
        f"array({', '.join(f'string({quoted(name)})' for name in text_cols)})"
    ).cast("array<string>")
    failure_flags = zip_with(
        raw_values, "numbers", lambda raw, parsed: parsed.isNull() & (strip(raw) != "")
    )
    failed_features = when(
        exists("numbers", isnull), filter_names_by_flags(failure_flags, text_cols)
    ).otherwise(array())
    cast_exprs = {
        name: f"double({quoted(name)}) AS {quoted(name)}" for name in features
    }
    cast_exprs.update(zip(text_cols, unpack_vector("numbers", text_cols), strict=True))
    return (
        with_column_no_pushdown(df, "numbers", texts_to_doubles(raw_values))
        .withColumn("failed_features", failed_features.cast("array<string>"))
        .selectExpr(
            *(cast_exprs.get(name, quoted(name)) for name in df.columns),
            "failed_features",
        )
    )


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that would abort training, with the first matching ``reason`` and all their ``bad_features``."""
    vector = feature_vector()
    reason = (
        when(exists(vector, lambda value: value.isNull()), "null_feature")
        .when(exists(vector, lambda value: isnan(value)), "nan_feature")
        .when(~forall(vector, is_finite), "infinite_feature")
        .when(col(CLASS_COLUMN).isNull(), "null_class")
        .otherwise("unknown_class")
    )
    bad_features = filter_names_by_flags(
        transform(vector, lambda value: ~is_finite(value))
    )
    return df.filter(~is_trainable()).withColumns(
        {"reason": reason, "bad_features": bad_features}
    )


def profile_feature_quality(df: DataFrame, group_col: str) -> DataFrame:
    """Count null, NaN and infinite values per group and feature, and compute the range of the finite values."""
    value = col("value")
    # Adding zero normalizes -0.0 to 0.0.
    finite_value = when(is_finite(value), value + 0.0)
    profile_df = (
        unpivot_features(df, group_col)
        .groupBy(group_col, "feature_no")
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(F.abs(value) == float("inf")).alias("infinite_count"),
            count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    is_constant = (col("finite_count") > 1) & (col("min_value") == col("max_value"))
    feature = feature_name(col("feature_no")).alias("feature")
    return profile_df.select(
        group_col, feature, *profile_df.columns[2:], is_constant.alias("is_constant")
    )
