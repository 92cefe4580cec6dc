"""Approximate and exact quantiles of many columns at once, without a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    get,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    raise_error,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from eventclass.operators.relational import running_totals
from eventclass.schema import CLASS_COLUMN

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16_384
# Three times that rank error, a margin that is never reached in practice.
_MARGIN = 0.0006
_SLICES_PER_BRACKET = 1024
_MERGING_TASKS = 1024


def _estimates(column: str, shares: Sequence[float]) -> Column:
    """Return an aggregate that merges KLL sketches and estimates the quantile at each probability in ``shares``."""
    ranks = lit([min(max(share, 0.0), 1.0) for share in shares])
    return kll_sketch_get_quantile_double(
        kll_merge_agg_double(column, _SKETCH_SIZE), ranks
    )


def _aggregate_sketches(
    df: DataFrame, key: str, column: str, shares: Sequence[float], **total_aggs: Column
) -> DataFrame:
    """Compute ``total_aggs`` per key, along with the quantile ``_estimates`` of a column as ``value``.

    Per-partition sketches are merged in two stages, so that no single task has to merge all sketches for a key.
    """
    salted = df.withColumn("merger", spark_partition_id() % _MERGING_TASKS)
    partial_sketches = salted.groupBy(key, "merger").agg(
        kll_sketch_agg_double(column, _SKETCH_SIZE).alias("sketch"),
        *(expr.alias(name) for name, expr in total_aggs.items()),
    )
    quantiles = _estimates("sketch", shares)
    return partial_sketches.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in total_aggs), quantiles.alias("value")
    )


def approximate_quantiles(
    df: DataFrame, key: str, column: str, num_bins: int, cuts: Sequence[int]
) -> DataFrame:
    """Return ``row_count`` and the approximate ``cut_no / num_bins`` quantile as ``value``, per key and cut.

    The sketch is randomized, so if a key has more rows than it holds, results may vary within its error bound.
    """
    estimates = _aggregate_sketches(
        df, key, column, [cut / num_bins for cut in cuts], row_count=count("*")
    )
    cut_values = arrays_zip(lit(list(cuts)).alias("cut_no"), "value")
    return estimates.select(key, "row_count", inline(cut_values))


def _estimate_quantile_bounds(
    df: DataFrame, num_bins: int, cuts: Sequence[int], slots: int
) -> DataFrame:
    """Return one row per feature with its counts and the ``bounds`` bracketing each cut, padded with infinity.

    The rows are collected to the driver once, because recomputing the sketches could give different bounds.
    """
    shares = [cut / num_bins + margin for cut in cuts for margin in (-_MARGIN, _MARGIN)]
    padding = array_repeat(lit(float("inf")), slots - len(shares))
    estimates = _aggregate_sketches(
        df,
        "feature_no",
        "value",
        shares,
        row_count=count("*"),
        fraud_rows=F.sum(CLASS_COLUMN),
    )
    brackets = estimates.withColumn("bounds", concat("value", padding)).drop("value")
    return broadcast(
        df.sparkSession.createDataFrame(brackets.toArrow(), brackets.schema)
    )


def _histogram(df: DataFrame, brackets: DataFrame, slots: int) -> DataFrame:
    """Count each distinct value within a bracket, bounds included. Values between two brackets share one null bin."""
    indexed = df.join(brackets.select("feature_no", "bounds"), "feature_no").withColumn(
        "below", lit(0)
    )
    step = slots // 2
    while step:
        indexed = indexed.withColumn(
            "below",
            F.expr(f"if(bounds[below + {step - 1}] < value, below + {step}, below)"),
        )
        step //= 2
    is_in_bracket = col("below").bitwiseAND(1) == 1
    lower = get("bounds", col("below") - 1)
    upper = get("bounds", "below")
    # Halve before subtracting to avoid the overflow that ``width_bucket`` hits on very large values.
    relative_position = when(
        is_in_bracket, try_divide(col("value") / 2 - lower / 2, upper / 2 - lower / 2)
    )
    slice_no = col("below") * (_SLICES_PER_BRACKET + 1) + floor(
        zeroifnull(relative_position) * _SLICES_PER_BRACKET
    )
    bin_value = when(is_in_bracket | (col("value") == upper), col("value") + 0.0)
    return indexed.groupBy(
        "feature_no", slice_no.alias("slice"), bin_value.alias("value")
    ).agg(count("*").alias("rows_here"), F.sum(CLASS_COLUMN).alias("frauds_here"))


def exact_quantiles(df: DataFrame, num_bins: int, cuts: Sequence[int]) -> DataFrame:
    """Return the ``value`` at rank ``ceil(cut_no * n / num_bins)`` per feature and ``cut_no`` in ascending ``cuts``.

    ``df`` has ``feature_no``, ``value`` and the class column. ``left_rows`` and ``left_frauds`` count the rows at or
    below the quantile; ``row_count`` and ``fraud_rows`` are the feature's totals.

    A sketch brackets each quantile. A second pass computes exact counts but keeps distinct values only inside the
    brackets, so about one value in 800 is shuffled per cut. If a quantile falls outside its bracket, the query fails
    rather than returning a wrong result.
    """
    slots = 1 << (2 * len(cuts)).bit_length()
    brackets = _estimate_quantile_bounds(df, num_bins, cuts, slots)
    total_cols = {"left_rows": "rows_here", "left_frauds": "frauds_here"}
    cumulative = running_totals(
        _histogram(df, brackets, slots), ["feature_no"], "value", total_cols
    )
    first_cut = F.expr(f"(left_rows - rows_here) * {num_bins} div row_count + 1")
    last_cut = F.expr(f"left_rows * {num_bins} div row_count")
    value = coalesce(
        "value",
        raise_error(
            "A quantile lay outside its estimated bracket; run the query again"
        ),
    )
    return (
        cumulative.join(brackets.drop("bounds"), "feature_no")
        .withColumn(
            "cut_no",
            explode(when(first_cut <= last_cut, sequence(first_cut, last_cut))),
        )
        .filter(col("cut_no").isin(*cuts))
        .select(
            "feature_no",
            "cut_no",
            value.alias("value"),
            "left_rows",
            "left_frauds",
            "row_count",
            "fraud_rows",
        )
    )
