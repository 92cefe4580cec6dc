"""General-purpose DataFrame operators that are robust to key skew."""

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    grouping,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventclass.functions.features import quoted

_BUCKETS_PER_PARTITION = 16


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, as a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching them by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It does not do so through a generator.
    """
    return df.select("*", explode(array(expression)).alias(name))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly collect ``df`` and add a broadcast hint if it has at most ``max_rows`` rows; else return it unchanged."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to an aggregate with few rows per key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small, and otherwise splits the skewed partitions
    of ``df``. Skew join optimization requires a dedicated shuffle on both sides, so the keys are packed into a
    struct, which keeps the join from reusing the aggregate's partitioning.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("lookup_key", join_key).drop(*keys)
    return (
        df.withColumn("lookup_key", join_key)
        .join(keyed_lookup_df, "lookup_key", how)
        .drop("lookup_key")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, with nulls lowest. Partially aggregates before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return max_df.select(*keys, "winner.*").select(df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``rank`` column.

    Spark applies the limit within each task before the shuffle, so no single task has to gather a whole large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, totals: Mapping[str, str]
) -> DataFrame:
    """Compute cumulative sums, with one row per key and ``order_by`` value. For each ``name: column`` in ``totals``,
    ``column`` holds the sum at that value and ``name`` holds the inclusive running total.

    ``df`` must have a non-null ``slice`` column that is non-decreasing in ``order_by``. To avoid skew, no window spans
    all rows of a key: the first runs within each slice and, separately, over the key's per-slice subtotals; the second
    offsets each slice by the total of the preceding slices.
    """
    slice_keys = [*keys, "slice"]
    is_subtotal = col("is_subtotal")
    sums_df = df.groupingSets(
        [[*slice_keys, order_by], slice_keys], *slice_keys, order_by
    ).agg(
        (grouping(order_by) == 1).alias("is_subtotal"),
        *(F.sum(column).alias(column) for column in totals.values()),
    )
    running_window = Window.partitionBy(*keys, "peers").orderBy("slice", order_by)
    partial_df = sums_df.withColumn(
        "peers", when(~is_subtotal, col("slice"))
    ).withColumns(
        {name: F.sum(column).over(running_window) for name, column in totals.items()}
    )

    def get_slice_offset(name: str) -> Column:
        return F.max(when(is_subtotal, col(name) - col(totals[name]))).over(
            Window.partitionBy(*slice_keys)
        )

    totals_df = partial_df.withColumns(
        {name: col(name) + get_slice_offset(name) for name in totals}
    )
    return totals_df.where(~is_subtotal).drop("is_subtotal", "slice", "peers")


def shuffle_deterministically(
    df: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Shuffle rows into a pseudo-random order that depends only on their content and the seed.

    Hashing alone would place all duplicates of a row together. Instead, duplicates are counted, assigned round-robin
    to buckets that are partitioned independently, and expanded back into rows after repartitioning.
    """
    columns = [quoted(name) for name in df.columns]
    hash_args = f"{seed}L, {', '.join(columns)}"
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(1L, least(copies, {num_buckets}L))) AS hand"
        )
        .repartition(num_partitions, expr(f"xxhash64({hash_args}, hand)"))
        .selectExpr("*", f"explode(sequence(hand, copies, {num_buckets}L)) AS copy_no")
        .sortWithinPartitions(expr(f"xxhash64(copy_no, {hash_args})"))
        .selectExpr(*columns)
    )
