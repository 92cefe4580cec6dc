import collections
import random

from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from eventclass.operators.relational import (
    broadcast_if_small,
    shuffle_deterministically,
    top_n_per_key,
    max_row_per_key,
    create_local_df,
    join_lookup,
    running_totals,
)
from tests.support.comparison import assert_rows, get_physical_plan, collect_rows


def _session_without_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_running_totals_accumulate_across_slices(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(-30, 30), rng.randrange(5))
        for _ in range(200)
    ]
    sliced_df = create_local_df(spark, rows, "key string, at int, size int").withColumn(
        "slice", floor(col("at") / 7)
    )
    expected = {
        (key, at, sum(size for k, t, size in rows if k == key and t <= at))
        for key, at, _ in rows
    }
    assert_rows(
        running_totals(sliced_df, ["key"], "at", {"total": "size"}).select(
            "key", "at", "total"
        ),
        expected,
    )


def test_max_row_per_key_treats_null_as_smallest(spark):
    df = create_local_df(
        spark,
        [(1, None, "z"), (1, -5, "a"), (None, None, "b")],
        "key int, at int, value string",
    )
    assert_rows(max_row_per_key(df, ["key"], ["at"]), [(1, -5, "a"), (None, None, "b")])


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_table_is_broadcast_only_within_row_limit(spark):
    session = _session_without_auto_broadcast(spark)
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = session.range(100).join(
            broadcast_if_small(session.range(10), max_rows), "id"
        )
        assert joined_df.count() == 10
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) is is_broadcast


def test_join_lookup_uses_skew_join_for_hot_key(spark):
    session = _session_without_auto_broadcast(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(60_000).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert collections.Counter(count for *_, count in collect_rows(joined_df)) == {
        54_000: 54_000,
        1: 6000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


def test_shuffle_is_independent_of_input_partitioning_and_distributes_duplicates(spark):
    df = spark.range(3000).select(greatest("id", lit(1500)).alias("value"))
    first_result, second_result = (
        collect_rows(
            shuffle_deterministically(input_df, 4, 42).withColumn(
                "partition", spark_partition_id()
            )
        )
        for input_df in (df.coalesce(1), df.repartition(7))
    )
    assert first_result == second_result
    assert sorted(value for value, _ in first_result) == [
        max(i, 1500) for i in range(3000)
    ]
    assert (
        max(collections.Counter(partition for _, partition in first_result).values())
        < 1000
    )
