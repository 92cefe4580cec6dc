import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, spark_partition_id, unix_seconds

from eventclass.operators.notifications import ARRIVAL_SCHEMA
from eventclass.operators.pacing import (
    _find_successors,
    throttle_arrivals,
    sessionize_arrivals,
)
from eventclass.operators.relational import create_local_df
from tests.support import brute_force
from tests.support.builders import timestamp_at
from tests.support.comparison import assert_rows


@pytest.fixture(scope="module")
def arrivals():
    """Return arrivals for buckets with sustained, bursty, clock-aligned and sparse traffic, including duplicates."""
    rng = random.Random(0)
    minutes_by_bucket = {
        "busy": [rng.uniform(0, 40_000) for _ in range(6000)],
        "flooded": [rng.uniform(0, 200) for _ in range(3000)],
        "punctual": [rng.randrange(0, 9000, 30) for _ in range(500)],
        "idle": [rng.uniform(-40_000_000, 500_000) for _ in range(40)],
        "once": [0],
    }
    rows = [
        (bucket, rng.choice("abé😀\uffee"), timestamp_at(minute))
        for bucket, minutes in minutes_by_bucket.items()
        for minute in minutes
    ]
    return rows + rng.sample(rows, 500)


def test_throttling_matches_sequential_replay(spark, arrivals):
    assert_rows(
        throttle_arrivals(create_local_df(spark, arrivals, ARRIVAL_SCHEMA)),
        brute_force.expected_admissions(arrivals),
    )


def test_sessionization_matches_sequential_replay(spark, arrivals):
    assert_rows(
        sessionize_arrivals(create_local_df(spark, arrivals, ARRIVAL_SCHEMA)),
        brute_force.expected_bursts(arrivals),
    )


def test_throttling_hot_bucket_avoids_partition_skew(spark):
    timestamps_df = spark.range(1_000_000).selectExpr(
        "'b' AS bucket_name", "id * 80000 AS at"
    )
    arrivals_df = timestamps_df.selectExpr(
        "bucket_name", "'key' AS object_key", "timestamp_micros(at) AS event_time"
    )
    grouped_by_slot = throttle_arrivals(arrivals_df).groupBy(
        unix_seconds("slot_started_at")
    )
    expected = [(3600 * hour, 45_000 if hour < 22 else 10_000, 1) for hour in range(23)]
    assert_rows(grouped_by_slot.agg(count("*"), count_if("admitted")), expected)
    partition_counts_df = (
        _find_successors(timestamps_df, 3600 * 10**6)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 400_000
