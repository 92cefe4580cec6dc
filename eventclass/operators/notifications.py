"""Derive file arrivals, training runs and object listing changes from bucket notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    unix_micros,
    when,
)

from eventclass.functions.locations import decode_key, build_s3_uri
from eventclass.functions.times import MICROS_PER_SECOND
from eventclass.settings import BucketLayout

_CREATED_EVENT_PREFIX = "ObjectCreated:"
_REMOVED_EVENT_PREFIX = "ObjectRemoved:"

ARRIVAL_SCHEMA = "bucket_name string, object_key string, event_time timestamp"


def _parse_event_records(messages: DataFrame) -> DataFrame:
    """Flatten messages into event records, dropping those with a null event time, bucket or object key."""
    records = messages.select("delivered_at", inline("records"))
    return records.dropna(subset=["event_time", "bucket_name", "object_key"])


def _get_creation_events(messages: DataFrame) -> DataFrame:
    return _parse_event_records(messages).filter(
        col("event_name").startswith(_CREATED_EVENT_PREFIX)
    )


def get_created_objects(messages: DataFrame) -> DataFrame:
    """Return the bucket, decoded key and time of each create or overwrite event. Redeliveries are not deduplicated."""
    return _get_creation_events(messages).select(
        "bucket_name", decode_key(col("object_key")).alias("object_key"), "event_time"
    )


def get_training_arrivals(
    messages: DataFrame, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Return the rows of ``get_created_objects`` that trigger a training run."""
    return get_created_objects(messages).filter(layout.is_trigger(col("object_key")))


def compute_delivery_delays(
    messages: DataFrame, late_seconds: int, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Compute first-delivery latency and the number of redelivered training file events per bucket."""
    creation_events = _get_creation_events(messages).withColumn(
        "object_key", decode_key(col("object_key"))
    )
    arrivals = (
        creation_events.filter(layout.is_trigger(col("object_key")))
        .groupBy("bucket_name", "object_key", "event_time")
        .agg(
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
        )
    )
    delay = (unix_micros("first_at") - unix_micros("event_time")) / MICROS_PER_SECOND
    return arrivals.groupBy("bucket_name").agg(
        count("*").alias("arrival_count"),
        count_if(delay > late_seconds).alias("late_count"),
        count_if(col("last_at") > col("first_at")).alias("resent_count"),
        avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def build_run_records(arrivals: DataFrame, layout: BucketLayout) -> DataFrame:
    """Build a training run record per arrival. Its ID is a hash of the arrival, so a repeated dispatch reuses it."""
    bucket = col("bucket_name")
    trigger_uri = build_s3_uri(bucket, col("object_key"))
    idempotency_key = concat_ws(" ", unix_micros("event_time"), trigger_uri)
    return arrivals.select(
        trigger_uri.alias("trigger_uri"),
        "event_time",
        lit("started").alias("status"),
        build_s3_uri(bucket, lit(layout.raw_prefix)).alias("input_uri"),
        build_s3_uri(bucket, lit(layout.processed_prefix)).alias("processed_uri"),
        build_s3_uri(bucket, lit(layout.model_prefix)).alias("model_uri"),
        sha2(idempotency_key, 256).alias("job_run_id"),
    )


def get_listing_changes(messages: DataFrame) -> DataFrame:
    """Convert each creation or removal event to an object listing row with a ``removed`` flag."""
    event_name = col("event_name")
    return (
        _parse_event_records(messages)
        .filter(
            event_name.startswith(_CREATED_EVENT_PREFIX)
            | event_name.startswith(_REMOVED_EVENT_PREFIX)
        )
        .select(
            "bucket_name",
            decode_key(col("object_key")).alias("object_key"),
            "size_bytes",
            col("event_time").alias("modified_at"),
            event_name.startswith(_REMOVED_EVENT_PREFIX).alias("removed"),
        )
    )


def reconcile_with_runs(
    messages: DataFrame, runs: DataFrame, layout: BucketLayout = BucketLayout()
) -> DataFrame:
    """Compare arrival and run counts per trigger URI. Keys stay encoded to match the URIs that runs received."""
    arrivals = (
        _get_creation_events(messages)
        .filter(layout.is_trigger(col("object_key")))
        .select(
            build_s3_uri(col("bucket_name"), col("object_key")).alias("trigger_uri"),
            "event_time",
        )
    )
    triggered_runs = runs.filter(col("trigger_uri") != "").select(
        "trigger_uri", "started_at"
    )
    arrival_count = count_distinct("event_time")
    run_count = count("started_at")
    count_diff = run_count - arrival_count
    verdict = (
        when(count_diff < 0, "missed")
        .when(count_diff > 0, "surplus")
        .otherwise("matched")
    )
    return (
        arrivals.unionByName(triggered_runs, allowMissingColumns=True)
        .groupBy("trigger_uri")
        .agg(
            arrival_count.alias("arrival_count"),
            run_count.alias("run_count"),
            verdict.alias("verdict"),
            F.min("event_time").alias("first_event_at"),
            F.min("started_at").alias("first_run_at"),
        )
    )
