"""Streaming jobs that consume bucket notifications, which may be duplicated, late or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
)

from eventclass.operators.notifications import (
    ARRIVAL_SCHEMA,
    get_training_arrivals,
    get_listing_changes,
    build_run_records,
    get_created_objects,
)
from eventclass.operators.pacing import RUN_LIMIT_SECONDS, sessionize_arrivals
from eventclass.operators.relational import max_row_per_key, join_lookup
from eventclass.runtime.storage import join_uri
from eventclass.schema import TABLE_SCHEMAS
from eventclass.settings import BucketLayout
from eventclass.sinks.tables import AppendTable, KeyedTable
from eventclass.sources.landing import LandingFolder, upload_id_from
from eventclass.streaming.job import StreamJob, deduplicate_stream

_RUN_SCHEMA = (
    "trigger_uri string, event_time timestamp, status string, input_uri string, processed_uri string, "
    "model_uri string, job_run_id string"
)
_BURST_SCHEMA = (
    "bucket_name string, first_at timestamp, last_at timestamp, arrival_count bigint, file_count bigint, "
    "absorbed boolean"
)


class NotificationLandingZone(LandingFolder):
    """A landing zone for the bucket at ``uri`` that discovers uploads from notifications instead of listings.

    An overwritten file counts as a new upload; a redelivered notification does not. File contents are taken at read
    time, and the modification time shows whether they come from a later upload than the one in the notification.
    """

    def __init__(self, messages_df: DataFrame, bucket_name: str, uri: str):
        super().__init__(messages_df.sparkSession, uri)
        self._written = get_created_objects(messages_df).filter(
            col("bucket_name") == bucket_name
        )

    def upload_stream(self, journal_uri: str) -> DataFrame:
        dedup_keys = ["object_key", "event_time"]
        uploads_df = deduplicate_stream(self._written, dedup_keys)
        return uploads_df.select(
            upload_id_from(*dedup_keys),
            "object_key",
            col("event_time").alias("uploaded_at"),
        )

    def announce(self, journal_uri: str) -> None:
        """Do nothing. Notifications already record the uploads, so no journal is needed."""


class RunDispatcher(StreamJob):
    """Appends one training-run record per new or overwritten raw file, ignoring redelivered notifications."""

    def __init__(
        self, messages_df: DataFrame, uri: str, layout: BucketLayout = BucketLayout()
    ):
        arrivals_df = get_training_arrivals(messages_df, layout)
        runs_df = build_run_records(
            deduplicate_stream(arrivals_df, arrivals_df.columns), layout
        )
        super().__init__(
            runs_df,
            uri,
            AppendTable(messages_df.sparkSession, join_uri(uri, "runs"), _RUN_SCHEMA),
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.append(batch_df, label)


class ListingMirror(StreamJob):
    """Keeps an object listing in sync with bucket notifications.

    The latest event per key is kept, with ties going to deletes and then to the larger size. Deletes are stored as
    tombstones and filtered out on read, so an older create event that arrives late cannot restore the object.
    """

    _KEYS = ("bucket_name", "object_key")
    _PRECEDENCE = ("modified_at", "removed", "size_bytes")

    def __init__(self, messages_df: DataFrame, uri: str):
        schema = f"{TABLE_SCHEMAS['store_objects']}, removed boolean"
        table = KeyedTable(
            messages_df.sparkSession,
            join_uri(uri, "listing"),
            schema,
            self._KEYS,
            self._PRECEDENCE,
        )
        super().__init__(get_listing_changes(messages_df), uri, table)

    def load(self, listing_df: DataFrame) -> None:
        """Bootstrap the table from a full listing, treating each object as a create event. Later calls are no-ops."""
        self.table.upsert(
            listing_df.withColumn("removed", lit(False)), "initial-listing"
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(
            max_row_per_key(batch_df, self._KEYS, self._PRECEDENCE), label
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(~col("removed")).drop("removed")


def _get_earliest_start(bounds_df: DataFrame) -> Column:
    return timestamp_micros(
        lit(bounds_df.agg(F.min(unix_micros("since"))).first()[0]).cast("bigint")
    )


class BurstTracker(StreamJob):
    """Sessionizes each bucket's file arrivals into bursts, with one retraining request per burst.

    Spark's session windows are unsuitable: they need a watermark, which drops late records, and cannot count distinct
    keys. Instead, arrivals are stored in a table, and each micro-batch re-sessionizes a bucket's arrivals from the
    start of the earliest burst it can affect. When a late record merges two bursts, the later one is marked as
    ``absorbed``. Both tables are filtered on a literal timestamp, so predicate pushdown skips older data.
    """

    _KEYS = ["bucket_name", "first_at"]

    def __init__(
        self, messages_df: DataFrame, uri: str, gap_seconds: int = RUN_LIMIT_SECONDS
    ):
        spark = messages_df.sparkSession
        table = KeyedTable(spark, join_uri(uri, "bursts"), _BURST_SCHEMA, self._KEYS)
        super().__init__(get_training_arrivals(messages_df), uri, table)
        self._arrivals = AppendTable(spark, join_uri(uri, "arrivals"), ARRIVAL_SCHEMA)
        self._gap_seconds = gap_seconds

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self._arrivals.append(batch_df, label)
        batch_starts_df = (
            self._arrivals.increment(label)
            .groupBy("bucket_name")
            .agg(F.min("event_time").alias("since"))
        )
        gap = make_dt_interval(secs=lit(self._gap_seconds))
        active_bursts_df = self.table.read(
            col("last_at") >= _get_earliest_start(batch_starts_df) - gap
        ).filter(~col("absorbed"))
        reopened_df = join_lookup(
            active_bursts_df, batch_starts_df, ["bucket_name"]
        ).filter(col("last_at") >= col("since") - gap)
        bounds_df = (
            batch_starts_df.union(reopened_df.select(self._KEYS))
            .groupBy("bucket_name")
            .agg(F.min("since").alias("since"))
        )
        recent_df = self._arrivals.read().filter(
            col("event_time") >= _get_earliest_start(bounds_df)
        )
        affected_df = (
            join_lookup(recent_df, bounds_df, ["bucket_name"])
            .filter(col("event_time") >= col("since"))
            .drop("since")
        )
        previous_bursts_df = reopened_df.select(
            *self._KEYS, col("last_at").alias("ended_at")
        )
        bursts_df = sessionize_arrivals(affected_df, self._gap_seconds).join(
            previous_bursts_df, self._KEYS, "full"
        )
        # An absorbed burst keeps its end time, so any time filter that matches the burst also matches its tombstone.
        column_updates = {
            "absorbed": col("last_at").isNull(),
            "last_at": coalesce("last_at", "ended_at"),
        }
        self.table.upsert(bursts_df.withColumns(column_updates).drop("ended_at"), label)

    def result(self) -> DataFrame:
        return self.table.read().filter(~col("absorbed")).drop("absorbed")
