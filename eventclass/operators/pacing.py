"""Sessionization and throttling for files that arrive faster than training runs finish.

Both process each bucket's arrivals in time order. To avoid skewing a hot bucket onto one task, they process time
slices in parallel and pass only one summary row per slice through the bucket-wide window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from eventclass.functions.times import HOUR, MICROS_PER_SECOND, interval_no
from eventclass.operators.relational import join_lookup
from eventclass.runtime.workspace import materialize, scratch_tables

# Maximum duration of a training run.
RUN_LIMIT_SECONDS = HOUR

_SLICES_PER_HOLD = 60


def sessionize_arrivals(
    arrivals: DataFrame, gap_seconds: int = RUN_LIMIT_SECONDS
) -> DataFrame:
    """Return one row per bucket and session, in which consecutive arrivals are at most ``gap_seconds`` apart.

    Arrivals within one interval of ``gap_seconds`` always share a session, so only the first and last event times of
    each interval are compared. Duplicate arrivals count once.
    """
    binned = arrivals.distinct().withColumn(
        "interval_no", interval_no("event_time", gap_seconds)
    )
    interval_window = Window.partitionBy("bucket_name").orderBy("interval_no")
    gap_micros = unix_micros("earliest") - unix_micros(
        lag("latest").over(interval_window)
    )
    intervals = (
        binned.groupBy("bucket_name", "interval_no")
        .agg(F.min("event_time").alias("earliest"), F.max("event_time").alias("latest"))
        .withColumn(
            "opens", coalesce(gap_micros > gap_seconds * MICROS_PER_SECOND, lit(True))
        )
        .withColumn(
            "first_at", F.max(when(col("opens"), col("earliest"))).over(interval_window)
        )
        .select("bucket_name", "interval_no", "first_at")
    )
    return (
        join_lookup(binned, intervals, ["bucket_name", "interval_no"])
        .groupBy("bucket_name", "first_at")
        .agg(
            F.max("event_time").alias("last_at"),
            count("*").alias("arrival_count"),
            count_distinct("object_key").alias("file_count"),
        )
    )


def _find_successors(timestamps: DataFrame, hold_micros: int) -> DataFrame:
    """Find the ``successor`` of each timestamp ``at``: the first in its bucket at least ``hold_micros`` later, if any.

    This is a forward as-of lookup using a probe row at ``at + hold_micros``. A window over each time slice finds the
    first timestamp at or after each probe. Unmatched probes fall back to the first timestamp in any later slice.
    """
    slice_cols = ["bucket_name", "slice"]
    events = timestamps.selectExpr(
        "bucket_name", "at AS time", "at AS instant", "NULL AS sender"
    )
    probes = timestamps.selectExpr("bucket_name", f"at + {hold_micros}", "NULL", "at")
    timeline = events.union(probes).withColumn(
        "slice", floor(col("time") / (hold_micros / _SLICES_PER_HOLD))
    )
    later_slices_window = (
        Window.partitionBy("bucket_name")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_per_slice = timeline.groupBy(*slice_cols).agg(F.min("instant").alias("first"))
    next_after_slice = first_per_slice.select(
        *slice_cols, F.min("first").over(later_slices_window).alias("beyond")
    )
    next_in_slice = F.min("instant").over(
        Window.partitionBy(*slice_cols).orderBy(desc("time"))
    )
    successors = timeline.join(next_after_slice, slice_cols).withColumn(
        "successor", coalesce(next_in_slice, "beyond")
    )
    return successors.selectExpr("bucket_name", "sender AS at", "successor").dropna()


def _find_session_starts(timestamps: DataFrame, hold_micros: int) -> DataFrame:
    """Find timestamps with no predecessor less than ``hold_micros`` earlier. The slot is always free for these."""
    intervals = timestamps.groupBy("bucket_name", floor(col("at") / hold_micros)).agg(
        F.min("at").alias("at"), F.max("at").alias("latest")
    )
    gap_micros = col("at") - lag("latest").over(
        Window.partitionBy("bucket_name").orderBy("at")
    )
    return (
        intervals.withColumn("pause", gap_micros)
        .filter(f"pause IS NULL OR pause >= {hold_micros}")
        .select("bucket_name", "at")
    )


def _find_admitted_timestamps(timestamps: DataFrame, hold_micros: int) -> DataFrame:
    """Traverse the successor chain from each session start up to the next, using pointer doubling."""
    key_cols = ["bucket_name", "at"]
    with scratch_tables(timestamps.sparkSession, "admission") as checkpoint:
        timestamps = checkpoint(timestamps)
        admitted = checkpoint(_find_session_starts(timestamps, hold_micros))
        session_starts = admitted.selectExpr("bucket_name", "at AS successor")
        edges = checkpoint(
            join_lookup(
                _find_successors(timestamps, hold_micros),
                session_starts,
                ["bucket_name", "successor"],
                "left_anti",
            )
        )
        while not (
            newly_admitted := checkpoint(
                admitted.join(edges, key_cols).selectExpr(
                    "bucket_name", "successor AS at"
                )
            )
        ).isEmpty():
            admitted = admitted.union(newly_admitted)
            next_edges = edges.selectExpr(
                "bucket_name", "at AS successor", "successor AS further"
            )
            edges = checkpoint(
                join_lookup(edges, next_edges, ["bucket_name", "successor"]).selectExpr(
                    *key_cols, "further AS successor"
                )
            )
        return materialize(admitted, "admitted")


def throttle_arrivals(
    arrivals: DataFrame, hold_seconds: int = RUN_LIMIT_SECONDS
) -> DataFrame:
    """Decide which distinct arrivals start a run, given that a run holds its bucket's only slot for ``hold_seconds``.

    An arrival is ``admitted`` if the slot is free, with ties broken by the lowest object key. Rejected arrivals do not
    reserve the slot. ``slot_started_at`` is the event time of the admitted arrival holding the slot at that moment.

    Each decision depends on earlier ones only through the last admitted arrival, so admitted arrivals form chains that
    are traversed with iterative joins. A day of continuous arrivals takes five iterations, regardless of volume.
    """
    hold_micros = hold_seconds * MICROS_PER_SECOND
    timestamps = arrivals.groupBy(
        "bucket_name", unix_micros("event_time").alias("at")
    ).agg(F.min("object_key").alias("first_key"))
    slots = _find_admitted_timestamps(timestamps.drop("first_key"), hold_micros).join(
        timestamps, ["bucket_name", "at"]
    )
    # Binned range join: a slot spans at most two intervals, so each arrival joins to at most two slots.
    start_interval = floor(col("at") / hold_micros)
    event_micros = unix_micros("event_time")
    binned_slots = slots.withColumn(
        "interval_no", explode(array(start_interval, start_interval + 1))
    )
    binned_arrivals = arrivals.distinct().withColumn(
        "interval_no", floor(event_micros / hold_micros)
    )
    is_admitted = (event_micros == col("at")) & (col("object_key") == col("first_key"))
    return (
        join_lookup(binned_arrivals, binned_slots, ["bucket_name", "interval_no"])
        .filter(event_micros.between(col("at"), col("at") + hold_micros - 1))
        .select(
            *arrivals.columns,
            is_admitted.alias("admitted"),
            timestamp_micros("at").alias("slot_started_at"),
        )
    )
