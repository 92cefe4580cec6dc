import random

from eventclass.settings import BucketLayout
from eventclass.sources.tables import stream_table
from eventclass.streaming.notifications import (
    BurstTracker,
    ListingMirror,
    RunDispatcher,
)
from tests.support import brute_force
from tests.support.builders import (
    timestamp_at,
    make_created_event,
    append_parquet_file,
    make_bucket_event_rows,
    make_removed_event,
    table,
)
from tests.support.comparison import assert_rows


def _make_job(spark, data_dir, job_type, *options):
    return job_type(
        stream_table(spark, str(data_dir), "bucket_events"),
        str(data_dir / "state"),
        *options,
    )


def test_dispatcher_ignores_duplicate_event_but_starts_run_for_overwritten_file(
    spark, tmp_path, stop_after_writing
):
    layout = BucketLayout("in/", "sets/", "model/")
    first_batch = [
        make_created_event(0, "in/a+b.csv"),
        make_created_event(0, "raw/a.csv"),
        make_created_event(0, "in/a.txt"),
        make_removed_event(1, "in/c.csv"),
    ]
    append_parquet_file(tmp_path, "bucket_events", make_bucket_event_rows(first_batch))
    stop_after_writing(_make_job(spark, tmp_path, RunDispatcher, layout))
    append_parquet_file(
        tmp_path,
        "bucket_events",
        make_bucket_event_rows(
            [
                make_created_event(0, "in/a%20b.csv"),
                make_created_event(-9, "in/a+b.csv"),
            ]
        ),
    )

    runs_df = _make_job(spark, tmp_path, RunDispatcher, layout).drain().result()
    common_fields = ("started", "s3://b/in/", "s3://b/sets/", "s3://b/model/")
    assert_rows(
        runs_df.drop("job_run_id"),
        [
            ("s3://b/in/a b.csv", timestamp_at(minute), *common_fields)
            for minute in (0, -9)
        ],
    )
    assert runs_df.select("job_run_id").distinct().count() == 2


def test_late_create_event_does_not_restore_deleted_object(
    spark, tmp_path, stop_after_writing
):
    append_parquet_file(
        tmp_path,
        "bucket_events",
        make_bucket_event_rows(
            [
                make_removed_event(5, "gone"),
                make_removed_event(5, "restored"),
                make_created_event(5, "tie"),
            ]
        ),
    )
    mirror = _make_job(spark, tmp_path, ListingMirror)
    mirror.load(
        table(
            spark,
            "store_objects",
            [("b", key, 7, timestamp_at(0)) for key in ("gone", "listed+")],
        )
    )
    stop_after_writing(mirror)
    append_parquet_file(
        tmp_path,
        "bucket_events",
        make_bucket_event_rows(
            [
                make_created_event(4, "gone"),
                make_created_event(6, "restored"),
                make_removed_event(5, "tie"),
            ]
        ),
    )
    expected = [
        ("b", "listed+", 7, timestamp_at(0)),
        ("b", "restored", 1, timestamp_at(6)),
    ]
    assert_rows(_make_job(spark, tmp_path, ListingMirror).drain().result(), expected)


def test_bursts_are_independent_of_event_order_and_batching(
    spark, tmp_path, stop_after_writing
):
    rng = random.Random(0)
    records = [
        make_created_event(
            rng.randrange(0, 6000, 20), f"raw/{rng.randrange(4)}.csv", rng.choice("aab")
        )
        for _ in range(240)
    ]
    last_batch = [record for record in records[140:] if record[1] > timestamp_at(3000)]
    append_parquet_file(tmp_path, "bucket_events", make_bucket_event_rows(records[:80]))
    _make_job(spark, tmp_path, BurstTracker).drain()
    append_parquet_file(
        tmp_path, "bucket_events", make_bucket_event_rows(records[60:160])
    )
    stop_after_writing(_make_job(spark, tmp_path, BurstTracker))
    append_parquet_file(tmp_path, "bucket_events", make_bucket_event_rows(last_batch))
    expected = brute_force.expected_bursts(
        (bucket, key, event_time)
        for _, event_time, bucket, key, _ in records[:160] + last_batch
    )
    assert_rows(_make_job(spark, tmp_path, BurstTracker).drain().result(), expected)
