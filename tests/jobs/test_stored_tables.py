"""Tests that job-maintained tables reach the same state regardless of reruns or input order."""

from eventclass.jobs.additive_listing import UpsertListing
from eventclass.jobs.model_distribution import write_manifest
from eventclass.jobs.version_registry import VersionRegistry
from eventclass.jobs.version_retention import VersionedListing
from eventclass.operators.publication import PUBLICATION_SCHEMA
from eventclass.operators.relational import create_local_df
from tests.support.builders import (
    COMPLETE_MODEL_FILES,
    timestamp_at,
    make_csv_line,
    append_parquet_file,
    table,
)
from tests.support.comparison import assert_rows


def _make_run_row(run_id, model_uri="s3://b/m"):
    return (run_id, "job", timestamp_at(run_id), "", "", model_uri, None)


def test_failure_before_pointer_update_keeps_previous_version_live(spark, tmp_path):
    def make_publications_df(*run_ids):
        return create_local_df(
            spark,
            [(run_id, "b", "m", timestamp_at(run_id)) for run_id in run_ids],
            PUBLICATION_SCHEMA,
        )

    registry = VersionRegistry(spark, str(tmp_path))
    registry.register(make_publications_df(1))
    registry.record(make_publications_df(2))
    assert_rows(registry.history(), [(1, "b", "m", 1, timestamp_at(1), None, True)])

    registry.register(make_publications_df(1, 2))
    assert_rows(
        registry.history(),
        [
            (1, "b", "m", 1, timestamp_at(1), timestamp_at(2), False),
            (2, "b", "m", 2, timestamp_at(2), None, True),
        ],
    )


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    files = table(
        spark, "staged_files", [(1, "shared", 9), (1, "first", 1), (2, "shared", 2)]
    )
    listing = UpsertListing(spark, str(tmp_path))
    listing.load(
        table(
            spark,
            "store_objects",
            [
                ("b", "m/old", 5, timestamp_at(99)),
                ("b", "m_old/x", 5, timestamp_at(99)),
            ],
        )
    )
    for label, run_id in (("a", 2), ("b", 1), ("b", 1), ("c", 1)):
        listing.upsert(table(spark, "job_runs", [_make_run_row(run_id)]), files, label)
    upserted_rows = [("m/shared", 2, 2, False), ("m/first", 1, 1, True)]
    existing_rows = [("m/old", 5, None, True), ("m_old/x", 5, None, False)]
    assert_rows(listing.read().drop("bucket_name"), upserted_rows + existing_rows)


def test_locations_without_objects_are_reported(spark, tmp_path):
    runs = table(
        spark,
        "job_runs",
        [_make_run_row(1, "s3://b/models/m"), _make_run_row(2, "s3://b/empty")],
    )
    keys = ("models/m//a/b", "empty/", "empty_old/x")
    objects = table(
        spark, "store_objects", [("b", key, 1, timestamp_at(0)) for key in keys]
    )
    manifest, not_found = write_manifest(runs, objects, str(tmp_path))
    assert_rows(manifest, [("b", "models/m", "models/m//a/b", "a/b", "m/a/b", 1)])
    assert_rows(not_found, [("b", "empty")])


def test_retention_counts_complete_versions_per_location_and_is_idempotent(
    spark, tmp_path
):
    runs = table(
        spark,
        "job_runs",
        [
            *map(_make_run_row, range(1, 6)),
            _make_run_row(6, "s3://b/m/nested"),
            _make_run_row(7, "s3://b/m_old"),
        ],
    )
    complete_files = [
        (run_id, path, 1) for run_id in (1, 3, 5, 6, 7) for path in COMPLETE_MODEL_FILES
    ]
    files = table(
        spark,
        "staged_files",
        [
            *complete_files,
            (2, "x", 9),
            *((4, path, 0) for path in COMPLETE_MODEL_FILES),
        ],
    )
    listing = VersionedListing(spark, str(tmp_path))
    for _ in range(2):
        listing.retire(runs, files, keep_versions=2)
        assert_rows(listing.retired(), [(1, "b", "m", 5, 6, 6), (2, "b", "m", 5, 1, 9)])
        assert_rows(listing.files().select(files.columns), files.filter("run_id > 2"))
