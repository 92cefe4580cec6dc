"""Test plans on small inputs against hand-computed results."""

import datetime
import math

import pytest
from eventclass.plans import explanation, ingestion, stores
from tests.support import builders as make
from tests.support.builders import (
    timestamp_at,
    make_request_body,
    append_parquet_file,
    make_leaf,
    make_feature_vector,
)
from tests.support.comparison import assert_rows

MARCH_1 = datetime.date(2025, 3, 1)
MARCH_3 = datetime.date(2025, 3, 3)


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    """Write the tables for a single-bucket deployment and return the data directory.

    Runs 1 and 3 save complete models, and runs 2 and 4 save incomplete ones. Run 5 has no staged files, and run 6 has
    an empty model URI.
    """
    data_dir = tmp_path_factory.mktemp("deployment")
    trigger_uris = {
        1: "s3://b/raw/a.csv",
        2: "s3://b/raw/a.csv",
        3: "",
        4: None,
        5: "s3://b/raw/gone.csv",
        6: "/a.csv",
    }
    runs = [
        (
            run_id,
            "job",
            timestamp_at(10 * run_id),
            "s3://b/raw/",
            "",
            "s3://b/m/" * (run_id < 6),
            uri,
        )
        for run_id, uri in trigger_uris.items()
    ]
    append_parquet_file(data_dir, "job_runs", runs)
    files = [
        (run_id, path, 2) for run_id in (1, 3) for path in make.COMPLETE_MODEL_FILES
    ]
    append_parquet_file(
        data_dir,
        "staged_files",
        [*files, (2, "a\\b", 1), (2, "a/b", 4), (4, "_SUCCESS", 0), (6, "x", 7)],
    )
    objects = [
        ("raw/", 0, 0),
        ("raw/a.csv", 5, 1),
        ("raw/b.csv", 6, 35),
        ("raw_old/c.csv", 7, 0),
    ]
    append_parquet_file(
        data_dir,
        "store_objects",
        [("b", key, size, timestamp_at(minute)) for key, size, minute in objects],
    )
    deliveries = [
        (2, 1, "raw/a.csv"),
        (9, 1, "raw/a.csv"),
        (171, 50, "raw/late.csv"),
        (9, 1, "other.csv"),
    ]
    events = [
        (i, timestamp_at(delivery_minute), [make.make_created_event(event_minute, key)])
        for i, (delivery_minute, event_minute, key) in enumerate(deliveries)
    ]
    return append_parquet_file(data_dir, "bucket_events", events)


def population_stability_index(baseline_counts, request_counts):
    proportions = [
        [(count + 0.5) / (sum(counts) + 5) for count in counts]
        for counts in (baseline_counts, request_counts)
    ]
    return sum((q - p) * math.log(q / p) for p, q in zip(*proportions, strict=True))


def test_inferred_types(spark, tmp_path):
    lines = make.make_csv_line_rows(
        1, ["﻿a,B,c,d", "1,1,1,", "-2,NaN,x,", "too,short", " "]
    )
    expected = [(1, "a", "bigint", 0, 2, 0, 0), (2, "B", "double", 0, 1, 1, 0)]
    expected += [(3, "c", "string", 0, 1, 0, 1), (4, "d", "string", 2, 0, 0, 0)]
    assert_rows(
        ingestion.csv_infer_types(
            spark, append_parquet_file(tmp_path, "csv_lines", lines)
        ).drop("upload_id"),
        expected,
    )


def test_feature_importance(spark, tmp_path):
    # The weighted Gini impurity is 4 at the root, 0 and 8/3 at its children, and 0 at the deepest leaves.
    tree = [
        (1, 0.0, 1, 2, 4.0, 4.0),
        make_leaf(2.0, 0.0),
        (2, 0.0, 3, 4, 2.0, 4.0),
        make_leaf(2.0, 0.0),
        make_leaf(0.0, 4.0),
    ]
    data_dir = append_parquet_file(
        tmp_path,
        "forest_trees",
        [(1, 0, tree), (1, 1, make.make_stump("v1")), (1, 2, [make_leaf(1.0, 1.0)])],
    )
    importance_df = explanation.forest_feature_importance(spark, data_dir).filter(
        "importance > 0"
    )
    assert_rows(importance_df, [(1, "v1", 2, (1 / 3 + 1) / 2), (1, "v2", 1, 2 / 3 / 2)])


def test_folder_report(spark, deployment):
    raw_keys = ["raw/", "raw/a.csv", "raw/b.csv"]
    expected = [
        ("", 4, 18, [*raw_keys, "raw_old/c.csv"]),
        ("raw/", 3, 11, raw_keys),
        ("raw_old/", 1, 7, ["raw_old/c.csv"]),
    ]
    assert_rows(
        stores.store_folder_report(spark, deployment).drop("bucket_name"), expected
    )


def test_publish_report(spark, deployment):
    expected = [
        (2, "published", 2, 5, ["m/a/b"], [4]),
        (5, "no_files", 0, 0, [], []),
        (6, "bad_uri", 1, 7, [], []),
    ]
    assert_rows(
        stores.publish_report(spark, deployment).filter("run_id IN (2, 5, 6)"), expected
    )


def test_input_resolution(spark, deployment):
    expected = [
        (1, "trigger", "found", 1, 5),
        (2, "trigger", "found", 1, 5),
        (3, "folder", "found", 1, 5),
    ]
    expected += [
        (4, "folder", "found", 2, 11),
        (5, "trigger", "not_found", 0, 0),
        (6, "trigger", "bad_uri", 0, 0),
    ]
    assert_rows(
        stores.run_input_resolution(spark, deployment).drop("input_used"), expected
    )


def test_freshness(spark, deployment):
    assert_rows(
        stores.model_freshness(spark, deployment),
        [("b", 4, timestamp_at(40), 1, timestamp_at(50))],
    )


def test_reconciliation(spark, deployment):
    expected = [
        ("s3://b/raw/a.csv", 1, 2, "surplus", timestamp_at(1), timestamp_at(10)),
        ("s3://b/raw/late.csv", 1, 0, "missed", timestamp_at(50), None),
        ("s3://b/raw/gone.csv", 0, 1, "surplus", None, timestamp_at(50)),
        ("/a.csv", 0, 1, "surplus", None, timestamp_at(60)),
    ]
    assert_rows(stores.trigger_run_reconciliation(spark, deployment), expected)


def test_delivery_delays(spark, deployment):
    assert_rows(
        stores.trigger_delivery_delays(spark, deployment),
        [("b", 2, 1, 1, 61 * 60.0, 121 * 60.0)],
    )


def test_latest_complete_version_is_retained_when_successor_is_incomplete(
    spark, deployment
):
    expected = [
        (1, True, 3, 0, 6, 12),
        (2, False, 3, 0, 2, 5),
        (3, True, None, 6, 0, 0),
        (4, False, None, 1, 0, 0),
    ]
    assert_rows(
        stores.retire_model_versions(spark, deployment).drop("bucket_name", "prefix"),
        expected,
    )
