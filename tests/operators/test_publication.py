from eventclass.operators.inventory import (
    audit_model_folders,
    get_model_folders,
    find_prefix_collisions,
)
from eventclass.operators.publication import publish_with_overwrite
from tests.support.builders import timestamp_at, table
from tests.support.comparison import assert_rows


def _make_runs_df(spark, *model_uris):
    return table(
        spark,
        "job_runs",
        [
            (run_id, "job", timestamp_at(run_id), "", "", uri, None)
            for run_id, uri in enumerate(model_uris, 1)
        ],
    )


def _objects(spark, keys):
    return table(
        spark, "store_objects", [("b", key, 1, timestamp_at(0)) for key in keys]
    )


def test_overwrite_clears_only_target_folders_of_runs_with_staged_files(spark):
    objects_df = _objects(spark, ["latest/old", "latest_old/kept", "other/kept"])
    runs_df = _make_runs_df(
        spark, "s3://b/latest/sub", "s3://b/latest", "s3://b/other", "s3://b/"
    )
    files_df = table(
        spark,
        "staged_files",
        [(1, "first", 1), (2, "a\\b", 3), (2, "a/b", 2), (4, "refused", 1)],
    )
    expected = [
        ("b", "latest/a/b", 3, 2),
        ("b", "latest_old/kept", 1, None),
        ("b", "other/kept", 1, None),
    ]
    assert_rows(publish_with_overwrite(objects_df, runs_df, files_df), expected)


def test_detects_prefix_collisions_with_sibling_folders(spark):
    runs_df = _make_runs_df(spark, "s3://b/m_", "S3://b/m_/")
    objects_df = _objects(spark, ["m_/a", "m_old/a", "mx/a"])
    assert_rows(
        find_prefix_collisions(runs_df, objects_df), [("b", "m_", "m_old/a", 1, 2)]
    )


def test_only_complete_model_folder_passes_audit(spark):
    required_paths = [
        "metadata/p",
        *(f"stages/{stage}/metadata/p" for stage in range(5)),
        *(f"stages/{stage}/data/p" for stage in range(3)),
    ]
    folders = {
        "ok": required_paths,
        "stale": [*required_paths, "stages/5/p"],
        "incomplete": required_paths[:-1],
        "missing": ["stages/"],
    }
    objects_df = _objects(
        spark, [f"{name}/{path}" for name, paths in folders.items() for path in paths]
    )
    audit_df = audit_model_folders(
        get_model_folders(
            _make_runs_df(spark, *(f"s3://b/{name}" for name in folders))
        ),
        objects_df,
    )
    assert_rows(
        audit_df.select("prefix", "verdict"), [(name, name) for name in folders]
    )
