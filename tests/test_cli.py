import json

import pytest

from eventclass.cli import main, get_plans
from eventclass.sinks.tables import read_append_table
from tests.support import builders as make
from tests.support.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(*args, **options):
    return main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_trains_evaluates_and_serves_model(spark, tmp_path, capsys):
    input_path = make.write_file(
        tmp_path / "raw/a.csv", make.make_csv_file_lines(make.make_labelled_rows(200))
    )
    model_dir = tmp_path / "models"
    assert (
        _run_cli(
            "train",
            input=input_path,
            processed=tmp_path / "sets",
            model=model_dir,
            trees=8,
            max_depth=3,
        )
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert report["loaded_rows"] == 200
    assert _run_cli("versions", model=model_dir) == 0
    assert capsys.readouterr().out.startswith("training-")

    assert _run_cli("evaluate", input=tmp_path / "sets/test", model=model_dir) == 0
    metrics = json.loads(capsys.readouterr().out)
    assert metrics["row_count"] == report["test_rows"] and metrics["roc_auc"] > 0.9
    assert (
        _run_cli(
            "score-table",
            input=tmp_path / "sets/test",
            model=model_dir,
            output=tmp_path / "scored",
        )
        == 0
    )
    flagged_df = spark.read.parquet(str(tmp_path / "scored")).filter(
        "predicted_class = 1"
    )
    assert flagged_df.count() == metrics["true_pos"] + metrics["false_pos"]

    bodies = [
        make.make_request_body(make.make_feature_vector(0.0)),
        make.make_request_body(make.make_feature_vector(2.5)),
        make.make_request_body([1]),
    ]
    make.append_parquet_file(
        tmp_path,
        "score_requests",
        [
            (request_id, make.timestamp_at(0), None, body)
            for request_id, body in enumerate(bodies)
        ],
    )
    requests_path = tmp_path / "score_requests.parquet"
    assert (
        _run_cli(
            "score",
            requests=requests_path,
            model=model_dir,
            output=tmp_path / "answers",
        )
        == 0
    )
    responses_df = spark.read.parquet(str(tmp_path / "answers")).select(
        "request_id", "status", "predicted_class"
    )
    assert_rows(responses_df, [(0, "ok", 0), (1, "ok", 1), (2, "wrong_length", None)])
    assert (
        _run_cli(
            "serve", requests=requests_path, model=model_dir, state=tmp_path / "state"
        )
        == 0
    )
    predictions_df = read_append_table(spark, str(tmp_path / "state/predictions"))
    assert_rows(
        predictions_df.select("request_id", "predicted_class"), [(0, 0), (1, 1)]
    )


def test_validates_raw_files_and_quarantines_invalid_lines(spark, tmp_path):
    make.write_file(
        tmp_path / "bucket/raw/a.csv",
        [make.HEADER, make.make_csv_line(0), "cut", make.make_csv_line(1)],
    )
    make.write_file(tmp_path / "bucket/raw/b.csv", ["other,header"])
    make.write_file(tmp_path / "bucket/processed/c.csv", ["not", "raw"])
    assert (
        _run_cli(
            "validate-files", landing=tmp_path / "bucket", output=tmp_path / "checks"
        )
        == 0
    )
    files_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "checks" / name))
        for name in ("files", "quarantine")
    )
    expected = [("raw/a.csv", "trainable", "ok"), ("raw/b.csv", "no_rows", "different")]
    assert_rows(files_df.select("object_key", "verdict", "header"), expected)
    assert_rows(
        quarantine_df.select("object_key", "line_no", "reason"),
        [("raw/a.csv", 3, "too_few_fields")],
    )


def test_ingests_only_files_listed_in_notifications(spark, tmp_path):
    for name in ("announced", "unannounced"):
        make.write_file(
            tmp_path / f"bucket/raw/{name}.csv", [make.HEADER, make.make_csv_line()]
        )
    make.append_parquet_file(
        tmp_path,
        "bucket_events",
        make.make_bucket_event_rows(
            [make.make_created_event(0, "raw/announced.csv")] * 2
        ),
    )
    source_args = ("--notified-by", str(tmp_path / "bucket_events.parquet"), "b")
    assert (
        _run_cli(
            "ingest",
            *source_args,
            landing=tmp_path / "bucket",
            state=tmp_path / "state",
        )
        == 0
    )
    assert_rows(
        read_append_table(spark, str(tmp_path / "state/rows")).select("object_key"),
        [("raw/announced.csv",)],
    )


def test_reports_missing_model_without_traceback(tmp_path, capsys):
    assert (
        _run_cli(
            "score",
            requests=tmp_path,
            model=tmp_path / "nothing",
            output=tmp_path / "answers",
        )
        == 1
    )
    assert "No saved model was found" in capsys.readouterr().err


def test_writes_report_to_output_path(spark, tmp_path, odd_dir):
    assert (
        _run_cli("report", "class_counts", data=odd_dir, output=tmp_path / "report")
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")),
        get_plans()["class_counts"](spark, odd_dir),
    )


def test_report_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        _run_cli("report", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_plans())
