import math
from eventclass.operators.relational import create_local_df
from eventclass.operators.requests import validate_requests, filter_rejected_requests
from eventclass.operators.row_validation import cast_to_double, get_rejected_rows
from tests.support.builders import (
    HEADER,
    timestamp_at,
    make_request_body,
    make_csv_line,
    make_csv_line_rows,
    table,
    make_feature_vector,
)
from tests.support.comparison import assert_rows
from tests.support.odd_tables import REQUEST_BODIES


def _make_csv_lines_df(spark, lines):
    return table(
        spark, "csv_lines", make_csv_line_rows(1, [HEADER, *lines])
    ).repartition(1)


def test_validate_requests_derives_status_from_body(spark):
    requests_df = table(
        spark,
        "score_requests",
        [(i, timestamp_at(0), None, body) for i, body in enumerate(REQUEST_BODIES)],
    )
    assert_rows(
        validate_requests(requests_df.repartition(1)).select("body", "status"),
        REQUEST_BODIES.items(),
    )


def test_rejected_request_reports_feature_count(spark):
    requests_df = table(
        spark,
        "score_requests",
        [
            (1, timestamp_at(0), "web", make_request_body([1] * 31)),
            (2, timestamp_at(0), None, "{"),
        ],
    )
    expected = [
        (1, "web", "wrong_length", 31, "Expected 30 features, got 31"),
        (2, None, "bad_body", None, None),
    ]
    assert_rows(filter_rejected_requests(validate_requests(requests_df)), expected)


def test_rejected_row_reports_first_error_and_all_invalid_features(spark):
    rows = [
        (1, 1, *make_feature_vector(v1=math.inf, v2=math.nan, amount=None), None),
        (2, 1, *make_feature_vector(v2=-math.inf), 7),
        (3, 1, *make_feature_vector(), 7),
        (4, 1, *make_feature_vector(1.7e308), 0),
    ]
    expected = [
        (1, "null_feature", ["v1", "v2", "amount"]),
        (2, "infinite_feature", ["v2"]),
        (3, "unknown_class", []),
    ]
    assert_rows(
        get_rejected_rows(table(spark, "card_txns", rows)).select(
            "txn_id", "reason", "bad_features"
        ),
        expected,
    )


def test_cast_to_double_handles_special_column_names_and_mixed_types(spark):
    schema = "id string, `a.b` string, `c``d` int, e string"
    df = create_local_df(spark, [("x", " 1 ", 2, "3"), ("y", "?", None, " ")], schema)
    expected = [("x", 1.0, 2.0, 3.0, []), ("y", None, None, None, ["a.b"])]
    assert_rows(cast_to_double(df, ["a.b", "c`d", "e"]), expected)
    assert_rows(
        cast_to_double(df, ["c`d"]),
        [("x", " 1 ", 2.0, "3", []), ("y", "?", None, " ", [])],
    )
