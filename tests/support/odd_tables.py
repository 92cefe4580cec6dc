"""Test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from pathlib import Path

from eventclass.schema import CLASS_COLUMN, CSV_HEADER, FEATURES
from tests.support import builders as make
from tests.support.builders import (
    HEADER,
    timestamp_at,
    make_request_body,
    make_created_event,
    make_csv_line,
    make_removed_event,
    make_feature_vector,
)

CATALOG_SCHEMA = ", ".join(
    ["row_id bigint", *(f"{name} string" for name in FEATURES), f"{CLASS_COLUMN} int"]
)

# Maps each line to its expected rejection reason, or None if it is valid for training.
CSV_LINES = {
    make_csv_line(): None,
    make_csv_line(1, v1="-.5", v2="7.", v3="+1.2E-3"): None,
    make_csv_line('"1"', v1=' "2" ', v2="\t3 ") + "\r": None,
    make_csv_line("+01"): None,
    make_csv_line(v1="--4"): "bad_feature",
    make_csv_line('"0"', v1="--4"): "bad_feature",
    make_csv_line(v1="1d"): "bad_feature",
    make_csv_line(v1="0x1p3"): "bad_feature",
    make_csv_line(v1="Infinity"): "bad_feature",
    make_csv_line(v1="1 2"): "bad_feature",
    make_csv_line(v1='" 1"'): "bad_feature",
    make_csv_line(v1='"1,5"'): "bad_feature",
    make_csv_line(v1="٣"): "bad_feature",
    make_csv_line(v1="."): "bad_feature",
    HEADER: "bad_feature",
    make_csv_line("0.0"): "bad_class",
    make_csv_line("yes", v1=""): "bad_class",
    make_csv_line(2**31): "bad_class",
    make_csv_line(v1="", v2="NaN"): "null_feature",
    make_csv_line(v1='""'): "null_feature",
    make_csv_line(v1="NaN"): "nonfinite_feature",
    make_csv_line("", v1="-Inf"): "nonfinite_feature",
    make_csv_line(v1="1e999"): "nonfinite_feature",
    make_csv_line(""): "null_class",
    make_csv_line(2): "unknown_class",
    make_csv_line() + ",9": "too_many_fields",
    make_csv_line() + ",": "too_many_fields",
    ",".join(["1"] * 30_000): "too_many_fields",
    make_csv_line()[:-2]: "too_few_fields",
    make_csv_line(v1='"1'): "too_few_fields",
    make_csv_line().replace(",", ";"): "too_few_fields",
}

_THIRTY_FEATURES = ", ".join(["1"] * 30)

# Maps each request body to its expected status.
REQUEST_BODIES = {
    make_request_body(make_feature_vector(2.0)): "ok",
    None: "bad_body",
    make_request_body(map(str, make_feature_vector(-0.5))): "ok",
    f' {{ "id": {{"features": 1}}, "features" :\n[{_THIRTY_FEATURES}] }} ': "ok",
    f'{{"features": "none", "features": [{_THIRTY_FEATURES}]}}': "ok",
    f'{{"features": [{_THIRTY_FEATURES}E+2]}}': "ok",
    f'{{"features": [{_THIRTY_FEATURES}], "features": [1]}}': "wrong_length",
    make_request_body([]): "wrong_length",
    make_request_body([1] * 29): "wrong_length",
    make_request_body([1] * 3000): "wrong_length",
    "": "bad_body",
    "null": "bad_body",
    f"[{_THIRTY_FEATURES}]": "bad_body",
    f'[{{"features": [{_THIRTY_FEATURES}]}}]': "bad_body",
    f'{{"Features": [{_THIRTY_FEATURES}]}}': "bad_body",
    f"{{'features': [{_THIRTY_FEATURES}]}}": "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}]': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}]}} more': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}]}}, {{}}': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES},]}}': "bad_body",
    f'{{"features": [0{_THIRTY_FEATURES}]}}': "bad_body",
    f'{{"features": [+{_THIRTY_FEATURES}]}}': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}.]}}': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES} 1]}}': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}e999]}}': "bad_body",
    f'{{"features": [{_THIRTY_FEATURES}], "features": null}}': "bad_body",
    f'{{"features": "[{_THIRTY_FEATURES}]"}}': "bad_body",
    make_request_body(make_feature_vector(v3=None)): "bad_body",
    make_request_body(make_feature_vector(v3=math.nan)): "bad_body",
    make_request_body(make_feature_vector(v3="NaN")): "bad_body",
    make_request_body(make_feature_vector(v3="1d")): "bad_body",
    make_request_body(make_feature_vector(v3=True)): "bad_body",
    make_request_body(make_feature_vector(v3=[1])): "bad_body",
    make_request_body(["x"]): "bad_body",
}

_KEYS = (
    *(
        "raw/",
        "raw/a.csv",
        "raw//a.csv",
        "raw/a.csv/inner",
        "raw/é +%.csv",
        "raw/😀",
        "raw/\uffee",
        "top",
        "/lead",
    ),
    *(
        "m",
        "m/",
        "m//x",
        "m_old/metadata/part-0",
        "M/x",
        "m%/x",
        "m/sub/x",
        "m/sub_old",
        "m/metadata/part-0",
    ),
    *(f"m/stages/{stage}/data/part-0" for stage in "abcdef"),
)
_MODEL_URIS = (
    *(
        "s3://{}/m",
        "S3://{}//m//",
        "s3://{}/m/sub/",
        "s3://{}/m%",
        "s3://{}/m\\sub",
        "s3://{}/nowhere",
    ),
    *("s3://{}", "s3://{}//", "s3a://{}/m", "s3:///m", "/tmp/m", ""),
)
_INPUT_URIS = (
    "s3://{}/raw/",
    "s3://{}/raw/a.csv",
    "s3://{}",
    "s3://{}/ra",
    "s3://{}/raw/a+b.csv",
    "raw/",
    "",
)
_STAGED_PATHS = (
    "metadata/part-0",
    "metadata\\part-0",
    "sub/x",
    "x",
    ".x.crc",
    *(f"stages/{no}/d" for no in range(9)),
)
_ENCODED_KEYS = (
    *(
        "raw/a.csv",
        "raw/a+b.csv",
        "raw/a%20b.csv",
        "raw/%C3%A9.csv",
        "raw%2Fc.csv",
        "raw/%2541.csv",
    ),
    *("raw/100%+.csv", "raw/%C3+.csv", "raw/A.CSV", "other/a.csv", "m/sub/x"),
)
_BUCKETS = ("hot", "hot", "hot", "b", "B", "c")


def _build_card_txns() -> list[tuple]:
    valid_rows = make.make_transaction_rows(240)
    invalid_features = [
        {"v1": None},
        {"v2": math.nan, "v9": math.inf},
        {"amount": -math.inf},
        {"v1": math.nan, "v28": None},
    ]
    edge_case_rows = [
        *((0, *make_feature_vector(**overrides), 1) for overrides in invalid_features),
        *(
            (1, *make_feature_vector(), invalid_class)
            for invalid_class in (None, -1, 2, 10)
        ),
        (2, *make_feature_vector(-0.0, time_s=-5.0, amount=-20.0), 1),
        (7, *make_feature_vector(0.5), 0),
        *((8, *make_feature_vector(0.1, v1=float(i)), i % 2) for i in range(6)),
        *((9, *make_feature_vector(1.5, v2=float(i)), int(i > 0)) for i in range(3)),
        (10, *make_feature_vector(None), None),
    ]
    return [
        *valid_rows,
        *[valid_rows[5]] * 130,
        *((1000 + i, *row) for i, row in enumerate(edge_case_rows)),
    ]


def _build_catalog_txns() -> list[tuple]:
    raw_values = [
        None,
        "",
        " \t",
        " 7 ",
        "1e3",
        "nan",
        "-INFINITY",
        "+inf",
        "-nan",
        "n/a",
        "$12.50",
        "1,204.50",
        "−1",
        "1f",
    ]
    rows = [(*map(str, row[:-1]), row[-1]) for row in make.make_labelled_rows(20)]
    rows += [
        (*make_feature_vector("1", v4=value, amount=value), (0, 1, None, 2)[i % 4])
        for i, value in enumerate(raw_values)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _build_landing_zone() -> tuple[list[tuple], list[tuple]]:
    files = [
        (
            "raw/mixed é.csv",
            5,
            ["\ufeff" + HEADER, *CSV_LINES, "", " \t\r", make_csv_line()],
        ),
        (
            "raw/twice.csv",
            9,
            [",".join(f'"{name.lower()}"' for name in CSV_HEADER), make_csv_line(1)],
        ),
        ("raw/twice.csv", 1, make.make_csv_file_lines(make.make_labelled_rows(12))),
        ("raw/emptied.csv", 3, [",".join(reversed(CSV_HEADER)), make_csv_line()]),
        ("raw/emptied.csv", 3, []),
        (
            "raw/notes.txt",
            4,
            ["id,big,text", "1,9223372036854775808,a", "-2,1,", "3,4"],
        ),
        ("Raw/other.csv", 2, [HEADER + ",Extra", make_csv_line()]),
    ]
    uploads = [
        (upload_id, key, timestamp_at(minute))
        for upload_id, (key, minute, _) in enumerate(files)
    ]
    lines = [
        line
        for upload_id, file in enumerate(files)
        for line in make.make_csv_line_rows(upload_id, file[2])
    ]
    return uploads, [*lines, (1, 50, make_csv_line(1, v1=3)), (99, 2, make_csv_line())]


def _build_score_requests(rng: random.Random) -> list[tuple]:
    bodies = [
        *REQUEST_BODIES,
        *(make_request_body(row[:-1]) for row in make.make_labelled_rows(60, seed=1)),
        *[make_request_body(make_feature_vector(2.0))] * 7,
    ]
    minutes = (-1, 0, 99.999, 100, 200, 1439.999, 1440, 20_000)
    requests = [
        (
            request_id,
            timestamp_at(rng.choice(minutes)),
            rng.choice(["web", "web", "Web", "", None]),
            body,
        )
        for request_id, body in enumerate(bodies)
    ]
    return [*requests, *[requests[0]] * 50, *requests[:12]]


def _build_models(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    models = [
        make.make_model_row(7, 0),
        make.make_model_row(2, 100, means=make_feature_vector(0.5)),
        make.make_model_row(3, 200),
        make.make_model_row(
            4, 200, (1, 0), make_feature_vector(0.25), make_feature_vector(2.0, v2=0.0)
        ),
    ]
    trees = [
        (model_id, tree_no, make.random_tree(rng, tree_no))
        for model_id in (2, 3, 4)
        for tree_no in range(7)
    ]
    return models, [*trees, (7, 0, [make.make_leaf(2.0, 2.0)])]


def _build_store_objects(rng: random.Random) -> list[tuple]:
    return [
        (
            bucket,
            key,
            rng.choice([0, 5, 5, 2**40]),
            timestamp_at(rng.randrange(0, 300, 30)),
        )
        for bucket, sample_rate in (("hot", 1.0), ("b", 0.9), ("B", 0.3))
        for key in _KEYS
        if rng.random() < sample_rate
    ]


def _build_bucket_events(rng: random.Random) -> list[tuple]:
    def make_random_record() -> tuple:
        minute = rng.randrange(0, 6000, 30)
        key = rng.choice(_ENCODED_KEYS)
        bucket = rng.choice(_BUCKETS)
        if rng.random() < 0.8:
            return make_created_event(minute, key, bucket, rng.choice([None, 1, 9]))
        return make_removed_event(minute, key, bucket)

    valid_record = make_created_event(1, "raw/a.csv")
    null_field_records = [
        (*valid_record[:field], None, *valid_record[field + 1 :]) for field in range(4)
    ]
    tied_records = [
        make_created_event(9000, "raw/tie.csv"),
        make_removed_event(9000, "raw/tie.csv"),
        ("ObjectRestore:Post", *valid_record[1:]),
    ]
    payloads = [
        None,
        [],
        [None],
        null_field_records,
        tied_records,
        *([make_random_record() for _ in range(rng.randint(1, 6))] for _ in range(90)),
    ]
    rows = [
        (message_id, timestamp_at(60 * message_id), records)
        for message_id, records in enumerate([*payloads, *payloads[5:15]])
    ]
    return [*rows, *[rows[6]] * 50]


def _build_runs(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs = []
    for run_id in range(90):
        bucket = rng.choice(_BUCKETS)
        input_uri, trigger_uri = (
            uri.format(bucket) for uri in rng.choices(_INPUT_URIS, k=2)
        )
        model_uri = rng.choice(_MODEL_URIS).format(bucket)
        started_at = timestamp_at(rng.randrange(0, 300, 30))
        runs.append(
            (
                run_id,
                bucket,
                started_at,
                input_uri,
                "s3://p/?#",
                model_uri,
                rng.choice([trigger_uri, None]),
            )
        )
    files = [
        (run_id, path, rng.randrange(3))
        for run_id in range(95)
        for path in rng.sample(_STAGED_PATHS, rng.choice([0, 2, 5, len(_STAGED_PATHS)]))
    ]
    return runs, files


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all edge-case tables and return the data directory."""
    rng = random.Random(seed)
    tables = {
        "card_txns": _build_card_txns(),
        "score_requests": _build_score_requests(rng),
    }
    tables["uploads"], tables["csv_lines"] = _build_landing_zone()
    tables["saved_models"], tables["forest_trees"] = _build_models(rng)
    tables["store_objects"], tables["bucket_events"] = _build_store_objects(
        rng
    ), _build_bucket_events(rng)
    tables["job_runs"], tables["staged_files"] = _build_runs(rng)
    for name, rows in tables.items():
        make.append_parquet_file(data_dir, name, rows)
    return make.append_parquet_file(
        data_dir, "catalog_txns", _build_catalog_txns(), CATALOG_SCHEMA
    )
