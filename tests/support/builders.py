"""Builders for small test inputs. All transactions, requests and buckets are synthetic."""

import datetime
import json
import os
import random
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventclass.model.forest import Forest
from eventclass.model.nodes import build_forest
from eventclass.operators.relational import create_local_df
from eventclass.schema import CSV_HEADER, FEATURES, TABLE_SCHEMAS
from eventclass.settings import TrainingSettings

SMALL_FOREST = TrainingSettings(trees=8, max_depth=3)
HEADER = ",".join(CSV_HEADER)
COMPLETE_MODEL_FILES = [
    "metadata/part",
    *(f"stages\\{no}/{'data' if no < 3 else 'metadata'}/part" for no in range(5)),
]
NODE_FIELDS = ("feature_no", "threshold", "left_no", "right_no", "weight_0", "weight_1")

_START = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)


def timestamp_at(minutes: float) -> datetime.datetime:
    """Return the timestamp at the given offset in minutes from 2025-03-01 00:00 UTC."""
    return _START + datetime.timedelta(minutes=minutes)


def make_feature_vector(default: float = 0.0, **overrides: float | None) -> list:
    """Build the 30 feature values, using ``default`` for any not overridden by name."""
    return [overrides.get(name, default) for name in FEATURES]


def make_labelled_rows(
    count: int, seed: int = 0, fraud_rate: float = 0.2
) -> list[tuple]:
    """Generate rows of 30 features and a class over 200 days. Fraud rows shift ``v1`` to ``v8`` to give a learnable signal."""
    rng = random.Random(seed)

    def make_row(is_fraud: int) -> tuple:
        v_features = [
            round(rng.gauss(2.0 * is_fraud * (position < 8), 1.0), 3)
            for position in range(28)
        ]
        return (
            float(rng.randrange(200 * 86_400)),
            *v_features,
            round(rng.expovariate(0.01), 2),
            is_fraud,
        )

    return [make_row(int(rng.random() < fraud_rate)) for _ in range(count)]


def make_transaction_rows(
    count: int, seed: int = 0, fraud_rate: float = 0.2
) -> list[tuple]:
    """Generate ``card_txns`` rows spread across three batches."""
    return [
        (txn_id, txn_id % 3, *row)
        for txn_id, row in enumerate(make_labelled_rows(count, seed, fraud_rate))
    ]


def make_csv_line(txn_class: object = 0, **overrides: object) -> str:
    """Build a CSV data line whose features are 1.5 unless overridden by name."""
    return ",".join(map(str, [*make_feature_vector(1.5, **overrides), txn_class]))


def make_csv_file_lines(rows: Iterable[Sequence]) -> list[str]:
    """Format the rows as CSV lines, preceded by the header."""
    return [HEADER, *(",".join(map(str, row)) for row in rows)]


def write_file(path: Path, lines: Iterable[str], minute: float | None = None) -> str:
    """Write a text file atomically, so streams never read a partial file. ``minute`` sets its modification time."""
    temp_path = path.with_name(f"{path.name}.part")
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    if minute is not None:
        os.utime(temp_path, (timestamp_at(minute).timestamp(),) * 2)
    return str(temp_path.replace(path))


def fuzz_texts(texts: Sequence[str], insertions: Sequence[str], count: int) -> set[str]:
    """Return the texts plus random mutations with one or two characters deleted, inserted or replaced."""
    rng = random.Random(0)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice([*insertions, ""])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    return {*texts, *(mutate(rng.choice(texts)) for _ in range(count))}


def make_csv_line_rows(upload_id: int, lines: Iterable[str]) -> list[tuple]:
    """Build the ``csv_lines`` rows for one upload."""
    return [(upload_id, line_no, line) for line_no, line in enumerate(lines, 1)]


def make_request_body(features: Sequence) -> str:
    """Build the JSON body of a scoring request."""
    return json.dumps({"features": list(features)})


def make_created_event(
    minute: float, key: str, bucket: str = "b", size: int | None = 1
) -> tuple:
    """Build a notification record for a created object."""
    return ("ObjectCreated:Put", timestamp_at(minute), bucket, key, size)


def make_removed_event(minute: float, key: str, bucket: str = "b") -> tuple:
    """Build a notification record for a deleted object."""
    return ("ObjectRemoved:Delete", timestamp_at(minute), bucket, key, None)


def make_bucket_event_rows(records: Iterable[tuple]) -> list[tuple]:
    """Build one ``bucket_events`` row per record."""
    return [
        (message_id, timestamp_at(0), [record])
        for message_id, record in enumerate(records)
    ]


def make_leaf(weight_0: float, weight_1: float) -> tuple:
    return (-1, 0.0, -1, -1, weight_0, weight_1)


def make_stump(feature: str = "amount", threshold: float = 100.0) -> list[tuple]:
    """Build a decision stump that gives label 1 a probability of 0.1 at or below the threshold, and 0.8 above it."""
    return [
        (FEATURES.index(feature), threshold, 1, 2, 11.0, 9.0),
        make_leaf(9.0, 1.0),
        make_leaf(2.0, 8.0),
    ]


def random_tree(rng: random.Random, depth: int) -> list[tuple]:
    """Generate an unbalanced tree whose thresholds often equal feature values. Right children are numbered before left ones."""
    nodes: list = []

    def build_subtree(remaining_depth: int) -> int:
        node_no = len(nodes)
        nodes.append(make_leaf(rng.uniform(0.1, 9), rng.uniform(0.1, 9)))
        if remaining_depth and rng.random() < 0.85:
            right = build_subtree(remaining_depth - 1)
            left = build_subtree(remaining_depth - 1)
            weights = (nodes[left][field] + nodes[right][field] for field in (-2, -1))
            nodes[node_no] = (
                rng.randrange(1, 12),
                rng.choice([-1.0, -0.25, 0.0, 0.5, 1.5]),
                left,
                right,
                *weights,
            )
        return node_no

    build_subtree(depth)
    return nodes


def make_model_row(
    model_id: int, minute: float, class_order=(0, 1), means=None, stds=None
) -> tuple:
    """Build a ``saved_models`` row. The scaler defaults to the identity transform."""
    stages = [
        "VectorAssembler_1a",
        "StandardScaler_2b",
        "Vector_Assembler_3c",
        "plain",
        "RandomForestClassifier_4d",
    ]
    return (
        model_id,
        timestamp_at(minute),
        stages,
        means or make_feature_vector(0.0),
        stds or make_feature_vector(1.0),
        list(class_order),
    )


def make_forest(
    trees: Sequence[Sequence[tuple]],
    class_order=(0, 1),
    means=None,
    stds=None,
    version=1,
) -> Forest:
    """Build a forest model from the given trees."""
    nodes = [
        {
            "tree_no": tree_no,
            "node_no": node_no,
            **dict(zip(NODE_FIELDS, node, strict=True)),
        }
        for tree_no, tree in enumerate(trees)
        for node_no, node in enumerate(tree)
    ]
    return build_forest(
        version,
        means or make_feature_vector(0.0),
        stds or make_feature_vector(1.0),
        class_order,
        pa.Table.from_pylist(nodes),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's declared schema."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def append_parquet_file(
    data_dir: Path, name: str, rows: Iterable[Sequence], schema: str | None = None
) -> str:
    """Append a Parquet file to a table atomically, so streams never read a partial file. Return the data directory."""
    spark_schema = StructType.fromDDL(schema or TABLE_SCHEMAS[name])
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table_dir = data_dir / f"{name}.parquet"
    file_name = f"{uuid.uuid4().hex}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)),
        table_dir / f".{file_name}",
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)
    return str(data_dir)
