"""Class frequencies, inverse-frequency weights and label indexing."""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    when,
)

from eventclass.errors import MissingClassError, NoRowsError
from eventclass.operators.relational import create_local_df, join_lookup, running_totals
from eventclass.schema import CLASS_COLUMN

MAX_BROADCAST_CLASSES = 10_000


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for class 0 (``ordinary``), class 1 (``fraud``), and unknown or null classes (``other``)."""

    ordinary: int = 0
    fraud: int = 0
    other: int = 0

    def __add__(self, rhs: "ClassCounts") -> "ClassCounts":
        return ClassCounts(
            self.ordinary + rhs.ordinary, self.fraud + rhs.fraud, self.other + rhs.other
        )

    @property
    def total(self) -> int:
        return self.ordinary + self.fraud + self.other

    @property
    def has_both_classes(self) -> bool:
        return self.ordinary > 0 and self.fraud > 0

    @property
    def class_order(self) -> tuple[int, int]:
        """The classes encoded by labels 0 and 1: majority class first, or class 0 first on a tie."""
        return (1, 0) if self.fraud > self.ordinary else (0, 1)

    def weights(self) -> tuple[float, float]:
        """Return the inverse frequencies of classes 0 and 1. Raise an error if either class is missing."""
        if self.total == 0:
            raise NoRowsError("No valid rows were loaded")
        if not self.has_both_classes:
            message = f"Both classes are needed: found {self.ordinary} rows of class 0 and {self.fraud} of class 1"
            raise MissingClassError(message, self.total, self.fraud)
        return self.total / self.ordinary, self.total / self.fraud


def _class_count_aggs() -> list[Column]:
    is_known_class = coalesce(col(CLASS_COLUMN).isin(0, 1), lit(False))
    return [
        count_if(col(CLASS_COLUMN) == 0),
        count_if(col(CLASS_COLUMN) == 1),
        count_if(~is_known_class),
    ]


def count_classes(rows: DataFrame) -> ClassCounts:
    """Count the rows in each class."""
    return ClassCounts(*rows.agg(*_class_count_aggs()).first())


def count_classes_by(
    rows: DataFrame, group_col: str
) -> defaultdict[object, ClassCounts]:
    """Collect class counts by a low-cardinality column (e.g. split or fold) in one pass. Missing groups count zero."""
    group_counts = rows.groupBy(group_col).agg(*_class_count_aggs()).collect()
    return defaultdict(
        ClassCounts, {key: ClassCounts(*counts) for key, *counts in group_counts}
    )


def with_weights(rows: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Add a ``weight`` column that offsets class imbalance by giving fraud and non-fraud rows equal total weight.

    Any row not in class 0 gets the class 1 weight. ``counts`` is computed from ``rows`` by default.
    """
    non_fraud_weight, fraud_weight = (counts or count_classes(rows)).weights()
    return rows.withColumn(
        "weight", when(col(CLASS_COLUMN) == 0, non_fraud_weight).otherwise(fraud_weight)
    )


def _count_rows_per_class(rows: DataFrame) -> DataFrame:
    return rows.groupBy(CLASS_COLUMN).agg(count("*").alias("row_count"))


def compute_class_frequencies(rows: DataFrame) -> DataFrame:
    """Compute the row count and inverse frequency of each observed class, including null and unexpected values."""
    counts_df = _count_rows_per_class(rows)
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("row_count")).scalar()
    )
    return with_total_df.withColumn(
        "inverse_frequency", col("total_rows") / col("row_count")
    )


def with_labels(
    rows: DataFrame, max_broadcast_classes: int = MAX_BROADCAST_CLASSES
) -> DataFrame:
    """Add ``label``: the class index by descending frequency, with ties broken by the class's string value.

    Rows with a null class are dropped. Above ``max_broadcast_classes`` distinct classes, distributed ranking and a
    lookup join replace the broadcast join.
    """
    counts_df = _count_rows_per_class(rows.filter(col(CLASS_COLUMN).isNotNull()))
    sort_keys = [
        (-col("row_count")).alias("rarity"),
        col(CLASS_COLUMN).cast("string").alias("text"),
    ]
    top_classes = counts_df.orderBy(*sort_keys).take(max_broadcast_classes + 1)
    if len(top_classes) <= max_broadcast_classes:
        labels = [
            (row[CLASS_COLUMN], float(index)) for index, row in enumerate(top_classes)
        ]
        return rows.join(
            broadcast(
                create_local_df(
                    rows.sparkSession, labels, f"{CLASS_COLUMN} int, label double"
                )
            ),
            CLASS_COLUMN,
        )
    slice_key = struct(sort_keys[0], substring(sort_keys[1], 1, 4))
    keyed_df = counts_df.select(
        struct(*sort_keys).alias("place"),
        slice_key.alias("slice"),
        lit(1).alias("classes"),
    )
    labels_df = running_totals(keyed_df, [], "place", {"position": "classes"}).select(
        col("place.text").cast("int").alias(CLASS_COLUMN),
        (col("position") - 1.0).alias("label"),
    )
    return join_lookup(rows, labels_df, [CLASS_COLUMN])
