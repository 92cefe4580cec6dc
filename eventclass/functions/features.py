"""Expressions that operate on all feature columns.

They are passed to Spark as SQL strings, which takes a single JVM call instead of several per column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    get,
    lit,
    split,
    when,
    zip_with,
)

from eventclass.schema import CLASS_COLUMN, FEATURES


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def feature_columns(
    columns: Iterable[str], id_columns: Iterable[str] = ()
) -> list[str]:
    """Return all columns except the class, weight and ID columns, in table order."""
    excluded_columns = {CLASS_COLUMN, "weight", *id_columns}
    return [name for name in columns if name not in excluded_columns]


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Combine the feature columns into a single array column."""
    return expr(f"array({', '.join(map(quoted, features))})")


def unpack_vector(vector_column: str, features: Sequence[str] = FEATURES) -> list[str]:
    """Return ``selectExpr`` expressions that unpack an array column into named features by position."""
    return [
        f"{quoted(vector_column)}[{index}] AS {quoted(name)}"
        for index, name in enumerate(features)
    ]


def extract_feature(vector_column: str, name: str) -> Column:
    """Extract one feature from an array column, aliased to the feature name."""
    return col(vector_column)[FEATURES.index(name)].alias(name)


def feature_name(feature_index: Column) -> Column:
    """Return the feature name at a zero-based index, or null for -1, which marks a leaf node."""
    return get(split(lit(",".join(FEATURES)), ","), feature_index)


def filter_names_by_flags(flags: Column, names: Sequence[str] = FEATURES) -> Column:
    """Return the names whose corresponding element in the ``flags`` array is true, preserving order."""
    return array_compact(
        zip_with(flags, lit(list(names)), lambda flag, name: when(flag, name))
    )


def has_finite_features(features: Sequence[str] = FEATURES) -> Column:
    """Check whether all features are finite. Never returns null.

    Only a finite number gives zero when multiplied by zero. Catalyst plans a single sum much faster than 30
    predicates, since it would infer additional constraints from each one.
    """
    return expr(" + ".join(f"{quoted(name)} * 0D" for name in features)).eqNullSafe(0.0)


def is_trainable(features: Sequence[str] = FEATURES) -> Column:
    """Check whether a row is valid for training: finite features and class 0 or 1. Never returns null."""
    return (
        col(CLASS_COLUMN).isNotNull()
        & col(CLASS_COLUMN).isin(0, 1)
        & has_finite_features(features)
    )


def parse_class_label(value: Column) -> Column:
    """Parse a numeric or string class label equal to 0 or 1 as an integer. Any other value becomes null."""
    numeric_label = value.try_cast("double")
    return when(numeric_label.isin(0, 1), numeric_label).cast("int")
