"""Score DataFrames with fitted models. Models are sent to the executors, so scoring needs no shuffle."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, lit, struct
from pyspark.sql.types import ArrayType, DoubleType

from eventclass.errors import MissingFeatures
from eventclass.functions.features import feature_vector
from eventclass.model import forest as forest_module
from eventclass.model.forest import Forest
from eventclass.runtime.workspace import materialize_sequentially
from eventclass.schema import CSV_HEADER, FEATURES

# Pickle the model code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(forest_module)

# Treat scores within this tolerance of 0.5 as ties, to allow for floating-point summation error.
_TIE_TOLERANCE = 1e-13
# Index of each feature in a request, keyed by both its table column name and its CSV header name.
_REQUEST_POSITIONS = {
    name.lower(): i
    for names in (FEATURES, CSV_HEADER[:-1])
    for i, name in enumerate(names)
}


def require_features(
    forest: Forest, columns: Iterable[str], source_name: str = "The table"
) -> None:
    """Raise an error listing any model features missing from ``columns``. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    if missing := [
        name for name in forest.feature_names if name.lower() not in available
    ]:
        raise MissingFeatures(
            f"{source_name} lacks {', '.join(missing)}, which model {forest.version} needs"
        )


def align_to_request_features(forest: Forest) -> Forest:
    """Return the model remapped to accept ``FEATURES`` in request order."""
    if forest.feature_names == FEATURES:
        return forest
    require_features(forest, _REQUEST_POSITIONS, "A request")
    return forest.rebound(
        FEATURES, [_REQUEST_POSITIONS[name.lower()] for name in forest.feature_names]
    )


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray],
    vector: Column,
    num_features: int,
    *,
    wide: bool = False,
) -> Column:
    """Apply ``func`` to a column of arrays of length ``num_features``, passing each Arrow batch as a matrix.

    ``func`` returns a scalar per row, or an array per row if ``wide`` is set. Null arrays produce null.
    """

    def process_batch(vectors: pa.Array) -> pa.Array:
        flat_features = vectors.flatten().to_numpy()
        if len(flat_features) != num_features * (len(vectors) - vectors.null_count):
            raise ValueError(
                f"The model takes {num_features} features, but was given rows of another length"
            )
        result = func(flat_features.reshape(-1, num_features))
        values = pa.array(result.ravel())
        if wide:
            values = pa.ListArray.from_arrays(
                np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], values
            )
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        return (
            values.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
            if vectors.null_count
            else values
        )

    return arrow_udf(process_batch, ArrayType(DoubleType()) if wide else DoubleType())(
        vector
    )


def fraud_score(forest: Forest, vector: Column | None = None) -> Column:
    """Compute the model's class 1 probability from raw features.

    Features are read from ``vector``, an array in request order, or from the model's feature columns if it is omitted.
    """
    if vector is None:
        return map_vectors(
            forest.fraud_scores,
            feature_vector(forest.feature_names),
            len(forest.feature_names),
        )
    return map_vectors(
        align_to_request_features(forest).fraud_scores, vector, len(FEATURES)
    )


def predicted_class(forest: Forest, score: Column) -> Column:
    """Return the most probable class. Ties resolve to the class with label index 0."""
    return (
        score
        > 0.5 + (_TIE_TOLERANCE if forest.class_order[0] == 0 else -_TIE_TOLERANCE)
    ).cast("int")


def prediction_columns(forest: Forest, score: Column) -> list[Column]:
    """Build the ``prediction`` (label index), ``predicted_class`` (original class) and ``fraud_score`` columns."""
    class_col = predicted_class(forest, score)
    label_col = (class_col != forest.class_order[0]).cast("double")
    return [
        label_col.alias("prediction"),
        class_col.alias("predicted_class"),
        score.alias("fraud_score"),
    ]


def with_predictions(
    df: DataFrame, forest: Forest, vector: Column | None = None
) -> DataFrame:
    """Score each row and append the model's ``prediction_columns``."""
    if vector is None:
        require_features(forest, df.columns)
    scored_df = df.withColumn("fraud_score", fraud_score(forest, vector))
    return scored_df.select(
        expr("* EXCEPT (fraud_score)"), *prediction_columns(forest, col("fraud_score"))
    )


def _score_in_one_pass(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    if not forests:
        return df.limit(0).selectExpr(
            "*", "0L AS model_id", "0 AS predicted_class", "0D AS fraud_score"
        )
    forest_by_score_col = {f"score_{i}": forest for i, forest in enumerate(forests)}
    predictions = [
        struct(
            lit(forest.version).cast("bigint").alias("model_id"),
            predicted_class(forest, col(name)).alias("predicted_class"),
            col(name).alias("fraud_score"),
        )
        for name, forest in forest_by_score_col.items()
    ]
    scored_df = df.withColumns(
        {name: fraud_score(forest) for name, forest in forest_by_score_col.items()}
    )
    return scored_df.select("*", inline(array(*predictions))).drop(*forest_by_score_col)


def score_with_models(
    df: DataFrame,
    groups: Iterable[Sequence[Forest]],
    summary_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per input row and model, with ``model_id``, ``predicted_class`` and ``fraud_score``.

    Each group of models is scored in a single pass and optionally aggregated by ``summary_fn``, which must handle
    each model independently. Each result is materialized before the next group is loaded, so memory usage does not
    grow with the number of models.
    """

    def score_groups() -> Iterator[DataFrame]:
        group_iter = iter(groups)
        yield _score_in_one_pass(df, next(group_iter, ()))
        yield from (_score_in_one_pass(df, group) for group in group_iter)

    return materialize_sequentially(map(summary_fn, score_groups()), "model-scores")
