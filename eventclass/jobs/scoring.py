"""Batch scoring and model evaluation jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, transform, when

from eventclass.functions.features import (
    extract_feature,
    feature_vector,
    has_finite_features,
    is_trainable,
    parse_class_label,
    filter_names_by_flags,
    quoted,
)
from eventclass.functions.numbers import is_finite
from eventclass.model.forest import Forest
from eventclass.model.scoring import (
    prediction_columns,
    map_vectors,
    require_features,
    with_predictions,
)
from eventclass.model.store import load_model
from eventclass.operators.metrics import (
    confusion_counts,
    ranking_quality,
    with_precision_recall_f1,
)
from eventclass.operators.requests import validate_requests
from eventclass.operators.row_validation import cast_to_double
from eventclass.runtime.workspace import materialize, write_table
from eventclass.schema import CLASS_COLUMN


def score_logged_requests(
    requests: DataFrame, forest: Forest, output_uri: str
) -> DataFrame:
    """Write and return one response per request, containing either the prediction or the rejection reason.

    Deduplication runs last, once bodies and features have been dropped and the rows are cheap to shuffle.
    """
    predictions = with_predictions(validate_requests(requests), forest, col("features"))
    amount = extract_feature("features", "amount")
    responses = predictions.select(
        "request_id",
        "status",
        "detail",
        amount,
        "prediction",
        "predicted_class",
        "fraud_score",
    )
    return write_table(responses.distinct(), output_uri)


def _cast_features_to_double(df: DataFrame, forest: Forest) -> DataFrame:
    """Cast the model's feature columns to double using the same rules as training. Raises if any is missing."""
    require_features(forest, df.columns)
    required_features = {name.lower() for name in forest.feature_names}
    columns_to_cast = [
        name
        for name, dtype in df.dtypes
        if name.lower() in required_features and dtype != "double"
    ]
    return (
        cast_to_double(df, columns_to_cast).drop("failed_features")
        if columns_to_cast
        else df
    )


def score_transactions(df: DataFrame, forest: Forest, output_uri: str) -> DataFrame:
    """Score the rows with finite features, then write and return the predictions with the non-feature columns.

    Only features are passed to the model, so a class column cannot affect the predictions.
    """
    valid_df = _cast_features_to_double(df, forest).filter(
        has_finite_features(forest.feature_names)
    )
    return write_table(
        with_predictions(valid_df, forest).drop(*forest.feature_names), output_uri
    )


def score_table(df: DataFrame, model_uri: str, output_uri: str) -> DataFrame:
    """Score every row with the latest model, then write and return the predictions with the non-feature columns.

    Features are matched by the names saved in the model; other columns cannot affect predictions. ``bad_features``
    lists a row's features that are not finite numbers. If there are any, the prediction is null.
    """
    forest = load_model(df.sparkSession, model_uri)
    feature_names = forest.feature_names
    vector = feature_vector(feature_names)
    is_valid = has_finite_features(feature_names)
    bad_features = filter_names_by_flags(
        transform(vector, lambda value: ~is_finite(value)), feature_names
    )
    scored_df = _cast_features_to_double(df, forest).withColumns(
        {
            "bad_features": when(is_valid, array()).otherwise(bad_features),
            "fraud_score": map_vectors(
                forest.fraud_scores, when(is_valid, vector), len(feature_names)
            ),
        }
    )
    predictions = scored_df.select(
        expr("* EXCEPT (fraud_score)"), *prediction_columns(forest, col("fraud_score"))
    )
    return write_table(predictions.drop(*feature_names), output_uri)


def evaluate_model(
    df: DataFrame, forest: Forest, class_column: str = CLASS_COLUMN
) -> dict:
    """Compute confusion counts, precision, recall, F1 and ranking metrics on the valid rows of a labelled table."""
    labelled_df = _cast_features_to_double(df, forest).withColumn(
        CLASS_COLUMN, parse_class_label(col(quoted(class_column)))
    )
    predictions = with_predictions(
        labelled_df.filter(is_trainable(forest.feature_names)), forest
    )
    scored_df = materialize(
        predictions.select(CLASS_COLUMN, "predicted_class", "fraud_score"),
        "evaluated-rows",
    )
    return (
        ranking_quality(scored_df).first().asDict()
        | with_precision_recall_f1(confusion_counts(scored_df)).first().asDict()
    )
