"""Fit the scaler, label indexer and weighted random forest as one Spark ML pipeline."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (
    IndexToString,
    StandardScaler,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rint

from eventclass.errors import NoRowsError
from eventclass.functions.features import quoted
from eventclass.operators.relational import shuffle_deterministically
from eventclass.operators.weighting import ClassCounts
from eventclass.schema import CLASS_COLUMN, FEATURES
from eventclass.settings import TrainingSettings

_MIN_PARTITIONS = 8
_MAX_ROWS_PER_PARTITION = 1_000_000
# Multiples of this step sum exactly in floating point, so task completion order cannot change a split.
_WEIGHT_STEP = 2.0**-12


def _partition_count(row_count: int) -> int:
    """Return the number of training partitions.

    Partitioning determines the bootstrap samples, so it must depend only on the row count.

    At each depth, every partition shuffles one histogram per active node regardless of its row count. Scaling with
    the square root balances that overhead against per-row work, until partitions reach their maximum size. A power
    of two divides evenly across typical core counts.
    """
    balanced_count = 2 ** round(math.log2(math.sqrt(row_count / 1000)))
    return max(
        _MIN_PARTITIONS, balanced_count, math.ceil(row_count / _MAX_ROWS_PER_PARTITION)
    )


def _build_pipeline(
    feature_cols: Sequence[str], class_order: Sequence[int], settings: TrainingSettings
) -> Pipeline:
    classes = [str(value) for value in class_order]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="raw_features"),
            StandardScaler(
                inputCol="raw_features", outputCol="features", withMean=True
            ),
            StringIndexerModel.from_labels(
                classes, inputCol=CLASS_COLUMN, outputCol="label"
            ),
            RandomForestClassifier(
                numTrees=settings.trees,
                maxDepth=settings.max_depth,
                maxBins=settings.max_bins,
                impurity="gini",
                weightCol="weight",
                seed=settings.seed,
                cacheNodeIds=True,
                # At any supported depth, recomputing lost node IDs is cheaper than checkpointing them.
                checkpointInterval=max(10, settings.max_depth + 2),
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted_class", labels=classes
            ),
        ]
    )


def fit_model(
    df: DataFrame,
    counts: ClassCounts,
    settings: TrainingSettings,
    feature_cols: Sequence[str] = FEATURES,
) -> PipelineModel:
    """Fit a model on valid rows with a ``weight`` column, given their class ``counts``.

    The same data and seed produce the same forest regardless of row order, file layout or cluster size.
    The last stage maps label indices back to classes, because label 0 is the majority class and may not be class 0.
    """
    if counts.total == 0:
        raise NoRowsError("There are no rows to fit a model to")
    rounded_weight = rint(col("weight") / _WEIGHT_STEP) * _WEIGHT_STEP
    train_df = df.select(
        *map(quoted, feature_cols), CLASS_COLUMN, rounded_weight.alias("weight")
    )
    shuffled_df = shuffle_deterministically(
        train_df, _partition_count(counts.total), settings.seed
    )
    assembler, *remaining_stages = _build_pipeline(
        feature_cols, counts.class_order, settings
    ).getStages()
    # Cache the vectors to avoid reassembling them on each of the four passes made by the scaler and the forest.
    assembled_df = (
        assembler.transform(shuffled_df)
        .select(assembler.getOutputCol(), CLASS_COLUMN, "weight")
        .persist()
    )
    try:
        return PipelineModel(
            [assembler, *Pipeline(stages=remaining_stages).fit(assembled_df).stages]
        )
    finally:
        assembled_df.unpersist()
