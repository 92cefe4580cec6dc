"""Model summaries, feature importance and per-prediction explanations."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from eventclass.functions.features import feature_name, feature_vector
from eventclass.functions.numbers import MILLION, to_millionths
from eventclass.model.forest import Forest
from eventclass.model.scoring import align_to_request_features, map_vectors
from eventclass.operators.relational import shuffle_deterministically
from eventclass.schema import CLASS_COLUMN, FEATURES

_SHUFFLED_ROWS_PER_TASK = 1_000_000


def _tree_depth(nodes: Column) -> Column:
    """Compute the depth of a tree using a breadth-first traversal."""

    def visit_level(state: Column, depth: Column) -> Column:
        splits = F.filter(
            state["level"], lambda node_no: nodes[node_no]["feature_no"] >= 0
        )
        children = transform(
            splits,
            lambda node_no: array(
                nodes[node_no]["left_no"], nodes[node_no]["right_no"]
            ),
        )
        max_depth = when(F.size(splits) > 0, depth).otherwise(state["depth"])
        return struct(flatten(children).alias("level"), max_depth.alias("depth"))

    initial_state = struct(array(lit(0)).alias("level"), lit(0).alias("depth"))
    split_count = shiftright(F.size(nodes), 1)
    return aggregate(sequence(lit(1), split_count + 1), initial_state, visit_level)[
        "depth"
    ]


def describe_models(models_df: DataFrame, trees_df: DataFrame) -> DataFrame:
    """Return one row per model with its pipeline stages, forest size and whether it is the latest model."""
    sizes_df = trees_df.groupBy("model_id").agg(
        count("*").cast("int").alias("tree_count"),
        F.sum(F.size("nodes")).alias("total_nodes"),
        F.sum(
            F.size(F.filter("nodes.feature_no", lambda feature_no: feature_no < 0))
        ).alias("leaf_count"),
        F.max(_tree_depth(col("nodes"))).alias("max_depth"),
    )
    latest_model_id = models_df.agg(
        F.max(struct("saved_at", "model_id"))["model_id"]
    ).scalar()
    return models_df.join(sizes_df, "model_id").select(
        "model_id",
        F.size("stage_uids").alias("stage_count"),
        transform(
            "stage_uids", lambda uid: regexp_replace(uid, r"_[^_]*+\z", "")
        ).alias("stage_types"),
        *sizes_df.columns[1:],
        (col("model_id") == latest_model_id).alias("is_latest"),
    )


def _weighted_impurity(node: Column) -> Column:
    return (
        2 * node["weight_0"] * node["weight_1"] / (node["weight_0"] + node["weight_1"])
    )


def gini_importance(trees_df: DataFrame) -> DataFrame:
    """Compute ``split_count`` and Gini ``importance`` for each model and feature.

    The impurity decrease is normalised per tree, then averaged. Trees with no impurity decrease are skipped.
    """
    nodes = col("nodes")

    def compute_split_stats(split: Column) -> Column:
        left = nodes[split["left_no"]]
        right = nodes[split["right_no"]]
        decrease = (
            _weighted_impurity(split)
            - _weighted_impurity(left)
            - _weighted_impurity(right)
        )
        return struct(
            split["feature_no"].alias("feature_no"),
            lit(1).alias("splits"),
            decrease.alias("decrease"),
        )

    split_stats = transform(
        F.filter(nodes, lambda node: node["feature_no"] >= 0), compute_split_stats
    )
    default_stats = transform(
        sequence(lit(0), lit(len(FEATURES) - 1)),
        lambda i: struct(
            i.alias("feature_no"), lit(0).alias("splits"), lit(0.0).alias("decrease")
        ),
    )
    tree_total = aggregate(
        "entries.decrease", lit(0.0), lambda acc, decrease: acc + decrease
    )
    normalised_decrease = when(
        col("tree_total") > 0, col("decrease") / col("tree_total")
    )
    feature_stats_df = (
        trees_df.select("model_id", concat(split_stats, default_stats).alias("entries"))
        .withColumn("tree_total", tree_total)
        .select("model_id", "tree_total", inline("entries"))
        .groupBy("model_id", "feature_no")
        .agg(
            F.sum("splits").alias("split_count"),
            F.sum(normalised_decrease).alias("shares"),
        )
    )
    # Normalised decreases sum to 1 per tree, so a model's total equals its number of contributing trees.
    importance = try_divide(
        "shares", F.sum("shares").over(Window.partitionBy("model_id"))
    )
    feature = feature_name(col("feature_no")).alias("feature")
    return feature_stats_df.select(
        "model_id", feature, "split_count", zeroifnull(importance).alias("importance")
    )


def compute_permutation_importance(
    df: DataFrame, forest: Forest, seed: int, row_estimate: int
) -> DataFrame:
    """Compute the baseline mean squared error and its increase when each feature is permuted.

    Rows are shuffled once. Shifting a feature by one row then gives a random permutation, so all 30 features share
    one shuffle and each task emits only partial sums. ``row_estimate`` determines the partition count.
    """
    forest, num_features = align_to_request_features(forest), len(FEATURES)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            features = columns[:num_features]
            labels = columns[num_features]
            errors = (forest.fraud_scores(features.T) - labels) ** 2
            increases = []
            for feature_no in range(num_features):
                permuted = features.copy()
                permuted[feature_no] = np.roll(features[feature_no], 1)
                increases.append(
                    ((forest.fraud_scores(permuted.T) - labels) ** 2 - errors).sum()
                )
            yield pa.record_batch(
                {
                    "row_count": [len(labels)],
                    "error": [errors.sum()],
                    "increases": [increases],
                }
            )

    num_partitions = math.ceil(
        max(math.sqrt(row_estimate / 1500), row_estimate / _SHUFFLED_ROWS_PER_TASK, 1)
    )
    return (
        shuffle_deterministically(
            df.select(*FEATURES, CLASS_COLUMN), num_partitions, seed
        )
        .mapInArrow(
            sum_squared_errors,
            "row_count bigint, error double, increases array<double>",
        )
        .select(
            "row_count",
            "error",
            posexplode("increases").alias("feature_no", "increase"),
        )
        .groupBy(feature_name(col("feature_no")).alias("feature"))
        .agg(
            (F.sum("error") / F.sum("row_count")).alias("base_error"),
            (F.sum("increase") / F.sum("row_count")).alias("error_increase"),
        )
    )


def explain_scores(df: DataFrame, forest: Forest) -> DataFrame:
    """Explode ``features`` into one row per feature, with its contribution relative to ``base_score``."""
    contribs = map_vectors(
        align_to_request_features(forest).contributions,
        col("features"),
        len(FEATURES),
        wide=True,
    )
    per_feature = arrays_zip(
        lit(list(FEATURES)).alias("feature"),
        col("features").alias("feature_value"),
        "contribution",
    )
    passthrough_cols = [name for name in df.columns if name != "features"]
    explained_df = df.withColumn("contribution", contribs).select(
        *passthrough_cols, inline(per_feature)
    )
    return explained_df.withColumn("base_score", lit(forest.base_score))


def evaluate_forest_sizes(
    df: DataFrame, forest: Forest, sizes: Sequence[int]
) -> DataFrame:
    """Evaluate the first N trees for each N in ``sizes``, which must be ascending.

    Returns confusion counts and the number of predictions that differ from those at the largest size.
    """
    forest = align_to_request_features(forest)
    scores = map_vectors(
        lambda matrix: forest.scores_by_size(matrix, sizes),
        feature_vector(),
        len(FEATURES),
        wide=True,
    )
    flags = [to_millionths(col("scores")[i]) > MILLION // 2 for i in range(len(sizes))]
    is_fraud = col(CLASS_COLUMN) == 1
    metrics = [
        struct(
            lit(size).alias("tree_count"),
            count_if(is_flagged & is_fraud).alias("true_pos"),
            count_if(is_flagged & ~is_fraud).alias("false_pos"),
            count_if(~is_flagged & is_fraud).alias("false_neg"),
            count_if(is_flagged != flags[-1]).alias("changed_rows"),
        )
        for size, is_flagged in zip(sizes, flags, strict=True)
    ]
    return (
        df.select(CLASS_COLUMN, scores.alias("scores"))
        .agg(array(*metrics).alias("curve"))
        .select(inline("curve"))
    )
