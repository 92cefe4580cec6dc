"""Read saved Spark ML pipeline models.

Fitted parameters are stored as plain Parquet tables, one per stage. Reading them directly takes three small scans,
whereas ``PipelineModel.load`` runs about 20 jobs and returns trees that Python can only access one node at a time.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import StructType

from eventclass.errors import ModelNotFound
from eventclass.model.forest import Forest
from eventclass.model.nodes import (
    build_forest,
    prune_to_depth,
    collect_nodes,
    group_nodes_by_tree,
)
from eventclass.operators.relational import create_local_df
from eventclass.runtime.storage import list_child_names, exists, join_uri, read_text
from eventclass.runtime.workspace import new_folder
from eventclass.schema import FEATURES, TABLE_SCHEMAS
from eventclass.sources.tables import read_parquet, table_uri

# Stage UIDs are prefixed with the stage type. An indexer built with ``from_labels`` uses the short prefix.
_STAGE_TYPES = {
    "scaler": "StandardScaler",
    "indexer": ("StringIndexer", "strIdx"),
    "forest": "RandomForestClassifier",
}
_SCALER_SCHEMA = StructType().add("mean", VectorUDT()).add("std", VectorUDT())
_LABELS_SCHEMA = "labelsArray array<array<string>>"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def _stage_positions(uids: Sequence[str]) -> dict[str, int]:
    return {
        stage: i
        for i, uid in enumerate(uids)
        for stage, prefix in _STAGE_TYPES.items()
        if uid.startswith(prefix)
    }


def _stage_uri(uri: str, uids: Sequence[str], position: int) -> str:
    num_digits = len(str(len(uids)))
    return join_uri(uri, "stages", f"{position:0{num_digits}d}_{uids[position]}")


def _stage_folders(spark: SparkSession, uri: str) -> dict[str, str]:
    """Resolve the directory for each stage in ``_STAGE_TYPES`` from the pipeline metadata.

    Using the metadata skips stale stages left in the same directory by an older model.
    """
    uids = _read_metadata(spark, uri)["paramMap"].get("stageUids", [])
    stage_uris = {
        stage: _stage_uri(uri, uids, position)
        for stage, position in _stage_positions(uids).items()
    }
    for stage in _STAGE_TYPES:
        if stage not in stage_uris or not exists(
            spark, join_uri(stage_uris[stage], "data")
        ):
            raise ModelNotFound(f"The model in {uri} has no fitted {stage}")
    return stage_uris


def _read_feature_names(spark: SparkSession, uri: str, scaler_uri: str) -> list[str]:
    """Return the ordered input columns of the ``VectorAssembler`` that feeds the scaler."""
    uids = _read_metadata(spark, uri)["paramMap"]["stageUids"]
    scaler_input_col = _read_params(spark, scaler_uri)["inputCol"]
    for position, uid in enumerate(uids):
        if uid.startswith("VectorAssembler"):
            params = _read_params(spark, _stage_uri(uri, uids, position))
            if params["outputCol"] == scaler_input_col:
                return params["inputCols"]
    raise ModelNotFound(f"The model in {uri} has no assembler that names its features")


def _read_params(spark: SparkSession, uri: str) -> dict:
    metadata = _read_metadata(spark, uri)
    return metadata["defaultParamMap"] | metadata["paramMap"]


def _read_metadata(spark: SparkSession, uri: str) -> dict:
    metadata_uri = join_uri(uri, "metadata")
    part_files = [
        name
        for name in list_child_names(spark, metadata_uri)
        if name.startswith("part-")
    ]
    if not part_files:
        raise ModelNotFound(f"No saved model was found in {uri}")
    return json.loads(read_text(spark, join_uri(metadata_uri, part_files[0])))


def _read_scaler(spark: SparkSession, uri: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaler's means (zeros if centring is off) and standard deviations (ones if scaling is off)."""
    params = _read_params(spark, uri)
    stats = read_parquet(spark, join_uri(uri, "data"), _SCALER_SCHEMA).first()
    means = stats.mean.toArray()
    stds = stats.std.toArray()
    return means if params["withMean"] else np.zeros_like(means), (
        stds if params["withStd"] else np.ones_like(stds)
    )


def _read_nodes(spark: SparkSession, data_uri: str) -> DataFrame:
    return read_parquet(spark, data_uri, _NODES_SCHEMA).selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        "nodeData.split.featureIndex AS feature_no",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.leftChild AS left_no",
        "nodeData.rightChild AS right_no",
        "nodeData.impurityStats[0] AS weight_0",
        "nodeData.impurityStats[1] AS weight_1",
    )


def read_forest(spark: SparkSession, uri: str, version: str) -> Forest:
    """Load any saved pipeline that assembles and scales features, indexes classes 0 and 1, and ends in a forest."""
    stage_uris = _stage_folders(spark, uri)
    means, stds = _read_scaler(spark, stage_uris["scaler"])
    labels = (
        read_parquet(spark, join_uri(stage_uris["indexer"], "data"), _LABELS_SCHEMA)
        .first()
        .labelsArray[0]
    )
    nodes = collect_nodes(_read_nodes(spark, join_uri(stage_uris["forest"], "data")))
    feature_names = _read_feature_names(spark, uri, stage_uris["scaler"])
    return build_forest(
        version,
        means,
        stds,
        [int(float(label)) for label in labels],
        nodes,
        feature_names,
    )


def _extract_fitted_values(
    spark: SparkSession, model: PipelineModel
) -> tuple[list, list, list, DataFrame]:
    """Extract the means, standard deviations, class order and nodes from an in-memory model."""
    positions = _stage_positions([stage.uid for stage in model.stages])
    scaler, indexer, forest = (
        model.stages[positions[stage]] for stage in ("scaler", "indexer", "forest")
    )
    forest_uri = new_folder(spark, "forest")
    forest.write().session(spark).save(forest_uri)
    class_order = [int(label) for label in indexer.labelsArray[0]]
    nodes_df = _read_nodes(spark, join_uri(forest_uri, "data"))
    return (
        scaler.mean.toArray().tolist(),
        scaler.std.toArray().tolist(),
        class_order,
        nodes_df,
    )


def to_forest(spark: SparkSession, model: PipelineModel) -> Forest:
    """Convert a fitted pipeline to a ``Forest`` for scoring, without publishing it."""
    means, stds, class_order, nodes_df = _extract_fitted_values(spark, model)
    return build_forest(
        model.uid,
        means,
        stds,
        class_order,
        collect_nodes(nodes_df),
        model.stages[0].getInputCols(),
    )


def forests_by_depth(
    spark: SparkSession, model: PipelineModel, depths: Sequence[int]
) -> list[Forest]:
    """Like ``to_forest``, but return one forest pruned to each of ``depths``, capped at the fitted depth."""
    means, stds, class_order, nodes_df = _extract_fitted_values(spark, model)
    nodes = collect_nodes(nodes_df)
    names = model.stages[0].getInputCols()
    return [
        build_forest(
            model.uid, means, stds, class_order, prune_to_depth(nodes, depth), names
        )
        for depth in depths
    ]


def export_to_catalog(
    spark: SparkSession, model: PipelineModel, model_id: int, data_dir: str
) -> None:
    """Append a fitted model to the ``ModelCatalog`` tables. ``model_id`` must not already be in use.

    Trees are written first, so readers never see a model without its trees. The tables do not store feature names,
    so the model's inputs must match ``FEATURES``, including order.
    """
    if tuple(model.stages[0].getInputCols()) != FEATURES:
        raise ValueError(
            "Only a model of the declared features, in their order, can be exported"
        )
    means, stds, class_order, nodes_df = _extract_fitted_values(spark, model)
    trees_df = group_nodes_by_tree(
        nodes_df.withColumn("model_id", lit(model_id).cast("bigint"))
    )
    trees_df.write.mode("append").parquet(table_uri(data_dir, "forest_trees"))
    row = (
        model_id,
        None,
        [stage.uid for stage in model.stages],
        means,
        stds,
        class_order,
    )
    model_df = create_local_df(spark, [row], TABLE_SCHEMAS["saved_models"]).withColumn(
        "saved_at", current_timestamp()
    )
    model_df.write.mode("append").parquet(table_uri(data_dir, "saved_models"))
