"""Reshape and prune tree node tables, and collect them to the driver with a size check."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from eventclass.errors import ModelNotFound, ModelTooLarge
from eventclass.model.forest import Forest
from eventclass.schema import FEATURES

# 20 times the maximum node count for 100 trees of depth 10: about 120 MB per executor.
MAX_NODES = 4_094_000

_NODE_FIELDS = (
    "feature_no",
    "threshold",
    "left_no",
    "right_no",
    "weight_0",
    "weight_1",
)


def explode_trees(trees_df: DataFrame) -> DataFrame:
    """Explode each tree into one row per node."""
    exploded_df = trees_df.select(
        "model_id", "tree_no", posexplode("nodes").alias("node_no", "node")
    )
    return exploded_df.select("model_id", "tree_no", "node_no", "node.*")


def group_nodes_by_tree(nodes_df: DataFrame) -> DataFrame:
    """Aggregate nodes into one row per tree. Group size is bounded by the maximum tree depth."""
    sorted_nodes = sort_array(
        collect_list(struct("node_no", struct(*_NODE_FIELDS).alias("node")))
    )
    return nodes_df.groupBy("model_id", "tree_no").agg(
        sorted_nodes["node"].alias("nodes")
    )


def collect_nodes(nodes_df: DataFrame, max_nodes: int = MAX_NODES) -> pa.Table:
    """Collect nodes to the driver for distribution to the executors.

    Model size is bounded by tree count and depth rather than data volume, but ``max_nodes`` is still enforced.
    """
    table = nodes_df.limit(max_nodes + 1).toArrow()
    if table.num_rows > max_nodes:
        raise ModelTooLarge(
            f"More than {max_nodes} tree nodes would have to be loaded at once"
        )
    return table


def _sorted_columns(nodes: pa.Table) -> dict[str, np.ndarray]:
    sorted_nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    return {name: sorted_nodes[name].to_numpy() for name in nodes.column_names}


def prune_to_depth(nodes: pa.Table, depth: int) -> pa.Table:
    """Prune the collected nodes of a fitted forest as if training had stopped at ``depth``.

    As at the end of training, a split is collapsed into a leaf if all leaves below it predict the same class.
    """
    columns = _sorted_columns(nodes)
    root_idx = np.arange(nodes.num_rows) - columns["node_no"]
    children = root_idx + np.array([columns["left_no"], columns["right_no"]])
    frontier, levels = np.unique(root_idx), []
    for _ in range(depth):
        levels.append(frontier[columns["feature_no"][frontier] >= 0])
        frontier = children[:, levels[-1]].ravel()
    predictions = columns["weight_1"] > columns["weight_0"]
    is_split = np.zeros(nodes.num_rows, dtype=bool)
    for splits in reversed(levels):
        left, right = children[:, splits]
        is_split[splits] = (
            is_split[left] | is_split[right] | (predictions[left] != predictions[right])
        )
    keep_mask = columns["node_no"] == 0
    keep_mask[children[:, is_split]] = True
    node_no = keep_mask.cumsum() - keep_mask.cumsum()[root_idx]
    feature_no, left_no, right_no = np.where(
        is_split, [columns["feature_no"], *node_no[children]], -1
    )
    reindexed = {
        "node_no": node_no,
        "feature_no": feature_no,
        "left_no": left_no,
        "right_no": right_no,
    }
    return pa.table(
        columns | reindexed | {"threshold": np.where(is_split, columns["threshold"], 0)}
    ).filter(keep_mask)


def build_forest(
    version: int | str,
    means: Sequence[float],
    stds: Sequence[float],
    class_order: Sequence[int],
    nodes: pa.Table,
    feature_names: Sequence[str] = FEATURES,
) -> Forest:
    """Validate the fitted parameters and collected nodes, and build a ``Forest`` from them."""
    if nodes.num_rows == 0:
        raise ModelNotFound(f"Model {version} has no trees")
    if sorted(class_order) != [0, 1]:
        raise ValueError(
            f"Model {version} tells the classes {list(class_order)} apart, not 0 and 1"
        )
    if len(feature_names) != len(means):
        raise ValueError(
            f"Model {version} names {len(feature_names)} columns but scales {len(means)} numbers"
        )
    return Forest(
        version, feature_names, means, stds, class_order, _sorted_columns(nodes)
    )
