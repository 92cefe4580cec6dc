"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from eventclass.operators.relational import join_lookup
from eventclass.runtime.workspace import Keep


def connected_components(edges: DataFrame, checkpoint: Keep) -> DataFrame:
    """Map each node to its root, the smallest node in its component. Roots have no output row of their own.

    Both ``edges`` and the result have columns ``node`` and ``parent``, with ``parent < node``. The iteration count is
    logarithmic in the component diameter, and no iteration collects a node's adjacency list.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "parent"), ("parent", "node")]
    return edges.select(
        inline(
            array(
                *(
                    struct(col(src).alias("at"), col(dst).alias("to"))
                    for src, dst in directions
                )
            )
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has that parent as its only neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("at")
        .agg(count("*").alias("degree"), F.min("to").alias("least"))
    )
    return degrees.filter((col("least") < col("at")) & (col("degree") > 1)).isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    joined = join_lookup(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_lookup(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()
