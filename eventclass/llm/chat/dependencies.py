"""Topological ordering of many dependency graphs at once, using only joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from eventclass.operators.relational import join_lookup
from eventclass.runtime.workspace import Keep

# Nodes are identified by a (time, name) struct, so taking the max selects the latest node.
_NODE_KEY = ["graph", "own"]


def compute_dependency_order(edges: DataFrame, checkpoint: Keep) -> DataFrame:
    """Return ``depth``, ``due`` and ``is_cyclic`` for each node in ``edges`` (graph, node, time, parent, parent_time).

    ``depth`` is the length of the node's longest ancestor chain, and ``due`` is the latest time among the node and its
    ancestors, so sorting by (due, depth) gives a topological order. Both are null on or downstream of a cycle.

    Uses pointer jumping: each node tracks the ``top`` of its longest known chain and extends it from there, so chains
    double on each iteration. Ties go to the chain with the latest top, which is the most likely to extend further.

    A node that is its own ``latest`` ancestor is on a cycle. This detects a cycle after one traversal, unless the cycle
    depends on an even later node. In that case it is detected once the chain length exceeds the graph's edge count.
    """
    keyed_edges = edges.selectExpr(
        "graph",
        "struct(time, node) AS own",
        "struct(parent_time time, parent node) AS above",
    )
    nodes = checkpoint(_init_chains(keyed_edges))
    while not nodes.filter("changed").isEmpty():
        nodes = checkpoint(_extend_chains(nodes, keyed_edges))
    is_cyclic = col("depth") == col("limit")
    return nodes.select(
        "graph",
        "own.node",
        when(~is_cyclic, col("depth")).alias("depth"),
        when(~is_cyclic, greatest("own.time", "latest.time")).alias("due"),
        is_cyclic.alias("is_cyclic"),
    )


def _init_chains(edges: DataFrame) -> DataFrame:
    """Initialise each node's chain with its latest parent, if any, and add the depth limit that indicates a cycle."""
    endpoints = edges.unionByName(
        edges.selectExpr("graph", "above AS own"), allowMissingColumns=True
    )
    limits = edges.groupBy("graph").agg((count("*") + 1).alias("limit"))
    has_parent = col("top").isNotNull()
    initial_state = {
        "depth": has_parent.cast("long"),
        "latest": col("top"),
        "changed": has_parent,
    }
    return join_lookup(
        endpoints.groupBy(*_NODE_KEY).agg(F.max("above").alias("top")),
        limits,
        ["graph"],
    ).withColumns(initial_state)


def _extend_chains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    children = nodes.filter(col("depth") > 0)
    hops = edges.selectExpr(*_NODE_KEY, "above", "1L AS distance").union(
        children.select(*_NODE_KEY, "top", "depth")
    )
    ancestors = children.selectExpr("graph", "own AS above", "depth", "top", "latest")
    joined = join_lookup(hops, ancestors, ["graph", "above"])
    candidates = joined.selectExpr(
        *_NODE_KEY, "struct(depth + distance AS depth, top) AS chain", "latest"
    )
    current = nodes.selectExpr(
        *_NODE_KEY,
        "struct(depth, top) AS chain",
        "latest",
        "struct(`limit`, depth, latest) before"
    )
    best = (
        current.unionByName(candidates, allowMissingColumns=True)
        .groupBy(*_NODE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("chain", "latest", "before")))
    )
    limit = col("before.limit")
    latest = col("latest")
    depth = when(latest == col("own"), limit).otherwise(least("chain.depth", limit))
    changed = (depth != col("before.depth")) | (
        (depth < limit) & ~latest.eqNullSafe(col("before.latest"))
    )
    return best.select(
        *_NODE_KEY,
        latest,
        limit,
        depth.alias("depth"),
        "chain.top",
        changed.alias("changed")
    )
