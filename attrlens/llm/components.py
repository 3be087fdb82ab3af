"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from attrlens.llm.joins import lookup_join
from attrlens.session import checkpoint_df


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges as two numeric columns.

    Roots have no row of their own. The number of iterations is logarithmic in component size, even for a chain.
    A node's neighbors are never collected into a single task.
    """
    edges = node_pairs.select(
        greatest(*node_pairs.columns).alias("node"),
        least(*node_pairs.columns).alias("root"),
    )
    edges = checkpoint_df(edges.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = checkpoint_df(_small_star(checkpoint_df(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        salt_by="node",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", salt_by="root")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, n_roots, is_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(n_roots) + max(is_root) AS n_roles"))
        .filter("n_roles > 1")
        .isEmpty()
    )
