"""Connected components, computed in memory within a task or distributed over an edge table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stintlab.llm.tables import lookup_join, store


def union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left`/`right` pair in place; `root` maps nodes to their component's minimum."""
    while len(left):
        left, right = root[left], root[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    Edges must point from `node` to a smaller `parent`. Roots have no output row of their own.
    Each iteration repoints a node from its smallest parent to that parent's smallest parent, and
    transfers its other edges to the parent. The edge count never grows, path lengths halve, and
    the loop converges when every component is a star. Each iteration is materialized as a table.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("own")
    edges = store(edges.select("node", "parent").distinct())
    while True:
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("own")))
        joined = lookup_join(edges, min_parents, ["node"], parent)
        joined = lookup_join(
            joined, min_parents.toDF("parent", "onward"), ["parent"], node
        )
        if joined.filter((parent != min_parent) | col("onward").isNotNull()).isEmpty():
            return edges.toDF("node", "root")
        src = when(parent == min_parent, node).otherwise(min_parent)
        dst = coalesce("onward", "parent")
        rewired = joined.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )
        edges = store(rewired.filter(node != parent).distinct())
