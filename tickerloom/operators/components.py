"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from tickerloom.operators.skew import salted_join
from tickerloom.session import checkpointed


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node in its component.

    Roots themselves get no row. The iteration count is logarithmic in the longest path length. A
    node's neighbours are only aggregated or joined with salting, never collected.
    """
    endpoints = edges.toDF("a", "b").filter(col("a") != col("b"))
    directed_edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    directed_edges = checkpointed(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointed(
            _small_star(checkpointed(_large_star(directed_edges)))
        )
    return directed_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to that node's minimum root."""
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = salted_join(edges, _min_root_per_node(edges), ["node"])
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    roles = edges.unpivot([], ["node", "root"], "role", "name")
    degrees = roles.groupBy("name").agg(
        count_if(col("role") == "node").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()
