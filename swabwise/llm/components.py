"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.joins import salted_join
from swabwise.llm.staging import Stage


def find_connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum node itself has no row. No step increases the edge count or collects a node's
    neighbours in one task, and a component of n nodes converges in O(log^2 n) steps.
    """
    edges = stage(
        edges.where(F.col("node") > F.col("root")).select("node", "root").distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_large_star(stage(_small_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_larger").alias("down"), F.count("*").alias("all")
    )
    return degrees.where((F.col("down") > 0) & (F.col("all") > 1)).count() == 0


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("count")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = _get_min_roots(edges)
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_join(edges, min_roots, ["node"], ["root"], counts=min_roots)
        .select(relinked_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("end"), "root")
    min_roots = endpoints.groupBy("end").agg(
        F.min("root").alias("least"), F.count("*").alias("count")
    )
    min_roots = min_roots.withColumnRenamed("end", "root")
    return (
        salted_join(edges, min_roots, ["root"], ["node"], counts=min_roots)
        .select("node", F.col("least").alias("root"))
        .distinct()
    )
