"""Connected components of a graph, computed using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.frames import limit_small_files
from claimbook.operators.skew import skew_join
from claimbook.storage.folders import Scratch


def find_component_roots(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` in the edge list ``(a, b)`` to the ``root`` of its component.

    The root is the component's smallest node. This alternates the large-star and small-star steps
    of Kiveris et al. (2014), which never increase the edge count and converge in a polylogarithmic
    number of rounds. Each is an aggregation and a splittable join, so node degree is not limited.
    """
    edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while edge_count := _count_edges_unless_converged(edges):
        parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
        edges = skew_join(edges, parents, ["root"]).selectExpr(
            "node", "nvl(lowest, root) AS root"
        )
        joined = skew_join(edges, _min_root_per_node(edges), ["node"], "inner")
        edges = joined.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )
        edges = scratch.table(limit_small_files(edges.distinct(), edge_count))
    return edges


def replace_with_root(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    """Replace each value in ``node_column`` with the root of its connected component."""
    joined = skew_join(df, roots.toDF(node_column, "found_root"), [node_column])
    return joined.withColumn(node_column, F.coalesce("found_root", node_column)).select(
        *df.columns
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _count_edges_unless_converged(edges: DataFrame) -> int:
    """Return the edge count, or 0 once every non-root node has exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
        .groupBy("node")
        .agg(F.sum("upward").alias("upward"), F.count("*").alias("degree"))
        .selectExpr("if(any(upward > 0 AND degree > 1), sum(upward), 0)")
        .first()[0]
    )
