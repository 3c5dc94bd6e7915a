"""Connected components of a document graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the length of the longest path. Each step is a partial aggregation
and a skew-safe join, so no single task has to hold all the edges of a large component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from riskframe.llm.joins import skew_safe_join
from riskframe.sources.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`doc_id`, `component_id`) for each non-root node. A component's id is its root, the smallest `doc_id`.

    `edges` has two endpoint columns, in either order. Duplicate edges and self-loops are ignored.
    """
    endpoints = edges.columns
    directed_edges = edges.select(
        greatest(*endpoints).alias("child"), least(*endpoints).alias("parent")
    )
    graph = stage(directed_edges.filter("child != parent").distinct())
    while not _is_star_forest(graph):
        graph = stage(_small_star(_large_star(graph)))
    return graph.toDF("doc_id", "component_id")


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children of its own."""
    children = graph.select(col("child").alias("node"), lit(True).alias("is_child"))
    endpoints = children.union(graph.select("parent", lit(False)))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.filter("is_child AND degree > 1").isEmpty()


def _get_min_parents(graph: DataFrame) -> DataFrame:
    return graph.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    with_min_parent = skew_safe_join(
        graph,
        _get_min_parents(graph).withColumnRenamed("child", "parent"),
        "parent",
        "left",
    )
    return with_min_parent.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(graph: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    with_min_parent = skew_safe_join(graph, _get_min_parents(graph), "child")
    return with_min_parent.select(
        new_child.alias("child"), col("lowest").alias("parent")
    ).distinct()
