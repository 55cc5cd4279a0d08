"""Connected components by alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerspark.operators.joins import lookup_join
from ledgerspark.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Each edge (``node``, ``parent``) must satisfy ``node > parent``.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_link_to_min_parent(_compress_paths(edges)))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (vertex, upward)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("upward").alias("parents"), count("*").alias("degree")
    )
    return degrees.where("parents > 0 AND degree > 1").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    joined = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
