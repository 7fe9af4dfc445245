"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrichor.llm.frames import materialize_lookup
from petrichor.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the component's minimum node.

    Roots have no row of their own. Neighbours are only ever aggregated to their minimum, so
    high-degree nodes are safe. Each step is materialized, and the step count grows logarithmically.
    """
    src, dst = edges.columns
    edges = _materialize_edges(edges.select(F.greatest(src, dst), F.least(src, dst)))
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize distinct (larger ``node``, smaller ``root``) edges, dropping self-loops."""
    return materialize(edges.toDF("node", "root").filter("node <> root").distinct())


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return materialize_lookup(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "root"), "root", "left")
    return _materialize_edges(joined.select("node", F.coalesce("least", "root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _materialize_edges(joined.select(src, "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    flags = nodes.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("tangled")
    )
    return flags.filter("tangled").count() == 0
