"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, least

from lakeferry.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node of its component as `root`.

    `edges` has the long columns `node` and `root`. The minimum node itself has no output row. Every step is
    an aggregation with map-side combine or a join that adaptive query execution can split, so nodes may
    have any degree.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    return oriented_edges.filter(col("node") != col("root")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("root").alias("node"), col("node").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("degree"))
    )
    return (
        degrees.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    endpoints = explode(array("node", "root"))
    return _canonicalize_edges(
        edges.join(min_neighbours, "node").select(
            endpoints.alias("node"), col("least").alias("root")
        )
    )
