"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each iteration shortens paths geometrically rather than by one edge, and the edge count never
grows. A node's neighbors are never collected, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.groups import with_group_aggregates
from spendlake.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the lowest id in its component.

    Nodes that are their own root are omitted.
    """
    id_cols = edges.columns
    links = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    while True:
        links = materialize(links.filter(F.col("node") != F.col("root")).distinct())
        if _is_star_forest(links):
            return links
        links = _relink_lower_neighbors(_relink_higher_neighbors(links))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", F.col("root").alias("neighbor"))
    backward = F.struct(F.col("root").alias("node"), F.col("node").alias("neighbor"))
    return edges.select(F.inline(F.array(forward, backward)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbor has exactly one edge."""
    unconverged = (F.count("*") > 1) & F.bool_or(F.col("neighbor") < F.col("node"))
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(unconverged.alias("open"))
        .filter("open")
        .isEmpty()
    )


def _relink_higher_neighbors(edges: DataFrame) -> DataFrame:
    """Large-star step: link each node's higher neighbors to the minimum of it and its neighbors."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], {"lowest": F.min("neighbor")}
        )
        .filter(F.col("neighbor") > F.col("node"))
        .select(
            F.col("neighbor").alias("node"), F.least("node", "lowest").alias("root")
        )
    )


def _relink_lower_neighbors(edges: DataFrame) -> DataFrame:
    """Small-star step: link each node and its lower neighbors to the minimum among them."""
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_group_aggregates(edges, ["node"], {"lowest": F.min("root")}).select(
        src_node.alias("node"), F.col("lowest").alias("root")
    )
