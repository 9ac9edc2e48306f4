"""Deterministic k-means over sparse vectors, starting from a given cluster assignment.

MLlib initializes from a partitioning-dependent random sample and sums floats in task completion
order, so its clusters can differ between runs.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centroids are sent to every task, so their total number of coordinates is capped.
MAX_COORDINATES = 100_000

# Coordinates are summed in fixed point, which gives the same result in any order.
_FIXED_POINT = "decimal(28,18)"


@dataclass(frozen=True)
class _Centroids:
    """The ids of the non-empty clusters and their centroid coordinates, keyed by axis."""

    clusters: list[int]
    coordinates: dict[str, list[float]]

    def squared_distances(self) -> Column:
        """Compute a row's squared distance to each centroid as |c|^2 + sum(x * (x - 2c))."""
        by_axis = F.from_json(
            F.lit(json.dumps(self.coordinates)), "map<string,array<double>>"
        )
        sq_norms = [
            sum(c * c for c in centroid) for centroid in zip(*self.coordinates.values())
        ]

        def add_axis_term(distances: Column, entry: Column) -> Column:
            value = entry["value"]
            axis_coords = by_axis[entry["axis"]]
            return F.zip_with(
                distances,
                axis_coords,
                lambda acc, coord: acc + value * (value - 2 * coord),
            )

        initial = F.from_json(F.lit(json.dumps(sq_norms)), "array<double>")
        return F.aggregate("vector", initial, add_axis_term)

    def nearest(self) -> Column:
        return F.array_min(self._by_cluster())["cluster"]

    def distance_to(self, cluster: Column) -> Column:
        match = F.filter(self._by_cluster(), lambda entry: entry["cluster"] == cluster)[
            0
        ]
        return F.sqrt(F.greatest(match["squared"], F.lit(0.0)))

    def _by_cluster(self) -> Column:
        clusters = F.lit(self.clusters).cast("array<int>")
        return F.arrays_zip(
            self.squared_distances().alias("squared"), clusters.alias("cluster")
        )


def with_clusters(
    df: DataFrame, initial_cluster: Column, tolerance: float
) -> DataFrame:
    """Add each row's cluster and the distance from its vector to that cluster's centroid.

    `df` is scanned once per iteration. Its `vector` column must be a non-empty array of structs
    with a string `axis` and a `value`. Starting from `initial_cluster`, rows are reassigned to the
    nearest centroid until the fraction that would change cluster is at most `tolerance`.
    """
    cluster = initial_cluster
    centroids, _ = _measure(df, cluster, cluster)
    while centroids.clusters:
        nearest = centroids.nearest()
        next_centroids, reassigned_fraction = _measure(df, nearest, cluster)
        if reassigned_fraction <= tolerance:
            break
        cluster, centroids = nearest, next_centroids
    clustered = df.withColumn("cluster", cluster)
    return clustered.withColumn("distance", centroids.distance_to(F.col("cluster")))


def _measure(
    df: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[_Centroids, float]:
    """Return the centroids for `cluster` and the fraction of rows reassigned from `prev_cluster`."""
    is_first = F.col("position") == 0
    axis_stats = (
        df.select(cluster.alias("cluster"), prev_cluster.alias("earlier"), "vector")
        .select("cluster", "earlier", F.posexplode("vector").alias("position", "entry"))
        .groupBy("entry.axis", "cluster")
        .agg(
            F.sum(F.col("entry.value").cast(_FIXED_POINT)).alias("total"),
            F.count_if(is_first).alias("members"),
            F.count_if(is_first & (F.col("cluster") != F.col("earlier"))).alias(
                "moved"
            ),
        )
        .take(MAX_COORDINATES + 1)
    )
    if len(axis_stats) > MAX_COORDINATES:
        raise ValueError(
            f"The centers would have more than {MAX_COORDINATES} coordinates."
        )
    cluster_sizes = Counter()
    for row in axis_stats:
        cluster_sizes[row.cluster] += row.members
    clusters = sorted(cluster_sizes)
    coordinates = defaultdict(lambda: [0.0] * len(clusters))
    for row in sorted(axis_stats):
        mean = float(row.total / cluster_sizes[row.cluster])
        coordinates[row.axis][clusters.index(row.cluster)] = mean
    reassigned_fraction = sum(row.moved for row in axis_stats) / max(
        cluster_sizes.total(), 1
    )
    return _Centroids(clusters, dict(coordinates)), reassigned_fraction
