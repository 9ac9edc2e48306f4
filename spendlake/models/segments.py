"""Segment projects by their spend distribution across services, for peer comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import safe_divide, total
from spendlake.functions.predicates import all_not_null
from spendlake.operators.clusters import with_clusters
from spendlake.runtime.scratch import materialize
from spendlake.sources import Source, open_tables

# Clustering has converged once at most this fraction of projects would be reassigned.
_TOLERANCE = 0.02


def project_spend_segments(
    spark: SparkSession, source: Source, segments: int = 6
) -> DataFrame:
    """Cluster projects with positive charges by each service's share of those charges.

    k-means is initialized by highest-cost service and can only improve on that assignment: each of
    the most frequent top services gets a segment (ties go to the lower id), and the rest share one.
    `distance`, from a project's spend vector to its segment centroid, measures how atypical it is.
    """
    if segments < 1:
        raise ValueError("segments must be at least 1.")
    spend_vector = F.transform(
        F.sort_array("costs"),
        lambda service: F.struct(
            service["service_id"].alias("axis"),
            safe_divide(service["cost"], F.col("total_cost")).alias("value"),
        ),
    )
    # Vector length is bounded by the size of the service catalog.
    projects = materialize(
        open_tables(spark, source)["cost_facts"]
        .filter((F.col("cost") > 0) & all_not_null(["project_id", "service_id"]))
        .groupBy("project_id", "service_id")
        .agg(total("cost").alias("cost"))
        .groupBy("project_id")
        .agg(
            total("cost").alias("total_cost"),
            F.min(F.struct(-F.col("cost"), "service_id"))["service_id"].alias(
                "dearest"
            ),
            F.collect_list(F.struct("service_id", "cost")).alias("costs"),
        )
        .select("project_id", "total_cost", "dearest", spend_vector.alias("vector"))
    )
    service_counts = (
        projects.groupBy("dearest").count().orderBy(F.desc("count"), "dearest")
    )
    top_ids = [row.dearest for row in service_counts.take(segments - 1)]
    initial = F.array_position(
        F.lit(top_ids).cast("array<string>"), F.col("dearest")
    ).cast("int")
    return with_clusters(projects, initial, _TOLERANCE).select(
        "project_id", "total_cost", F.col("cluster").alias("segment"), "distance"
    )
