"""Relationship analysis: similar projects, SKU lineage and frequent service bundles."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.money import or_zero, total
from spendlake.functions.predicates import all_not_null
from spendlake.operators.components import connected_components
from spendlake.operators.groups import with_group_aggregates
from spendlake.operators.itemsets import frequent_itemsets
from spendlake.operators.joins import union_all
from spendlake.operators.set_similarity import similar_sets
from spendlake.runtime.scratch import materialize
from spendlake.schemas import SKU
from spendlake.sources import Source, open_tables


def similar_projects(
    spark: SparkSession,
    source: Source,
    min_similarity: Fraction = Fraction("0.8"),
    min_skus: int = 8,
) -> DataFrame:
    """Find all pairs of projects that use nearly the same SKUs, such as cloned environments.

    similarity is the Jaccard similarity of the two SKU sets. Projects with fewer than `min_skus`
    SKUs are excluded, as they often match by chance.
    """
    project_skus = (
        open_tables(spark, source)["cost_facts"].select("project_id", "sku_id").dropna()
    )
    pairs = similar_sets(project_skus.toDF("owner", "item"), min_similarity, min_skus)
    return pairs.toDF("project_a", "project_b", "shared_skus", "similarity")


def sku_lineage_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group stored and staged SKU ids into connected components linked by shared names.

    Each id is returned with its lineage's lowest id, number of ids and total cost.
    """
    tables = open_tables(spark, source)
    sku_records = union_all(
        tables[table].select(*SKU.columns) for table in ("skus", "staged_skus")
    )
    sku_names = materialize(sku_records.filter(F.isnotnull("sku_id")).distinct())
    # Linking each id to the lowest id with the same name takes one edge per id, not one per pair.
    edges = with_group_aggregates(
        sku_names.dropna(), ["sku_name"], {"first_id": F.min("sku_id")}
    )
    components = connected_components(edges.select("sku_id", "first_id")).toDF(
        "sku_id", "root"
    )
    sku_costs = tables["cost_facts"].groupBy("sku_id").agg(total("cost").alias("cost"))
    members = materialize(
        sku_names.select("sku_id")
        .distinct()
        .join(components, "sku_id", "left")
        .join(sku_costs, "sku_id", "left")
        .select("sku_id", F.coalesce("root", "sku_id").alias("lineage_id"), "cost")
    )
    lineages = with_group_aggregates(
        members,
        ["lineage_id"],
        {"lineage_size": F.count("*"), "lineage_cost": F.sum("cost")},
    )
    return lineages.withColumn("lineage_cost", or_zero("lineage_cost")).drop("cost")


def service_bundles(
    spark: SparkSession,
    source: Source,
    min_support: Fraction = Fraction("0.02"),
    min_projects: int = 3,
) -> DataFrame:
    """Find frequent itemsets of services across projects, as candidates for joint commitments.

    support is the share of all paying projects that have a positive charge for every service in
    the bundle.
    """
    # Basket size is bounded by the number of services in the catalog.
    baskets = materialize(
        open_tables(spark, source)["cost_facts"]
        .filter((F.col("cost") > 0) & all_not_null(["project_id", "service_id"]))
        .select("project_id", "service_id")
        .distinct()
        .groupBy("project_id")
        .agg(F.sort_array(F.collect_list("service_id")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    total_projects = baskets.agg(F.sum("weight")).first()[0] or 0
    bundles = frequent_itemsets(
        baskets, max(min_projects, ceil(min_support * total_projects))
    )
    return bundles.filter(F.size("itemset") >= 2).select(
        F.col("itemset").alias("service_ids"),
        F.size("itemset").alias("bundle_size"),
        F.col("weight").alias("project_count"),
        F.try_divide("weight", F.lit(total_projects)).alias("support"),
    )
