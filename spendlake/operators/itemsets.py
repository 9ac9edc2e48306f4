"""Level-wise frequent itemset mining.

Each frequent prefix keeps a projected database: the suffixes of the baskets that contain it, with
infrequent extensions pruned. Identical suffixes are merged, so the table shrinks with each pass.
Each pass reads only the previous pass's output, and an item present in every basket causes no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup, union_all
from spendlake.runtime.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return each non-empty `itemset` whose total basket `weight` is at least `min_weight`.

    `baskets` has the columns `items` (an ascending array of distinct items) and `weight`.
    """
    total_weight = F.sum("weight").alias("weight")
    projected = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), "items", "weight"
    )
    extended_prefix = F.concat("prefix", F.array("item"))
    levels = []
    while True:
        extensions = materialize(
            projected.withColumn("item", F.explode("items"))
            .groupBy("prefix", "item")
            .agg(total_weight)
            .filter(F.col("weight") >= min_weight)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("item", "weight")).alias("frequent"))
        )
        levels.append(extensions.select("prefix", F.inline("frequent")))
        # A longer itemset would need two frequent extensions of the same prefix.
        extendable = extensions.filter(F.size("frequent") > 1)
        if extendable.isEmpty():
            return union_all(levels).select(extended_prefix.alias("itemset"), "weight")
        suffix = F.slice("items", F.col("place") + 2, F.size("items"))
        projected = materialize(
            lookup(projected, extendable, ["prefix"], spread_by=["items"])
            .withColumn("items", F.array_intersect("items", "frequent.item"))
            .select("*", F.posexplode("items").alias("place", "item"))
            .filter(F.col("place") + 1 < F.size("items"))
            .groupBy(extended_prefix.alias("prefix"), suffix.alias("items"))
            .agg(total_weight)
        )
