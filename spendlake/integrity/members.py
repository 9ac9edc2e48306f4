"""Insert rules for the project, service and SKU dimensions, which keep each id's first-seen name.

A staged dimension record holds file_name and the columns of the dimension.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null
from spendlake.operators.groups import first_per_key
from spendlake.operators.joins import lookup
from spendlake.operators.sieve import sifted
from spendlake.operators.sizes import fits_one_task
from spendlake.runtime.scratch import materialize_all
from spendlake.schemas import (
    DIMENSIONS,
    DIMENSION_KEYS,
    PROJECT,
    SERVICE,
    SKU,
    TEXT,
    Dimension,
)


def entity_columns(dimension: Dimension) -> list[Column]:
    """Alias a dimension's columns to a common schema, so all three dimensions can be unioned."""
    hierarchy = (
        F.col(dimension.hierarchy) if dimension.hierarchy else F.lit(None).cast(TEXT)
    )
    return [
        F.lit(dimension.label).alias("dimension"),
        F.col(dimension.key).alias("entity_id"),
        F.col(dimension.name).alias("entity_name"),
        hierarchy.alias("hierarchy"),
    ]


def find_new_members(
    staged: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each new id's first complete staged record, ordered by file, name and hierarchy."""
    complete = staged.filter(all_not_null(dimension.columns)).select(
        *dimension.columns, F.col("file_name").alias("source_file")
    )
    deduplicated = first_per_key(
        complete, [dimension.key], ["source_file", *dimension.attributes]
    )
    return _join_ids(
        deduplicated, stored.select(dimension.key), dimension.key, "left_anti"
    )


def get_known_ids(
    stored: DataFrame, new_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each id with known_since, the first file that may use it; stored ids are always valid."""
    return stored.select(dimension.key, F.lit("").alias("known_since")).unionByName(
        new_members.select(dimension.key, F.col("source_file").alias("known_since"))
    )


def find_missing_ids(
    costs: DataFrame, known_ids: Mapping[Dimension, DataFrame]
) -> dict[Dimension, DataFrame]:
    """Return the ids in `costs` that are missing from each stored dimension, with known_since.

    known_since is null if no file defines the id. Only missing ids can violate a foreign key, so
    the charges need not be joined to the full dimensions.
    """

    def find_missing(dimension: Dimension) -> DataFrame:
        referenced_ids = costs.select(dimension.key).dropna().distinct()
        joined = _join_ids(referenced_ids, known_ids[dimension], dimension.key, "left")
        return joined.filter(~F.col("known_since").eqNullSafe(""))

    return dict(
        zip(DIMENSIONS, materialize_all(*map(find_missing, DIMENSIONS)), strict=True)
    )


def _join_ids(batch: DataFrame, members: DataFrame, key: str, how: str) -> DataFrame:
    """Sort-merge join a batch's distinct ids to a dimension, prefiltering the dimension if large.

    A broadcast join would collect the whole dimension again for every commit of a load.
    """
    if not fits_one_task(members):
        members = sifted(members, batch, F.xxhash64(key))
    return batch.join(members.hint("merge"), key, how)


def with_unknown_id_flags(
    costs: DataFrame, missing_ids: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add an unknown_<id column> flag per dimension for non-null ids undefined as of the row's file.

    `missing_ids` is the result of `find_missing_ids` for these charges. Files load in name order,
    so an id defined only in a later file is flagged as unknown.
    """
    known_since = F.when(F.col("_unstored"), F.col("known_since")).otherwise("")
    is_known = F.coalesce(known_since <= F.col("file_name"), F.lit(False))
    # Join projects last: only they are likely to need a shuffle, and therefore a key skew check.
    for dimension in (SERVICE, SKU, PROJECT):
        key = dimension.key
        ids = missing_ids[dimension].withColumn("_unstored", F.lit(True))
        costs = (
            lookup(costs, ids, [key], "left", spread_by=["file_name", "line_no"])
            .withColumn(f"unknown_{key}", F.isnotnull(key) & ~is_known)
            .drop("known_since", "_unstored")
        )
    return costs


def aggregate_by_dimension_id(
    facts: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute `aggregates` by `dimension` and `entity_id`, including null ids, in one scan."""
    label = F.coalesce(*(F.when(F.grouping(d.key) == 0, d.label) for d in DIMENSIONS))
    return (
        facts.groupingSets([[key] for key in DIMENSION_KEYS], *DIMENSION_KEYS)
        .agg(
            label.alias("dimension"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(
            "dimension", F.coalesce(*DIMENSION_KEYS).alias("entity_id"), *aggregates
        )
    )
