"""Read-only checks for rows and history that merging the staged batch would reject or discard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.predicates import all_not_null, is_complete
from spendlake.integrity.charge_keys import find_candidate_duplicates
from spendlake.integrity.members import (
    get_known_ids,
    find_new_members,
    find_missing_ids,
    with_unknown_id_flags,
)
from spendlake.operators.groups import first_per_key, with_group_aggregates
from spendlake.operators.joins import lookup
from spendlake.operators.ordered import with_previous, with_running_sums
from spendlake.runtime.scratch import materialize
from spendlake.schemas import (
    CHARGE_KEY,
    DIMENSIONS,
    DIMENSION_KEYS,
    LINEAGE_COLUMNS,
    PROJECT,
    REQUIRED_COLUMNS,
    TEXT,
)
from spendlake.sources import Source, open_tables


def staged_constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per staged charge and column violating a not-null or foreign key constraint.

    An id is valid if it is stored, or has a complete dimension record in the charge's file or an
    earlier one.
    """
    tables = open_tables(spark, source)
    known_ids = {}
    for dimension in DIMENSIONS:
        stored_members = tables[dimension.table]
        new_members = find_new_members(
            tables[dimension.staged_table], stored_members, dimension
        )
        known_ids[dimension] = get_known_ids(stored_members, new_members, dimension)

    def build_violation(column: str, kind: str, bad_value: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("violation"),
            bad_value.alias("bad_value"),
        )

    null_value = F.lit(None).cast(TEXT)
    violations = F.array(
        *(
            F.when(F.isnull(c), build_violation(c, "not_null", null_value))
            for c in REQUIRED_COLUMNS
        ),
        *(
            F.when(F.col(f"unknown_{c}"), build_violation(c, "foreign_key", F.col(c)))
            for c in DIMENSION_KEYS
        ),
    )
    costs = tables["staged_costs"]
    return (
        with_unknown_id_flags(costs, find_missing_ids(costs, known_ids))
        .select(*LINEAGE_COLUMNS, F.explode(violations).alias("found"))
        .filter(F.isnotnull("found"))
        .select(*LINEAGE_COLUMNS, "found.*")
    )


def fact_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged charges that deduplication would drop, each with the row retained instead.

    The retained row is the stored fact with the lowest cost_id, or else the first staged row. A
    nonzero cost_difference or a different invoice suggests a correction that would be lost.
    """
    tables = open_tables(spark, source)
    keys = list(CHARGE_KEY)
    lineage_columns = list(LINEAGE_COLUMNS)
    value_columns = ["cost", "invoice_date"]
    staged = tables["staged_costs"].filter(all_not_null(keys) & is_complete())
    staged = staged.select(*keys, *lineage_columns, *value_columns)
    first_stored = (
        find_candidate_duplicates(tables["cost_facts"], staged)
        .groupBy(*keys)
        .agg(F.min(F.struct("cost_id", *value_columns)).alias("stored"))
    )
    first_staged = staged.groupBy(*keys).agg(
        F.min(F.struct(*lineage_columns, *value_columns)).alias("first")
    )
    retained = first_staged.join(first_stored, keys, "left").withColumn(
        "first", F.when(F.isnull("stored"), F.col("first"))
    )
    is_retained = F.struct(*lineage_columns).eqNullSafe(
        F.struct("first.file_name", "first.line_no")
    )
    return (
        lookup(staged, retained, keys, spread_by=lineage_columns)
        .filter(~is_retained)
        .select(
            *lineage_columns,
            "cost",
            F.col("stored.cost_id").alias("winner_cost_id"),
            F.col("first.file_name").alias("winner_file"),
            F.col("first.line_no").alias("winner_line_no"),
            (F.col("cost") - F.coalesce("stored.cost", "first.cost")).alias(
                "cost_difference"
            ),
            (
                F.col("invoice_date")
                == F.coalesce("stored.invoice_date", "first.invoice_date")
            ).alias("same_invoice"),
        )
    )


def project_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each project's renames and folder moves.

    The project dimension loses these changes because it keeps only first-seen values. A version
    spans consecutive files, in file name order, with the same project name and hierarchy. Within
    one file, the first name and hierarchy in byte order are used.
    """
    keys = ["project_id"]
    attributes = list(PROJECT.attributes)
    staged = open_tables(spark, source)["staged_projects"].filter(
        all_not_null(PROJECT.columns)
    )
    deduplicated = first_per_key(staged, [*keys, "file_name"], attributes)
    lagged = with_previous(deduplicated, keys, ["file_name"], attributes)
    has_changed = ~F.struct(*attributes).eqNullSafe(F.col("previous"))
    flagged = materialize(
        lagged.withColumn("changed", has_changed.cast("int")).drop("previous")
    )
    versions = (
        with_running_sums(flagged, keys, ["file_name"], {"version": F.col("changed")})
        .groupBy(*keys, F.col("version").cast("int").alias("version"), *attributes)
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    return (
        with_group_aggregates(versions, keys, {"latest": F.max("version")})
        .withColumn("is_current", F.col("version") == F.col("latest"))
        .drop("latest")
    )
