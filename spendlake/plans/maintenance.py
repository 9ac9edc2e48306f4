"""Warehouse initialization, compaction and cleanup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.runtime import files
from spendlake.runtime.concurrency import run_concurrently
from spendlake.schemas import TABLE_SCHEMAS
from spendlake.sources import Tables, Warehouse, open_folder
from spendlake.sources.tables import part_of
from spendlake.sources.warehouse import Change, get_partition_expr

ROWS_PER_FILE = 2_000_000


def adopt_star(spark: SparkSession, star_dir: str, warehouse_dir: str) -> Tables:
    """Initialize a warehouse from an existing star schema without copying or modifying its files.

    The files must stay in place until `compact_warehouse` has rewritten the tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.adopt(open_folder(spark, star_dir))
    return warehouse.tables()


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> Tables:
    """Compact the small files left by repeated loads in one commit, without changing any rows.

    Rewrites only the partitions and tables that have more files than they need, adopted tables,
    and partitions that share a folder with superseded ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [table for table, folders in warehouse.commit.folders.items() if folders]
    table_plans = run_concurrently(
        spark,
        (
            partial(_find_partitions_to_compact, warehouse, t, rows_per_file)
            for t in tables
        ),
    )
    to_compact = {
        table: partitions
        for table, partitions in zip(tables, table_plans, strict=True)
        if partitions
    }
    if to_compact:
        with warehouse.change() as change:
            run_concurrently(
                spark,
                (
                    partial(_rewrite_partitions, change, *item)
                    for item in to_compact.items()
                ),
            )
    return warehouse.tables()


def maintain_warehouse(
    spark: SparkSession, warehouse_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact the warehouse, and remove the replaced and abandoned folders that this run wrote.

    Call it after a program's loads, once their readers have finished. Folders go only after the
    commit that frees them, so a stop leaves the star whole. The library never deletes what an
    earlier run made: such folders are returned, as by `unused_folders`.
    """
    compact_warehouse(spark, warehouse_dir, rows_per_file)
    warehouse = Warehouse(spark, warehouse_dir)
    next_version_prefix = f"/v{warehouse.commit.version + 1}-"
    if any(
        next_version_prefix in folder for folder in unused_folders(spark, warehouse_dir)
    ):
        # Claim the next version with an empty commit so the unfinished change can never commit.
        with warehouse.change():
            pass
    warehouse.remove_own_leftovers()
    return unused_folders(spark, warehouse_dir)


def unused_folders(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """List folders from earlier snapshots and killed jobs that the current snapshot does not use.

    They are safe to delete when no job is writing to the warehouse and all readers of earlier
    snapshots have finished.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    in_use = warehouse.folders_in_use()
    version_folders = (
        f"{table}/{name}"
        for table in TABLE_SCHEMAS
        for name in files.list_matching_names(spark, f"{warehouse.root}/{table}", "v*")
        if re.fullmatch(r"v\d+-[0-9a-f]{32}", name)
    )
    return [
        f"{warehouse.root}/{folder}"
        for folder in version_folders
        if folder not in in_use
    ]


def _with_partition(df: DataFrame, table: str) -> DataFrame:
    """Add a string `part` column: the row's month or bucket, or `all` if unpartitioned."""
    partition_expr = get_partition_expr(table)
    return df.withColumn(
        "part",
        F.lit("all") if partition_expr is None else partition_expr.cast("string"),
    )


def _find_partitions_to_compact(
    warehouse: Warehouse, table: str, rows_per_file: int
) -> dict[str, int]:
    """Return the target file count for each partition of the table that needs rewriting."""
    table_df = _with_partition(warehouse.tables()[table], table).withColumn(
        "file", F.input_file_name()
    )
    file_row_counts = table_df.groupBy("part", "file").count()
    partition_stats = file_row_counts.groupBy("part").agg(
        F.ceil(F.sum("count") / rows_per_file), F.count("*")
    )
    file_counts = partition_stats.collect()
    target_counts = {partition: target for partition, target, _ in file_counts}
    if any(":/" in folder for folder in warehouse.commit.folders[table]):
        return target_counts

    to_compact = {
        partition for partition, target, actual in file_counts if actual > target
    }
    partitions_by_folder = defaultdict(set)
    for folder in filter(part_of, warehouse.commit.folders[table]):
        partitions_by_folder[f"{warehouse.root}/{folder.rpartition('/')[0]}"].add(
            part_of(folder)
        )
    for folder, partitions in partitions_by_folder.items():
        if len(partitions) < len(
            files.list_matching_names(warehouse.spark, folder, "*=*")
        ):
            to_compact |= partitions
    # A version folder can only be deleted as a whole, so rewrite its partitions together.
    while sibling_groups := [
        partitions
        for partitions in partitions_by_folder.values()
        if partitions & to_compact and partitions - to_compact
    ]:
        to_compact = to_compact.union(*sibling_groups)
    return {partition: target_counts[partition] for partition in sorted(to_compact)}


def _rewrite_partitions(
    change: Change, table: str, files_by_part: dict[str, int]
) -> None:
    """Rewrite each partition into exactly its target number of files, one task per file."""
    *offsets, total_files = accumulate(files_by_part.values(), initial=0)

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files_by_part)), F.lit(list(values)))[
            F.col("part")
        ]

    file_index = F.pmod(
        F.hash(*TABLE_SCHEMAS[table].names), lookup_by_partition(files_by_part.values())
    )
    df = _with_partition(change.take_out(table, files_by_part), table)
    change.append_as_partitioned(
        table,
        df.repartitionById(total_files, lookup_by_partition(offsets) + file_index),
    )
