"""Transactional storage for the star schema, the load ledger and rejected records.

A load updates several tables and may fail at any point, and plain Parquet offers no atomic commit.
Data directories are therefore immutable. A load writes new ones, then publishes a small commit file
that lists the directories of every table; until it appears, readers see the previous snapshot.

    <root>/_commits/000000000007.json
    <root>/projects/v7-<random>/
    <root>/cost_facts/v7-<random>/invoice_month=2024-01-01/

Any number of jobs may read. If two write concurrently, the second to commit fails. Object stores
cannot guarantee this, so they support only one writer at a time.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.runtime import files
from spendlake.runtime.scratch import create_session_folder, staging_area
from spendlake.schemas import STAR_TABLES, TABLE_SCHEMAS
from spendlake.sources.tables import MONTH_PARTITION_COLUMN, Source, Tables, part_of

# Tables partitioned by month, mapped to the date column the month is derived from.
MONTH_PARTITIONED_TABLES = {
    "cost_facts": "invoice_date",
    "landed_charges": "invoice_date",
    "spend_balances": "month",
}

# Tables partitioned by hash bucket, mapped to their bucketing key.
_BUCKETED_TABLES = {"latest_invoices": "project_id"}
_NUM_BUCKETS = 32

_COMMITS_DIR = "_commits"

# Table directories created by this process, keyed by warehouse root. It never deletes any others.
_created_folders: dict[str, dict[str, tuple[int, files.ManagedFolder]]] = defaultdict(
    dict
)

_log = logging.getLogger(__name__)


@dataclass
class Commit:
    """A warehouse snapshot. `marks` holds high-water marks, such as the last assigned cost id."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Tables under one root directory that are updated atomically.

    An instance sees the snapshot that was current when it was opened, plus its own commits. A job's
    next transaction is therefore based on exactly the data it has read, such as the ledger.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.commit = _read_latest_commit(spark, f"{self.root}/{_COMMITS_DIR}")

    def tables(self) -> Tables:
        """Return a snapshot of the current tables, unaffected by later commits."""
        return self.view(self.commit.folders)

    def view(self, folders: dict[str, list[str]]) -> Tables:
        """Build tables from the given directories, resolving relative paths against the root."""
        locations = {
            table: [
                folder if ":/" in folder else f"{self.root}/{folder}"
                for folder in paths
            ]
            for table, paths in folders.items()
        }
        return Tables(self.spark, locations)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits when the block exits and rolls back if it fails.

        The block runs in a staging area, so intermediate tables are cleaned up in either case.
        """
        change = Change(self)
        try:
            with staging_area(self.spark):
                yield change
        except BaseException:
            change.discard()
            raise
        file_name = f"{change.commit.version:012d}.json"
        commit_json = json.dumps(asdict(change.commit), indent=1)
        try:
            files.publish_text(
                self.spark, f"{self.root}/{_COMMITS_DIR}/{file_name}", commit_json
            )
        except FileExistsError as exc:
            change.discard()
            raise RuntimeError(
                f"Another job changed {self.root} meanwhile; run again."
            ) from exc
        self.commit = change.commit
        _log.info("Published version %d of %s", self.commit.version, self.root)

    def remove_own_leftovers(self) -> None:
        """Delete directories written by this process that the current snapshot does not reference.

        Directories with a later version are kept, as their transaction may still be in progress.
        """
        created = _created_folders[self.root]
        in_use = self.folders_in_use()
        for name, (version, folder) in list(created.items()):
            if name not in in_use and version <= self.commit.version:
                folder.remove()
                del created[name]

    def folders_in_use(self) -> set[str]:
        """Return the `<table>/<name>` directories the snapshot references in whole or in part."""
        referenced = (
            folder for folders in self.commit.folders.values() for folder in folders
        )
        return {"/".join(folder.split("/")[:2]) for folder in referenced}

    def adopt(self, source: Tables) -> None:
        """Initialize an empty warehouse by referencing an existing star schema and any ledger."""
        if self.commit.version:
            raise ValueError(f"{self.root} already holds a warehouse.")
        with self.change() as change:
            for table in (*STAR_TABLES, "loaded_files"):
                paths = [
                    files.qualify_path(self.spark, path)
                    for path in source.locations.get(table, ())
                ]
                if all(files.exists(self.spark, path) for path in paths):
                    change.commit.folders[table] = paths
                elif table in STAR_TABLES:
                    raise ValueError(
                        f"The table {table} is missing from {', '.join(paths)}."
                    )


class Change:
    """A pending warehouse transaction. Multiple threads may append to it concurrently."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.commit = deepcopy(warehouse.commit)
        self.commit.version += 1
        self._warehouse = warehouse
        self._written: list[files.ManagedFolder] = []

    def tables(self) -> Tables:
        """Return the tables, including this transaction's uncommitted writes."""
        return self._warehouse.view(self.commit.folders.copy())

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows cast to the table's schema, and return them as written.

        Rows are rebalanced by month or bucket first, or every task would write a file to each.
        """
        partition = get_partition_expr(table)
        if partition is not None:
            df = df.withColumn("_part", partition).hint("rebalance", "_part")
        return self.append_as_partitioned(table, df)

    def append_as_partitioned(self, table: str, df: DataFrame) -> DataFrame:
        """Like `append`, but write one file per partition of `df` for each month or bucket."""
        root = self._warehouse.root
        version = self.commit.version
        folder = files.ManagedFolder(self.spark, f"{root}/{table}", f"v{version}")
        new_paths = [f"{table}/{folder.name}"]
        self._written.append(folder)
        _created_folders[root][new_paths[0]] = version, folder
        typed_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[table])
        )
        partition = get_partition_expr(table)
        if partition is not None:
            name = (
                MONTH_PARTITION_COLUMN
                if table in MONTH_PARTITIONED_TABLES
                else "bucket"
            )
            typed_df.withColumn(name, partition).write.mode("append").partitionBy(
                name
            ).parquet(folder.path)
            partition_dirs = files.list_matching_names(
                self.spark, folder.path, f"{name}=*"
            )
            new_paths = [f"{table}/{folder.name}/{subdir}" for subdir in partition_dirs]
        else:
            typed_df.write.mode("append").parquet(folder.path)
        self.commit.folders.setdefault(table, []).extend(new_paths)
        _log.info("Wrote %s", folder.path)
        return self._warehouse.view({table: new_paths})[table]

    def clear(self, table: str) -> None:
        self.commit.folders[table] = []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from its previous contents."""
        self.clear(table)
        return self.append(table, df)

    def take_out(
        self, table: str, partitions: Collection[date | int | str]
    ) -> DataFrame:
        """Detach the directories that may hold the given months or buckets; return all their rows.

        The caller must append any rows it wants to retain. Other directories are never rewritten.
        """
        partition_values = set(map(str, partitions))
        retained, detached = [], []
        for folder in self.commit.folders.get(table, []):
            may_match = (
                part_of(folder) in partition_values
                if part_of(folder)
                else bool(partition_values)
            )
            (detached if may_match else retained).append(folder)
        self.commit.folders[table] = retained
        return self._warehouse.view({table: detached})[table]

    def discard(self) -> None:
        """Delete the directories written by this transaction."""
        for folder in self._written:
            folder.remove()


def get_partition_expr(table: str) -> Column | None:
    """Return the table's month or bucket partition expression, or None if it is unpartitioned."""
    if table in MONTH_PARTITIONED_TABLES:
        return F.trunc(MONTH_PARTITIONED_TABLES[table], "month")
    if table in _BUCKETED_TABLES:
        return F.pmod(F.xxhash64(_BUCKETED_TABLES[table]), F.lit(_NUM_BUCKETS))
    return None


def open_folder(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in a warehouse or a plain directory of Parquet tables."""
    if files.exists(spark, f"{folder}/{_COMMITS_DIR}"):
        return Warehouse(spark, folder).tables()
    return Tables.in_folder(spark, folder)


def open_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Resolve any source to a mapping of table names to DataFrames."""
    return source if isinstance(source, Mapping) else open_folder(spark, source)


def working_copy(spark: SparkSession, star_dir: str) -> Warehouse:
    """Create a shallow clone of the star schema for dry runs, deleted when the application ends."""
    warehouse = Warehouse(spark, create_session_folder(spark, "working-copy"))
    warehouse.adopt(open_folder(spark, star_dir))
    return warehouse


def _read_latest_commit(spark: SparkSession, folder: str) -> Commit:
    name = files.get_last_matching_name(spark, folder, "*.json")
    return (
        Commit(**json.loads(files.read_text(spark, f"{folder}/{name}")))
        if name
        else Commit()
    )
