"""Read billing tables by name, using their declared schemas."""

import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.months import invoiced_between
from spendlake.schemas import TABLE_SCHEMAS

# The input to every query: the path of a warehouse or a plain directory of Parquet tables, or a
# mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]

MONTH_PARTITION_COLUMN = "invoice_month"


class Tables(Mapping[str, DataFrame]):
    """A snapshot of the billing tables, each backed by a fixed list of Parquet locations."""

    def __init__(
        self, spark: SparkSession, locations: Mapping[str, Sequence[str]]
    ) -> None:
        self.spark = spark
        self.locations = locations

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Open a plain directory in which each table is a file or directory `<name>.parquet`."""
        return cls(
            spark, {name: [f"{folder}/{name}.parquet"] for name in TABLE_SCHEMAS}
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has no locations."""
        locations = self.locations.get(name)
        if not locations:
            # limit(0) tells the optimizer the table is empty, so it eliminates joins with it.
            return self.spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)
        # A table from a plain directory may have any partitioning, so it needs a separate scan.
        plain_paths = [path for path in locations if path.endswith(".parquet")]
        warehouse_paths = [path for path in locations if path not in plain_paths]
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        scans = [
            reader.parquet(*paths) for paths in (plain_paths, warehouse_paths) if paths
        ]
        return reduce(DataFrame.unionByName, scans)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def part_of(location: str) -> str | None:
    """Return a location's month or bucket partition value, or None if it may contain any."""
    match = re.search(rf"/(?:{MONTH_PARTITION_COLUMN}|bucket)=([^/]+)$", location)
    return match[1] if match else None


def facts_between(
    tables: Mapping[str, DataFrame], first_month: date | None, last_month: date
) -> DataFrame:
    """Return the facts for a range of months, pruning other partitions before file listing."""
    first_month = (first_month or date.min).replace(day=1)
    if isinstance(tables, Tables):
        start = first_month.isoformat()
        end = last_month.isoformat()
        paths = tables.locations.get("cost_facts", ())
        selected_paths = [
            path for path in paths if start <= (part_of(path) or start) <= end
        ]
        tables = Tables(tables.spark, {"cost_facts": selected_paths})
    return tables["cost_facts"].filter(invoiced_between(first_month, last_month))
