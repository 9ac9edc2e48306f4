"""Reading and writing: export files, folders of Parquet tables, the warehouse and outputs."""

from spendlake.sources.outputs import write_output
from spendlake.sources.tables import Source, Tables, facts_between
from spendlake.sources.warehouse import (
    Warehouse,
    open_folder,
    open_tables,
    working_copy,
)

__all__ = [
    "Source",
    "Tables",
    "Warehouse",
    "facts_between",
    "open_folder",
    "open_tables",
    "working_copy",
    "write_output",
]
