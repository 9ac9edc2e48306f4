"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row(columns: Sequence[str] | None = None) -> Column:
    """Pack `columns` (default: all) into a `row` struct, isolating them from internal columns."""
    return F.struct(*(columns or ["*"])).alias("row")


def unpack_row(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Select the fields of `row`, then `result_columns`, which replace fields of the same name."""
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough), *result_columns
    )
