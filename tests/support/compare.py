"""Helpers for comparing Spark and DuckDB results computed from the same Parquet files."""

import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(file_pattern).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, defaulting to all columns."""
    table = _as_arrow(result)
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return `rows_of` sorted ascending with nulls first. Floats are excluded from the sort key."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows_of(result, *columns), key=sort_key)


def assert_matches_sql(
    result: DataFrame | pa.Table,
    sql: str,
    data_dir: str,
    ordered_by: Sequence[str] = (),
) -> None:
    """Assert that schema and rows match the SQL result. Row order is checked on `ordered_by` only."""
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert _describe_schema(actual) == _describe_schema(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    if ordered_by:
        assert rows_of(actual, *ordered_by) == rows_of(expected, *ordered_by)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _describe_schema(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
