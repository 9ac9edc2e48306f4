"""Publish the star schema as four plain tables that SQL clients can read without this library."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField

from spendlake.runtime import files
from spendlake.runtime.concurrency import run_concurrently
from spendlake.schemas import CHARGE_COLUMNS, DIMENSIONS, TABLE_SCHEMAS
from spendlake.sources import Source, open_tables, write_output

# Maps each published view name to its source table and columns.
_PUBLISHED_VIEWS = {
    **{
        dimension.label: (dimension.table, dimension.columns)
        for dimension in DIMENSIONS
    },
    "cost": ("cost_facts", ("cost_id", *CHARGE_COLUMNS)),
}


def publish_star(spark: SparkSession, source: Source, output_dir: str) -> list[str]:
    """Write the project, service, sku and cost tables as Parquet, along with their view DDL.

    Republishing overwrites the data and keeps the views valid, though concurrent reads may fail.
    Returns the paths of the Spark SQL and DuckDB DDL files.
    """
    tables = open_tables(spark, source)
    output_path = files.qualify_path(spark, output_dir)

    def write_table(name: str) -> None:
        table, columns = _PUBLISHED_VIEWS[name]
        write_output(tables[table].select(*columns), output_path, name)

    run_concurrently(spark, (partial(write_table, name) for name in _PUBLISHED_VIEWS))
    ddl_builders = {
        f"{output_path}/spark.sql": _build_spark_view_sql,
        f"{output_path}/duckdb.sql": _build_duckdb_view_sql,
    }
    for path, build_ddl in ddl_builders.items():
        statements = (
            build_ddl(
                name,
                [TABLE_SCHEMAS[table][column] for column in columns],
                f"{output_path}/{name}",
            )
            for name, (table, columns) in _PUBLISHED_VIEWS.items()
        )
        files.write_text(
            spark, path, "".join(f"{statement};\n" for statement in statements)
        )
    return list(ddl_builders)


def profile_published_star(spark: SparkSession, output_dir: str) -> DataFrame:
    """Profile every published column by querying the generated views, as a SQL client would."""
    for statement in files.read_text(spark, f"{output_dir}/spark.sql").splitlines():
        spark.sql(statement)
    profile_queries = (
        _build_column_profile_sql(name, field)
        for name in _PUBLISHED_VIEWS
        for field in spark.table(name).schema
    )
    return spark.sql(" UNION ALL ".join(profile_queries))


def _build_spark_view_sql(name: str, fields: list[StructField], location: str) -> str:
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )
    path = location.replace("\\", "\\\\").replace("'", "\\'")
    return f"CREATE OR REPLACE TEMP VIEW {name} ({columns}) USING parquet OPTIONS (path '{path}')"


def _build_duckdb_view_sql(name: str, fields: list[StructField], location: str) -> str:
    columns = ", ".join(
        f"{f.name}::{f.dataType.simpleString()} AS {f.name}" for f in fields
    )
    path = location.removeprefix("file:").replace("s3a://", "s3://").replace("'", "''")
    return f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM '{path}/*.parquet'"


def _build_column_profile_sql(table: str, field: StructField) -> str:
    amount = f"sum({field.name})" if isinstance(field.dataType, DecimalType) else "NULL"
    return f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               coalesce(sum(copies), 0) AS row_count,
               coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS null_count,
               count(value) AS distinct_count,
               string(min(value)) AS min_value, string(max(value)) AS max_value,
               CAST(sum(amount) AS decimal(25, 2)) AS column_total
        FROM (SELECT {field.name} AS value, count(*) AS copies, {amount} AS amount
              FROM {table} GROUP BY {field.name})
    """
