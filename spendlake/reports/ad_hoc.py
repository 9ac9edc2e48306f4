"""Ad hoc SQL queries for cases the standard reports do not cover."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.schemas import DIMENSIONS
from spendlake.sources import Source, open_tables

_VIEW_ALIASES = {"cost_facts": "cost"} | {d.table: d.label for d in DIMENSIONS}


def ad_hoc_query(spark: SparkSession, source: Source, sql: str) -> DataFrame:
    """Run a Spark SQL query against the star schema.

    The tables are registered as session-scoped temporary views, under their own names and the
    aliases cost, project, service and sku.
    """
    tables = open_tables(spark, source)
    for table, alias in _VIEW_ALIASES.items():
        df = tables[table]
        df.createOrReplaceTempView(table)
        df.createOrReplaceTempView(alias)
    return spark.sql(sql)
