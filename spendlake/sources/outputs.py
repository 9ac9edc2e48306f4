"""Write results as plain Parquet tables for dashboards and other downstream tools."""

from pyspark.sql import DataFrame

from spendlake.runtime.scratch import create_session_folder


def write_output(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    *,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Overwrite the table `<output_dir>/<name>` and read it back.

    With `keep_other_partitions`, only the partitions present in `df` are overwritten. Without
    `output_dir`, the table is written to a shared directory that lasts until the application ends.
    """
    spark = df.sparkSession
    path = f"{output_dir or create_session_folder(spark, 'output')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        mode = "dynamic" if keep_other_partitions else "static"
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", mode)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
