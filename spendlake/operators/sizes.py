"""Size estimates from Spark's plan statistics, used to choose a strategy without scanning data."""

from pyspark.sql import DataFrame, SparkSession

from spendlake.runtime.scratch import materialize

# Session config keys for the row count and input size that a single task can safely handle.
TASK_ROWS = "spendlake.task.rows"
TASK_BYTES = "spendlake.task.bytes"
_DEFAULTS = {TASK_ROWS: 100_000, TASK_BYTES: 8 * 1024**2}


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows for one key that a single task can safely process."""
    return _get_int_conf(spark, TASK_ROWS)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the combined inputs of `df` are small enough for a single task."""
    leaves = _get_optimized_plan(df).collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return input_bytes < _get_int_conf(df.sparkSession, TASK_BYTES)


def is_broadcastable(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _get_optimized_plan(table).stats().sizeInBytes() <= threshold


def with_known_size(df: DataFrame) -> DataFrame:
    """Materialize an aggregate before a join, unless it is already estimated to be broadcastable.

    Spark assumes an aggregate is as large as its input and would shuffle the other side of the
    join. Materializing it gives the optimizer its actual size.
    """
    return df if is_broadcastable(df) else materialize(df)
