"""Write a stream to a warehouse with exactly-once semantics.

Spark's checkpoint, stored under `<warehouse>/_streams/<name>`, records the files in each batch and
replays the last batch on restart. A batch's writes are committed atomically with its batch id, so a
replay of a committed batch is detected and skipped. Batch ids are only meaningful within their
checkpoint, so a stream that has lost its checkpoint fails.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.schemas import TABLE_SCHEMAS
from spendlake.sources import Warehouse
from spendlake.sources.warehouse import Change


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    interval: how often to poll for new files, such as "5 minutes". If unset, the stream processes
        the available files and stops, which suits a scheduled job.
    max_bytes: approximate read limit per batch. If unset, a batch reads all available files.
    """

    interval: str | None = None
    max_bytes: int | None = None

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    @property
    def source_options(self) -> dict[str, str]:
        # By default Spark would ignore a late file whose timestamp is more than a week behind.
        options = {"maxFileAge": "36500d"}
        return options | (
            {"maxBytesPerTrigger": str(self.max_bytes)} if self.max_bytes else {}
        )


def watch_table(
    spark: SparkSession, inbox_dir: str, table: str, pace: Pace
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the schema of `table`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**pace.source_options)
        .parquet(inbox_dir)
    )


def commit_batches(
    name: str,
    stream_df: DataFrame,
    warehouse_dir: str,
    apply_batch: Callable[[Change, DataFrame], None],
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that passes each micro-batch to `apply_batch` in its own transaction."""
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        checkpoint_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        stream_key = f"{name}/{checkpoint_id}"
        high_water_marks = warehouse.commit.marks
        if stream_key not in high_water_marks and any(
            key.startswith(f"{name}/") for key in high_water_marks
        ):
            raise RuntimeError(
                f"The stream {name} has lost its checkpoint in {warehouse.root}."
            )
        if batch_id > high_water_marks.get(stream_key, -1):
            with warehouse.change() as change:
                apply_batch(change, batch_df)
                change.commit.marks[stream_key] = batch_id
        elif output_mode != "append":
            # Spark only persists aggregation state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return start_stream(name, stream_df, warehouse_dir, commit_batch, pace, output_mode)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream whose batches may be repeated, with its checkpoint in the warehouse."""
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse_dir}/_streams/{name}")
        .trigger(**pace.trigger)
        .start()
    )
