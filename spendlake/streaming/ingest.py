"""Streaming jobs that ingest charges as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlake.functions.predicates import is_complete
from spendlake.plans.cost_ids import ORDER_BY_ARRIVAL
from spendlake.plans.landing_ledger import land_new_files
from spendlake.plans.merge import insert_facts
from spendlake.sources import Warehouse
from spendlake.sources.landing import watch_exports
from spendlake.streaming.runner import Pace, commit_batches, start_stream, watch_table


def ingest_exports(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append the valid charges from each new export to the `landed_charges` table.

    This is the streaming version of `land_exports`. Each batch lists the directory once and reads,
    by path, the files missing from the `landed_files` ledger. Every file is therefore ingested
    exactly once, regardless of its timestamp or how late it arrives.
    """

    def ingest_batch(listing_df: DataFrame, batch_id: int) -> None:
        land_new_files(
            Warehouse(spark, warehouse_dir), listing_df, landing_dir, pace.max_bytes
        )

    listings_df = watch_exports(spark, landing_dir)
    return start_stream(
        "ingest_exports", listings_df, warehouse_dir, ingest_batch, pace
    )


def dedupe_charges(
    spark: SparkSession, inbox_dir: str, warehouse_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Insert staged charges from `inbox_dir` into `cost_facts`, skipping keys that already exist.

    The fact table serves as the deduplication state, so arbitrarily late duplicates are detected
    without a watermark. Within a batch, the first row by landed_at, file and line is kept. Charges
    missing a required value are dropped; ids are not validated.
    """
    charges_df = watch_table(spark, inbox_dir, "staged_costs", pace).filter(
        is_complete()
    )
    apply_batch = partial(insert_facts, file_order=ORDER_BY_ARRIVAL)
    return commit_batches(
        "dedupe_charges", charges_df, warehouse_dir, apply_batch, pace
    )
