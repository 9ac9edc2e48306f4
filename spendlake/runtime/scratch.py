"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendlake.runtime.concurrency import run_concurrently
from spendlake.runtime.files import ManagedFolder
from spendlake.runtime.session import overriding

# By default, shuffle files stay on disk until garbage collection triggers Spark's cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), f"spendlake-{purpose}")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a directory that is deleted on exit."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "spendlake-staging")
    token = _staging_folder.set(folder.path)
    try:
        yield
    finally:
        _staging_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path scoped to the enclosing `staging_area`, or else to the application."""
    return f"{_staging_folder.get() or create_session_folder(spark, 'table')}/{uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and providing size statistics.

    `path` must not exist yet and defaults to a `new_scratch_path`.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Open a `staging_area` that also deletes each step's shuffle files as soon as it finishes."""
    with staging_area(spark), overriding(spark, _SHUFFLE_CLEANUP_CONF):
        yield


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark)
    with passing_steps(spark):
        return materialize(build_df(), path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )
