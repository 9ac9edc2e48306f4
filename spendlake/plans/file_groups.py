"""Split a large file list into batches that are committed separately."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILES_PER_COMMIT = 20_000


def iter_file_range_filters(
    files: DataFrame, max_files: int, max_bytes: int | None = None
) -> Iterator[Column]:
    """Yield pushdown-friendly range filters that each select up to `max_files` files by name order.

    With `max_bytes`, a batch also ends at the file whose cumulative `size` reaches that limit.
    """
    if max_files < 1 or (max_bytes is not None and max_bytes < 1):
        raise ValueError("files_per_commit and max_bytes must be at least 1.")
    file_name, remaining = F.col("file_name"), files
    while True:
        within_limit = F.lit(True)
        if max_bytes:
            within_limit = (
                F.sum("size").over(Window.orderBy(file_name)) - F.col("size")
                < max_bytes
            )
        candidates = (
            remaining.orderBy(file_name)
            .limit(max_files)
            .select(F.when(within_limit, file_name).alias("file_name"))
        )
        first_file, last_file, selected_count, candidate_count = candidates.agg(
            F.min(file_name), F.max(file_name), F.count(file_name), F.count("*")
        ).first()
        if selected_count:
            yield file_name.between(first_file, last_file)
        if selected_count == candidate_count < max_files:
            return
        remaining = files.filter(file_name > last_file)
