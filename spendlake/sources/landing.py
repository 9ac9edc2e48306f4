"""Reading the landing folder, in which billing exports arrive as text files.

Every file counts, whatever its name, depth and size. Its name is its path within the folder; one
that no file system allows can land as `encoded=<its URL-encoded name>`. Text is UTF-8, and is
unpacked first if the name ends in .gz, .deflate, .bz2 or .zst.

The executors list the folder once, and then read files by their paths. Each file is cut into
pieces. A first pass counts their lines and finds the header and invoice date, so that the second
can give every line its number and its file's properties without a shuffle.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.functions.csv_fields import remove_suffix
from spendlake.operators.sizes import shuffle_partitions
from spendlake.runtime import files
from spendlake.runtime.scratch import materialize
from spendlake.runtime.workers import pickle_module_by_value
from spendlake.sources.export_files import CODECS, ExportFolder
from spendlake.sources.export_format import DATE_LINE_LIMIT, derive_file_properties

pickle_module_by_value(__name__)

# Session config: files larger than this are split across tasks, unless they are compressed.
SPLIT_BYTES = "spendlake.landing.pieceBytes"
_DEFAULT_SPLIT_BYTES = 32 * 1024**2

_BATCH_BYTES = 4 * 1024**2
_ROW_BYTES = 256

_LISTING_SCHEMA = (
    "path string, file_name string, size long, modified_at long, is_folder boolean"
)
_SPLIT_METADATA_SCHEMA = "lines long, checksum long, header_at long, date_at long, date_line string, problem string"


def list_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List files without opening them: path, file_name, size, and modified_at in microseconds."""
    return _list_files_per_request(spark.range(1, numPartitions=1), landing_dir)


def watch_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a stream in which each micro-batch holds the current result of `list_exports`."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return _list_files_per_request(reader.load().select("value"), landing_dir)


def read_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every file in the landing directory with `read_listed_exports`."""
    return read_listed_exports(list_exports(spark, landing_dir), landing_dir)


def read_listed_exports(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Read every line of the listed files, with its line number and file properties.

    A file that yields no lines gets one placeholder row with line_no 0, null text, and file_status
    `empty`, `unreadable` (decompression failed) or `temporary` (a suffix such as .part). The job
    fails if a listed file is missing or is modified while being read.
    """
    splits_df = materialize(_get_splits_with_metadata(listing, landing_dir))

    def read_split(folder: ExportFolder, split: dict) -> Iterable[dict]:
        return folder.numbered_chunks(split) if split["lines"] else [{}]

    file_cols = [
        "file_name",
        "modified_at",
        "header_line_no",
        "invoice_date",
        "file_status",
    ]
    schema_ddl = (
        f"{splits_df.select(file_cols).schema.toDDL()}, lines_before long, text binary"
    )
    lines = F.split(F.make_valid_utf8(F.col("text").cast("string")), "\n")
    return (
        _flat_map_rows(
            _repartition_for_parallelism(splits_df, "path", "start"),
            landing_dir,
            read_split,
            schema_ddl,
        )
        .select(
            *file_cols, "lines_before", F.posexplode_outer(lines).alias("place", "line")
        )
        .select(
            *file_cols,
            F.coalesce(F.col("lines_before") + F.col("place") + 1, F.lit(0)).alias(
                "line_no"
            ),
            remove_suffix(F.col("line"), "\r").alias("line_text"),
        )
    )


def _list_files_per_request(requests_df: DataFrame, landing_dir: str) -> DataFrame:
    """List files once per row of `requests_df`: the top level, then subdirectories in parallel."""
    if not files.exists(requests_df.sparkSession, landing_dir):
        raise ValueError(f"There is no folder {landing_dir}.")

    def expand_entry(folder: ExportFolder, entry: dict) -> Iterable[dict]:
        return (
            folder.entries(entry["path"], recursive=True)
            if entry["is_folder"]
            else [{}]
        )

    top_level_df = _flat_map_rows(
        requests_df, landing_dir, lambda folder, _: folder.entries(), _LISTING_SCHEMA
    )
    entries_df = _flat_map_rows(
        _repartition_for_parallelism(top_level_df, "path"),
        landing_dir,
        expand_entry,
        _LISTING_SCHEMA,
    )
    return entries_df.where(~F.col("is_folder")).drop("is_folder")


def _get_splits_with_metadata(listing: DataFrame, landing_dir: str) -> DataFrame:
    """Return the file splits, each with its `lines_before` offset and file properties."""
    split_bytes = int(
        listing.sparkSession.conf.get(SPLIT_BYTES, str(_DEFAULT_SPLIT_BYTES))
    )
    is_compressed = F.col("path").rlike(rf"({'|'.join(map(re.escape, CODECS))})\z")
    max_start = F.when(is_compressed, 0).otherwise(
        F.greatest(F.col("size") - 1, F.lit(0))
    )
    end = F.col("start") + split_bytes
    splits_df = listing.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), max_start, F.lit(split_bytes).cast("long"))),
    ).withColumn("end", F.when(end <= max_start, end))
    scanned_df = _flat_map_rows(
        _repartition_for_parallelism(splits_df, "path", "start"),
        landing_dir,
        lambda folder, split: [folder.survey(split)],
        f"{splits_df.schema.toDDL()}, {_SPLIT_METADATA_SCHEMA}",
    )

    file_window = Window.partitionBy("path")
    lines_before = F.col("lines_before")
    date_pos = lines_before + F.col("date_at")
    header_line_no, invoice_date, status = derive_file_properties(
        F.min(lines_before + F.col("header_at")).over(file_window),
        F.min_by("date_line", F.when(date_pos <= DATE_LINE_LIMIT, date_pos)).over(
            file_window
        ),
    )
    empty_status = F.when(F.sum("lines").over(file_window) == 0, "empty")
    cumulative_lines = F.sum("lines").over(file_window.orderBy("start"))
    return (
        scanned_df.withColumn("lines_before", cumulative_lines - F.col("lines"))
        .select("*", header_line_no, invoice_date, status)
        .withColumn("file_status", F.coalesce("problem", empty_status, "file_status"))
        .where((F.col("lines") > 0) | (F.col("start") == 0))
    )


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Set an explicit partition count so Spark does not coalesce small but expensive partitions."""
    spark = df.sparkSession
    num_partitions = min(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)


def _flat_map_rows(
    df: DataFrame,
    landing_dir: str,
    func: Callable[[ExportFolder, dict], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Emit one row per result of `func`, filling any columns it omits from the input row."""
    uri = files.qualify_path(df.sparkSession, landing_dir)
    schema = StructType.fromDDL(schema_ddl).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExportFolder(uri)
        results = []
        buffered_bytes = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(folder, row):
                results.append(row | result)
                buffered_bytes += _ROW_BYTES + len(result.get("text", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)
