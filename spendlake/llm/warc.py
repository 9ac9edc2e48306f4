"""Deterministic writer and reader for sharded WARC archives.

Records are sorted by URL and page id and range-partitioned on bounds that depend only on the data,
so the same pages produce byte-identical files on any cluster and after any retry. Each file gets
its final name only when fully written, and publishing the manifest commits the archive.
"""

import gzip
import hashlib
import io
import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlake.llm import task_files
from spendlake.llm.text import or_empty
from spendlake.llm.warc_format import (
    parse_page_record,
    encode_warcinfo_record,
    encode_page_record,
    read_records,
)
from spendlake.operators.joins import lookup
from spendlake.runtime import files
from spendlake.runtime.scratch import materialize, passing_steps

MANIFEST = "manifest.json"

_FILE_SCHEMA = "name string, records long, bytes long, sha256 string"
_PAGE_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, "
    "payload_bytes long, payload_digest string, refers_to long, file string"
)

# Estimated header size per record, used when balancing shards.
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 32
# URL prefix length used in shard bounds, to keep the bounds small.
_BOUND_BYTES = 256
_READ_BATCH_BYTES = 8 * 1024**2


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    shards: int | None = None,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc),
) -> list[dict]:
    """Write one record per (`page_id`, `url`, `html`) row and return the manifest's file entries.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest (id, URL)
    becomes a response, and the rest become revisits that reference it and carry no payload. Files
    roll over before exceeding `max_file_bytes` compressed, unless a single record is too large.
    `shards` defaults to the square root of the input size in MiB, e.g. 10,000 for 100 TB.

    Null html is written as an empty payload and a null URL as `about:blank`. A null id sorts first
    and its header is omitted. Duplicate rows each get a record, and empty input produces an archive
    with no data files. Other columns are ignored.

    Raises FileExistsError if `folder` already contains an archive.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} holds an archive already.")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            members = _iter_gzip_members(shard_rows, min_revisit_bytes, date)
            shard_entries = _write_files(members, folder, shard, max_file_bytes, date)
            yield pa.RecordBatch.from_pylist(list(shard_entries))

    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"sha1": F.unhex(F.sha1("payload")), "size": F.length("payload")})
    with passing_steps(spark):
        metadata = materialize(records.drop("payload"))
        originals = materialize(
            metadata.where(F.col("size") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("rows"),
            )
            .where(F.col("rows") > 1)
            .drop("rows")
        )
        bounds = _compute_shard_bounds(metadata, shards)
        is_revisit = ~F.struct("page_id", "url").eqNullSafe(F.col("original"))
        written_files = (
            lookup(records, originals, ["sha1"], "left", spread_by=["page_id", "url"])
            .withColumn("original", F.when(is_revisit, F.col("original")))
            .withColumn("payload", F.when(F.isnull("original"), F.col("payload")))
            .withColumn("key", _sort_key())
            .withColumn("shard", _find_shard("key", bounds))
            .repartitionById(len(bounds) + 1, "shard")
            .sortWithinPartitions("shard", "key", "url", "page_id", "sha1")
            .drop("key")
            .mapInArrow(write_shards, _FILE_SCHEMA)
        )
        # Safe to collect: one row per file.
        entries = sorted(
            (row.asDict() for row in written_files.collect()), key=itemgetter("name")
        )
    files.publish_text(
        spark, f"{folder}/{MANIFEST}", json.dumps({"files": entries}, indent=1)
    )
    return entries


def _sort_key() -> Column:
    """Build a binary key that sorts by URL prefix, then page id, then payload digest."""
    unsigned_id = F.coalesce("page_id", F.lit(-(2**63))).bitwiseXOR(F.lit(-(2**63)))
    return F.concat(
        F.substring(or_empty("url").cast("binary"), 1, _BOUND_BYTES),
        F.unhex(F.lpad(F.hex(unsigned_id), 18, "0")),
        F.col("sha1"),
    )


def _compute_shard_bounds(metadata: DataFrame, shards: int | None) -> list[bytes]:
    """Compute deterministic shard boundary keys. Spark's own range bounds vary between runs.

    Records are sampled by key hash, with probability proportional to their size.
    """
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 1
    shards = shards or math.ceil(math.sqrt(total_bytes / 1024**2))
    uniform_hash = F.xxhash64(_sort_key()) / 2.0**64 + 0.5
    sampled = metadata.where(
        uniform_hash < weight * (shards * _SAMPLES_PER_SHARD / total_bytes)
    )
    keys = sorted(
        bytes(key) for (key,) in sampled.select(_sort_key()).distinct().collect()
    )
    return sorted(
        {keys[len(keys) * shard // shards] for shard in range(1, shards) if keys}
    )


def _find_shard(key_col: str, bounds: list[bytes]) -> Column:
    @F.arrow_udf("int")
    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    return search(key_col)


def _iter_gzip_members(
    pages: Iterable[dict], min_revisit_bytes: int, date: str
) -> Iterator[bytes]:
    for _, duplicates in groupby(pages, itemgetter("url", "page_id", "sha1")):
        for dup_index, page in enumerate(duplicates):
            is_self_revisit = dup_index > 0 and page["size"] >= min_revisit_bytes
            original = page["original"] or (page if is_self_revisit else None)
            yield encode_page_record(page, dup_index, original, date)


def _write_files(
    members: Iterator[bytes], folder: str, shard: int, max_file_bytes: int, date: str
) -> Iterator[dict]:
    """Write one shard's records, rolling over to a new file at the size limit."""
    file_indices = count()
    member = next(members, None)
    while member:
        file_index = next(file_indices)
        warcinfo = encode_warcinfo_record(shard, file_index, date)
        size = len(warcinfo)
        n_records = 0
        checksum = hashlib.sha256(warcinfo)
        with task_files.Draft(folder) as temp_file:
            temp_file.write(warcinfo)
            while member and (n_records == 0 or size + len(member) <= max_file_bytes):
                temp_file.write(member)
                checksum.update(member)
                size, n_records, member = (
                    size + len(member),
                    n_records + 1,
                    next(members, None),
                )
            # The name includes the checksum, so a file is only overwritten by identical content.
            name = (
                f"pages-{shard:06}-{file_index:05}-{checksum.hexdigest()[:16]}.warc.gz"
            )
            temp_file.commit(name)
        yield {
            "name": name,
            "records": n_records,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Stream the files in an archive's manifest, producing one row per response or revisit.

    Returns `page_id`, `url`, `record_id`, `record_type`, `payload_bytes` and `payload_digest` (both
    describe the full payload, even for revisits), `refers_to` (the page id a revisit references),
    `file` and, if `payloads` is set, each response's `payload`. Corrupt or missing records fail
    the job.
    """
    entries = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["files"]
    folder = files.qualify_path(spark, folder)
    schema = StructType.fromDDL(_PAGE_SCHEMA + (", payload binary" if payloads else ""))
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_indices = chain.from_iterable(batch["id"].to_pylist() for batch in batches)
        pages, batch_bytes = [], 0
        for page in chain.from_iterable(
            _read_file(folder, entries[i]) for i in file_indices
        ):
            pages.append(page)
            batch_bytes += page["payload_bytes"] + _HEADER_BYTES
            if batch_bytes > _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)
                pages, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, arrow_schema)

    file_tasks = spark.range(len(entries), numPartitions=max(1, len(entries)))
    return file_tasks.mapInArrow(read_files, schema)


def _read_file(folder: str, entry: dict) -> Iterator[dict]:
    n_records = 0
    with task_files.reading(f"{folder}/{entry['name']}") as compressed:
        decompressed = io.BufferedReader(gzip.GzipFile(fileobj=compressed, mode="rb"))
        for headers, block in read_records(decompressed):
            if headers["WARC-Type"] != "warcinfo":
                n_records += 1
                yield parse_page_record(headers, block) | {"file": entry["name"]}
    if n_records != entry["records"]:
        raise ValueError(
            f"{entry['name']} holds {n_records} of {entry['records']} records."
        )
