import gzip
import hashlib
import zlib

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from spendlake.llm.task_files import Draft
from spendlake.llm.warc import MANIFEST, read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_PAGES, make_df, prose, with_extra_columns
from tests.support.compare import sorted_rows

PAGES = [
    (i, f"http://site{i % 7}.example/{i}", f"<p>{prose(i % 90)}</p>")
    for i in range(120)
]


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir()}


def test_round_trip_preserves_payloads(spark, tmp_path):
    # The second page is crafted to look like a WARC record boundary.
    pages = [
        (30, "http://long.example/", "é" * 5_000_000),
        (31, None, "\r\n\r\nWARC/1.1\r\n"),
    ]
    pages_df = with_extra_columns(
        make_df(spark, "pages", EDGE_CASE_PAGES + pages), "payload", "size", "shard"
    )
    write_warc(pages_df, str(tmp_path / "an archive"))
    records = read_warc(spark, str(tmp_path / "an archive")).collect()
    responses = [bytes(row.payload) for row in records if row.record_type == "response"]
    assert sorted(responses) == sorted(
        {(html or "").encode() for *_, html in EDGE_CASE_PAGES + pages}
    )
    assert len({row.record_id for row in records}) == len(EDGE_CASE_PAGES + pages)


def test_files_are_sorted_by_url_and_roll_over_at_size_limit(spark, tmp_path):
    manifest_entries = write_warc(
        make_df(spark, "pages", PAGES), str(tmp_path), shards=3, max_file_bytes=9000
    )
    assert (
        len(manifest_entries) > 6
        and len({entry["name"].split("-")[1] for entry in manifest_entries}) == 3
    )
    urls = []
    for entry in manifest_entries:
        data = (tmp_path / entry["name"]).read_bytes()
        assert len(data) == entry["bytes"] <= 9000
        assert hashlib.sha256(data).hexdigest() == entry["sha256"]
        assert b"warcinfo" in zlib.decompressobj(31).decompress(data)
        urls += [
            line
            for line in gzip.decompress(data).split(b"\r\n")
            if b"C-Target-URI" in line
        ]
    assert urls == sorted(urls) and len(urls) == len(PAGES)


def test_output_is_byte_identical_across_row_order_partitioning_and_retries(
    spark, tmp_path, large_plans
):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0 == TaskContext.get().partitionId():
            raise InterruptedError("lost by the test")
        yield from batches

    baseline_df = make_df(spark, "pages", PAGES)
    flaky_df = baseline_df.repartition(3).mapInArrow(
        fail_first_attempt, baseline_df.schema
    )
    for name, pages_df in {"plain": baseline_df, "shaken": flaky_df}.items():
        write_warc(pages_df, str(tmp_path / name), shards=4, max_file_bytes=9000)
    assert read_folder_contents(tmp_path / "plain") == read_folder_contents(
        tmp_path / "shaken"
    )


def test_revisit_records_require_minimum_payload_size(spark, tmp_path):
    pages = [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "a", "xyz")]
    write_warc(make_df(spark, "pages", pages), str(tmp_path), min_revisit_bytes=3)
    records = read_warc(spark, str(tmp_path)).toArrow()
    assert sorted_rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    (warc_path,) = tmp_path.glob("*.warc.gz")
    response_id = dict(sorted_rows(records, "page_id", "record_id"))[4]
    assert (
        f"WARC-Refers-To: {response_id}"
        in gzip.decompress(warc_path.read_bytes()).decode()
    )


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    pages_df = make_df(spark, "pages", PAGES[:3])
    (manifest_entry,) = write_warc(pages_df, str(tmp_path))
    warc_path = tmp_path / manifest_entry["name"]
    (tmp_path / "pages-left-behind.warc.gz").write_bytes(warc_path.read_bytes())
    assert (tmp_path / MANIFEST).exists() and read_warc(
        spark, str(tmp_path)
    ).count() == 3
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))

    # Deliberately corrupt the payloads.
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"<p>", b"<b>"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_attempt_cleans_up_temp_file(tmp_path):
    with pytest.raises(InterruptedError), Draft(f"file:{tmp_path}") as temp_file:
        temp_file.write(b"half")
        assert [path.suffix for path in tmp_path.iterdir()] == [".tmp"]
        raise InterruptedError
    assert read_folder_contents(tmp_path) == {}
