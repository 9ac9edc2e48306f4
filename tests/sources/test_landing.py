import bz2
import gzip
import os
import zlib
from itertools import product

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from spendlake import plans
from spendlake.exports import read_typed_rows
from spendlake.plain_sql import load_statement
from spendlake.runtime.scratch import materialize
from spendlake.runtime.session import overriding
from spendlake.sources import export_files, open_folder
from spendlake.sources.landing import (
    SPLIT_BYTES,
    list_exports,
    read_exports,
    read_listed_exports,
)
from tests.support.awkward import make_edge_case_exports
from tests.support.compare import (
    assert_matches_sql,
    physical_plan,
    rows_of,
    sorted_rows,
)
from tests.support.tables import make_export, make_export_line, write_exports

SMALL_SPLIT_CONF = {SPLIT_BYTES: "37"}


@pytest.fixture(params=[{}, SMALL_SPLIT_CONF], ids=["whole", "in blocks"])
def either_way(spark, request):
    with overriding(spark, request.param):
        yield


def test_edge_case_exports_match_reference_sql(
    spark, tmp_path, awkward_dir, either_way
):
    landing_dir = write_exports(tmp_path / "landing folder", make_edge_case_exports())
    assert_matches_sql(
        read_typed_rows(spark, landing_dir), load_statement("typed_rows"), awkward_dir
    )


def test_reads_same_lines_regardless_of_line_endings_and_compression(
    spark, tmp_path, either_way
):
    lines = make_export(
        make_export_line(sku_name="inner\rreturn"), "", make_export_line("2")
    )
    text = "\n".join(lines).encode()
    files = {
        "_underscore.csv": text,
        "open-ended.csv": text,
        "packed.csv.bz2": bz2.compress(text),
        "packed.csv.deflate": zlib.compress(text),
        "packed.csv.gz": gzip.compress(text + b"\n"),
        "windows.csv": text.replace(b"\n", b"\r\n") + b"\r\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines_df = read_exports(spark, str(tmp_path))
    assert sorted_rows(
        lines_df, "file_name", "line_no", "line_text", "file_status"
    ) == [
        (name, line_no, line, "ok")
        for name in files
        for line_no, line in enumerate(lines, start=1)
    ]


def test_invalid_utf8_bytes_decode_to_replacement_character(
    spark, tmp_path, either_way
):
    # Deliberately written in the wrong encoding.
    text = "\n".join(make_export(make_export_line(sku_name="Café au lait")))
    (tmp_path / "a.csv").write_bytes(text.encode("latin-1"))
    typed_df = read_typed_rows(spark, str(tmp_path))
    assert rows_of(typed_df, "sku_name", "cost") == [("Caf� au lait", 1)]


def test_same_file_name_in_different_subfolders_is_listed_separately(spark, tmp_path):
    for region in ("east", "west"):
        write_exports(tmp_path / f"region={region}", {"a.csv": make_export()})
    names = sorted_rows(list_exports(spark, str(tmp_path)), "file_name")
    assert names == [("region=east/a.csv",), ("region=west/a.csv",)]


def test_listing_decodes_percent_encoded_file_names(spark, tmp_path):
    landing_dir = write_exports(
        tmp_path, {"encoded=_10%3A30.csv": make_export(), "encoded=100%": make_export()}
    )
    names = sorted_rows(list_exports(spark, landing_dir), "file_name")
    assert names == [("_10:30.csv",), ("encoded=100%",)]


def test_parsing_does_not_shuffle_lines_regardless_of_file_size(
    spark, tmp_path, either_way
):
    landing_dir = write_exports(tmp_path, {"a.csv": make_export(make_export_line())})
    plan = physical_plan(read_typed_rows(spark, landing_dir))
    downstream_plan, reader_node, _ = plan.partition("MapInArrow")
    assert reader_node and "Exchange" not in downstream_plan


def test_reads_only_listed_files_when_modification_times_interleave(spark, tmp_path):
    landing_dir = write_exports(tmp_path, dict.fromkeys("abcd", ["line"]))
    for mtime, name in enumerate("abcd", start=1_700_000_000):
        os.utime(tmp_path / name, (mtime, mtime))
    listing_df = list_exports(spark, landing_dir)
    lines_df = read_listed_exports(
        listing_df.filter(F.col("file_name").isin("b", "d")), landing_dir
    )
    assert sorted_rows(lines_df, "file_name") == [("b",), ("d",)]
    assert read_listed_exports(listing_df.limit(0), landing_dir).isEmpty()


def test_reads_each_line_once_regardless_of_split_boundaries(tmp_path, monkeypatch):
    folder = export_files.ExportFolder(f"file:{tmp_path}")
    for text, split_bytes, chunk_bytes in product(
        [b"\nab\n\n\nlong line\nc\n", b"a\nbc"], *[range(1, 9)] * 2
    ):
        monkeypatch.setattr(export_files, "_CHUNK_BYTES", chunk_bytes)
        (tmp_path / "a").write_bytes(text)
        chunks = []
        for start in range(0, len(text), split_bytes):
            end = start + split_bytes if start + split_bytes < len(text) else None
            split = {"path": "a", "start": start, "end": end, "lines_before": 0}
            chunks += folder.numbered_chunks(split | folder.survey(split))
        assert b"\n".join(chunk["text"] for chunk in chunks) == text.removesuffix(b"\n")


def test_every_landing_file_is_loaded_or_recorded_as_rejected(
    spark, tmp_path, either_way
):
    lines = make_export(make_export_line("5"))
    text = "\n".join(lines).encode()
    bom = "\N{BYTE ORDER MARK}".encode()
    # Synthetic test files; the last two archives are deliberately corrupt.
    files = {
        "a.csv": (text, "loaded"),
        "2024/05/b.csv": (text, "loaded"),
        "region=east/c.csv": (text, "loaded"),
        "_d [1] 10:30%.csv": (text, "loaded"),
        ".e.csv": (bom + text, "loaded"),
        "f.csv.deflate": (zlib.compress(text), "loaded"),
        "marked-header.csv": (
            bom + "\n".join(lines[2:] + lines[:2]).encode(),
            "no_header",
        ),
        "g.csv.part": (text, "temporary"),
        "empty.csv": (b"", "empty"),
        "empty.csv.gz": (b"", "empty"),
        "plain.csv.gz": (text, "unreadable"),
        "cut.csv.gz": (gzip.compress(text)[:-9], "unreadable"),
    }
    landing_dir = tmp_path / "landing"
    for name, (content, _) in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    expected = sorted(
        (name, status, int(status == "loaded")) for name, (_, status) in files.items()
    )

    star_tables = plans.full_refresh(spark, str(landing_dir), str(tmp_path / "star"))
    assert (
        sorted_rows(star_tables["loaded_files"], "file_name", "status", "loaded_rows")
        == expected
    )
    for _ in range(2):
        ledger_df = plans.land_exports(
            spark, str(landing_dir), str(tmp_path / "landed")
        )
        assert sorted_rows(ledger_df, "path", "status", "stored_rows") == expected
    skipped = {(name, status) for name, status, loaded in expected if not loaded}
    landed_tables = open_folder(spark, str(tmp_path / "landed"))
    for rejects_df in (star_tables["rejected_lines"], landed_tables["landed_rejects"]):
        assert set(rows_of(rejects_df, "file_name", "reason")) == skipped


def test_read_tolerates_mtime_change_but_fails_on_modified_or_missing_file(
    spark, tmp_path
):
    landing_dir = write_exports(tmp_path, {"a": ["line"]})
    listing_df = materialize(list_exports(spark, landing_dir))
    os.utime(tmp_path / "a", (2_000_000_000, 2_000_000_000))
    lines_df = read_listed_exports(listing_df, landing_dir)
    assert rows_of(lines_df, "line_text") == [("line",)]

    write_exports(tmp_path, {"a": ["else"]})
    with pytest.raises(PythonException, match="changed while it was read"):
        lines_df.collect()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        read_listed_exports(listing_df.withColumn("path", F.lit("gone")), landing_dir)
