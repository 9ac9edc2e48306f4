"""List export files and read file splits on the executors.

Spark's built-in readers skip empty files and names starting with `_` or `.`, treat subdirectories
as partitions, and strip a byte order mark only in line-by-line mode. No landed data may be dropped,
so files are opened directly here. This module only handles bytes; Spark decodes them into lines.
"""

import re
import zlib
from collections.abc import Iterator
from pathlib import PurePosixPath
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs

from spendlake.runtime.task_storage import resolve_filesystem
from spendlake.runtime.workers import pickle_module_by_value
from spendlake.sources.export_format import (
    DATE_LINE_LIMIT,
    DATE_LINE_PATTERN,
    HEADER_PREFIX,
)

pickle_module_by_value(__name__)

ENCODED_NAME_PREFIX = "encoded="

# The gzip codec also decompresses zlib streams.
CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}

# Suffixes of checksum files and in-progress transfers.
_TEMP_FILE_SUFFIXES = (".crc", ".crdownload", ".part", ".tmp", "._COPYING_")

_CHUNK_BYTES = 1024**2


class ExportFolder:
    """A landing folder. A `path` is relative to it, and a piece is a run of lines of one file."""

    def __init__(self, uri: str) -> None:
        self._storage, root = resolve_filesystem(uri)
        self._root = root.rstrip("/") + "/"

    def entries(self, folder: str = "", recursive: bool = False) -> Iterator[dict]:
        selector = fs.FileSelector(self._root + folder, recursive=recursive)
        for entry in self._storage.get_file_info(selector):
            path = entry.path.removeprefix(self._root)
            yield {
                "path": path,
                "file_name": _decode_file_name(path),
                "size": entry.size or 0,
                "modified_at": (entry.mtime_ns or 0) // 1000,
                "is_folder": entry.type == fs.FileType.Directory,
            }

    def survey(self, split: dict) -> dict:
        """Return a split's line count, checksum, first header and date line, or its `problem`."""
        if split["path"].endswith(_TEMP_FILE_SUFFIXES):
            return {"lines": 0, "problem": "temporary"}
        try:
            return self._survey(split)
        except OSError:
            # If the raw bytes cannot be read in full, this is a storage error and the job fails.
            with self._storage.open_input_file(self._root + split["path"]) as raw_file:
                while raw_file.read(_CHUNK_BYTES):
                    pass
        try:
            return self._survey(split)
        except OSError:
            return {"lines": 0, "problem": "unreadable"}

    def _survey(self, split: dict) -> dict:
        metadata = {"lines": 0, "checksum": 0}
        for chunk in self._chunks(split):
            lines_before = metadata["lines"]
            if (offset := (b"\n" + chunk).find(f"\n{HEADER_PREFIX}".encode())) >= 0:
                metadata.setdefault(
                    "header_at", lines_before + chunk.count(b"\n", 0, offset) + 1
                )
            leading_lines = chunk.split(b"\n", max(0, DATE_LINE_LIMIT - lines_before))[
                :-1
            ]
            for line_no, line in enumerate(leading_lines, start=lines_before + 1):
                text = line.removesuffix(b"\r").decode(errors="replace")
                if "date_at" not in metadata and re.search(
                    DATE_LINE_PATTERN, text, re.DOTALL
                ):
                    metadata |= {"date_at": line_no, "date_line": text}
            metadata["lines"] += chunk.count(b"\n")
            metadata["checksum"] = zlib.crc32(chunk, metadata["checksum"])
        return metadata

    def numbered_chunks(self, split: dict) -> Iterator[dict]:
        """Yield the `text` of a scanned split in chunks, each with its `lines_before` offset."""
        lines_before, checksum = split["lines_before"], 0
        for chunk in self._chunks(split):
            yield {"lines_before": lines_before, "text": chunk[:-1]}
            lines_before += chunk.count(b"\n")
            checksum = zlib.crc32(chunk, checksum)
        if checksum != split["checksum"]:
            raise RuntimeError(f"{split['path']} changed while it was read; run again.")

    def _chunks(self, split: dict) -> Iterator[bytes]:
        """Yield chunks of complete lines, each terminated by a newline.

        A split contains the lines that begin after its `start` and no later than its `end`. A
        file's first split also contains the first line, and its last split has no end offset.
        """
        position, end = split["start"], split["end"]
        skip_first_line, partial_line = position > 0, []
        for data in self._blocks(split["path"], position):
            chunk_start = data.find(b"\n") + 1 if skip_first_line else 0
            split_end = (
                0 if end is None else data.find(b"\n", max(0, end - position)) + 1
            )
            if chunk_end := split_end or data.rfind(b"\n") + 1:
                if chunk_end > chunk_start:
                    yield b"".join([*partial_line, data[chunk_start:chunk_end]])
                skip_first_line, partial_line = False, []
            if split_end:
                return
            if not skip_first_line:
                partial_line.append(data[chunk_end:])
            position += len(data)
        if any(partial_line):
            yield b"".join([*partial_line, b"\n"])

    def _blocks(self, path: str, start: int) -> Iterator[bytes]:
        with self._storage.open_input_file(self._root + path) as raw_file:
            raw_file.seek(start)
            codec = CODECS.get(PurePosixPath(path).suffix)
            stream = pa.CompressedInputStream(raw_file, codec) if codec else raw_file
            while data := stream.read(_CHUNK_BYTES):
                yield data


def _decode_file_name(path: str) -> str:
    match = re.fullmatch(f"{ENCODED_NAME_PREFIX}((?:[^%]|%[0-9A-Fa-f]{{2}})*)", path)
    return unquote_plus(match[1]) if match else path
