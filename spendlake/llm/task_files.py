"""Read and write files in shared storage from Python tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from spendlake.runtime.task_storage import resolve_filesystem


class Draft:
    """A temporary output file, unique to a task attempt and ignored by readers until committed."""

    def __init__(self, folder: str) -> None:
        self._storage, self._folder = resolve_filesystem(folder)
        self._storage.create_dir(self._folder)
        self._path = f"{self._folder}/_{uuid4().hex}.tmp"
        self._stream = self._storage.open_output_stream(self._path, buffer_size=1 << 20)

    def write(self, data: bytes) -> None:
        self._stream.write(data)

    def commit(self, name: str) -> None:
        """Close the file and rename it to `name`. A task retry overwrites it with the same bytes."""
        self._stream.close()
        self._storage.move(self._path, f"{self._folder}/{name}")

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._storage.delete_file(self._path)


@contextmanager
def reading(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file as a buffered input stream, without decompressing it."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a local file. Object store files cannot be mapped, so they are read in full."""
    filesystem, path = resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        return source.read_buffer()
