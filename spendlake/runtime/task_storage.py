"""Shared storage access for Python tasks, which cannot use Spark's Hadoop filesystems."""

import re

from pyarrow import fs

from spendlake.runtime.workers import pickle_module_by_value

pickle_module_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    base_uri, path = re.fullmatch(r"([^/]*//[^/]*|[^/]*)(.*)", uri, re.DOTALL).groups()
    filesystem, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", base_uri) + "/")
    return filesystem, root.rstrip("/") + path
