"""File utilities for any filesystem Spark supports: local disk, HDFS or object stores."""

import errno
import os
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in `folder` that match a glob pattern, in ascending order."""
    return [
        status.getPath().getName() for status in _glob_statuses(spark, folder, pattern)
    ]


def get_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last name `list_matching_names` would list, without fetching the others."""
    statuses = _glob_statuses(spark, folder, pattern)
    return statuses[-1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically. Raises FileExistsError if `path` already exists.

    On HDFS and on local disks with hard links, exactly one of two concurrent calls succeeds. Object
    stores implement rename as a copy, so both calls may succeed there.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = f"{path.rpartition('/')[0]}/draft-{uuid4().hex}"
    _, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    write_text(spark, temp_path, text)
    try:
        if not _linked(fs, temp_hadoop_path, hadoop_path) and (
            fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path)
        ):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_hadoop_path, False)


def _linked(fs, src, dst) -> bool:
    """Create a hard link, or return False if unsupported. Unlike a rename, it never overwrites."""
    if fs.getUri().getScheme() != "file":
        return False
    try:
        os.link(
            *(
                fs.makeQualified(hadoop_path).toUri().getPath()
                for hadoop_path in (src, dst)
            )
        )
    except OSError as error:
        if error.errno not in (errno.ENOSYS, errno.ENOTSUP, errno.EPERM):
            raise
        return False
    return True


class ManagedFolder:
    """A directory created with a unique random name. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._storage, self._location = _resolve_hadoop_path(spark, self.path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        self._storage.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._storage.deleteOnExit(self._location)
