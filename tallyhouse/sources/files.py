"""Lightweight metadata operations on Hadoop-compatible file systems (HDFS, S3, local, ...)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join(root: str, *segments: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([root.rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark ignores this name when reading a directory, e.g. ``_SUCCESS``."""
    return name.startswith(("_", "."))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below a path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Never overwrites an existing file."""
    file_system, target = _resolve_path(spark, path)
    _, temp_path = _resolve_path(
        spark, join(target.getParent().toString(), f".{uuid.uuid4().hex}")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory. The destination must not exist."""
    file_system, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    if not file_system.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with scheme and authority, as required by non-Hadoop libraries."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    return get_qualified_uri(spark, path)


class ManagedFolder:
    """A uniquely named directory created by this run. A run deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._file_system, self._location = _resolve_path(spark, self.path)
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"cannot create {self.path}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    # Use the same Hadoop configuration as Spark's readers, including session-level credentials.
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
