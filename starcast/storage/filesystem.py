"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, or the pattern itself if none do.

    Spark's readers accept globs directly, but log a stack trace for them.
    """
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [
        match.getPath().toString() for match in fs.globStatus(hadoop_path) or []
    ] or [pattern]


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_entries(spark: SparkSession, path: str) -> list[FileInfo]:
    """List a file, folder or glob non-recursively, sorted by name. Returns an empty list if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, path)
    return sorted(
        FileInfo(entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
        for match in fs.globStatus(hadoop_path) or []
        for entry in fs.listStatus(match.getPath())
    )


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names that match a glob in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return (
        match.getPath().getName()
        for match in reversed(fs.globStatus(hadoop_path) or [])
    )


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a new small file; fails if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def truncate_file(spark: SparkSession, path: str) -> None:
    """Overwrite the path with an empty file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, True).close()


def replace_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename a file to `target_path` on the same file system, overwriting the target without copying data."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, destination = (
        hadoop.Path(qualify_path(spark, path)) for path in (source_path, target_path)
    )
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        destination.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, destination, options)


def read_head_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first `size` bytes of a URI from `inputFiles`, decompressing as Spark's readers would."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
        hadoop_path
    )
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    create_file(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class TemporaryFolder:
    """A randomly named temporary folder, deleted when its `with` block exits or else when the application ends.

    Args:
        hidden: If true, Spark's readers skip the folder when reading its parent.
    """

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False) -> None:
        self.path = f"{parent}/{'_' * hidden}starcast-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
