"""Versioned folders with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from starcast.storage.filesystem import create_file, iter_names_descending


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder of numbered versions, each visible only once its commit marker exists.

    A writer populates a new subfolder and creates the marker last, so readers never see partial
    writes. Nothing is renamed, overwritten or deleted, which also suits object stores.
    Supports concurrent readers but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def newest_first(self, label: str = "*") -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally filtered by label."""
        return map(
            self._version,
            iter_names_descending(
                self.spark, f"{self.path}/_complete/[0-9]*.{label}.*"
            ),
        )

    def latest(self, label: str = "*") -> Version | None:
        return next(self.newest_first(label), None)

    @contextmanager
    def commit(self, label: str) -> Iterator[Version]:
        """Yield the next version to write, and commit it unless the block raises."""
        latest = self.latest()
        name = f"{latest.number + 1 if latest else 1:08d}.{label}.{uuid.uuid4().hex}"
        yield self._version(name)
        create_file(self.spark, f"{self.path}/_complete/{name}")

    def _version(self, name: str) -> Version:
        number, label, _ = name.split(".")
        return Version(int(number), label, f"{self.path}/{name}")
