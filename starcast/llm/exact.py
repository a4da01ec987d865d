"""Exact deduplication with an extendible-hash index on shared storage (Fagin et al., 1979).

A directory maps the leading bits of a text's key to a bucket, so each bucket covers a key range. An oversized
bucket is split on its next bit, and the directory doubles when the split exceeds its depth. Each bucket is a
Parquet partition written by a single task, which chains texts by key and compares their bytes, so a hash
collision never merges different texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.inputs import select_id_and_text, deduplicate_by_id, total
from starcast.llm.tasks import CHUNK_BYTES, group_count, map_chunks, materialize_step
from starcast.llm.words import WHITE_SPACE
from starcast.operators.joins import join_aggregate
from starcast.storage.scratch import materialize, materialize_counted, new_scratch_path
from starcast.storage.versions import VersionedFolder

# Limits the size of the broadcast directory. At this depth, 32 MB buckets hold 130 TB in total.
MAX_DEPTH = 22

_KEY_BITS = 63
_ENTRY_OVERHEAD_BYTES = 400
_HOT_KEY_SALTS = 1024
_BUCKETS_PER_PARTITION = 4

# An entry represents `copies` identical texts; `entry_id` identifies their canonical row.
_ENTRY_FIELDS = [
    ("key", pa.int64()),
    ("entry_id", pa.int64()),
    ("n_chars", pa.int64()),
    ("copies", pa.int64()),
]
_CONTENT_FIELDS = [("n_bytes", pa.int64()), ("content", pa.binary())]
_STAGED_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_sha256", pa.string()),
        *_ENTRY_FIELDS,
        *_CONTENT_FIELDS,
    ]
)
_STORED_SCHEMA = pa.schema(
    [("keep_id", pa.int64()), *_ENTRY_FIELDS, *_CONTENT_FIELDS, ("bucket", pa.int32())]
)
_ENTRY_COLUMNS = [name for name, _ in _ENTRY_FIELDS + _CONTENT_FIELDS]


@dataclass(frozen=True)
class BucketDirectory:
    """Maps each key prefix to its bucket and to the index version that stores the bucket's file.

    A bucket id is a 1 bit followed by the common prefix of its keys, so bucket b splits into 2b and 2b + 1.
    """

    buckets: np.ndarray = field(default_factory=lambda: np.ones(1, np.int32))
    versions: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))

    @property
    def depth(self) -> int:
        return len(self.buckets).bit_length() - 1

    def split_overfull(
        self, prefix_sizes: np.ndarray, capacity: float
    ) -> BucketDirectory:
        """Split buckets until each fits within `capacity` or covers a single key prefix of `prefix_sizes`."""
        buckets, versions = self.buckets, self.versions
        while True:
            bucket_sizes = np.bincount(
                buckets, prefix_sizes.reshape(len(buckets), -1).sum(axis=1)
            )
            overfull = (bucket_sizes[buckets] > capacity) & (
                buckets < len(prefix_sizes)
            )
            if not overfull.any():
                return BucketDirectory(buckets, versions)
            if buckets[overfull].max() >= len(buckets):
                buckets, versions, overfull = (
                    np.repeat(column, 2) for column in (buckets, versions, overfull)
                )
            span = np.bincount(buckets)[buckets]
            upper_half = 2 * (np.arange(len(buckets)) % span) >= span
            buckets = np.where(overfull, 2 * buckets + upper_half, buckets)

    def table(self, spark: SparkSession) -> DataFrame:
        slots = {
            "slot": np.arange(len(self.buckets)),
            "bucket": self.buckets,
            "version": self.versions,
        }
        return spark.createDataFrame(pa.table(slots))


class TextIndex:
    """An incremental index of distinct texts, stored at a path accessible to all executors.

    Args:
        bucket_bytes: Size above which a bucket is split. A task holds one bucket's distinct texts in memory.
        key_bits: Number of leading bits of a text's SHA-256 used as its key. Fewer bits only lengthen the hash chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 32 << 20,
        key_bits: int = _KEY_BITS,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits

    def add(self, documents: DataFrame) -> DataFrame:
        """Index documents with new ids and return their rows as described in `find_exact_duplicates`.

        A previously indexed text keeps its canonical row, and `group_size` includes the earlier duplicates.
        Only buckets that receive an entry are rewritten, and they are committed once all have been written.
        """
        label = f"keys-{self._key_bits}"
        if (latest := self._folder.latest()) and latest.label != label:
            raise ValueError(f"{self._folder.path} was built with other key_bits")
        stage = partial(_stage_chunk, key_bits=self._key_bits)
        texts = deduplicate_by_id(select_id_and_text(documents))
        staged = materialize(
            map_chunks(
                texts, stage, from_arrow_schema(_STAGED_SCHEMA), limit=4 * CHUNK_BYTES
            )
        )
        new_entries, pointers = _split_entries_and_pointers(staged, self._bucket_bytes)
        new_entries = new_entries.withColumn("is_new", lit(True))

        directory = self.directory()
        is_dirty = np.isin(
            directory.buckets,
            directory.buckets[_bytes_per_prefix(new_entries, directory.depth) > 0],
        )
        entries = reduce(
            DataFrame.unionByName,
            self._stored_entries(directory, is_dirty),
            new_entries,
        )
        with self._folder.commit(label) as version:
            new_directory = BucketDirectory(
                directory.buckets,
                np.where(is_dirty, version.number, directory.versions),
            )
            directory = self._with_room_for(
                entries, new_directory, is_dirty.mean() or 1.0
            )
            slots = directory.table(self._spark)
            bucketed = entries.join(
                broadcast(slots), _key_prefix(directory.depth) == col("slot")
            )
            n_written = len(
                np.unique(directory.buckets[directory.versions == version.number])
            )
            by_bucket = bucketed.repartitionById(
                _partition_count(self._spark, n_written), "bucket"
            ).groupBy("bucket")
            deduplicated = by_bucket.applyInArrow(
                _deduplicate_bucket, from_arrow_schema(_STORED_SCHEMA)
            )
            deduplicated.write.partitionBy("bucket").parquet(f"{version.path}/buckets")
            slots.write.parquet(f"{version.path}/directory")

        groups = self._buckets(version.path).select(
            "entry_id", "keep_id", col("copies").alias("group_size")
        )
        is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
        return pointers.join(groups, "entry_id").select(
            "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
        )

    def directory(self) -> BucketDirectory:
        if (latest := self._folder.latest()) is None:
            return BucketDirectory()
        slots = (
            self._spark.read.parquet(f"{latest.path}/directory")
            .toArrow()
            .sort_by("slot")
        )
        return BucketDirectory(slots["bucket"].to_numpy(), slots["version"].to_numpy())

    def _with_room_for(
        self, entries: DataFrame, directory: BucketDirectory, key_fraction: float
    ) -> BucketDirectory:
        n_bytes = total(entries, "n_bytes") / key_fraction
        # Split a small index more than its size requires, so that every core has a bucket to process.
        n_buckets = group_count(self._spark, 2 * n_bytes, self._bucket_bytes)
        depth = max(
            directory.depth, min(MAX_DEPTH, math.ceil(math.log2(n_buckets)) + 2)
        )
        return directory.split_overfull(
            _bytes_per_prefix(entries, depth), 2 * n_bytes / n_buckets
        )

    def _buckets(self, version_path: str) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_STORED_SCHEMA)).parquet(
            f"{version_path}/buckets"
        )

    def _stored_entries(
        self, directory: BucketDirectory, slot_mask: np.ndarray
    ) -> Iterator[DataFrame]:
        for version in self._folder.newest_first():
            if len(
                buckets := np.unique(
                    directory.buckets[
                        slot_mask & (directory.versions == version.number)
                    ]
                )
            ):
                bucket_ids = broadcast(
                    self._spark.createDataFrame(pa.table({"bucket": buckets}))
                )
                stored = (
                    self._buckets(version.path)
                    .join(bucket_ids, "bucket")
                    .where(col("n_bytes") > 0)
                )
                yield stored.select(*_ENTRY_COLUMNS, lit(False).alias("is_new"))


def find_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, using a `TextIndex` in scratch space.

    Returns one row per document: `keep_id` is the canonical row of its group, `group_size` is the group's row count,
    `kept` flags the canonical row, and `text_sha256` is the digest of the normalized text. The canonical row is the
    one with the most code points, with ties broken by the smallest id.

    Null texts are treated as empty, and texts are never truncated. Ids are handled as in `deduplicate_by_id`.
    Empty input gives an empty result.
    """
    spark = documents.sparkSession
    return materialize_step(
        spark,
        lambda: TextIndex(spark, new_scratch_path(spark), **index_options).add(
            documents
        ),
    )


def _partition_count(spark: SparkSession, n_buckets: int) -> int:
    """Scale the partition count with the index to bound task input, regardless of the session's partition setting."""
    return max(1, min(n_buckets, group_count(spark, n_buckets, _BUCKETS_PER_PARTITION)))


def _key_prefix(depth: int) -> Column:
    return shiftright("key", _KEY_BITS - depth)


def _bytes_per_prefix(entries: DataFrame, depth: int) -> np.ndarray:
    """Return the total bytes for each key prefix of `depth` bits."""
    slot_totals = (
        entries.groupBy(_key_prefix(depth).alias("slot"))
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .toArrow()
    )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[slot_totals["slot"].to_numpy()] = slot_totals["n_bytes"].to_numpy()
    return prefix_sizes


def _stage_chunk(chunk: pa.RecordBatch, key_bits: int) -> pa.RecordBatch:
    """Build one staging row per document. Duplicates within the chunk share one entry, stored on the canonical row."""
    texts = chunk["text"].fill_null("")
    groups: dict[bytes, list[tuple[int, int]]] = {}
    for text, n_chars, doc_id in zip(
        texts.cast(pa.binary()).to_pylist(),
        pc.utf8_length(texts).to_pylist(),
        chunk["doc_id"].to_pylist(),
    ):
        groups.setdefault(text.translate(None, WHITE_SPACE), []).append(
            (n_chars, doc_id)
        )

    rows = []
    for content, members in groups.items():
        digest = hashlib.sha256(content)
        key = (
            int.from_bytes(digest.digest()[:8])
            >> (64 - key_bits)
            << (_KEY_BITS - key_bits)
        )
        n_chars, canonical_id = min(members, key=lambda member: (-member[0], member[1]))
        common_fields = {"text_sha256": digest.hexdigest(), "entry_id": canonical_id}
        sizes = {
            "n_chars": n_chars,
            "copies": len(members),
            "n_bytes": len(content) + _ENTRY_OVERHEAD_BYTES,
        }
        rows.append(
            {
                "doc_id": canonical_id,
                "key": key,
                "content": content,
                **common_fields,
                **sizes,
            }
        )
        rows.extend(
            {"doc_id": doc_id, **common_fields}
            for _, doc_id in members
            if doc_id != canonical_id
        )
    return pa.RecordBatch.from_pylist(rows, _STAGED_SCHEMA)


def _split_entries_and_pointers(
    staged: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into index entries and per-document pointers (`text_sha256` and `entry_id`).

    A very frequent text has an entry in every chunk, and splitting buckets cannot fix that skew. When the duplicates
    of a hot key would overflow a bucket, identical texts are therefore pre-aggregated, first in salted groups.
    """
    entries = staged.where(col("doc_id") == col("entry_id")).select(_ENTRY_COLUMNS)
    pointers = staged.select("doc_id", "text_sha256", "entry_id")
    duplicate_bytes = entries.groupBy("key").agg(
        (F.sum("n_bytes") - F.max("n_bytes")).alias("n_bytes")
    )
    hot_keys, n_hot_keys = materialize_counted(
        duplicate_bytes.where(col("n_bytes") > bucket_bytes).select("key")
    )
    if n_hot_keys == 0:
        return entries, pointers

    group_cols = ["key", "n_bytes", "content"]
    aggs = [F.min("rank").alias("rank"), F.sum("copies").alias("copies")]
    hot_entries = entries.join(hot_keys, "key").withColumn(
        "rank", struct(-col("n_chars"), "entry_id", "n_chars")
    )
    salted = hot_entries.groupBy(
        *group_cols, pmod(xxhash64("entry_id"), lit(_HOT_KEY_SALTS))
    ).agg(*aggs)
    merged = materialize(
        salted.groupBy(group_cols)
        .agg(*aggs)
        .select(*group_cols, "rank.entry_id", "rank.n_chars", "copies")
    )
    id_map = hot_entries.join(
        merged.select(*group_cols, col("entry_id").alias("merged_id")), group_cols
    ).select("entry_id", "merged_id")
    remapped = join_aggregate(pointers, id_map, "entry_id", "left")
    pointers = remapped.select(
        "doc_id", "text_sha256", coalesce("merged_id", "entry_id").alias("entry_id")
    )
    return entries.join(hot_keys, "key", "left_anti").unionByName(merged), pointers


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket using hash chains. Each text's canonical entry stores the content; the rest point to it."""
    chains: dict[int, list[tuple[bytes, list[dict]]]] = {}
    for batch in batches:
        for entry in batch.to_pylist():
            content = entry.pop("content")
            chain = chains.setdefault(entry["key"], [])
            duplicates = next(
                (
                    entries
                    for stored_content, entries in chain
                    if stored_content == content
                ),
                None,
            )
            if duplicates is None:
                chain.append((content, [entry]))
            else:
                duplicates.append(entry)

    rows, n_bytes = [], 0
    for key in sorted(chains):
        for content, entries in chains.pop(key):
            canonical = min(
                entries,
                key=lambda entry: (
                    entry["is_new"],
                    -entry["n_chars"],
                    entry["entry_id"],
                ),
            )
            group_fields = {
                "keep_id": canonical["entry_id"],
                "copies": sum(entry["copies"] for entry in entries),
            }
            rows.append({**canonical, **group_fields, "content": content})
            rows.extend(
                {**entry, **group_fields, "n_bytes": 0}
                for entry in entries
                if entry is not canonical
            )
            n_bytes += canonical["n_bytes"]
        if n_bytes >= CHUNK_BYTES or not chains:
            yield pa.RecordBatch.from_pylist(rows, _STORED_SCHEMA)
            rows, n_bytes = [], 0
