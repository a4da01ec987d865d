"""Find document positions whose fingerprint also occurs at another position.

There is about one fingerprint per word of the corpus, too many to shuffle as individual rows. They are packed into
one row per text chunk and hash bucket, at about eight bytes each. A fingerprint that repeats within a chunk is
pre-aggregated and sent to its bucket once with its count, so a passage shared by a third of all documents does not
skew that bucket. Its other occurrences, the local duplicates, are spread across buckets by document id and regrouped
with the match results in the second shuffle.

There are no false negatives. Within a bucket, either 32 bits are compared, giving a false positive rate of about
1 in 4,000, or 96 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from starcast.llm.arrays import (
    from_binary,
    is_first_occurrence,
    mix64,
    parent_row_indices,
    run_starts,
    to_binary,
)
from starcast.llm.tasks import group_count, map_chunks

# Approximate number of fingerprints that one task compares at a time.
BUCKET_MARKS = 1_000_000

# `route` (the hash bucket) and `tag` together identify a fingerprint. `home` is the bucket for its chunk's results.
_FIELDS = {
    "doc_id": np.int64,
    "place": np.int32,
    "tag": np.uint32,
    "check": np.uint64,
    "route": np.uint32,
    "home": np.uint32,
    "count": np.uint32,
    "is_indexed": np.uint8,
    "first_doc_id": np.int64,
}


class Fingerprints(NamedTuple):
    """Document positions and their fingerprints, as parallel arrays.

    Attributes:
        keys: Well-mixed 64-bit fingerprints.
        checks: An additional 64 bits per fingerprint, used when `confirm` is set.
        indexed: Two positions match only if at least one of them is indexed.
    """

    doc_ids: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    checks: np.ndarray | None = None
    indexed: np.ndarray | bool = True


Fingerprinter = Callable[[pa.RecordBatch], Fingerprints]


def find_recurring_positions(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    expected_count: float,
    confirm: bool = False,
) -> DataFrame:
    """Return `doc_id` and the sorted recurring positions (`places`) for each document that has any.

    Args:
        fingerprinter: Computes fingerprints for a chunk of rows, each with a unique `doc_id` and a `text`.
        expected_count: Estimated total number of fingerprints. Only used to size the buckets.
        confirm: Whether to compare 96 bits rather than 32.
    """

    def collect_positions(packed: pa.Table) -> pa.Table:
        matches = _unpack(packed)
        doc_codes, doc_ids = pd.factorize(matches["doc_id"])
        sorted_keys = np.sort(doc_codes << 32 | matches["place"])
        offsets = np.append(run_starts(sorted_keys >> 32), len(sorted_keys))
        return pa.table(
            {"doc_id": doc_ids, "places": to_binary(sorted_keys.astype("<i4"), offsets)}
        )

    grouped_matches = _shuffle_fingerprints(
        texts,
        fingerprinter,
        expected_count,
        ["tag", "check"] if confirm else ["tag"],
        ["doc_id", "place"],
    )
    return grouped_matches.applyInArrow(
        collect_positions, "doc_id BIGINT, places BINARY"
    )


def decode_positions(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `places` column into row indices and positions, treating null as empty."""
    positions, offsets = from_binary(column.fill_null(b""), "<i4")
    return parent_row_indices(np.diff(offsets)), positions


def summarise_recurrences(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    expected_count: float,
    summarise: Callable[[pd.DataFrame], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `summarise` to recurring positions, in batches of a few thousand complete documents.

    Positions are matched as in `find_recurring_positions`. `summarise` receives each position's `doc_id` and `place`,
    plus its fingerprint's `key`, occurrence `count` and `first_doc_id`.
    """

    def summarise_bucket(packed: pa.Table) -> pa.Table:
        matches = pd.DataFrame(_unpack(packed))
        matches["key"] = (
            matches.pop("tag").to_numpy(np.uint64) << 32
            | matches.pop("route").to_numpy()
        )
        by_key = matches.groupby("key", sort=False)
        aggregates = {
            "count": by_key["count"].transform("max"),
            "first_doc_id": by_key["first_doc_id"].transform("min"),
        }
        return summarise(matches.assign(**aggregates))

    output_fields = ["doc_id", "place", "tag", "route", "count", "first_doc_id"]
    return _shuffle_fingerprints(
        texts, fingerprinter, expected_count, ["tag"], output_fields
    ).applyInArrow(summarise_bucket, schema)


def _shuffle_fingerprints(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    expected_count: float,
    key_fields: Sequence[str],
    output_fields: Sequence[str],
) -> GroupedData:
    """Return the packed `output_fields` of recurring positions, regrouped so that each source chunk is in one group."""
    n_buckets = group_count(texts.sparkSession, expected_count, BUCKET_MARKS)
    shuffle_fields = sorted(
        {*key_fields, *output_fields, "home", "count", "is_indexed"} - {"first_doc_id"}
    )

    def bucket_fingerprints(chunk: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = fingerprinter(chunk)
        codes = _factorize(fingerprints.keys, fingerprints.checks)
        is_local_duplicate = ~is_first_occurrence(codes)
        counts = np.bincount(codes).take(codes)
        hash_buckets = fingerprints.keys.astype(np.uint32) % n_buckets
        counts[is_local_duplicate] = 0
        fields = {
            "doc_id": fingerprints.doc_ids,
            "place": fingerprints.places,
            "tag": fingerprints.keys >> 32,
            "check": fingerprints.checks,
            "route": hash_buckets,
            "home": np.repeat(mix64(fingerprints.doc_ids[:1]) % n_buckets, len(codes)),
            "count": counts,
            "is_indexed": (counts > 1) | fingerprints.indexed,
        }
        buckets = hash_buckets.copy()
        buckets[is_local_duplicate] = (
            mix64(fingerprints.doc_ids[is_local_duplicate]) % n_buckets
        )
        return _pack(buckets, {name: fields[name] for name in shuffle_fields})

    def find_matches(packed: pa.Table) -> pa.Table:
        fields = _unpack(packed)
        # Prefilter on the tag's leading bits: most positions have a unique prefix or share it with no indexed position.
        prefixes = fields["tag"] >> max(0, 30 - len(fields["tag"]).bit_length())
        flags = np.zeros(prefixes.max() + 1, np.uint8)
        sorted_prefixes = np.sort(prefixes)
        flags[sorted_prefixes[1:][sorted_prefixes[1:] == sorted_prefixes[:-1]]] = 1
        flags[prefixes[fields["is_indexed"] > 0]] |= 2
        candidates = np.flatnonzero((flags[prefixes] == 3) | (fields["count"] != 1))
        fields = {name: values.take(candidates) for name, values in fields.items()}

        probe_rows = np.flatnonzero(fields["count"])
        codes = _factorize(*(fields[name].take(probe_rows) for name in key_fields))
        totals = np.bincount(codes, fields["count"].take(probe_rows))
        fields["count"][probe_rows] = np.minimum(totals, np.iinfo(np.uint32).max).take(
            codes
        )
        if "first_doc_id" in output_fields:
            fields["first_doc_id"] = fields["doc_id"].copy()
            fields["first_doc_id"][probe_rows] = (
                pd.Series(fields["doc_id"][probe_rows]).groupby(codes).transform("min")
            )
        match_rows = np.flatnonzero(fields["count"] != 1)
        return pa.table(
            _pack(
                fields["home"].take(match_rows),
                {name: fields[name].take(match_rows) for name in output_fields},
            )
        )

    # Sort so that a retried task produces the same chunks and marks the same positions as local duplicates.
    packed_df = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        bucket_fingerprints,
        _schema(shuffle_fields),
    )
    return (
        packed_df.groupBy("bucket")
        .applyInArrow(find_matches, _schema(output_fields))
        .groupBy("bucket")
    )


def _factorize(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Assign integer codes to distinct values, or pairs of values, in order of first appearance."""
    codes = pd.factorize(first)[0]
    return (
        codes if second is None else _factorize(codes * len(codes) + _factorize(second))
    )


def _schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket BIGINT", *(f"`{name}` BINARY" for name in names)])


def _pack(buckets: np.ndarray, fields: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """Pack the fields into one row per bucket, delta-encoded because most deltas compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = run_starts(buckets.take(order))
    columns = {"bucket": buckets[order[bucket_starts]].astype(np.int64)}
    for name, values in fields.items():
        ordered = values.astype(_FIELDS[name], copy=False).take(order)
        deltas = np.empty_like(ordered)
        np.subtract(ordered[1:], ordered[:-1], out=deltas[1:])
        deltas[bucket_starts] = ordered[bucket_starts]
        columns[name] = to_binary(deltas, np.append(bucket_starts, len(order)))
    return pa.record_batch(columns)


def _unpack(packed: pa.Table) -> dict[str, np.ndarray]:
    fields = {}
    for name in packed.column_names[1:]:
        deltas, offsets = from_binary(packed[name], _FIELDS[name])
        values = np.cumsum(deltas, dtype=deltas.dtype)
        values -= np.repeat(
            values[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)
        )
        fields[name] = values
    return fields
