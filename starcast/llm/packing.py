"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that class
holds exactly k pieces, so tasks can pack independently. Standard harmonic packing wastes about 20% of each
sequence on padding; here documents are first split so that each piece nearly fills its slot. Size classes
are mixed only for leftover pieces that cannot fill a sequence of their own class.

    pieces = split_documents(documents, SubwordTokenizer(spark))
    sequences = assemble_sequences(place_pieces(pieces))
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_starts,
    to_binary,
)
from starcast.llm.inputs import select_id_and_text
from starcast.llm.subwords import SubwordTokenizer
from starcast.llm.tasks import map_chunks, materialize_step, ship_package


@dataclass(frozen=True)
class PackingSettings:
    """Configuration for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id, appended to every document.
        uncut_class: Pieces in this size class or higher fit their slots closely enough and are never split.
        slack: Maximum fraction of its slot that a piece may leave unused before it is split. At 1, only
            documents longer than a sequence are split.
        shard_pieces: Approximate number of pieces a task packs at a time.
    """

    capacity: int = 4096
    end_id: int = 2
    uncut_class: int = 16
    slack: float = 0.02
    shard_pieces: int = 20_000

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.uncut_class, self.shard_pieces) < 1
            or not 0 <= self.slack <= 1
        ):
            raise ValueError(
                "capacity, uncut_class and shard_pieces must be positive, and slack must lie in [0, 1]"
            )


def piece_lengths(n_tokens: int, settings: PackingSettings) -> list[int]:
    """Split a token count into full sequences, then full slots, until the remainder is small or nearly fills a slot."""
    n_full, remainder = divmod(n_tokens, settings.capacity)
    lengths = [settings.capacity] * n_full
    while remainder:
        size_class = settings.capacity // remainder
        fits = size_class >= settings.uncut_class or remainder >= (
            1 - settings.slack
        ) * (settings.capacity // size_class)
        lengths.append(remainder if fits else settings.capacity // (size_class + 1))
        remainder -= lengths[-1]
    return lengths


def split_documents(
    documents: DataFrame,
    tokenizer: SubwordTokenizer,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize `text` and return one row per piece: `doc_id`, `start`, `length`, `doc_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Null or empty text yields one piece containing only
    `end_id`, and long text is split without truncation. Rows with null ids are kept, as are duplicate rows,
    which multi-epoch mixtures rely on. Empty input gives empty output.
    """

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = tokenizer.encode(batch["text"], settings.end_id)
        doc_sizes = np.diff(doc_offsets)
        lengths_by_doc = [piece_lengths(size, settings) for size in doc_sizes.tolist()]
        doc_indices = parent_row_indices(
            np.array([len(lengths) for lengths in lengths_by_doc])
        )
        piece_offsets = sizes_to_offsets(np.concatenate(lengths_by_doc))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_sizes[doc_indices],
                "ids": to_binary(ids, piece_offsets),
            }
        )

    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_chunks(select_id_and_text(documents), split_batch, schema)


def place_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces in a sequence are contiguous from offset 0.

    Existing columns with those names are overwritten, so the output can be repacked. Other columns are preserved.
    Pieces are hash-partitioned into shards that are packed independently. Ties in length are broken by ascending
    `doc_id` and `start`, so the layout is independent of input order and partitioning.
    """
    ship_package(pieces.sparkSession)
    materialized = materialize_step(
        pieces.sparkSession, lambda: pieces.drop("sequence_id", "offset")
    )
    n_shards = max(1, math.ceil(materialized.count() / settings.shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = shard["length"].to_numpy()
        bin_ids = _pack_harmonic(lengths, settings)
        order = np.argsort(bin_ids, kind="stable")
        shard_offsets = sizes_to_offsets(lengths[order])[:-1]
        offset = (
            shard_offsets - shard_offsets[run_starts(bin_ids[order])][bin_ids[order]]
        )
        packed = shard.take(order).drop_columns(["sequence_id", "offset"])
        sequence_id = shard["sequence_id"].to_numpy() + bin_ids[order] * n_shards
        return packed.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    # The shard id is also the id of the shard's first sequence.
    shard_id = pmod(xxhash64("doc_id", "start"), lit(n_shards))
    sharded = materialized.withColumns(
        {"sequence_id": shard_id, "offset": lit(0).cast("long")}
    )
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, sharded.schema)


def assemble_sequences(
    packed_pieces: DataFrame,
    settings: PackingSettings = PackingSettings(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `ids`, and the `offsets`, `doc_ids` and `starts` of its pieces.

    `ids` is padded to capacity unless the sequence length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "start", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        concatenated, 4 * settings.capacity, lit(pad_id.to_bytes(4, "little"))
    )
    ids = when(bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    lineage_cols = (
        col("pieces")[name].alias(f"{name}s") for name in ("offset", "doc_id", "start")
    )
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"), *lineage_cols)


def _pack_harmonic(lengths: np.ndarray, settings: PackingSettings) -> np.ndarray:
    """Return bin ids for lengths sorted in descending order. Leftovers from all classes are packed by best fit."""
    size_class = settings.capacity // lengths
    class_starts = run_starts(size_class)
    counts = np.diff(class_starts, append=len(lengths))
    pieces_per_bin = size_class[class_starts]
    full_bins = counts // pieces_per_bin
    bin_in_class = concat_ranges(0, counts) // size_class
    bin_ids = np.repeat(sizes_to_offsets(full_bins)[:-1], counts) + bin_in_class
    is_leftover = bin_in_class >= np.repeat(full_bins, counts)
    bin_ids[is_leftover] = full_bins.sum() + np.array(
        _pack_best_fit(lengths[is_leftover].tolist(), settings.capacity), np.int64
    )
    return bin_ids


def _pack_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each length to the fullest bin with enough remaining capacity, and return the bin ids."""
    open_bins: list[tuple[int, int]] = []
    bin_ids = []
    for length in lengths:
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (remaining - length, bin_id))
        bin_ids.append(bin_id)
    return bin_ids
