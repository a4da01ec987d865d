"""Aggregate over the co-raters of each business pair without shuffling one row per user and pair.

Each business gets an integer code, and a pair is owned by the business with the smaller code. Consecutive owners form
blocks with a bounded workload. A user's history is shuffled once to each block it overlaps, starting at its first cell
in that block, as a compressed payload of codes and values. Each block therefore has every co-rater of its pairs, and
computes and filters their sums in one task. This is the row-wise sparse matrix product (Gustavson, 1978).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, pmod, shiftleft, when, xxhash64
from pyspark.sql.types import StructType

from starcast.functions.arrays import compress_arrays, decompress_arrays, find_runs
from starcast.operators.ordering import with_row_index
from starcast.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Target `work` per block. A business that exceeds it on its own is not assigned a block and owns no pairs.
BLOCK_WORK = 2_000_000
NO_BLOCK = -1

_CODES_PER_WINDOW = 65_536
_CELLS_AT_ONCE = 500_000

# Computes each user's contribution to a sum from their cell values for the two businesses.
Term = Callable[[Mapping[str, np.ndarray], Mapping[str, np.ndarray]], np.ndarray]


def workload_aggregates() -> list[Column]:
    """Return per-business aggregates: its users' total history size (`work`) and a key for the most active user."""
    user_sort_key = shiftleft("history_size", 16) + pmod(
        xxhash64("user_id"), lit(1 << 16)
    )
    return [F.sum("history_size").alias("work"), F.max(user_sort_key).alias("top_user")]


def assign_blocks(businesses: DataFrame, is_wanted: Column) -> DataFrame:
    """Assign each business a `code`, and a `block` if it matches `is_wanted` and its `work` is within `BLOCK_WORK`.

    Requires the `workload_aggregates` columns. Businesses with the same most active user get adjacent codes, so
    a long history spans few blocks.
    """
    flagged = businesses.withColumn("is_owner", is_wanted & (col("work") <= BLOCK_WORK))
    indexed = with_row_index(
        flagged, [desc("is_owner"), "top_user", "business_id"], "code"
    )
    window_start = col("code") - col("code") % _CODES_PER_WINDOW
    work_before = F.sum("work").over(
        Window.partitionBy(window_start).orderBy("code")
    ) - col("work")
    block = when(
        col("is_owner"), window_start + floor(work_before / BLOCK_WORK)
    ).otherwise(NO_BLOCK)
    return indexed.withColumn("block", block).drop("is_owner", "top_user", "work")


def sum_owned_pairs(
    cells: DataFrame,
    owners: DataFrame,
    value_cols: Sequence[str],
    terms: Mapping[str, Term],
) -> DataFrame:
    """Sum the `terms` for each pair of an owner (`business_a`) and a business with a larger code (`code_b`).

    Args:
        cells: One row per `history_no` and business, with the business's `code` and `block` and numeric `value_cols`.
        owners: Output of `assign_blocks`, plus a `minimum` column. Pairs whose first sum is below it are dropped.
    """

    def aggregate_pairs(payloads: pa.Table, block_owners: pa.Table) -> pa.Table:
        return _aggregate_block(
            payloads, block_owners.sort_by("code"), value_cols, terms
        )

    owners = _get_block_owners(owners)
    schema = _build_output_schema(owners, col("code").alias("code_b"), terms)
    return (
        _group_payloads_by_block(cells, value_cols)
        .cogroup(owners.groupBy("block"))
        .applyInArrow(aggregate_pairs, schema)
    )


def sum_pairs_with_ids(
    cells: DataFrame,
    businesses: DataFrame,
    value_cols: Sequence[str],
    terms: Mapping[str, Term],
) -> DataFrame:
    """Compute `sum_owned_pairs` with the id `business_b` in place of `code_b`. The first term must count the users.

    Pairs can far outnumber cells, so they are not joined to their ids. Instead, each block first looks up the ids
    of the businesses that occur often enough in its payloads, and the pairs are never shuffled.
    """

    def find_partner_codes(payloads: pa.Table, block_owners: pa.Table) -> pa.Table:
        codes, counts = np.unique(
            _decode_payloads(payloads, len(value_cols))[1], return_counts=True
        )
        codes = codes[counts >= block_owners["minimum"].to_numpy().min()]
        return pa.table(
            {
                "block": np.full(len(codes), block_owners["block"][0].as_py()),
                "code": codes,
            }
        )

    def aggregate_pairs(payloads: pa.Table, lookup: pa.Table) -> pa.Table:
        lookup = lookup.sort_by("code")
        sums = _aggregate_block(
            payloads, lookup.filter(lookup["minimum"].is_valid()), value_cols, terms
        )
        ids = lookup["business_id"].take(
            np.searchsorted(lookup["code"].to_numpy(), sums["code_b"].to_numpy())
        )
        return sums.set_column(1, "business_b", ids)

    payloads = _group_payloads_by_block(cells, value_cols)
    owners = _get_block_owners(businesses)
    partner_codes = payloads.cogroup(owners.groupBy("block")).applyInArrow(
        find_partner_codes, "block BIGINT, code BIGINT"
    )
    partners = partner_codes.join(
        businesses.select("code", "business_id").hint("shuffle_hash"), "code"
    )
    lookup = partners.unionByName(owners, allowMissingColumns=True)
    schema = _build_output_schema(owners, col("business_id").alias("business_b"), terms)
    return payloads.cogroup(lookup.groupBy("block")).applyInArrow(
        aggregate_pairs, schema
    )


def _get_block_owners(businesses: DataFrame) -> DataFrame:
    return businesses.filter(col("block") != NO_BLOCK).select(
        "block", "code", "business_id", "minimum"
    )


def _build_output_schema(
    owners: DataFrame, partner: Column, terms: Mapping[str, Term]
) -> StructType:
    sums = (lit(0.0).alias(name) for name in terms)
    return owners.select(
        col("business_id").alias("business_a"), partner, *sums
    ).schema.toNullable()


def _group_payloads_by_block(
    cells: DataFrame, value_cols: Sequence[str]
) -> GroupedData:
    columns = (
        "history_no",
        "code",
        "block",
        *(col(name).cast("double") for name in value_cols),
    )
    histories = (
        cells.select(*columns)
        .repartition("history_no")
        .sortWithinPartitions("history_no", "code")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_user(batches):
            yield from _encode_payloads(rows, value_cols)

    payloads = histories.mapInArrow(
        encode_partition,
        "block BIGINT, n_histories BIGINT, n_cells BIGINT, content BINARY",
    )
    return payloads.groupBy("block")


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _history_end_offsets(rows: pa.Table) -> np.ndarray:
    return np.add(*find_runs(rows["history_no"].to_numpy()))


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch cells that are sorted by user so that no history is split across batches."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_new_rows := n_new_rows + len(batch)) >= _CELLS_AT_ONCE:
            rows = pa.Table.from_batches(buffer)
            n_new_rows = 0
            if len(ends := _history_end_offsets(rows)) > 1:
                yield rows[: ends[-2]]
                buffer = rows[ends[-2] :].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_payloads(
    rows: pa.Table, value_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compress the history suffixes each block needs into a payload of lengths, delta-encoded codes and values."""
    codes = rows["code"].to_numpy()
    blocks = rows["block"].to_numpy()
    columns = [rows[name].to_numpy() for name in value_cols]
    ends = _history_end_offsets(rows)
    n_remaining = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(rows))
    is_block_start = np.append(
        True, (blocks[1:] != blocks[:-1]) | (n_remaining[:-1] == 1)
    )
    suffix_starts = np.flatnonzero(
        is_block_start & (blocks != NO_BLOCK) & (n_remaining > 1)
    )
    suffix_starts = suffix_starts[np.argsort(blocks[suffix_starts], kind="stable")]
    buffer, n_cells = [], 0
    for start, count in zip(*find_runs(blocks[suffix_starts])):
        offsets = suffix_starts[start : start + count]
        cell_idx = _concat_ranges(offsets, n_remaining[offsets])
        content = compress_arrays(
            [
                n_remaining[offsets],
                np.diff(codes[cell_idx], prepend=0),
                *(column[cell_idx] for column in columns),
            ]
        )
        buffer.append(
            {
                "block": blocks[offsets[0]],
                "n_histories": count,
                "n_cells": len(cell_idx),
                "content": content,
            }
        )
        if (
            n_cells := n_cells + len(cell_idx)
        ) >= _CELLS_AT_ONCE or start + count == len(suffix_starts):
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_cells = [], 0


def _decode_payloads(
    payloads: pa.Table, n_values: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the output of `_encode_payloads` into history lengths, codes and a matrix with a row per value column."""
    lengths = [np.empty(0, np.int64)]
    cells = [np.empty((1 + n_values, 0), np.int64)]
    for payload in payloads.to_pylist():
        decoded = decompress_arrays(
            payload["content"],
            payload["n_histories"] + payload["n_cells"] * (1 + n_values),
        )
        lengths.append(decoded[: payload["n_histories"]])
        cells.append(decoded[payload["n_histories"] :].reshape(1 + n_values, -1))
        cells[-1][0] = np.cumsum(cells[-1][0])
    stacked = np.hstack(cells)
    return np.concatenate(lengths), stacked[0], stacked[1:].view(np.float64)


def _aggregate_block(
    payloads: pa.Table,
    owners: pa.Table,
    value_cols: Sequence[str],
    terms: Mapping[str, Term],
) -> pa.Table:
    lengths, codes, columns = _decode_payloads(payloads, len(value_cols))
    local_codes = codes - owners["code"][0].as_py()
    n_codes = codes.max(initial=0) + 1
    owner_cell_idx = np.flatnonzero(local_codes < len(owners))
    n_partners = (
        np.repeat(np.cumsum(lengths), lengths)[owner_cell_idx] - owner_cell_idx - 1
    )
    pair_cell_idx = np.repeat(owner_cell_idx, n_partners), _concat_ranges(
        owner_cell_idx + 1, n_partners
    )
    pair_keys = local_codes[pair_cell_idx[0]] * n_codes + codes[pair_cell_idx[1]]
    order = np.argsort(pair_keys)
    starts, counts = find_runs(pair_keys[order])

    def get_pair_values(selection: np.ndarray | slice) -> list[dict[str, np.ndarray]]:
        return [
            dict(zip(value_cols, columns.take(cell_idx[selection], axis=1)))
            for cell_idx in pair_cell_idx
        ]

    owner_idx, code_b = np.divmod(pair_keys[order[starts]], n_codes)
    first_term = next(iter(terms.values()))(*get_pair_values(slice(None)))
    valid_idx = np.flatnonzero(
        np.add.reduceat(first_term[order], starts)
        >= owners["minimum"].to_numpy()[owner_idx]
    )
    counts = counts[valid_idx]
    a, b = get_pair_values(order[_concat_ranges(starts[valid_idx], counts)])
    pair_idx = np.repeat(np.arange(len(valid_idx)), counts)
    sums = {
        name: pa.array(np.bincount(pair_idx, term(a, b)), pa.float64())
        for name, term in terms.items()
    }
    return pa.table(
        {
            "business_a": owners["business_id"].take(owner_idx[valid_idx]),
            "code_b": code_b[valid_idx],
            **sums,
        }
    )
