"""Shingle sets and parity sketches for near-duplicate detection.

Each shingle is hashed to one segment of a sketch and XORed into it. Shingles shared by two sets cancel out, so
every segment where their sketches differ contains a shingle found in only one set. The segment-level Hamming
distance is therefore a lower bound on the size of the symmetric difference, even with hash collisions.
Shingle equality is always determined by comparing words, never by hashes alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from starcast.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_row_indices,
    concat_ranges,
    run_starts,
)
from starcast.llm.words import Words, rolling_hashes

_FIRST_BAND = 4
_SPARE_SEGMENTS = 48
_VERIFY_BATCH_SIZE = 128


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set i is `values[bounds[i]:bounds[i + 1]]`: one value per distinct shingle, ascending.

    Shingles are ASCII-lowercased n-grams of `width` words. A shorter text yields one shingle, or none if it has no words.
    """

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of 64-bit shingle hashes, which are consistent across tasks but may collide."""
        words, rows, starts, widths = _extract_shingles(texts, width)
        values = rolling_hashes(words.hashes(), starts, widths)
        candidates = np.flatnonzero(
            pd.Index(values + rows.astype(np.uint64)).duplicated(keep=False)
        )
        duplicates = candidates[
            pd.Index(
                mix64(
                    rows[candidates] << 32
                    | words.run_codes(starts[candidates], widths[candidates])
                )
            ).duplicated()
        ]
        values = np.delete(values, duplicates)
        bounds = np.searchsorted(np.delete(rows, duplicates), np.arange(len(texts) + 1))
        for text_hashes in np.split(values, bounds[1:-1]):
            text_hashes.sort()
        return cls(values, bounds)

    @classmethod
    def numbered(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of 0-based shingle ids, which are collision-free within these texts."""
        words, rows, starts, widths = _extract_shingles(texts, width)
        packed_keys = np.sort(rows << 32 | words.run_codes(starts, widths))
        packed_keys = packed_keys[run_starts(packed_keys)]
        return cls(
            packed_keys & 0xFFFFFFFF,
            np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def at(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]


class Sketches(NamedTuple):
    """Parity sketches with 64-bit segments, one per set and size band, ordered by set.

    Attributes:
        rows, bands: Set index and size band of each sketch.
        keys: Hash of band, position and parity for each emitted segment, concatenated across sketches.
        sizes: Number of keys in each sketch.
        surplus: Number of keys a sketch can drop while retaining more than can differ from a similar set's sketch.
    """

    rows: np.ndarray
    bands: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    surplus: np.ndarray


def build_banded_sketches(sets: ShingleSets, threshold_pct: int) -> Sketches:
    """Build a sketch of each set for every size band from that of its smallest possible match up to its own.

    Band b covers sizes up to 2^b. Similar sets differ by at most (100 - threshold_pct) / threshold_pct times the size of
    the smaller set, so by the pigeonhole principle any larger number of segments includes a match. Only non-empty
    segments are emitted, since empty ones match many unrelated sets. Each band has enough segments that this almost
    always suffices; otherwise the sketch is padded with its first empty segments.
    """
    sizes = sets.sizes
    min_band = _band(-(-sizes * threshold_pct // 100))
    n_sketches = np.where(sizes > 0, _band(sizes) - min_band + 1, 0)
    rows = parent_row_indices(n_sketches)
    band = concat_ranges(min_band, n_sketches)
    n_segments = (1 << band) * (100 - threshold_pct) // (
        2 * threshold_pct - 100
    ) + _SPARE_SEGMENTS
    n_required = (
        np.minimum(sizes[rows], 1 << band) * (100 - threshold_pct) // threshold_pct + 1
    )

    sketch_ids = parent_row_indices(sizes[rows])
    shingles = sets.values[concat_ranges(sets.bounds[rows], sizes[rows])]
    position = (shingles >> 33).astype(np.int64) * n_segments[sketch_ids] >> 31
    starts = run_starts(sketch_ids, position)
    sketch_ids, position, parity = (
        sketch_ids[starts],
        position[starts],
        np.bitwise_xor.reduceat(shingles, starts),
    )

    bounds = np.searchsorted(sketch_ids, np.arange(len(rows) + 1))
    n_missing = np.maximum(n_required - np.diff(bounds), 0)
    if n_missing.any():
        empty_segments = [
            np.setdiff1d(np.arange(n_required[i]), position[bounds[i] : bounds[i + 1]])[
                : n_missing[i]
            ]
            for i in np.flatnonzero(n_missing)
        ]
        ends = np.repeat(bounds[1:], n_missing)
        position, parity = np.insert(
            position, ends, np.concatenate(empty_segments)
        ), np.insert(parity, ends, 0)
    n_keys = np.diff(bounds) + n_missing
    keys = mix64(parity ^ mix64(position << 8 | np.repeat(band, n_keys)))
    return Sketches(rows, band, keys, n_keys, n_keys - n_required)


def build_bit_sketches(sets: ShingleSets, bits_per_shingle: int = 4) -> np.ndarray:
    """Build fixed-width sketches with one-bit segments, as rows of 64-bit words, for fast pairwise comparison."""
    n_sets = len(sets.sizes)
    n_words = bits_per_shingle * len(sets.values) // (64 * n_sets) + 1
    sketches = np.zeros(n_sets * n_words, np.uint64)
    hashes = mix64(sets.values)
    word_indices = parent_row_indices(sets.sizes) * n_words + (
        (hashes >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (hashes & 63))
    return sketches.reshape(n_sets, n_words)


def merge_similar_components(
    sets: ShingleSets,
    labels: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return new component labels, merging each left/right pair that meets the Jaccard threshold into the lower label.

    `sets` must come from `ShingleSets.numbered`. Shingles unique to one set give a lower bound on a pair's symmetric
    difference, so candidates with too many are pruned. This skips templated pages with too much unique text.
    """
    sizes = sets.sizes
    sketches = build_bit_sketches(sets)
    doc_freq = np.bincount(sets.values)
    n_unique = np.diff(sizes_to_offsets(doc_freq[sets.values] == 1)[sets.bounds])
    order = np.argsort(n_unique)
    n_candidates = np.searchsorted(
        n_unique[order],
        (sizes - n_unique) * (100 - threshold_pct) // threshold_pct - n_unique,
        "right",
    )
    labels = labels.copy()
    unvisited = right_mask.copy()
    last_seen_row = np.full(len(doc_freq), -1)
    for row in np.flatnonzero(left_mask & (n_candidates > 0)):
        unvisited[row], last_seen_row[sets.at(row)] = False, row
        candidates = order[: n_candidates[row]]
        candidates = candidates[
            unvisited[candidates] & (labels[candidates] != labels[row])
        ]
        distance = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        to_verify = candidates[
            distance * (100 + threshold_pct)
            <= (sizes[candidates] + sizes[row]) * (100 - threshold_pct)
        ]
        while len(to_verify := to_verify[labels[to_verify] != labels[row]]):
            batch = to_verify[:_VERIFY_BATCH_SIZE]
            to_verify = to_verify[_VERIFY_BATCH_SIZE:]
            is_shared = (
                last_seen_row[
                    sets.values[concat_ranges(sets.bounds[batch], sizes[batch])]
                ]
                == row
            )
            n_shared = np.diff(
                sizes_to_offsets(is_shared)[sizes_to_offsets(sizes[batch])]
            )
            if len(
                matches := batch[
                    100 * n_shared
                    >= threshold_pct * (sizes[batch] + sizes[row] - n_shared)
                ]
            ):
                labels_to_merge = labels[np.append(matches, row)]
                labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
    return labels


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenized words and each shingle occurrence's row index, first word index and word count."""
    words = Words.of(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    return (
        words,
        parent_row_indices(counts),
        concat_ranges(words.bounds[:-1], counts),
        widths.repeat(counts),
    )


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], _FIRST_BAND).astype(
        np.int64
    )
