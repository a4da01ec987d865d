"""Vectorized word splitting and hashing. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starcast.llm.arrays import (
    coverage_mask,
    from_binary,
    mix64,
    parent_row_indices,
    concat_ranges,
    to_binary,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Typical of prose; used only to size partitions.
BYTES_PER_WORD = 6

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD = 64

# A `WordCache` has 2**_CACHE_BITS slots and is cleared once its words and values exceed _CACHE_BYTES.
_CACHE_BITS = 22
_CACHE_BYTES = 48 << 20


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `WHITE_SPACE`."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """Texts split into words. Word i is `data[edges[2 * i]:edges[2 * i + 1]]`; text t spans `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split texts into words. Null texts have no words, and `lower` lowercases ASCII letters only."""
        texts = (
            (pc.ascii_lower(texts) if lower else texts).cast(pa.binary()).fill_null(b"")
        )
        data, offsets = from_binary(
            pc.binary_join_element_wise(texts, b"", b" "), np.uint8
        )
        edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return all words, or those at `indices`, as a binary array."""
        words_and_separators = to_binary(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(
            np.arange(0, len(self.edges), 2) if indices is None else 2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, processing eight bytes of every word per step.

        The hash is not collision-resistant. Use it for lookups only, and compare bytes to confirm equality.
        """
        starts = self.edges[::2]
        sizes = self.edges[1::2] - self.edges[::2]
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        first_block = uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        hashes = mix64(first_block + sizes.astype(np.uint64) * 0x9E3779B97F4A7C15)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining_bytes = sizes[pending] - offset
            block = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[starts[idx] : starts[idx] + sizes[idx]]
            )
        return hashes

    def run_codes(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Assign zero-based integer codes to word n-grams. Only n-grams with byte-identical words share a code."""
        covered_indices = np.flatnonzero(
            coverage_mask(self.bounds[-1], starts, starts + widths)
        )
        word_codes = np.zeros(self.bounds[-1], np.int64)
        codes = np.zeros(len(starts), np.int64)
        word_codes[covered_indices] = (
            self.strings(covered_indices).dictionary_encode().indices.to_numpy() + 1
        )
        for step in range(widths.max(initial=0)):
            codes = pd.factorize(
                mix64(
                    codes << 32
                    | word_codes.take(starts + step, mode="clip") * (step < widths)
                )
            )[0]
        return codes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position within that text of every sliding window of `width` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_row_indices(counts), concat_ranges(0, counts)


class WordCache:
    """A direct-mapped cache that memoizes an expensive per-word function across chunks of text.

    A word's hash selects a slot, which points to the last word inserted there. A hit requires the bytes to match.
    """

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array]) -> None:
        self._answer = compute_fn
        self._forget()

    def _forget(self) -> None:
        self._slots, self._words = np.zeros(1 << _CACHE_BITS, np.int32), pa.array([b""])
        self._answers = self._answer(self._words)

    def answers(self, words: Words) -> pa.Array:
        if self._words.nbytes + self._answers.nbytes > _CACHE_BYTES:
            self._forget()
        strings = words.strings()
        slots = (words.hashes() >> 64 - _CACHE_BITS).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), strings))
        if len(misses):
            new_words = strings.take(misses).dictionary_encode()
            self._answers = pa.concat_arrays(
                [self._answers, self._answer(new_words.dictionary)]
            )
            self._slots[slots[misses]] = entries[misses] = (
                len(self._words) + new_words.indices.to_numpy()
            )
            self._words = pa.concat_arrays([self._words, new_words.dictionary])
        return self._answers.take(entries)


def rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """Compute polynomial rolling hashes of the windows of `width` words at `starts`, in constant time per window."""
    base = xxhash.xxh3_64_intdigest(b"") | 1
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(word_hashes * powers))
    )
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )
