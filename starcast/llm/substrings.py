"""Remove repeated passages using fixed-size blocks as anchors.

Every text is split into non-overlapping blocks of half a window. Each occurrence of a repeated window contains a
complete block, so probing the blocks with a rolling hash of the same length finds every repeat.

Extending a match pairwise against every other occurrence would be quadratic in the number of copies, and extending
it against just one would miss text that only the others share. Instead, each match is expanded to every window that
contains it, and these candidates are grouped by 96 bits of the SHA-256 of their words. The rolling hash is therefore
only used for candidate generation. Adjacent confirmed windows are then merged into maximal repeats.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from starcast.llm.arrays import coverage_mask, from_binary, run_starts
from starcast.llm.inputs import select_id_and_text, deduplicate_by_id, total
from starcast.llm.recurrence import (
    Fingerprints,
    decode_positions,
    find_recurring_positions,
)
from starcast.llm.tasks import map_chunks, materialize_step
from starcast.llm.words import BYTES_PER_WORD, Words, rolling_hashes
from starcast.storage.scratch import materialize

_RESULT_SCHEMA = "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, repeats ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that also occurs at another position in any document.

    All occurrences are removed, and repeats are detected on the original input. Returns one row per document: `text`
    is the remaining words joined by single spaces, `n_words` and `n_removed` are word counts, and `repeats` lists the
    removed word ranges.

    Null or empty text has no words. Texts are never truncated. Identical texts with different ids count as repeats;
    ids are handled as in `deduplicate_by_id`. Empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = deduplicate_by_id(select_id_and_text(documents))
    block = (window + 1) // 2

    def find_repeated_windows() -> DataFrame:
        n_words = total(texts, octet_length("text")) / BYTES_PER_WORD
        matches = materialize(
            find_recurring_positions(
                texts, partial(_fingerprint_blocks, block=block), n_words
            )
        )
        # Size for the worst case, in which no two matches expand to the same window.
        n_candidates = min(
            n_words, total(matches, octet_length("places")) / 4 * (window - block + 1)
        )
        fingerprint_windows = partial(
            _fingerprint_candidate_windows, block=block, window=window
        )
        return find_recurring_positions(
            texts.join(matches, "doc_id"),
            fingerprint_windows,
            n_candidates,
            confirm=True,
        )

    texts_with_repeats = texts.join(
        materialize_step(documents.sparkSession, find_repeated_windows),
        "doc_id",
        "left",
    )
    return map_chunks(
        texts_with_repeats,
        partial(_remove_chunk_repeats, window=window),
        _RESULT_SCHEMA,
    )


def _fingerprint_blocks(chunk: pa.RecordBatch, block: int) -> Fingerprints:
    """Fingerprint every sequence of `block` words, indexing those that start at a multiple of `block`."""
    words = Words.of(chunk["text"])
    rows, positions = words.windows(block)
    keys = rolling_hashes(words.hashes(), words.bounds[rows] + positions, block)
    return Fingerprints(
        chunk["doc_id"].to_numpy()[rows],
        positions,
        keys,
        indexed=positions % block == 0,
    )


def _fingerprint_candidate_windows(
    chunk: pa.RecordBatch, block: int, window: int
) -> Fingerprints:
    """Fingerprint the windows that contain a matched block."""
    words = Words.of(chunk["text"])
    match_rows, match_starts = decode_positions(chunk["places"])
    match_starts = words.bounds[match_rows] + match_starts
    start_mask = coverage_mask(
        words.bounds[-1],
        np.maximum(match_starts - (window - block), words.bounds[match_rows]),
        match_starts + 1,
    )
    rows, positions = words.windows(window)
    starts = words.bounds[rows] + positions
    is_candidate = start_mask[starts]
    keys, checks = _hash_windows(words, starts[is_candidate], window).T
    return Fingerprints(
        chunk["doc_id"].to_numpy()[rows[is_candidate]],
        positions[is_candidate],
        keys,
        checks,
    )


def _hash_windows(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Hash each window's space-terminated words with SHA-256 and return the first 128 bits as two uint64 values."""
    word_bytes, offsets = from_binary(
        pc.binary_join_element_wise(words.strings(), b"", b" "), np.uint8
    )
    text = word_bytes.tobytes()
    spans = zip(memoryview(offsets[starts]), memoryview(offsets[starts + window]))
    digests = np.fromiter(
        (sha256(text[start:end]).digest() for start, end in spans), "S16", len(starts)
    )
    return digests.view(np.uint64).reshape(-1, 2)


def _remove_chunk_repeats(chunk: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(chunk["text"])
    rows, positions = decode_positions(chunk["places"])
    run_offsets = run_starts(rows, positions - np.arange(len(positions)))
    rows = rows[run_offsets]
    starts = positions[run_offsets]
    ends = (starts + np.diff(run_offsets, append=len(positions)) + window - 1).astype(
        np.int32
    )
    repeats = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    retained_indices = np.flatnonzero(
        ~coverage_mask(
            words.bounds[-1], words.bounds[rows] + starts, words.bounds[rows] + ends
        )
    )
    retained_offsets = np.searchsorted(retained_indices, words.bounds)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(
                    retained_offsets, words.strings(retained_indices)
                ),
                b" ",
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(retained_offsets),
            "repeats": pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(chunk) + 1)), repeats
            ),
        }
    )
