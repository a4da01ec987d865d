"""A word-level unigram model with add-one smoothing, used as a baseline for language model scores."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log10, log2

from starcast.llm.arrays import parent_row_indices
from starcast.llm.tasks import iter_chunks, ship_package
from starcast.llm.words import Words
from starcast.storage.scratch import materialize

_CHUNKS_PER_COUNT = 8
_PARTIAL_SCORES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_known BIGINT, log_counts DOUBLE"
)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, after ASCII lowercasing."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        words = (
            Words.of(chunk["text"], lower=True).strings()
            for batch in batches
            for chunk in iter_chunks(batch, "text")
        )
        for word_batch in map(pa.chunked_array, batched(words, _CHUNKS_PER_COUNT)):
            yield pa.record_batch(
                word_batch.value_counts().flatten(), names=["word", "count"]
            )

    ship_package(texts.sparkSession)
    partial_counts = texts.select("text").mapInArrow(
        count_partition_words, "word BINARY, count BIGINT"
    )
    # Counts are pre-aggregated in each task, so repartition first to skip Spark's map-side aggregation.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


class _FrequentWords:
    """A word count lookup table, keyed by hash and verified by bytes. On a hash collision, the first word is kept."""

    def __init__(self, counts: pa.Table) -> None:
        words = counts["word"].combine_chunks()
        hashes = pd.Index(Words.of(words).hashes())
        unique_idx = np.flatnonzero(~hashes.duplicated())
        self._hashes = hashes[unique_idx]
        self._words = pa.concat_arrays(
            [pa.array([b""], words.type), words.take(unique_idx)]
        )
        self._log_counts = np.append(
            0, np.log10(counts["count"].to_numpy()[unique_idx] + 1)
        )

    def log_counts(self, words: Words) -> np.ndarray:
        """Return log10(count + 1) for each word, or 0 if it is not in the table."""
        indices = self._hashes.get_indexer(words.hashes()) + 1
        return self._log_counts[indices] * np.asarray(
            pc.equal(self._words.take(indices), words.strings()), bool
        )


def unigram_scores(
    texts: DataFrame, train_texts: DataFrame, max_broadcast_words: int = 1_000_000
) -> DataFrame:
    """Score each `text`, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    `doc_id` must be unique. A text's tokens are its words plus one EOS token. `base_score` sums
    log10((c + 1) / (N + V + 1)) over them, where c is the token's count in `train_texts`, N is the total number of
    training tokens and V is the vocabulary size.

    Args:
        max_broadcast_words: Maximum number of top words by frequency to broadcast. The remaining words are looked
            up with a join, which is then free of hot keys. Does not affect the result.
    """
    counts = materialize(count_words(train_texts))
    n_eos = train_texts.count()
    log2_buckets = (
        counts.groupBy(floor(log2("count")))
        .agg(F.min("count"), count("*"), F.sum("count"))
        .collect()
    )
    n_tokens = n_eos
    n_distinct = 0
    min_broadcast_count = math.inf
    for _, min_count, bucket_words, bucket_tokens in sorted(log2_buckets, reverse=True):
        n_tokens = n_tokens + bucket_tokens
        n_distinct = n_distinct + bucket_words
        min_broadcast_count = (
            min_count if n_distinct <= max_broadcast_words else min_broadcast_count
        )
    frequent_counts = (
        counts.where(col("count") >= min_broadcast_count)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(
        _FrequentWords(frequent_counts)
    )

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, "text")
        ):
            words = Words.of(chunk["text"], lower=True)
            log_counts = lookup_broadcast.value.log_counts(words)
            rare_indices = np.flatnonzero(log_counts == 0)
            rare_offsets = np.searchsorted(rare_indices, words.bounds)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "n_known": words.counts - np.diff(rare_offsets),
                    "log_counts": np.bincount(
                        parent_row_indices(words.counts), log_counts, len(chunk)
                    ).astype(float),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, words.strings(rare_indices)
                    ),
                }
            )

    partial_scores = materialize(
        texts.select("doc_id", "text").mapInArrow(
            score_frequent_words, f"{_PARTIAL_SCORES_SCHEMA}, rare ARRAY<BINARY>"
        )
    )
    rare_counts = partial_scores.select("doc_id", explode("rare").alias("word")).join(
        counts, "word"
    )
    rare_scores = rare_counts.select("doc_id", lit(0), lit(1), log10(col("count") + 1))
    scores_by_doc = partial_scores.drop("rare").union(rare_scores).groupBy("doc_id")
    n_doc_tokens = F.sum("n_words") + 1
    log_denominator = math.log10(n_tokens + n_distinct + (n_eos > 0) + 1)
    return scores_by_doc.agg(
        n_doc_tokens.alias("n_tokens"),
        (F.sum("n_known") + int(n_eos > 0)).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            F.sum("log_counts") + math.log10(n_eos + 1) - n_doc_tokens * log_denominator
        ).alias("base_score"),
    )
