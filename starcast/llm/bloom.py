"""Duplicate detection with a counting Bloom filter (Fan et al., 2000) as a prefilter, to avoid shuffling unique texts.

1. A text's 64-bit key selects one block of 64 counters and four counters within it. Each task builds a partial
   sketch of its keys, and the sketches are merged. The merged sketch grows with the corpus, so it stays a DataFrame.
2. A text with any counter below two is guaranteed to be unique. The counters of the remaining candidates are
   compacted into a Bloom prefilter of bounded size, which is broadcast.
3. Only texts that pass the prefilter are shuffled, and they are grouped by their exact bytes.

Counters saturate at two, so a block is two 64-bit masks: `once` for counts of at least one, `twice` for at least two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_or, col, expr, lit, pmod, xxhash64

from starcast.llm.arrays import concat_ranges, run_starts
from starcast.llm.tasks import group_count, ship_package
from starcast.storage.scratch import materialize, materialize_counted

COUNTERS_PER_KEY = 4

# Gives a false positive rate of about 1 in 200.
KEYS_PER_BLOCK = 4

# Caps the prefilter at 64 MB. Its false positive rate rises beyond roughly 30 million distinct duplicated texts.
MAX_PREFILTER_WORDS = 1 << 23

_SKETCH_SCHEMA = "block BIGINT, once BIGINT, twice BIGINT"
_BATCHES_PER_SKETCH = 100
_KEYS_PER_MERGE = 1_000_000


def text_key(text: Column | str) -> Column:
    """Hash a text to a 64-bit key. Collisions cost an extra comparison but do not affect results."""
    return xxhash64(text)


def build_counting_sketch(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build a counting sketch of the `key` column and return its non-empty blocks.

    Duplicate keys are pre-aggregated into a single row within each task before the shuffle.
    """

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_PER_SKETCH):
            yield from add_sketches(pa.Table.from_batches(batch_group)).to_batches()

    spark = keys.sparkSession
    ship_package(spark)
    key_blocks = keys.select(
        _block(n_blocks), _counter_mask(), lit(0).cast("long")
    ).toDF("block", "once", "twice")
    shard = col("block") % group_count(
        spark, n_blocks * KEYS_PER_BLOCK, _KEYS_PER_MERGE
    )
    partial_sketches = key_blocks.mapInArrow(
        build_partial_sketches, _SKETCH_SCHEMA
    ).withColumn("shard", shard)
    return partial_sketches.groupBy("shard").applyInArrow(add_sketches, _SKETCH_SCHEMA)


def add_sketches(blocks: pa.Table) -> pa.Table:
    """Merge the rows of each block by pairwise saturating addition."""
    block, once, twice = (
        column.to_numpy()
        for column in blocks.select(["block", "once", "twice"]).sort_by("block")
    )
    while len(starts := run_starts(block)) < len(block):
        pair_starts = np.flatnonzero(
            concat_ranges(0, np.diff(starts, append=len(block))) % 2 == 0
        )
        in_either = np.bitwise_or.reduceat(once, pair_starts)
        in_both = in_either ^ np.bitwise_xor.reduceat(once, pair_starts)
        block = block[pair_starts]
        once = in_either
        twice = np.bitwise_or.reduceat(twice, pair_starts) | in_both
    return pa.table({"block": block, "once": once, "twice": twice})


def find_duplicate_candidates(keys: DataFrame, n_keys: int) -> DataFrame:
    """Return rows whose `key` has all its counters saturated. This includes every row with a duplicate key."""
    n_blocks = n_keys // KEYS_PER_BLOCK + 1
    sketch = materialize(
        build_counting_sketch(keys, n_blocks).filter(col("twice") != 0).drop("once")
    )
    probed = keys.withColumn("block", _block(n_blocks)).join(
        sketch.hint("shuffle_hash"), "block"
    )
    return probed.filter(_has_all_counter_bits(col("twice"))).select(keys.columns)


def find_duplicate_ids(texts: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return the `doc_id` of each row whose text is byte-identical to that of a row with a smaller id.

    Args:
        texts: Rows with a unique `doc_id` and a non-null `text`.
        keys: The same `n_keys` ids, each with the `text_key` of its text as `key`.
    """
    candidates, n_candidates = materialize_counted(
        find_duplicate_candidates(keys.select("doc_id", "key"), n_keys)
    )
    if n_candidates == 0:
        return candidates.select("doc_id")
    prefiltered = texts.withColumn("key", text_key("text")).filter(
        _build_bloom_prefilter(candidates, n_candidates)
    )
    first_occurrences = prefiltered.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    return candidates.join(
        first_occurrences.select("doc_id"), "doc_id", "left_anti"
    ).select("doc_id")


def _build_bloom_prefilter(candidates: DataFrame, n_candidates: int) -> Column:
    """Build a Bloom filter predicate on `key` that matches every candidate, with few false positives."""
    n_words = min(n_candidates // KEYS_PER_BLOCK + 1, MAX_PREFILTER_WORDS)
    nonzero_words = (
        candidates.groupBy(_block(n_words)).agg(bit_or(_counter_mask())).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    broadcast_words = candidates.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("BIGINT")
    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return _has_all_counter_bits(lookup_words(_block(n_words)))


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64("key"), lit(n_blocks))


def _counter_mask() -> Column:
    """Return a bitmask of the key's counters within its block."""
    bits = (
        expr(f"shiftleft(1L, int(shiftright(key, {6 * i}) & 63))")
        for i in range(COUNTERS_PER_KEY)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _has_all_counter_bits(word: Column) -> Column:
    return word.bitwiseAND(_counter_mask()) == _counter_mask()
