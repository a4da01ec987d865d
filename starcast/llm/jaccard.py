"""Near-duplicate clustering: an exact Jaccard self-join on word shingles, followed by connected components.

1. Similar sets match on a segment of their parity sketches (`parity`), so sketches are joined on segments. Each set
   indexes only its rarest segments, one more than can differ, which excludes boilerplate. Most documents share none
   of these and are pruned. Segments that first occur in the same document form one candidate pool.
2. Sets that share most of their segments with the same document are compared in blocks. This connects a cluster of
   near duplicates with about one comparison per member. Identical sets are collapsed to one representative.
3. Pools that still span multiple components are searched exhaustively, in tiles of bounded size.

Every comparison step skips pairs within the same component, and the other pairs must pass the Hamming bound of their
bit sketches before their shingles are intersected. Sets are shuffled as raw text, so hash collisions cannot add edges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from starcast.llm.arrays import is_first_occurrence, run_starts, to_binary
from starcast.llm.inputs import select_id_and_text, deduplicate_by_id, total
from starcast.llm.parity import (
    ShingleSets,
    build_banded_sketches,
    merge_similar_components,
)
from starcast.llm.recurrence import Fingerprints, summarise_recurrences
from starcast.llm.tasks import map_chunks, materialize_step
from starcast.llm.words import BYTES_PER_WORD
from starcast.operators.graph import connected_components
from starcast.operators.joins import join_aggregate
from starcast.storage.scratch import materialize, materialize_counted

# `anchor` is the document where most of a set's shared segments first occur; `crowd` is their mean document frequency.
_CANDIDATE_SCHEMA = "doc_id BIGINT, anchor BIGINT, crowd DOUBLE, pools ARRAY<BIGINT>"
_LABELLED_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, pools ARRAY<BIGINT>, component BIGINT, is_copy BOOLEAN"

# Minimum cost of a set, in shingles, when sizing blocks. Bounds the number of pairs in a block of tiny sets.
_MIN_DOC_COST = 250

# Minimum cost for members of a duplicate cluster. Their blocks are not cross-compared, so small blocks add no work.
_MIN_GROUP_COST = 2_500


def near_duplicate_components(
    documents: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest id in its connected component.

    Each document is a set of `shingle_size`-word shingles, with ASCII case folding; shorter texts yield one shingle.
    Two documents are connected when their Jaccard similarity is at least `percent` / 100. A null or blank text
    has an empty set and matches nothing. Texts are never truncated. Ids are handled as in `deduplicate_by_id`.
    Empty input gives an empty result.

    Args:
        block_shingles: About half the number of shingles a task compares at a time. Does not affect the result.
    """
    if shingle_size < 1 or not 50 < percent <= 100:
        raise ValueError("width must be at least 1, and percent must lie in (50, 100]")

    def compute_components() -> DataFrame:
        texts = deduplicate_by_id(select_id_and_text(documents))
        sets = materialize(
            _attach_shingle_counts(
                texts,
                materialize(_candidates(texts, shingle_size, percent)),
                shingle_size,
            )
        )
        labelled = _compare_in_blocks(
            sets.where(col("anchor").isNotNull()), shingle_size, percent, block_shingles
        )
        tiles = _build_tiles(
            _find_unresolved_members(labelled),
            sets.select("doc_id", "text"),
            block_shingles,
        )
        by_tile = tiles.groupBy("host", "first_block", "second_block")
        edges = by_tile.applyInArrow(
            lambda tile: _find_edges_in_tile(tile, shingle_size, percent),
            "node BIGINT, neighbour BIGINT",
        )
        clustered = sets.join(
            _merge_components(labelled, edges).select("doc_id", "component"),
            "doc_id",
            "left",
        )
        return clustered.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )

    return materialize_step(documents.sparkSession, compute_components)


def _candidates(texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return documents that share an indexed segment. Every matching pair has one of its `pools` in common."""

    def fingerprint_segments(chunk: pa.RecordBatch) -> Fingerprints:
        """Return segment fingerprints, with `place` identifying the sketch as 2 * surplus + band parity."""
        sketches = build_banded_sketches(
            ShingleSets.of(chunk["text"], shingle_size), percent
        )
        doc_ids = chunk["doc_id"].to_numpy()[sketches.rows]
        sketch_tags = 2 * sketches.surplus + sketches.bands % 2
        return Fingerprints(
            doc_ids.repeat(sketches.sizes),
            sketch_tags.repeat(sketches.sizes),
            sketches.keys,
        )

    def summarise_matches(matches: pd.DataFrame) -> pa.Table:
        sketch_cols = ["doc_id", "place"]
        matches = matches[
            matches.groupby(sketch_cols)["key"].transform("size")
            > matches["place"] // 2
        ]
        matches = matches.iloc[np.lexsort((matches["key"], matches["count"]))]
        postings = matches[
            matches.groupby(sketch_cols).cumcount(ascending=False)
            >= matches["place"] // 2
        ]
        pools = (
            postings[["doc_id", "first_doc_id"]]
            .drop_duplicates()
            .sort_values("doc_id")
            .to_numpy()
        )
        anchor_stats = matches.groupby(["doc_id", "first_doc_id"], as_index=False)[
            "count"
        ].agg(["size", "mean"])
        anchors = anchor_stats.loc[anchor_stats.groupby("doc_id")["size"].idxmax()]
        return pa.table(
            {
                "doc_id": anchors["doc_id"].to_numpy(np.int64),
                "anchor": anchors["first_doc_id"].to_numpy(np.int64),
                "crowd": anchors["mean"].to_numpy(float),
                "pools": pa.ListArray.from_arrays(
                    np.append(run_starts(pools[:, 0]), len(pools)), pools[:, 1]
                ),
            }
        )

    n_words = total(texts, octet_length("text")) / BYTES_PER_WORD
    return summarise_recurrences(
        texts, fingerprint_segments, n_words, summarise_matches, _CANDIDATE_SCHEMA
    )


def _attach_shingle_counts(
    texts: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Add `n_shingles` to every document. `text` and the candidate columns are null for non-candidates."""

    def count_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(chunk["text"], shingle_size)
        text_indices = pa.array(
            np.arange(len(chunk)),
            mask=chunk["anchor"].is_null().to_numpy(zero_copy_only=False),
        )
        with_counts = chunk.drop_columns("text").append_column("n_shingles", sets.sizes)
        return with_counts.append_column("text", chunk["text"].take(text_indices))

    # Without the hint, Spark would broadcast the pool lists based on compressed size, which does not bound memory use.
    joined = texts.join(candidates.hint("shuffle_hash"), "doc_id", "left")
    return map_chunks(
        joined, count_shingles, f"{_CANDIDATE_SCHEMA}, n_shingles BIGINT, text STRING"
    )


def _estimate_cost(min_cost: int) -> Column:
    return greatest("n_shingles", lit(min_cost))


def _compare_in_blocks(
    candidates: DataFrame, shingle_size: int, percent: int, block_shingles: int
) -> DataFrame:
    """Assign each candidate a provisional `component` by comparing sets within blocks.

    `is_copy` flags sets identical to one with a smaller id. A cluster too large for one block is hash-partitioned
    into several, with each set replicated to two so that components connect across blocks.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        all_rows = np.ones(len(block), bool)
        sets = ShingleSets.numbered(block["text"].combine_chunks(), shingle_size)
        components = merge_similar_components(
            sets, block["doc_id"].to_numpy(), all_rows, all_rows, percent
        )
        codes = to_binary(*sets).dictionary_encode().indices.to_numpy()
        passthrough_cols = {
            name: block[name] for name in ("doc_id", "n_shingles", "pools")
        }
        return pa.table(
            {
                **passthrough_cols,
                "component": components,
                "is_copy": ~is_first_occurrence(codes),
            }
        )

    # Round up to a power of two so that members of a cluster usually get the same block count.
    n_blocks = F.pow(
        2,
        ceil(
            log2(ceil(col("crowd") * _estimate_cost(_MIN_GROUP_COST) / block_shingles))
        ),
    ).cast("long")
    blocks = array_distinct(
        array(*(pmod(xxhash64(lit(seed), "doc_id"), n_blocks) for seed in (1, 2)))
    )
    by_block = candidates.withColumn("block", explode(blocks)).groupBy(
        "anchor", "block"
    )
    block_results = by_block.applyInArrow(compare_block, _LABELLED_SCHEMA)
    aggs = map(
        expr,
        [
            "min(component) AS component",
            "max(component) AS other",
            "max(is_copy) AS is_copy",
        ],
    )
    labelled = materialize(
        block_results.groupBy("doc_id", "n_shingles", "pools").agg(*aggs)
    )
    cross_block_edges = labelled.where("component <> other").selectExpr(
        "component AS node", "other AS neighbour"
    )
    return _merge_components(labelled, cross_block_edges)


def _find_unresolved_members(labelled: DataFrame) -> DataFrame:
    """Return the sets in pools that span multiple components, once per `host` (a pool's largest component)."""
    postings = labelled.where("NOT is_copy").withColumn("pool", explode("pools"))
    largest = F.max(struct("count", "component"))["component"].alias("host")
    pools = (
        postings.groupBy("pool", "component")
        .count()
        .groupBy("pool")
        .agg(largest, count("*").alias("n_components"))
    )
    members = join_aggregate(postings, pools.where("n_components > 1"), "pool")
    return materialize(
        members.select("host", "doc_id", "n_shingles", "component").distinct()
    )


def _build_tiles(
    members: DataFrame, texts: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition the members of each `host` into blocks and build the block pairs to compare.

    Members outside the host component go into outer blocks, which are numbered first and paired with every block.
    """
    is_outer = col("component") != col("host")
    doc_hash = xxhash64("doc_id")

    def count_blocks(condition: Column, min_cost: int) -> Column:
        return ceil(
            F.sum(when(condition, _estimate_cost(min_cost)).otherwise(0))
            / block_shingles
        )

    block_counts = count_blocks(is_outer, _MIN_DOC_COST), count_blocks(
        ~is_outer, _MIN_GROUP_COST
    )
    blocks_per_host = (
        members.groupBy("host").agg(*block_counts).toDF("host", "n_outer", "n_inner")
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    block = when(is_outer, pmod(doc_hash, n_outer)).otherwise(
        n_outer + pmod(doc_hash, n_inner)
    )
    other_blocks = sequence(
        lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    joined = join_aggregate(members, blocks_per_host, "host").join(texts, "doc_id")
    paired = joined.select(
        "host",
        "component",
        "text",
        block.alias("block"),
        explode(other_blocks).alias("other"),
    )
    return paired.withColumns(
        {
            "first_block": least("block", "other"),
            "second_block": greatest("block", "other"),
        }
    )


def _find_edges_in_tile(tile: pa.Table, shingle_size: int, percent: int) -> pa.Table:
    """Return enough edges to connect the components that have similar sets across the tile's two blocks."""
    block_masks = (
        tile["block"].to_numpy() == tile[side][0].as_py()
        for side in ("first_block", "second_block")
    )
    old_labels = tile["component"].to_numpy()
    new_labels = merge_similar_components(
        ShingleSets.numbered(tile["text"].combine_chunks(), shingle_size),
        old_labels,
        *block_masks,
        percent,
    )
    nodes, indices = np.unique(old_labels, return_index=True)
    return pa.table({"node": nodes, "neighbour": new_labels[indices]}).filter(
        nodes != new_labels[indices]
    )


def _merge_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges`, relabelling each group with its smallest component id."""
    edges, n_edges = materialize_counted(edges)
    if n_edges == 0:
        return labelled
    components = materialize(
        connected_components(edges.union(edges.select("neighbour", "node")))
    )
    label_map = join_aggregate(
        components,
        components.groupBy("component").agg(F.min("node").alias("name")),
        "component",
    )
    relabelled = labelled.join(
        label_map.selectExpr("node AS component", "name"), "component", "left"
    )
    return materialize(
        relabelled.withColumn("component", coalesce("name", "component")).drop("name")
    )
