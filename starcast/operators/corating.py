"""Exact aggregates over the co-raters of two businesses, i.e. the users who rated both.

Most business pairs have too few co-raters to matter, so `compute_pair_moments` aggregates and filters them inside the
blocks of `pairing`, without shuffling them. Pairs among businesses too large for a block are computed with a self-join.

Pair generation is quadratic in the length of a user's history. Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)
avoids this cost for the longest histories:

1. Users are ranked by history length. For a minimum support of `t`, each business defers its
   `d` top-ranked raters: those with very long histories, up to a maximum of `t - 1`.
2. Candidate pairs are generated from the remaining cells. Since all businesses share one ranking, the co-raters
   that a pair misses were all deferred by the same one of its two businesses. They rated both, so their number
   is at most the `d` of either. A pair with `t` co-raters is therefore found with at least `t - d`.
3. Each candidate pair is completed by looking up the deferred raters.

No rating is dropped. Users who rated everything are looked up but never paired, unless there are
`t` of them, in which case every pair is in the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.correlation import MOMENTS, moment_sums, moment_terms
from starcast.operators.joins import with_membership_flag
from starcast.operators.ordering import (
    top_n_per_group,
    with_surrogate_key,
    with_group_index,
)
from starcast.operators.pairing import (
    NO_BLOCK,
    assign_blocks,
    sum_pairs_with_ids,
    workload_aggregates,
)
from starcast.storage.scratch import materialize, materialize_observed

BUSINESS_PAIR_KEY = ["business_a", "business_b"]

# Histories longer than this are paired in square tiles of roughly this many cells per side.
TILE_SIZE = 512

# Beyond this many tiles per side, looking up a history is cheaper than pairing it in blocks.
_TILES_PER_LONG_HISTORY = 8

# Cap on deferred raters per business, regardless of its support. Any others go through pair generation.
_MAX_DEFERRED_RATERS = 1000

_MOMENT_TERMS = {
    "n_coraters": lambda a, b: np.ones_like(a["stars"]),
    "sum_a": lambda a, b: a["stars"],
    "sum_b": lambda a, b: b["stars"],
    "sum_ab": lambda a, b: a["stars"] * b["stars"],
    "sum_aa": lambda a, b: a["stars"] * a["stars"],
    "sum_bb": lambda a, b: b["stars"] * b["stars"],
}


def canonicalize_pair(first: str, second: str) -> list[Column]:
    """Return two business id columns as `business_a` and `business_b`, with the smaller id first."""
    return [
        least(first, second).alias("business_a"),
        greatest(first, second).alias("business_b"),
    ]


def count_raters(cells: DataFrame) -> DataFrame:
    return cells.groupBy("business_id").agg(count("*").alias("n_raters"))


def join_both_sides(
    pairs: DataFrame, businesses: DataFrame, key: str = "business", how: str = "inner"
) -> DataFrame:
    """Join `businesses` to both sides of each pair, suffixing its columns with `_a` and `_b`."""
    businesses = businesses.withColumnRenamed("business_id", "business")
    for side in "ab":
        suffixed = businesses.withColumnsRenamed(
            {column: f"{column}_{side}" for column in businesses.columns}
        )
        pairs = pairs.join(suffixed, f"{key}_{side}", how)
    return pairs


def compute_pair_moments(
    cells: DataFrame,
    min_coraters: int,
    target_ids: DataFrame | None = None,
    excluded_pairs: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
    with_own: bool = False,
) -> DataFrame:
    """Compute the `MOMENTS` of every pair of different businesses with at least `min_coraters` co-raters.

    Args:
        cells: The rating matrix, from `build_indexed_cells`.
        min_coraters: The minimum support of a pair. Must be at least 2.
        target_ids: Distinct `business_id`s. If given, only pairs that include one of them are computed.
        excluded_pairs: Pairs to skip because their moments are already known.
        with_own: Whether to include the self-pair moments (see `compute_self_moments`) of every business with at
            least `min_coraters` raters. They are aggregated in the planning shuffle, so they need no extra shuffle.
    """
    if min_coraters < 2:
        raise ValueError("min_coraters must be at least 2")
    self_aggs = (
        [struct(*moment_sums(col("stars"), col("stars"))).alias("own")]
        if with_own
        else []
    )
    businesses = _summarize_businesses(
        cells, min_coraters, lit(min_coraters), min_coraters - 1, tile_size, *self_aggs
    )
    if target_ids is not None:
        businesses = with_membership_flag(
            businesses.drop("is_wanted"), target_ids.select("business_id"), "is_wanted"
        )
    pairs, businesses = _compute_candidate_moments(
        cells, businesses, tile_size, excluded_pairs
    )
    if with_own:
        pairs = pairs.unionByName(businesses.select(*_self_pair_columns(), "own.*"))
    return pairs.filter(col("n_coraters") >= min_coraters)


def compute_self_moments(cells: DataFrame) -> DataFrame:
    """Compute the `MOMENTS` of each business paired with itself."""
    sums = cells.groupBy("business_id").agg(*moment_sums(col("stars"), col("stars")))
    return sums.select(*_self_pair_columns(), *MOMENTS)


def _self_pair_columns() -> list[Column]:
    return [col("business_id").alias(side) for side in BUSINESS_PAIR_KEY]


def find_overlap_candidates(
    cells: DataFrame, min_raters: int, min_overlap: float
) -> DataFrame:
    """Return a small superset of the pairs whose rater sets have a Jaccard similarity of at least `min_overlap`.

    Only businesses with at least `min_raters` raters are considered. The threshold implies a minimum co-rater count
    that grows with a business's rater count and is used as its minimum support. Each pair is returned with its
    `n_coraters`, `n_raters_a` and `n_raters_b`.
    """

    def required_coraters(size_a: Column, size_b: Column) -> Column:
        return ceil((size_a + size_b) * min_overlap / (1 + min_overlap) - 1e-9)

    size = col("n_raters")
    sizes = (col("n_raters_a"), col("n_raters_b"))
    min_support = greatest(
        required_coraters(size, greatest(size * min_overlap, lit(min_raters))), lit(1)
    )
    summaries = _summarize_businesses(
        cells, min_raters, min_support, _MAX_DEFERRED_RATERS, TILE_SIZE
    )
    pairs, businesses = _compute_candidate_moments(cells, summaries, TILE_SIZE)
    return (
        join_both_sides(pairs, businesses.select("business_id", "n_raters"))
        .filter(col("n_coraters") >= required_coraters(*sizes))
        .select(*BUSINESS_PAIR_KEY, "n_coraters", *sizes)
    )


def get_corater_ratings(
    pairs: DataFrame, cells: DataFrame, rater: str = "user_id", shard_size: int = 1024
) -> DataFrame:
    """Return one row per business pair and co-rater, with `stars_a` and `stars_b`.

    Each pair's smaller rater set is joined to the larger one as an array, and is only exploded after the last shuffle.
    Large rater sets are hash-partitioned into shards of about `shard_size` and probed one rater at a time.

    Args:
        rater: The column used to match users. `history_no` from `build_indexed_cells` is cheaper than the user id.
    """
    n_shards = ceil(col("n_raters") / shard_size)
    sizes = materialize(count_raters(cells).withColumn("n_shards", n_shards))
    large_businesses = materialize(sizes.filter(col("n_shards") > 1).drop("n_raters"))
    sharded = cells.filter(isnotnull(rater)).join(
        large_businesses, "business_id", "left"
    )
    sharded = sharded.withColumn(
        "shard", _shard_id(col(rater), coalesce("n_shards", lit(1)))
    )

    def group_raters(*fields: str) -> DataFrame:
        rater_list = collect_list(struct(col(rater).alias("rater"), *fields)).alias(
            "audience"
        )
        return (
            sharded.repartition("business_id", "shard")
            .groupBy("business_id", "shard")
            .agg(rater_list)
        )

    other_is_a = ~col("from_a")
    other_cols = {
        "other_id": _select_side("business", other_is_a),
        "n_other_shards": _select_side("n_shards", other_is_a),
    }
    chunk_size = when(col("n_other_shards") > 1, 1).otherwise(F.size("audience"))
    probes = (
        with_smaller_side(pairs.select(BUSINESS_PAIR_KEY), sizes)
        .withColumns(other_cols)
        .join(group_raters("stars").drop("shard"), "business_id")
        .withColumn("start", explode(sequence(lit(1), F.size("audience"), chunk_size)))
        .withColumn("audience", F.slice("audience", col("start"), chunk_size))
        .withColumn(
            "shard", _shard_id(col("audience")[0]["rater"], col("n_other_shards"))
        )
        .select(
            "business_id",
            "from_a",
            "other_id",
            "shard",
            "audience.rater",
            "audience.stars",
        )
    )
    lookup = group_raters("user_id", "stars").select(
        "business_id", "shard", "audience.rater", "audience"
    )
    return (
        probes.join(
            lookup.toDF("other_id", "shard", "other_raters", "others"),
            ["other_id", "shard"],
        )
        .select("*", posexplode("rater").alias("offset", "own_rater"))
        .withColumn(
            "place", array_position("other_raters", col("own_rater")).cast("int")
        )
        .filter(col("place") > 0)
        .withColumn("other", get("others", col("place") - 1))
        .select(
            *_align_pair_columns("business", col("business_id"), col("other_id")),
            "other.user_id",
            *_align_pair_columns("stars", get("stars", "offset"), col("other.stars")),
        )
    )


def filter_corated_pairs(
    pairs: DataFrame, cells: DataFrame, shard_size: int = 256
) -> DataFrame:
    """Filter distinct business pairs to those with at least one co-rater in `cells`, from `build_indexed_cells`.

    This is far cheaper than `get_corater_ratings`, because rater sets are compared as arrays. Large
    rater sets are hash-partitioned into shards of about `shard_size`, and only the shards that could
    contain one of the other side's raters are probed.
    """
    sizes = materialize(
        count_raters(cells).withColumn("n_shards", ceil(col("n_raters") / shard_size))
    )
    users = with_surrogate_key(
        cells.filter(col("position") == 0).select("user_id"), "rater"
    )

    shards = materialize(
        cells.join(sizes, "business_id")
        .join(users, "user_id")
        .groupBy("business_id", _shard_id(col("rater"), col("n_shards")).alias("shard"))
        .agg(collect_list("rater").alias("raters"))
    )
    other_is_a = ~col("from_a")
    n_other_shards = _select_side("n_shards", other_is_a)
    other_shards = array_distinct(
        transform("raters", lambda rater: _shard_id(rater, n_other_shards))
    )
    return (
        with_smaller_side(pairs, sizes)
        .join(shards, "business_id")
        .withColumn("other_id", _select_side("business", other_is_a))
        .withColumn(
            "other_shard",
            explode(when(n_other_shards > 1, other_shards).otherwise(lit([0]))),
        )
        .join(
            shards.toDF("other_id", "other_shard", "other_raters"),
            ["other_id", "other_shard"],
        )
        .filter(arrays_overlap("raters", "other_raters"))
        .select(pairs.columns)
        .distinct()
    )


def with_smaller_side(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `business_id`, the side with fewer raters, and `from_a`, whether that is side a."""
    from_a = col("n_raters_a") <= col("n_raters_b")
    return join_both_sides(pairs, sizes).withColumns(
        {"from_a": from_a, "business_id": _select_side("business", from_a)}
    )


def _select_side(column: str, take_a: Column) -> Column:
    return when(take_a, col(f"{column}_a")).otherwise(col(f"{column}_b"))


def _shard_id(rater: Column, n_shards: Column) -> Column:
    return pmod(xxhash64(rater), n_shards)


def _align_pair_columns(name: str, value: Column, other_value: Column) -> list[Column]:
    """Return two values as `{name}_a` and `{name}_b`. `value` goes to side a if `from_a`, otherwise to side b."""
    from_a = col("from_a")
    return [
        when(from_a, value).otherwise(other_value).alias(f"{name}_a"),
        when(from_a, other_value).otherwise(value).alias(f"{name}_b"),
    ]


def _join_other_side_rating(raters: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    """Given a user's `stars` for side a (if `from_a`) or b, join their other rating and add `stars_a` and `stars_b`."""
    from_a = col("from_a")
    lookup = cells.select(
        "user_id",
        col("business_id").alias("other_id"),
        col("stars").alias("other_stars"),
    )
    joined = raters.withColumn("other_id", _select_side("business", ~from_a)).join(
        lookup, ["user_id", "other_id"], how
    )
    return joined.withColumns(
        {
            "stars_a": when(from_a, col("stars")).otherwise(col("other_stars")),
            "stars_b": when(from_a, col("other_stars")).otherwise(col("stars")),
        }
    )


def _activity_desc_order() -> list[Column]:
    return [desc("history_size"), desc("user_id")]


def _filter_long_histories(cells: DataFrame, tile_size: int) -> DataFrame:
    return cells.filter(col("history_size") > _TILES_PER_LONG_HISTORY * tile_size)


def _summarize_businesses(
    cells: DataFrame,
    min_raters: int,
    support: Column,
    max_deferred: int,
    tile_size: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the minimum `support` and deferred raters (`aside`) of each business with at least `min_raters` raters.

    `cut` is the sort key of the last deferred rater. A pair that meets the support threshold has at least `minimum`
    co-raters during candidate generation.
    """
    raters = sort_array(
        collect_list(struct("history_size", "user_id", "stars")), asc=False
    ).alias("aside")
    most_active = top_n_per_group(
        _filter_long_histories(cells, tile_size),
        ["business_id"],
        _activity_desc_order(),
        max_deferred,
    )
    return (
        cells.groupBy("business_id")
        .agg(count("*").alias("n_raters"), *workload_aggregates(), *extra_aggs)
        .filter(col("n_raters") >= min_raters)
        .join(most_active.groupBy("business_id").agg(raters), "business_id", "left")
        .withColumns(
            {
                "support": support,
                "aside": F.slice("aside", 1, (support - 1).cast("int")),
            }
        )
        .withColumn("cut", try_element_at("aside", lit(-1)).dropFields("stars"))
        .withColumns(
            {
                "minimum": support - zeroifnull(array_size("aside")),
                "is_wanted": lit(True),
            }
        )
    )


def _compute_candidate_moments(
    cells: DataFrame,
    summaries: DataFrame,
    tile_size: int,
    excluded_pairs: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the `MOMENTS` of all candidate pairs, and the materialized `_summarize_businesses` output.

    A pair is a candidate if it could meet the minimum support of the business that owns it.
    """
    has_no_block = col("block") == NO_BLOCK
    metrics = (
        count("cut"),
        count_if(has_no_block),
        count_if(has_no_block & col("is_wanted")),
    )
    businesses, (n_cutoffs, n_unassigned, n_oversized) = materialize_observed(
        assign_blocks(summaries, col("is_wanted")), *metrics
    )
    remaining = cells.join(businesses.hint("shuffle_hash"), "business_id")
    if n_cutoffs:
        remaining = remaining.filter(
            isnull("cut") | (struct("history_size", "user_id") < col("cut"))
        )

    def build_id_lookup(side: str, *extra_cols: str) -> DataFrame:
        return businesses.selectExpr(
            f"code AS code_{side}", f"business_id AS business_{side}", *extra_cols
        )

    candidates = sum_pairs_with_ids(remaining, businesses, ["stars"], _MOMENT_TERMS)
    candidates = candidates.withColumn("n_coraters", col("n_coraters").cast("long"))
    if n_oversized and n_unassigned > 1:
        aggs = moment_sums(col("a.stars"), col("b.stars"))
        joined = sum_over_tiles(remaining.filter(has_no_block), aggs, tile_size).join(
            build_id_lookup("a", "minimum"), "code_a"
        )
        joined = joined.filter(col("n_coraters") >= col("minimum")).join(
            build_id_lookup("b"), "code_b"
        )
        candidates = candidates.unionByName(joined.select(candidates.columns))
    candidates = _canonicalize_moments(candidates)
    if excluded_pairs is not None:
        candidates = candidates.join(
            excluded_pairs.select(BUSINESS_PAIR_KEY), BUSINESS_PAIR_KEY, "left_anti"
        )
    if n_cutoffs:
        candidates = _add_deferred_raters(
            materialize(candidates),
            businesses,
            _filter_long_histories(cells, tile_size),
        )
    return candidates, businesses


def sum_over_tiles(
    cells: DataFrame, aggs: list[Column], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Self-join cells on user as `a` and `b` and compute `aggs` per code pair. Tiling bounds the pairs per join key."""
    n_buckets = ceil(col("history_size") / tile_size)
    bucket = pmod(xxhash64("code"), n_buckets)
    other_bucket = col("partner_band")
    # Each history is hashed into buckets, and a tile is a pair of buckets. `edge` is -1 for cells in the lower bucket,
    # 1 for the higher, and 0 if a bucket is paired with itself. Both sides of the join reuse the same shuffle.
    tiled = cells.withColumn(
        "partner_band", explode(sequence(lit(0).cast("long"), n_buckets - 1))
    ).select(
        *cells.columns,
        (
            least(bucket, other_bucket) * n_buckets + greatest(bucket, other_bucket)
        ).alias("tile"),
        signum(bucket - other_bucket).alias("edge"),
    )
    on_opposite_edges = col("a.edge") + col("b.edge") == 0
    is_unique_target_pair = col("a.is_wanted") & (
        (col("a.code") < col("b.code")) | ~col("b.is_wanted")
    )
    return (
        tiled.alias("a")
        .join(tiled.alias("b"), ["user_id", "tile"])
        .filter(on_opposite_edges & is_unique_target_pair)
        .groupBy(col("a.code").alias("code_a"), col("b.code").alias("code_b"))
        .agg(*aggs)
    )


def _add_deferred_raters(
    candidates: DataFrame, businesses: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add the co-raters that candidate generation missed. All were deferred by the side with the lower `cut`."""
    from_a = col("cut_a") <= col("cut_b")
    deferred = materialize(
        businesses.filter(isnotnull("cut")).select("business_id", "aside", "cut")
    )
    pairs = join_both_sides(candidates.select(BUSINESS_PAIR_KEY), deferred)
    raters = pairs.select(
        *BUSINESS_PAIR_KEY,
        from_a.alias("from_a"),
        inline(_select_side("aside", from_a)),
    )
    missed = _join_other_side_rating(raters, cells, "inner").withColumns(
        moment_terms(col("stars_a"), col("stars_b"))
    )
    partial_sums = candidates.unionByName(missed.select(candidates.columns))
    return partial_sums.groupBy(BUSINESS_PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in MOMENTS)
    )


def _canonicalize_moments(moments: DataFrame) -> DataFrame:
    in_order = col("business_a") < col("business_b")
    swaps = {}
    for left, right in (BUSINESS_PAIR_KEY, ("sum_a", "sum_b"), ("sum_aa", "sum_bb")):
        swaps[left] = when(in_order, col(left)).otherwise(col(right))
        swaps[right] = when(in_order, col(right)).otherwise(col(left))
    return moments.withColumns(swaps)
