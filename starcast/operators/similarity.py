"""Item-item similarities between businesses, computed from their co-raters' ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from starcast.functions.correlation import amplify, pearson_correlation
from starcast.functions.numeric import at_nine_decimals
from starcast.operators import corating
from starcast.operators.corating import (
    BUSINESS_PAIR_KEY,
    compute_self_moments,
    compute_pair_moments,
)
from starcast.operators.matrix import (
    build_indexed_cells,
    rating_cells,
    filter_valid_ratings,
)
from starcast.operators.ordering import top_n_per_group, with_group_index
from starcast.settings import NeighbourSettings
from starcast.storage.scratch import materialize


def compute_item_similarities(
    ratings: DataFrame, settings: NeighbourSettings = NeighbourSettings()
) -> DataFrame:
    """Compute similarities for pairs of distinct businesses with at least `settings.min_coraters` co-raters."""
    return similarities_from_moments(
        compute_pair_moments(build_indexed_cells(ratings), settings.min_coraters),
        settings,
    )


def similarities_from_moments(
    moments: DataFrame, settings: NeighbourSettings = NeighbourSettings()
) -> DataFrame:
    """Compute each pair's similarity and amplified weight.

    The similarity is the Pearson correlation over the co-raters. If it is undefined or
    zero, the default similarity is used and `is_fallback` is true.
    """
    similarity = coalesce("correlation", lit(settings.default_similarity))
    return moments.withColumn("correlation", pearson_correlation()).select(
        *BUSINESS_PAIR_KEY,
        "n_coraters",
        similarity.alias("similarity"),
        amplify(similarity).alias("weight"),
        col("correlation").isNull().alias("is_fallback"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as (`business_id`, `neighbour_id`). Self-pairs are emitted once."""
    edges = [
        struct(col(src).alias("business_id"), col(dst).alias("neighbour_id"))
        for src, dst in (BUSINESS_PAIR_KEY, BUSINESS_PAIR_KEY[::-1])
    ]
    directions = when(
        col("business_a") == col("business_b"), array(edges[0])
    ).otherwise(array(*edges))
    return pairs.select(
        inline(directions),
        *(column for column in pairs.columns if column not in BUSINESS_PAIR_KEY),
    )


def with_self_moments(
    moments: DataFrame, cells: DataFrame, min_coraters: int
) -> DataFrame:
    """Append self-pair moments for each business with at least `min_coraters` raters."""
    return moments.unionByName(
        compute_self_moments(cells).filter(col("n_coraters") >= min_coraters)
    )


def compute_supported_moments(
    indexed_cells: DataFrame,
    min_coraters: int,
    target_businesses: DataFrame | None = None,
) -> DataFrame:
    """Compute moments for pairs with at least `min_coraters` co-raters, including self-pairs."""
    return compute_pair_moments(
        indexed_cells, min_coraters, target_businesses, with_own=True
    )


def links_from_moments(moments: DataFrame) -> DataFrame:
    """Return the computed similarities in both directions, excluding pairs that fall back to the default."""
    similarities = moments.select(
        *BUSINESS_PAIR_KEY, "n_coraters", pearson_correlation().alias("similarity")
    )
    return symmetrize_pairs(similarities.filter(col("similarity").isNotNull()))


def compute_similarity_links(
    indexed_cells: DataFrame,
    min_coraters: int,
    target_businesses: DataFrame | None = None,
) -> DataFrame:
    """Build links from `compute_supported_moments`. `target_businesses` filters pairs as in `compute_pair_moments`."""
    return links_from_moments(
        compute_supported_moments(indexed_cells, min_coraters, target_businesses)
    )


def drop_self_links(links: DataFrame) -> DataFrame:
    return links.filter(col("business_id") != col("neighbour_id"))


def find_most_similar(links: DataFrame, limit: int) -> DataFrame:
    """Return each business's links to the `limit` other businesses with the highest positive similarity."""
    positive_links = drop_self_links(links).filter(col("similarity") > 0)
    return top_n_per_group(
        positive_links,
        ["business_id"],
        [at_nine_decimals("similarity").desc(), "neighbour_id"],
        limit,
    )


def sample_histories(ratings: DataFrame, size: int = 100, seed: int = 1) -> DataFrame:
    """Uniformly sample `size` cells from each user's history, keeping shorter histories in full.

    Sampling is hash-based, so it is deterministic across reruns and task retries.
    """
    sample_hash = xxhash64(lit(seed), "user_id", "business_id")
    ranked = with_group_index(
        filter_valid_ratings(ratings),
        "user_id",
        [sample_hash, "business_id"],
        rating_cells,
    )
    return materialize(
        ranked.filter(col("group_index") < size).drop("group_index", "group_size")
    )


def find_shared_audiences(
    ratings: DataFrame, min_raters: int = 10, min_overlap: float = 0.5
) -> DataFrame:
    """Find business pairs whose rater sets have a Jaccard similarity (`overlap`) of at least `min_overlap`.

    The counts are exact, and there are no false negatives.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must lie in (0, 1]")
    candidates = corating.find_overlap_candidates(
        build_indexed_cells(ratings), min_raters, min_overlap
    )
    n_shared = col("n_coraters")
    overlap = n_shared / (col("n_raters_a") + col("n_raters_b") - n_shared)
    pairs = candidates.select(
        *BUSINESS_PAIR_KEY, n_shared.alias("n_shared"), overlap.alias("overlap")
    )
    return pairs.filter(col("overlap") >= min_overlap)
