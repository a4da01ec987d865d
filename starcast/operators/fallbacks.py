"""Report why each similarity that the requests look up is measured or falls back.

A pair's lookup count and its moments are both sums over users, so the blocks of `pairing` can classify every pair
without enumerating lookups. The cost is quadratic in each user's history size, whether or not the user has requests.

When long histories make that too expensive, the report is built from signed count deltas. Business pairs are counted
under one reason and subtracted from it when a more specific one is found, so the large datasets are never joined.

A user's lookups are the cross product of their requests and their cells. For heavy users that would cover most
business pairs, so their lookups are counted rather than enumerated; see `_HeavyUserLookups`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    stack,
    when,
    zeroifnull,
)

from starcast.functions.correlation import (
    has_zero_variance,
    is_uncorrelated,
    pearson_correlation,
)
from starcast.operators import corating, pairing
from starcast.operators.corating import BUSINESS_PAIR_KEY, canonicalize_pair
from starcast.operators.matrix import (
    distinct_pairs,
    has_both_ids,
    build_indexed_cells,
    filter_valid_ratings,
)
from starcast.operators.neighbours import all_candidates, cell_pages
from starcast.operators.ordering import with_surrogate_key, with_group_index
from starcast.operators.similarity import compute_supported_moments
from starcast.session import run_concurrently
from starcast.sources.literals import create_literal_table
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize, materialize_observed

REASONS = ("no_coraters", "few_coraters", "constant", "zero", "negative", "positive")

_COUNT_COLUMNS = ("n_lookups", "n_pairs")

# Approximate shuffle cost of enumerating one lookup, in units of pairing `work`.
_MAX_COST_PER_LOOKUP = 200

# 0/1 flags for whether a user requested and rated a business, and their stars or 0. The terms accept arrays or columns.
_VALUE_COLUMNS = ("asked", "rated", "stars")
_PAIR_TERMS = {
    "n_lookups": lambda a, b: a["asked"] * b["rated"] + b["asked"] * a["rated"],
    "n_coraters": lambda a, b: a["rated"] * b["rated"],
    "sum_a": lambda a, b: a["stars"] * b["rated"],
    "sum_b": lambda a, b: b["stars"] * a["rated"],
    "sum_ab": lambda a, b: a["stars"] * b["stars"],
    "sum_aa": lambda a, b: a["stars"] * a["stars"] * b["rated"],
    "sum_bb": lambda a, b: b["stars"] * b["stars"] * a["rated"],
}


def build_fallback_report(
    ratings: DataFrame,
    requests: DataFrame,
    min_coraters: int = 10,
    giant_factor: float = 30.0,
) -> DataFrame:
    """Count lookups and distinct business pairs for each of the `REASONS`.

    Args:
        giant_factor: A user is heavy if their lookups, or pairs of their own cells, exceed this multiple of the
            matrix's cell count, roughly where counting becomes cheaper than enumerating. Does not affect the result.
    """
    if min_coraters < 2:
        raise ValueError("min_coraters must be at least 2")
    interactions = _build_interactions(ratings, requests)
    if _should_use_block_pairing(interactions, giant_factor):
        counts = _count_reasons_by_block(interactions, min_coraters)
    else:
        counts = _count_reasons_by_deltas(ratings, requests, min_coraters, giant_factor)
    reasons = create_literal_table(
        ratings.sparkSession, [(reason,) for reason in REASONS], "reason STRING"
    )
    return reasons.join(counts, "reason", "left").fillna(0)


def _build_interactions(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `_VALUE_COLUMNS` of each rated or requested pair, with its user's pair count as `history_size`."""

    def aggregate_by_pair(df: DataFrame) -> DataFrame:
        rated = F.max(isnotnull("stars").cast("int")).alias("rated")
        return df.groupBy(PAIR_KEY).agg(
            rated, *(zeroifnull(F.max(name)).alias(name) for name in ("asked", "stars"))
        )

    requested = requests.filter(has_both_ids()).select(*PAIR_KEY, lit(1).alias("asked"))
    combined = (
        filter_valid_ratings(ratings)
        .select(*PAIR_KEY, "stars")
        .unionByName(requested, allowMissingColumns=True)
    )
    indexed = with_group_index(
        combined, "user_id", ["business_id"], aggregate_by_pair, code="history_no"
    )
    return materialize(
        indexed.select(
            *PAIR_KEY,
            *_VALUE_COLUMNS,
            "history_no",
            col("group_size").alias("history_size"),
        )
    )


def _should_use_block_pairing(interactions: DataFrame, giant_factor: float) -> bool:
    requested, rated, cost = columns = "asked", "rated", "history_size"
    user_totals = interactions.groupBy("user_id").agg(
        *(F.sum(name).cast("double").alias(name) for name in columns)
    )
    aggregates = (
        F.sum(rated),
        F.sum(col(requested) * col(rated)),
        F.max(greatest(requested, rated) * col(rated)),
    )
    n_cells, n_lookups, max_user_cost, total_cost = user_totals.agg(
        *map(zeroifnull, (*aggregates, F.sum(cost)))
    ).first()
    return (
        max_user_cost <= giant_factor * n_cells
        and total_cost <= _MAX_COST_PER_LOOKUP * (n_cells + n_lookups)
    )


def _count_reasons_by_block(interactions: DataFrame, min_coraters: int) -> DataFrame:
    def sum_pair_terms(prefix_a: str, prefix_b: str) -> list[Column]:
        a, b = (
            {name: col(prefix + name) for name in _VALUE_COLUMNS}
            for prefix in (prefix_a, prefix_b)
        )
        return [F.sum(term(a, b)).alias(name) for name, term in _PAIR_TERMS.items()]

    has_no_block = col("block") == pairing.NO_BLOCK
    summaries = interactions.groupBy("business_id").agg(
        *pairing.workload_aggregates(), *sum_pair_terms("", "")
    )
    businesses, [n_hot] = materialize_observed(
        pairing.assign_blocks(summaries, lit(True)), count_if(has_no_block)
    )
    encoded = interactions.join(
        businesses.select("business_id", "code", "block").hint("shuffle_hash"),
        "business_id",
    )
    # The terms count lookups in both directions, which double-counts a business paired with itself.
    parts = [businesses.withColumn("n_lookups", col("n_lookups") / 2)]
    parts.append(
        pairing.sum_owned_pairs(
            encoded,
            businesses.withColumn("minimum", lit(1)),
            _VALUE_COLUMNS,
            _PAIR_TERMS,
        )
    )
    if n_hot > 1:
        hot_interactions = encoded.filter(has_no_block).withColumn(
            "is_wanted", lit(True)
        )
        parts.append(
            corating.sum_over_tiles(hot_interactions, sum_pair_terms("a.", "b."))
        )
    pairs = reduce(
        DataFrame.union, (part.select(*_PAIR_TERMS) for part in parts)
    ).filter(col("n_lookups") > 0)
    n_coraters = col("n_coraters")
    reason = when(n_coraters == 0, "no_coraters").when(
        n_coraters < min_coraters, "few_coraters"
    )
    counts = F.sum(col("n_lookups").cast("long")).alias("n_lookups"), count("*").alias(
        "n_pairs"
    )
    return pairs.groupBy(reason.otherwise(_classify_correlation()).alias("reason")).agg(
        *counts
    )


def _count_reasons_by_deltas(
    ratings: DataFrame, requests: DataFrame, min_coraters: int, giant_factor: float
) -> DataFrame:
    spark = ratings.sparkSession
    cells = build_indexed_cells(ratings)
    pairs = distinct_pairs(requests)
    heavy_users, pages, classified = run_concurrently(
        spark,
        lambda: _find_heavy_users(cells, pairs, giant_factor),
        lambda: cell_pages(cells),
        lambda: materialize(_classify_supported_pairs(cells, min_coraters)),
    )
    if heavy_users.isEmpty():
        lookups = materialize(_count_lookups_per_pair(_expand_lookups(pairs, pages)))
        deltas = []
    else:
        lookups, deltas = _HeavyUserLookups(heavy_users, cells, pairs).split(
            pages, classified.select(BUSINESS_PAIR_KEY)
        )

    deltas += [
        _build_count_deltas(lookups, under=lit("no_coraters")),
        _build_count_deltas(
            corating.filter_corated_pairs(lookups, cells),
            lit("few_coraters"),
            out_of=lit("no_coraters"),
        ),
        _build_count_deltas(
            lookups.join(classified, BUSINESS_PAIR_KEY),
            under=col("verdict"),
            out_of=lit("few_coraters"),
        ),
    ]
    net_counts = (F.sum(col("sign") * col(name)).alias(name) for name in _COUNT_COLUMNS)
    return reduce(DataFrame.union, deltas).groupBy("reason").agg(*net_counts)


def _find_heavy_users(cells: DataFrame, pairs: DataFrame, factor: float) -> DataFrame:
    """Return the `user_id` of each heavy user, with a numeric surrogate key in the `giant` column."""
    users = cells.filter(col("position") == 0).join(
        pairs.groupBy("user_id").count(), "user_id", "left"
    )
    cost = greatest("count", "history_size").cast("double") * col("history_size")
    return with_surrogate_key(
        users.filter(cost > factor * cells.count()).select("user_id"), "giant"
    )


def _expand_lookups(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    candidates = all_candidates(pairs, pages)
    return candidates.select(
        *canonicalize_pair("business_id", "neighbour_id"), lit(1).alias("n_lookups")
    )


def _count_lookups_per_pair(lookups: DataFrame) -> DataFrame:
    return lookups.groupBy(BUSINESS_PAIR_KEY).agg(
        F.sum("n_lookups").alias("n_lookups"), lit(1).alias("n_pairs")
    )


def _classify_correlation() -> Column:
    return (
        when(has_zero_variance(), "constant")
        .when(is_uncorrelated(), "zero")
        .when(pearson_correlation() < 0, "negative")
        .otherwise("positive")
    )


def _classify_supported_pairs(cells: DataFrame, min_coraters: int) -> DataFrame:
    return compute_supported_moments(cells, min_coraters).select(
        *BUSINESS_PAIR_KEY, _classify_correlation().alias("verdict")
    )


def _build_count_deltas(
    counts: DataFrame, under: Column | None = None, out_of: Column | None = None
) -> DataFrame:
    signed_reasons = stack(lit(2), lit(under), lit(1), lit(out_of), lit(-1)).alias(
        "reason", "sign"
    )
    return counts.select(signed_reasons, *_COUNT_COLUMNS)


class _HeavyUserLookups:
    """Count the lookups of any number of heavy users without enumerating them.

    Each business gets two arrays: the heavy users who requested it (`asked`) and those who rated it (`rated`). If no
    other user contributes to a pair, these determine both its lookup count and its reason. Such pairs are counted
    by grouping businesses with identical arrays, keyed by `kind`, and multiplying the group sizes.
    """

    def __init__(
        self, heavy_users: DataFrame, cells: DataFrame, pairs: DataFrame
    ) -> None:
        requested, rated = (
            df.join(heavy_users, "user_id").select(
                "business_id", col("giant").alias(name)
            )
            for name, df in (("asked", pairs), ("rated", cells))
        )
        user_lists = (
            sort_array(collect_list(name)).alias(name) for name in ("asked", "rated")
        )
        self._lists = materialize(
            requested.unionByName(rated, allowMissingColumns=True)
            .groupBy("business_id")
            .agg(*user_lists)
        )
        self._other_cells, self._other_pairs = (
            df.join(heavy_users, "user_id", "left_anti") for df in (cells, pairs)
        )

    def split(
        self, pages: DataFrame, supported_pairs: DataFrame
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the pairs to classify individually, with their total lookups, and count deltas for all other pairs."""
        is_self_pair = col("business_a") == col("business_b")
        pairs = corating.join_both_sides(
            self._special_pairs(pages, supported_pairs), self._lists, how="left"
        )
        heavy_lookups = when(is_self_pair, size(self._asked("a", "b"))).otherwise(
            self._lookups()
        )
        pairs = pairs.select(
            *BUSINESS_PAIR_KEY,
            *_COUNT_COLUMNS,
            heavy_lookups.alias("by_giants"),
            self._reason().alias("assumed"),
        )
        pairs = materialize(pairs.filter("n_lookups + by_giants > 0"))
        double_counted = pairs.filter(~is_self_pair & (col("by_giants") > 0))
        return (
            pairs.select(
                *BUSINESS_PAIR_KEY,
                (col("n_lookups") + col("by_giants")).alias("n_lookups"),
                "n_pairs",
            ),
            [
                _build_count_deltas(self._counted_pairs(), under=self._reason()),
                _build_count_deltas(
                    double_counted.withColumn("n_lookups", col("by_giants")),
                    out_of=col("assumed"),
                ),
            ],
        )

    def _special_pairs(self, pages: DataFrame, supported_pairs: DataFrame) -> DataFrame:
        """Return the pairs that the heavy-user arrays alone may misclassify, with other users' lookup counts.

        A heavy user who rated the business they request is a co-rater in all the resulting lookups. Other users'
        co-ratings therefore only matter for businesses that a heavy user requested but did not rate.
        """
        unrated = self._lists.filter(size(array_except("asked", "rated")) > 0)
        corated = _expand_lookups(
            self._other_cells.join(unrated, "business_id", "left_semi").select(
                PAIR_KEY
            ),
            pages,
        )
        self_pairs = self._lists.select(canonicalize_pair("business_id", "business_id"))
        extra_pairs = (
            corated.select(BUSINESS_PAIR_KEY)
            .union(self_pairs)
            .union(supported_pairs)
            .withColumn("n_lookups", lit(0))
        )
        return _count_lookups_per_pair(
            _expand_lookups(self._other_pairs, pages).union(extra_pairs)
        )

    def _counted_pairs(self) -> DataFrame:
        """Count the pairs of different businesses that heavy users look up, in one row per pair of business groups."""
        groups = with_surrogate_key(
            self._lists.groupBy("asked", "rated").count(), "kind"
        )
        requested, rated = (
            groups.select(explode(name).alias("giant"), col("kind").alias(name))
            for name in ("asked", "rated")
        )
        group_pairs = requested.join(rated, "giant")
        pair_key = least("asked", "rated").alias("kind_a"), greatest(
            "asked", "rated"
        ).alias("kind_b")
        n_pairs = expr(
            "IF(kind_a = kind_b, count_a * (count_a - 1) DIV 2, count_a * count_b)"
        )
        return corating.join_both_sides(
            group_pairs.select(*pair_key).distinct(), groups, "kind"
        ).withColumns({"n_pairs": n_pairs, "n_lookups": n_pairs * self._lookups()})

    @staticmethod
    def _asked(requested_side: str, rated_side: str) -> Column:
        return coalesce(
            array_intersect(f"asked_{requested_side}", f"rated_{rated_side}"), array()
        )

    def _lookups(self) -> Column:
        return size(self._asked("a", "b")) + size(self._asked("b", "a"))

    @staticmethod
    def _reason() -> Column:
        return when(arrays_overlap("rated_a", "rated_b"), "few_coraters").otherwise(
            "no_coraters"
        )
