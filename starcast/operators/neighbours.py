"""Neighbour selection and scoring for item-based collaborative filtering.

A (user, business) request is served from two tables:

- pages: each user's rating cells, sorted by business id and split into arrays of `PAGE_SIZE`;
- links: the computed similarities, in both directions. All other pairs use the default similarity.

Few of a user's cells are linked to the requested business, so a request is not exploded into one
row per cell. Its linked cells (`hits`) are looked up from the smaller side: the user's history
or the business's links. All other cells tie at the default and rank in id order, so those in the
same page are grouped into one run. At most `k` of them can be neighbours, and those lie within the
first `k + n` cells if the business has `n` links. The cost of a request is therefore bounded regardless
of history length, and a short history is cheap regardless of the business's popularity.

Links are also packed into lists. Most requests involve one page and one list. In that case the smaller
is shuffled to the larger, and the request is ranked within a single row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starcast.functions.arrays import find_runs
from starcast.functions.correlation import amplify
from starcast.functions.numeric import at_nine_decimals
from starcast.operators.ordering import top_n_per_group
from starcast.session import run_concurrently
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize

PAGE_SIZE = 128

# A business with more links has them hash-bucketed into lists of about this size. Must be at least `PAGE_SIZE`.
LIST_SIZE = 512

_PAGE = ["user_id", "page_no"]
_LIST = ["business_id", "list_no"]


def _page_number(position: Column) -> Column:
    return floor(position / PAGE_SIZE)


def _explode_page_numbers(last_page_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), last_page_col)).alias("page_no")


def cell_pages(positioned: DataFrame) -> DataFrame:
    """Pack the output of `build_indexed_cells` into a scratch table with one row per user and page.

    Most pages are already contiguous in the input, so only fragments of the remaining pages are shuffled. The cells are
    read once, so they need neither materialization nor deterministic batch boundaries.
    """

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            history, page, position = (
                batch[name].to_numpy() for name in ("history_no", "page_no", "position")
            )
            starts, _ = find_runs(history, page, position - np.arange(len(batch)))
            fragments = batch.select(header_cols).take(starts)
            bounds = np.append(starts, len(batch))
            for name in ("ids", "stars"):
                fragments = fragments.append_column(
                    name, pa.ListArray.from_arrays(bounds, batch[name])
                )
            yield fragments

    header_cols = [*_PAGE, "history_size", "position"]
    cells = positioned.withColumns(
        {"page_no": _page_number(col("position")), "ids": col("business_id")}
    )
    schema = cells.select(
        *header_cols, *(array(name).alias(name) for name in ("ids", "stars"))
    ).schema.toNullable()
    fragments = materialize(
        cells.select(*header_cols, "history_no", "ids", "stars").mapInArrow(
            build_fragments, schema
        )
    )
    is_complete = size("ids") == least(
        lit(PAGE_SIZE), col("history_size") - col("page_no") * PAGE_SIZE
    )
    merged_pages = (
        fragments.filter(~is_complete)
        .groupBy(*_PAGE, "history_size")
        .agg(
            sort_array(collect_list(struct("position", "ids", "stars"))).alias("pieces")
        )
        .select(
            *_PAGE,
            "history_size",
            *(flatten(f"pieces.{name}").alias(name) for name in ("ids", "stars")),
        )
    )
    return (
        fragments.filter(is_complete).drop("position").union(materialize(merged_pages))
    )


def explode_pages(pages: DataFrame, *kept: str) -> DataFrame:
    """Return one row per cell, with its `offset` in the page, its business as `neighbour_id`, and its `stars`."""
    cells = pages.select(
        *kept, posexplode(arrays_zip("ids", "stars")).alias("offset", "cell")
    )
    return cells.select(
        *kept, "offset", col("cell.ids").alias("neighbour_id"), "cell.stars"
    )


def link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("business_id").agg(count("*").alias("n_links"))


def _with_history_metadata(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    final_page = _page_number(col("history_size") - 1).alias("final_page")
    return pairs.join(
        pages.filter(col("page_no") == 0).select("user_id", "history_size", final_page),
        "user_id",
    )


def _join_history_cells(pairs: DataFrame, pages: DataFrame, *kept: str) -> DataFrame:
    user_pages = pairs.select(
        *PAIR_KEY, *kept, _explode_page_numbers("final_page")
    ).join(pages, _PAGE)
    return explode_pages(user_pages, *PAIR_KEY, *kept, "page_no")


def all_candidates(
    pairs: DataFrame, pages: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return one row per requested pair and cell of its user. Long histories are distributed across tasks by page.

    If `links` is given, the pairs must be distinct, and each row gets its link's `similarity`, or null if it has none.
    Links are matched before the pages are exploded, so the exploded rows are never shuffled.
    """
    if links is None:
        return _join_history_cells(_with_history_metadata(pairs, pages), pages).select(
            *PAIR_KEY, "neighbour_id", "stars"
        )
    candidate_pages = find_candidate_pages(
        pairs, pages, links, materialize(link_counts(links)), k=None
    )
    by_offset = candidate_pages.withColumn(
        "hits", map_from_arrays("hits.offset", "hits.similarity")
    )
    similarity = try_element_at("hits", "offset").alias("similarity")
    return explode_pages(by_offset, *PAIR_KEY, "hits").select(
        *PAIR_KEY, "neighbour_id", "stars", similarity
    )


def with_weights(candidates: DataFrame, default_similarity: float) -> DataFrame:
    """Fill null `similarity` values from `all_candidates` with the default, and add the amplified `weight`."""
    similarity = coalesce("similarity", lit(default_similarity))
    return candidates.withColumns(
        {"similarity": similarity, "weight": amplify(similarity)}
    )


def _n_lists() -> Column:
    return greatest(ceil(col("n_links") / LIST_SIZE), lit(1))


def _with_list_no(rows: DataFrame) -> DataFrame:
    return rows.withColumn("list_no", pmod(xxhash64("neighbour_id"), _n_lists()))


def _build_link_lists(links: DataFrame, counts: DataFrame) -> DataFrame:
    oversized = materialize(counts.filter(col("n_links") > LIST_SIZE))
    links_agg = collect_list(struct("neighbour_id", "similarity", "n_coraters")).alias(
        "links"
    )
    link_lists = (
        _with_list_no(links.join(oversized, "business_id", "left"))
        .groupBy(_LIST)
        .agg(links_agg)
    )
    arrays = (
        "links.neighbour_id AS linked_ids",
        "links.similarity AS similarities",
        "links.n_coraters AS supports",
    )
    # Spark infers this filter for only one of the joins to the lists. Applying it to all lets them reuse one shuffle.
    return materialize(link_lists.selectExpr(*_LIST, *arrays)).filter(
        isnotnull("linked_ids")
    )


def _hit_struct(offset: Column, place: Column) -> Column:
    """Build a struct of a cell's offset and the similarity and co-rater count at 1-based list index `place`."""
    link_stats = get("similarities", place - 1).alias("similarity"), get(
        "supports", place - 1
    ).alias("n_coraters")
    return struct(offset.alias("offset"), *link_stats)


def _link_position(neighbour_id: Column) -> Column:
    return array_position("linked_ids", neighbour_id).cast("int")


def find_candidate_pages(
    pairs: DataFrame,
    pages: DataFrame,
    links: DataFrame,
    counts: DataFrame,
    k: int | None,
) -> DataFrame:
    """For each distinct pair, return the user's pages that may contain a top-`k` neighbour, or all if `k` is None.

    `hits` holds the page's linked cells as (offset, similarity, n_coraters). `is_early` marks pages whose unlinked
    cells come early enough in id order to be candidates too. `is_alone` guarantees that the pair has no other row.
    """
    n_links = coalesce("n_links", lit(0))
    last_early_page = (
        col("final_page")
        if k is None
        else least("final_page", _page_number(k + n_links - 1))
    )
    plans = (
        _with_history_metadata(pairs, pages)
        .join(counts, "business_id", "left")
        .select(
            *PAIR_KEY,
            "final_page",
            n_links.alias("n_links"),
            last_early_page.alias("last_early_page"),
            (col("history_size") <= n_links).alias("history_is_shorter"),
            ((col("final_page") == 0) & (n_links <= LIST_SIZE)).alias("is_alone"),
        )
    )
    steps = partial(materialize, plans), partial(_build_link_lists, links, counts)
    plans, link_lists = run_concurrently(pairs.sparkSession, *steps)
    array_matches = _match_links_in_arrays(
        plans.filter("is_alone"), pages, link_lists
    ).withColumn("is_alone", lit(True))
    join_matches = _match_links_by_join(
        plans.filter("NOT is_alone"), pages, link_lists
    ).withColumn("is_alone", lit(False))
    columns = [*PAIR_KEY, "page_no", "hits", "is_early", "is_alone", "ids", "stars"]
    return array_matches.select(columns).union(join_matches.select(columns))


def _join_all_link_lists(plans: DataFrame, link_lists: DataFrame) -> DataFrame:
    list_nos = explode(sequence(lit(0).cast("long"), _n_lists() - 1))
    return plans.withColumn("list_no", list_nos).join(link_lists, _LIST, "left")


def _match_links_in_arrays(
    plans: DataFrame, pages: DataFrame, link_lists: DataFrame
) -> DataFrame:
    plans = plans.withColumnRenamed("final_page", "page_no")
    pages_first = _join_all_link_lists(
        plans.filter("history_is_shorter").join(pages, _PAGE), link_lists
    )
    links_first = _join_all_link_lists(
        plans.filter("NOT history_is_shorter"), link_lists
    ).join(pages, _PAGE)
    cells = transform(
        transform("ids", _link_position),
        lambda place, offset: _hit_struct(offset, place),
    )
    hits = F.filter(cells, lambda cell: cell["similarity"].isNotNull())
    return pages_first.unionByName(links_first).withColumns(
        {"hits": hits, "is_early": lit(True)}
    )


def _match_links_by_join(
    plans: DataFrame, pages: DataFrame, link_lists: DataFrame
) -> DataFrame:
    hits_from_history = (
        _with_list_no(
            _join_history_cells(plans.filter("history_is_shorter"), pages, "n_links")
        )
        .join(link_lists, _LIST)
        .withColumn("place", _link_position(col("neighbour_id")))
        .filter(col("place") > 0)
        .select(
            *PAIR_KEY, "page_no", _hit_struct(col("offset"), col("place")).alias("hit")
        )
    )
    links = inline(arrays_zip("linked_ids", "similarities", "supports"))
    hits_from_links = (
        _join_all_link_lists(plans.filter("NOT history_is_shorter"), link_lists)
        .select(*PAIR_KEY, links.alias("neighbour_id", "similarity", "n_coraters"))
        .join(
            explode_pages(pages.filter(col("history_size") > PAGE_SIZE), *_PAGE),
            ["user_id", "neighbour_id"],
        )
        .select(
            *PAIR_KEY,
            "page_no",
            struct("offset", "similarity", "n_coraters").alias("hit"),
        )
    )
    return (
        hits_from_history.union(hits_from_links)
        .unionByName(
            plans.select(*PAIR_KEY, _explode_page_numbers("last_early_page")),
            allowMissingColumns=True,
        )
        .groupBy(*PAIR_KEY, "page_no")
        .agg(
            collect_list("hit").alias("hits"), bool_or(isnull("hit")).alias("is_early")
        )
        .join(pages, _PAGE)
    )


def _drop_tied_hits(candidate_pages: DataFrame, default: Column) -> DataFrame:
    """Drop hits that tie with the default similarity, so they rank by id among the unlinked cells."""
    hits = F.filter(
        "hits",
        lambda hit: at_nine_decimals(hit["similarity"]) != at_nine_decimals(default),
    )
    return candidate_pages.withColumn("hits", hits)


def _unmatched_offsets() -> Column:
    return array_except(sequence(lit(0), size("stars") - 1), col("hits.offset"))


def build_ranked_runs(
    candidate_pages: DataFrame,
    k: int,
    default_similarity: float,
    group_cols: Sequence[str] = (*PAIR_KEY,),
) -> DataFrame:
    """Split candidate pages into runs of cells with equal `weight`, ranked by signed similarity and then by id.

    Each run has `ids` and `stars` arrays, and `n_before` counts the cells that rank above it.
    """
    default = lit(default_similarity)
    unmatched_offsets = _unmatched_offsets()

    def build_run(similarity: Column, offsets: Column) -> Column:
        sort_key = (-at_nine_decimals(similarity)).alias("remoteness")
        return struct(
            sort_key, offsets.alias("offsets"), amplify(similarity).alias("weight")
        )

    def take_at_offsets(array_col: str) -> Column:
        return transform("offsets", lambda offset: col(array_col)[offset]).alias(
            array_col
        )

    hit_runs = transform(
        "hits", lambda hit: build_run(hit["similarity"], array(hit["offset"]))
    )
    sorted_runs = sort_array(
        array_append(
            hit_runs, build_run(default, when(col("is_early"), unmatched_offsets))
        )
    )
    # Within a page, each preceding run holds one cell, except for the run of unmatched cells.
    n_extra_cells = when(
        col("remoteness") > -at_nine_decimals(default),
        size("stars") - col("n_hits") - 1,
    )
    runs = (
        _drop_tied_hits(candidate_pages, default)
        .withColumn("n_hits", size("hits"))
        .select("*", posexplode(sorted_runs).alias("place", "run"))
        .select("*", "run.*")
        .filter(array_size("offsets") > 0)
        .select(
            *group_cols,
            "is_alone",
            "remoteness",
            (col("page_no") * PAGE_SIZE + col("offsets")[0]).alias("position"),
            "weight",
            take_at_offsets("ids"),
            take_at_offsets("stars"),
            (col("place") + zeroifnull(n_extra_cells)).alias("n_before"),
        )
    )
    order = ["remoteness", "position"]
    columns = [*group_cols, "weight", "ids", "stars", "n_before"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = coalesce(F.sum(size("stars")).over(preceding_window), lit(0)).cast("int")
    merged = top_n_per_group(
        runs.filter("NOT is_alone"), group_cols, order, k
    ).withColumn("n_before", n_before)
    return runs.filter("is_alone").select(columns).union(merged.select(columns))


def explode_top_neighbours(runs: DataFrame, k: int) -> DataFrame:
    """Return each pair's top `k` cells from the output of `build_ranked_runs`, one per row."""
    rank_no = (col("n_before") + col("offset") + 1).alias("rank_no")
    ranked = explode_pages(runs, *PAIR_KEY, "weight", "n_before").select(
        *PAIR_KEY, "neighbour_id", rank_no, "stars", "weight"
    )
    return ranked.filter(col("rank_no") <= k)


def _top_k_slice_length(k: int) -> Column:
    return greatest(least(size("stars"), k - col("n_before")), lit(0))


def neighbour_count(k: int) -> Column:
    """Return an aggregate over ranked runs that counts the neighbours, up to `k`."""
    return F.sum(_top_k_slice_length(k)).cast("int")


def weighted_rating(k: int) -> Column:
    """Return an aggregate over ranked runs that computes sum(weight * stars) / sum(|weight|) for the top `k` cells."""
    stars_sum = aggregate(
        F.slice("stars", 1, _top_k_slice_length(k)), lit(0.0), lambda acc, x: acc + x
    )
    return try_divide(
        F.sum(col("weight") * stars_sum),
        F.sum(F.abs("weight") * _top_k_slice_length(k)),
    )


def compute_pair_scores(
    candidate_pages: DataFrame, k: int, default_similarity: float
) -> DataFrame:
    """Compute `neighbour_count` and `weighted_rating` for each pair in the output of `find_candidate_pages`.

    Pairs flagged `is_alone` are ranked and aggregated within their row, so only the other pairs' runs are shuffled.
    """
    default = lit(default_similarity)

    def build_cell(similarity: Column, offset: Column) -> Column:
        sort_key = (-at_nine_decimals(similarity)).alias("remoteness")
        return struct(
            sort_key, offset.alias("offset"), amplify(similarity).alias("weight")
        )

    def accumulate_sums(acc: Column, cell: Column) -> Column:
        return array(
            acc[0] + cell["weight"] * col("stars")[cell["offset"]],
            acc[1] + F.abs(cell["weight"]),
        )

    hits = transform("hits", lambda hit: build_cell(hit["similarity"], hit["offset"]))
    cells = concat(
        hits,
        transform(_unmatched_offsets(), lambda offset: build_cell(default, offset)),
    )
    top_cells = when(size("stars") <= k, cells).otherwise(
        F.slice(sort_array(cells), 1, k)
    )
    score = aggregate(
        top_cells,
        array(lit(0.0), lit(0.0)),
        accumulate_sums,
        lambda acc: try_divide(acc[0], acc[1]),
    )
    score_cols = least(size("stars"), lit(k)).alias("n_neighbours"), score.alias(
        "cf_score"
    )
    single_row_scores = _drop_tied_hits(
        candidate_pages.filter("is_alone"), default
    ).select(*PAIR_KEY, *score_cols)
    runs = build_ranked_runs(
        candidate_pages.filter("NOT is_alone"), k, default_similarity
    )
    return single_row_scores.union(
        runs.groupBy(PAIR_KEY).agg(neighbour_count(k), weighted_rating(k))
    )


def get_scorable_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct requested pairs with a non-null user. A null business is scored like any unknown business."""
    return requests.filter(col("user_id").isNotNull()).select(PAIR_KEY).distinct()


def join_pair_results(
    requests: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the results for `get_scorable_pairs` back to the original requests, null-safe on `business_id`."""
    scored = results.withColumnsRenamed(
        {"user_id": "_user", "business_id": "_business"}
    )
    join_condition = (col("user_id") == col("_user")) & col("business_id").eqNullSafe(
        col("_business")
    )
    return requests.join(scored, join_condition, how).drop("_user", "_business")
