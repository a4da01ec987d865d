"""The sparse user-by-business rating matrix and its row and column lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    sort_array,
    struct,
)

from starcast.functions.numeric import is_finite
from starcast.operators.ordering import with_group_index
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize


def has_both_ids() -> Column:
    return col("user_id").isNotNull() & col("business_id").isNotNull()


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings with non-null ids and finite stars."""
    return ratings.filter(has_both_ids() & is_finite("stars"))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate the valid ratings. A pair with conflicting ratings keeps one row per distinct value."""
    return filter_valid_ratings(ratings).select(*PAIR_KEY, "stars").distinct()


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null ids in `rows`."""
    return rows.filter(has_both_ids()).select(PAIR_KEY).distinct()


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Return the matrix in long format: one cell per rated pair, holding its highest rating."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(PAIR_KEY)
        .agg(F.max("stars").alias("stars"))
    )


def build_indexed_cells(ratings: DataFrame) -> DataFrame:
    """Materialize `rating_cells`, adding the user's `history_size` and the cell's `position` in business id order.

    `history_no` is a surrogate key for the user that is cheaper to shuffle than `user_id`.
    """
    indexed = with_group_index(
        filter_valid_ratings(ratings),
        "user_id",
        ["business_id"],
        rating_cells,
        code="history_no",
    )
    return materialize(
        indexed.withColumnsRenamed(
            {"group_size": "history_size", "group_index": "position"}
        )
    )


def build_cells_with_provenance(ratings: DataFrame) -> DataFrame:
    """Return `rating_cells` with each cell's number of source rows and of distinct `stars` values."""
    value_counts = filter_valid_ratings(ratings).groupBy(*PAIR_KEY, "stars").count()
    return value_counts.groupBy(PAIR_KEY).agg(
        F.max("stars").alias("stars"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_distinct"),
    )


def _concat_sorted(column: str) -> Column:
    return array_join(sort_array(collect_list(column)), ",")


def _paginate_groups(
    indexed: DataFrame, group_key: str, members_agg: Column, page_size: int
) -> DataFrame:
    page_no = floor(col("group_index") / page_size).cast("int").alias("page_no")
    n_entries = count("*").cast("int").alias("n_entries")
    return indexed.groupBy(group_key, page_no).agg(
        n_entries, F.max("group_size").alias("n_total"), members_agg
    )


def build_rater_pages(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each business's sorted raters. A user appears once per distinct rating they gave it."""
    indexed = with_group_index(
        filter_valid_ratings(ratings), "business_id", ["user_id"], distinct_ratings
    )
    return _paginate_groups(
        indexed, "business_id", _concat_sorted("user_id").alias("raters"), page_size
    )


def build_history_pages(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each user's sorted, distinct businesses."""
    indexed = with_group_index(
        filter_valid_ratings(ratings), "user_id", ["business_id"], distinct_pairs
    )
    return _paginate_groups(
        indexed, "user_id", _concat_sorted("business_id").alias("businesses"), page_size
    )


def build_user_histories(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Return each user's sorted, distinct businesses as one comma-separated string.

    A long history is sorted and concatenated page by page across many tasks, and only the finished pages
    are merged. Use `build_history_pages` if a single value could grow too large for downstream consumers.
    """
    pages = sort_array(collect_list(struct("page_no", "businesses")))
    return (
        build_history_pages(ratings, page_size)
        .groupBy("user_id")
        .agg(
            F.max("n_total").alias("n_businesses"),
            array_join(pages["businesses"], ",").alias("businesses"),
        )
    )
