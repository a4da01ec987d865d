"""Item-based collaborative filtering (Sarwar et al., 2001).

A user's rating of a business is predicted as the weighted mean of their ratings of the `k`
businesses most similar to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
)

from starcast.functions.numeric import clip, is_finite, root_mean_square
from starcast.operators import neighbours
from starcast.operators.joins import matching
from starcast.operators.matrix import build_indexed_cells, rating_cells
from starcast.operators.ordering import top_n_per_group
from starcast.operators.similarity import compute_similarity_links
from starcast.session import run_concurrently
from starcast.settings import STAR_SCALE, NeighbourSettings
from starcast.sources.literals import create_literal_table
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.filesystem import read_json, write_json
from starcast.storage.key_ranges import HashRangeTable
from starcast.storage.scratch import materialize


def _are_few(requests: DataFrame, table: DataFrame) -> bool:
    """Return whether there are few enough requests that pre-filtering the table is likely to be worthwhile."""
    return 50 * requests.count() < table.count()


@dataclass(frozen=True)
class PearsonNeighbours:
    """Precomputed rating histories and Pearson similarities, reusable across any number of requests."""

    TABLES: ClassVar[dict[str, str]] = {
        "pages": "user_id",
        "links": "business_id",
        "link_counts": "business_id",
    }

    settings: NeighbourSettings
    pages: DataFrame
    links: DataFrame
    link_counts: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: NeighbourSettings = NeighbourSettings(),
        only_for: DataFrame | None = None,
    ) -> PearsonNeighbours:
        """Fit the model. With `only_for`, it is valid only for those requests, and a small batch skips unneeded work."""
        cells = build_indexed_cells(ratings)
        if only_for is None or not _are_few(only_for, cells):
            return cls.prepare(cells, cells, settings)
        business_ids = materialize(only_for.select("business_id").distinct())
        return cls.prepare(
            cells, matching(cells, only_for, ["user_id"]), settings, business_ids
        )

    @classmethod
    def prepare(
        cls,
        similarity_cells: DataFrame,
        history_cells: DataFrame,
        settings: NeighbourSettings,
        business_ids: DataFrame | None = None,
    ) -> PearsonNeighbours:
        """Build the model from two `build_indexed_cells` tables: one for similarities, one for the ratings to average."""
        links, pages = run_concurrently(
            similarity_cells.sparkSession,
            lambda: materialize(
                compute_similarity_links(
                    similarity_cells, settings.min_coraters, business_ids
                )
            ),
            lambda: neighbours.cell_pages(history_cells),
        )
        return cls(settings, pages, links, materialize(neighbours.link_counts(links)))

    def cells(self) -> DataFrame:
        """Return the rating matrix that the model was fitted to."""
        cells = neighbours.explode_pages(self.pages, "user_id")
        return cells.select(
            "user_id", col("neighbour_id").alias("business_id"), "stars"
        )

    def consult(self, pairs: DataFrame) -> DataFrame:
        """For distinct pairs, return the history pages that may contain a neighbour, with their similarity matches."""
        return neighbours.find_candidate_pages(
            pairs, self.pages, self.links, self.link_counts, self.settings.k
        )

    def neighbours_of(self, pairs: DataFrame) -> DataFrame:
        """For distinct pairs, return one row per neighbour with its `rank_no`, `stars` and `weight`."""
        runs = neighbours.build_ranked_runs(
            self.consult(pairs), self.settings.k, self.settings.default_similarity
        )
        return neighbours.explode_top_neighbours(runs, self.settings.k)

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Compute `n_neighbours` and `cf_score` for distinct pairs, omitting users without ratings."""
        return neighbours.compute_pair_scores(
            self.consult(pairs), self.settings.k, self.settings.default_similarity
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `n_neighbours` and `cf_score` to every request; 0 and null for a user without ratings."""
        scores = self.score_pairs(neighbours.get_scorable_pairs(requests))
        return neighbours.join_pair_results(requests, scores).fillna(
            {"n_neighbours": 0}
        )


@dataclass(frozen=True)
class EqualNeighbours:
    """A neighbour model with uniform weights. Each user has a single score, regardless of the requested business."""

    TABLES: ClassVar[dict[str, str]] = {"user_scores": "user_id"}

    settings: NeighbourSettings
    user_scores: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame, settings: NeighbourSettings) -> EqualNeighbours:
        first_k_cells = top_n_per_group(
            rating_cells(ratings), ["user_id"], ["business_id"], settings.k
        )
        scores = first_k_cells.groupBy("user_id").agg(
            count("*").cast("int").alias("n_neighbours"), avg("stars").alias("cf_score")
        )
        return cls(settings, materialize(scores))

    def score(self, requests: DataFrame) -> DataFrame:
        """Add `n_neighbours` and `cf_score` to every request; 0 and null for a user without ratings."""
        return requests.join(self.user_scores, "user_id", "left").fillna(
            {"n_neighbours": 0}
        )


NeighbourModel = PearsonNeighbours | EqualNeighbours


def fit_neighbour_model(
    ratings: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
    only_for: DataFrame | None = None,
) -> NeighbourModel:
    """Fit the model type selected by `settings`. Pass the requests as `only_for` if no others will be scored."""
    if settings.similarity == "constant":
        return EqualNeighbours.fit(ratings, settings)
    return PearsonNeighbours.fit(ratings, settings, only_for)


@dataclass(frozen=True)
class StoredNeighbourModel:
    """A saved model. Each of its `TABLES` is partitioned by its lookup key."""

    settings: NeighbourSettings
    tables: dict[str, HashRangeTable]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredNeighbourModel:
        settings = NeighbourSettings(**read_json(spark, f"{path}/settings.json"))
        return cls(
            settings,
            {
                name: HashRangeTable.load(spark, f"{path}/{name}")
                for name in _get_model_class(settings).TABLES
            },
        )

    def whole(self) -> NeighbourModel:
        return _get_model_class(self.settings)(
            self.settings, **{name: table.scan() for name, table in self.tables.items()}
        )

    def narrowed_to(self, requests: DataFrame) -> NeighbourModel:
        """Load the model for a batch of requests, reading only the key ranges of its users and businesses.

        Falls back to a full scan of any table that the batch needs a large share of.
        """
        lookups = (partial(table.covering, requests) for table in self.tables.values())
        pruned_tables = run_concurrently(requests.sparkSession, *lookups)
        return _get_model_class(self.settings)(
            self.settings, **dict(zip(self.tables, pruned_tables))
        )


def _get_model_class(settings: NeighbourSettings) -> type[NeighbourModel]:
    return EqualNeighbours if settings.similarity == "constant" else PearsonNeighbours


def save_neighbour_model(spark: SparkSession, model: NeighbourModel, path: str) -> None:
    for name, key in model.TABLES.items():
        HashRangeTable.write(getattr(model, name), [key], f"{path}/{name}")
    write_json(spark, f"{path}/settings.json", asdict(model.settings))


def load_neighbour_model(spark: SparkSession, path: str) -> NeighbourModel:
    return StoredNeighbourModel.open(spark, path).whole()


def _subtract_business_means(cells: DataFrame, means: DataFrame) -> DataFrame:
    """Subtract `business_mean` from `build_indexed_cells` rows and restore their order. Joins `user_id` last to shuffle less."""
    users = cells.filter(col("position") == 0).select(
        "history_no", "user_id", "history_size"
    )
    return (
        cells.join(means, "business_id")
        .select(
            "history_no",
            "position",
            "business_id",
            (col("stars") - col("business_mean")).alias("stars"),
        )
        .join(users, "history_no")
        .sortWithinPartitions("history_no", "position")
    )


def predict_centered(
    ratings: DataFrame,
    requests: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Add a `prediction` on the star scale: the business's mean plus the user's weighted deviation.

    Unknown businesses fall back to the global mean, and unknown users have zero deviation.
    """
    cells = build_indexed_cells(ratings)
    means = materialize(
        cells.groupBy("business_id").agg(avg("stars").alias("business_mean"))
    )
    deviations = PearsonNeighbours.prepare(
        cells, _subtract_business_means(cells, means), settings
    ).score(requests)
    baseline = coalesce("business_mean", cells.agg(avg("stars")).scalar())
    prediction = clip(baseline + coalesce("cf_score", lit(0.0)), *STAR_SCALE)
    return deviations.join(means, "business_id", "left").select(
        *requests.columns, prediction.alias("prediction")
    )


def evaluate_neighbour_grid(
    ratings: DataFrame,
    requests: DataFrame,
    k_values: Sequence[int] = (5, 20, 100),
    min_supports: Sequence[int] = (5, 10, 20),
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Compute the held-out RMSE for each combination of neighbourhood size `k` and `min_coraters`.

    Similarities and hits are computed once, with the least restrictive settings. A higher minimum support
    only resets some links to the default similarity, and a smaller `k` is a prefix of the same ranking.
    """
    labelled = requests.filter(is_finite("stars"))
    model = PearsonNeighbours.fit(
        ratings, replace(settings, k=max(k_values), min_coraters=min(min_supports))
    )
    candidate_pages = (
        model.consult(neighbours.get_scorable_pairs(labelled))
        .withColumn("min_coraters", explode(lit(list(min_supports))))
        .withColumn(
            "hits",
            F.filter("hits", lambda hit: hit["n_coraters"] >= col("min_coraters")),
        )
    )
    group_keys = [*PAIR_KEY, "min_coraters"]
    runs = neighbours.build_ranked_runs(
        candidate_pages, max(k_values), settings.default_similarity, group_keys
    )
    scores_per_k = (
        struct(lit(k).alias("k"), neighbours.weighted_rating(k).alias("score"))
        for k in k_values
    )
    scores = runs.groupBy(group_keys).agg(array(*scores_per_k).alias("scores"))
    metrics = (
        neighbours.join_pair_results(labelled, scores, "inner")
        .select("min_coraters", "stars", inline("scores"))
        .groupBy("k", "min_coraters")
        .agg(
            count("score").alias("n"),
            root_mean_square(col("score") - col("stars")).alias("rmse"),
        )
    )
    grid = create_literal_table(
        ratings.sparkSession,
        [(k, n) for k in k_values for n in min_supports],
        "k INT, min_coraters INT",
    )
    return grid.join(metrics, ["k", "min_coraters"], "left").fillna({"n": 0})
