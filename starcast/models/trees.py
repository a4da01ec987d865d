"""Gradient-boosted regression trees that predict stars from profile features."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    coalesce,
    lit,
    sqrt,
    try_divide,
    xxhash64,
)

from starcast.models.binning import Bins, unpack_bins
from starcast.models.boosting import (
    Split,
    Tree,
    fit_boosted_trees,
    pack_examples,
    tree_scores,
)
from starcast.operators.features import (
    COLD_START_MASKS,
    Profiles,
    build_training_rows,
    with_features,
    mask_features,
)
from starcast.settings import NEUTRAL_STARS, TreeSettings
from starcast.storage.filesystem import read_json, write_json
from starcast.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

_log = logging.getLogger(__name__)

# Validation error is first evaluated after this many trees, then each time the tree count doubles.
_FIRST_VALIDATION_ROUND = 8

# Merging rows with identical features is only worth the shuffle if less than this fraction of rows remains.
_MERGE_THRESHOLD = 0.7


def fit_partitions(n_examples: int) -> int:
    """Return the partition count for training. A fit runs thousands of short stages, so small data gets few tasks."""
    return math.ceil(max(math.sqrt(n_examples / 5_000), n_examples / 2_000_000))


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, binned and packed once for reuse across fits.

    Attributes:
        examples: The output of `pack_examples`, holding `n_examples` weighted rows. Under squared error, rows with
            identical features are equivalent to a single row with their total weight and mean stars.
        fits_at_once: The number of concurrent fits on the cluster. With more fits, each needs fewer tasks to keep
            the cluster fully utilized.
    """

    settings: TreeSettings
    bins: Bins
    examples: DataFrame
    n_examples: int
    n_rows: int
    mean_stars: float
    fits_at_once: int = 1

    @classmethod
    def of(cls, df: DataFrame, settings: TreeSettings = TreeSettings()) -> TrainingSet:
        """Build a training set from finite `stars` and feature columns. Row order and partitioning do not matter."""
        features = list(settings.features)
        metrics = F.count(lit(1)), coalesce(avg("stars"), lit(NEUTRAL_STARS))
        cardinality = approx_count_distinct(xxhash64(*features))
        df, (n_rows, mean_stars, n_distinct) = materialize_observed(
            df.select(*features, "stars"), *metrics, cardinality
        )
        bins = Bins.measure(
            df,
            features,
            settings.max_bins,
            all_have_gaps=settings.absent_profile_weight > 0,
        )

        def merge_duplicates(
            source_df: DataFrame, weight: float
        ) -> tuple[DataFrame, int]:
            aggs = avg("stars").alias("stars"), (F.count("*") * float(weight)).alias(
                "weight"
            )
            return materialize_counted(source_df.groupBy(features).agg(*aggs))

        should_merge = bool(n_rows) and n_distinct < _MERGE_THRESHOLD * n_rows
        examples, n_examples = (
            merge_duplicates(df, 1)
            if should_merge
            else (df.withColumn("weight", lit(1.0)), n_rows)
        )
        if settings.absent_profile_weight:
            masked = reduce(
                DataFrame.unionByName,
                (mask_features(df, mask) for mask in COLD_START_MASKS.values()),
            )
            cold_starts, n_cold_starts = merge_duplicates(
                masked, settings.absent_profile_weight
            )
            examples = examples.unionByName(cold_starts)
            n_examples = n_examples + n_cold_starts
        return cls(
            settings,
            bins,
            materialize(pack_examples(examples, bins)),
            n_examples,
            n_rows,
            mean_stars,
        )

    def fit(
        self,
        trees: int,
        depth: int,
        learning_rate: float,
        validation: DataFrame | None = None,
    ) -> RatingModel:
        """Fit up to `trees` trees, stopping early before the first that raises the RMSE on labelled `validation` rows."""
        settings = replace(
            self.settings, trees=trees, depth=depth, learning_rate=learning_rate
        )
        if self.n_rows == 0:
            _log.warning(
                "There are no training rows, so the model predicts %s stars throughout.",
                self.mean_stars,
            )
            return RatingModel(settings, self.bins, 0, self.mean_stars, None)

        # A task reads its blocks one at a time, so more tasks than cores would only add overhead to each pass.
        cores = self.examples.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            fit_partitions(self.n_examples),
            cores,
            max(math.ceil(2 * cores / self.fits_at_once), 2),
        )
        limits = settings.min_leaf_share, settings.absent_profile_weight or 1.0
        tree_iter = fit_boosted_trees(
            self.examples.repartition(n_tasks), self.bins, depth, learning_rate, *limits
        )

        def build_model(fitted: list[Tree]) -> RatingModel:
            return RatingModel(
                replace(settings, trees=len(fitted)),
                self.bins,
                self.n_rows,
                self.mean_stars,
                fitted,
            )

        with closing(tree_iter):
            pending, fitted, stop_points = islice(tree_iter, trees), [], []
            if validation is None or validation.isEmpty():
                return build_model(list(pending))
            while len(fitted) < trees and not stop_points:
                fitted += islice(pending, max(len(fitted), _FIRST_VALIDATION_ROUND))
                errors = list(
                    build_model(fitted).rmse_by_tree_count(validation).values()
                )
                stop_points = [
                    count
                    for count, (prev, curr) in enumerate(pairwise(errors), 1)
                    if curr > prev
                ]
        return build_model(
            fitted[: errors.index(errors[min(stop_points, default=trees) - 1]) + 1]
        )


@dataclass(frozen=True)
class RatingModel:
    """Fitted trees, with the settings and bins needed to reproduce their input features.

    Null and non-finite features are treated as missing. Each split routes missing values to the branch that best
    fits the training rows missing that feature at the node or, if there were none, to the branch of the median.

    Attributes:
        n_rows: The number of training rows.
        trees: None if there were no training rows; the model then predicts `mean_stars`.
    """

    settings: TreeSettings
    bins: Bins
    n_rows: int
    mean_stars: float
    trees: list[Tree] | None

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        profiles: Profiles,
        settings: TreeSettings = TreeSettings(),
    ) -> RatingModel:
        """Train on the ratings that have finite stars and both a user and a business profile."""
        return cls.fit(build_training_rows(ratings, profiles, settings.flags), settings)

    @classmethod
    def fit(cls, df: DataFrame, settings: TreeSettings = TreeSettings()) -> RatingModel:
        """Fit a model on finite `stars` and feature columns. Row order and partitioning do not matter."""
        return TrainingSet.of(df, settings).fit(
            settings.trees, settings.depth, settings.learning_rate
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns of `df` with a finite `model_score`."""
        return df.withColumn("model_score", self._score_without(())).drop(
            *self.settings.features
        )

    def predict_cold_starts(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but add a score column per entry of `COLD_START_MASKS`, with those features masked."""
        scores = {
            name: self._score_without(mask)
            for name, mask in {"model_score": (), **COLD_START_MASKS}.items()
        }
        return df.withColumns(scores).drop(*self.settings.features)

    def _score_without(self, masked_features: Sequence[str]) -> Column:
        if self.trees is None:
            return lit(self.mean_stars)
        trees = self.trees
        bins = self.bins
        sizes = self.bins.sizes

        @arrow_udf("DOUBLE")
        def score(*inputs: pa.Array) -> pa.Array:
            nulls = pa.nulls(len(inputs[0]), pa.float64())
            binned = bins.numbered(
                [
                    nulls if name in masked_features else col
                    for name, col in zip(bins.edges, inputs)
                ]
            )
            return pa.array(sum(tree_scores(tree, binned, sizes) for tree in trees))

        return score(*bins.inputs())

    def packed_bins(self, names: Sequence[str]) -> Column:
        """Pack the bin indices of the named features that the model uses into a few bytes, to reduce shuffle size."""
        bins, dtype = self.bins, self._packing(names)
        inputs = [
            col if name in names else lit(0.0)
            for name, col in zip(bins.edges, bins.inputs())
        ]

        @arrow_udf("BINARY")
        def pack(*inputs: pa.Array) -> pa.Array:
            binned = dict(zip(bins.edges, bins.numbered(inputs)))
            records = np.zeros(len(inputs[0]), dtype)
            for name in dtype.names:
                records[name] = binned[name]
            buffers = [None, pa.py_buffer(records.tobytes())]
            return pa.Array.from_buffers(
                pa.binary(dtype.itemsize), len(records), buffers
            ).cast(pa.binary())

        return pack(*inputs)

    def score_packed(self, features_by_column: Mapping[str, Sequence[str]]) -> Column:
        """Compute the model score from `packed_bins` columns, each mapped to the feature names it was packed with."""
        if self.trees is None:
            return lit(self.mean_stars)
        trees = self.trees
        features = list(self.bins.edges)
        sizes = self.bins.sizes
        dtypes = list(map(self._packing, features_by_column.values()))

        @arrow_udf("DOUBLE")
        def score(*packed: pa.Array) -> pa.Array:
            bins_by_feature = {}
            for col, dtype in zip(packed, dtypes):
                bins_by_feature |= unpack_bins(col, dtype)
            binned = [bins_by_feature[name] for name in features]
            return pa.array(sum(tree_scores(tree, binned, sizes) for tree in trees))

        return score(*features_by_column)

    def rmse_with_swaps(self, df: DataFrame) -> dict[str | None, float]:
        """Return the RMSE with each feature in turn replaced by its `donor` value, and the baseline RMSE under None.

        Args:
            df: Rows with `stars`, `own` and `donor`. The last two each hold the `packed_bins` of all features.
        """
        trees = self.trees or []
        sizes = self.bins.sizes
        mean_stars = self.mean_stars
        names = [None, *self.bins.edges]
        dtype = self._packing(self.settings.features)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse, n_rows = np.zeros(len(names)), 0
            for batch in batches:
                original, donor = (
                    unpack_bins(batch[col], dtype) for col in ("own", "donor")
                )
                n_rows += len(batch)
                for i, swapped in enumerate(names):
                    binned = [
                        (donor if name == swapped else original)[name]
                        for name in original
                    ]
                    scores = (
                        sum(tree_scores(tree, binned, sizes) for tree in trees)
                        if trees
                        else mean_stars
                    )
                    sse[i] += np.square(scores - batch["stars"].to_numpy()).sum()
            yield pa.record_batch({"squares": [sse], "n": [n_rows]})

        labelled = df.select(F.col("stars").cast("double"), "own", "donor")
        sse, n_rows = np.zeros(len(names)), 0
        # Sum on the driver in the same order for every feature, so that features the trees ignore tie exactly.
        for partial in labelled.mapInArrow(
            sum_squared_errors, "squares ARRAY<DOUBLE>, n BIGINT"
        ).collect():
            sse, n_rows = sse + partial.squares, n_rows + partial.n
        return dict(zip(names, np.sqrt(sse / n_rows).tolist())) if n_rows else {}

    def _packing(self, names: Sequence[str]) -> np.dtype:
        sizes = zip(self.bins.edges, self.bins.sizes)
        fields = [
            (name, np.min_scalar_type(size - 1))
            for name, size in sizes
            if name in names
        ]
        return np.dtype(fields or {"names": [], "formats": [], "itemsize": 1})

    def score(self, requests: DataFrame, profiles: Profiles) -> DataFrame:
        """Add a finite `model_score` to every request, whether or not its ids have profiles."""
        scored = self.predict(with_features(requests, profiles, self.settings.flags))
        return scored.select(*requests.columns, "model_score")

    def rmse_by_tree_count(self, df: DataFrame) -> dict[int, float | None]:
        """Compute the RMSE on labelled feature rows after each boosting round, in a single pass."""
        counts = range(1, self.settings.trees + 1)
        if self.trees is None:
            return dict.fromkeys(counts)
        trees = self.trees
        bins = self.bins
        sizes = self.bins.sizes

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse, n_rows = np.zeros(len(trees)), 0
            for batch in batches:
                binned = bins.numbered(batch.columns[1:])
                residuals = batch.column(0).to_numpy()
                n_rows += len(batch)
                for i, tree in enumerate(trees):
                    residuals = residuals - tree_scores(tree, binned, sizes)
                    sse[i] += np.square(residuals).sum()
            yield pa.record_batch(
                {"trees": list(counts), "squares": sse, "n": [n_rows] * len(trees)}
            )

        labelled = df.select(F.col("stars").cast("double"), *bins.inputs())
        sums = labelled.mapInArrow(
            sum_squared_errors, "trees BIGINT, squares DOUBLE, n BIGINT"
        ).groupBy("trees")
        return dict.fromkeys(counts) | dict(
            sums.agg(sqrt(try_divide(F.sum("squares"), F.sum("n")))).collect()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. The metadata is written last, so a partial save cannot be loaded."""
        if self.trees is not None:
            write_json(
                spark, f"{path}/trees.json", [tree._asdict() for tree in self.trees]
            )
        stats = {"n_rows": self.n_rows, "mean_stars": self.mean_stars}
        metadata = {
            "settings": asdict(self.settings),
            "bins": asdict(self.bins),
            **stats,
        }
        write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        metadata = read_json(spark, f"{path}/model.json")
        bins = Bins(**metadata.pop("bins"))
        settings = TreeSettings(
            **{**metadata.pop("settings"), "features": tuple(bins.edges)}
        )
        trees = (
            list(map(_deserialize_tree, read_json(spark, f"{path}/trees.json")))
            if metadata["n_rows"]
            else None
        )
        return cls(settings, bins, trees=trees, **metadata)


def _deserialize_tree(saved: dict[str, dict]) -> Tree:
    splits, values, weights = (
        {int(node): entry for node, entry in saved[name].items()}
        for name in Tree._fields
    )
    return Tree(
        {node: Split(*split) for node, split in splits.items()}, values, weights
    )
