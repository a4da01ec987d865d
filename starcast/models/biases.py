"""A baseline rating predictor with user and business biases (Koren, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from starcast.operators.sweeps import OTHER_SIDE, swept_matrix, sum_by_side
from starcast.storage.scratch import materialize


@dataclass(frozen=True)
class BiasModel:
    """Predicts star ratings as the global mean plus a user bias and a business bias.

    Attributes:
        mean_stars: The global mean rating, or None if the training data was empty.
    """

    mean_stars: float | None
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, sweeps: int = 10, shrinkage: float = 5.0
    ) -> BiasModel:
        """Fit the model by alternately updating business biases and user biases for `sweeps` iterations.

        Args:
            ratings: The rating matrix. It is scanned several times, so it should be materialized.
            shrinkage: Regularization strength, equivalent to this many extra zero-residual ratings per id.
        """
        if sweeps < 1:
            raise ValueError("sweeps must be at least 1")
        mean_stars = ratings.agg(avg("stars")).first()[0]
        with swept_matrix(ratings) as matrix:
            biases = {"user": matrix.ids["user"].withColumn("user_bias", lit(0.0))}
            for side in ("business", "user") * sweeps:
                other_side = OTHER_SIDE[side]
                residual = col("stars") - lit(mean_stars) - col(f"{other_side}_bias")
                residual_sums = sum_by_side(
                    matrix.cells_with(other_side, biases[other_side]), side, residual
                )
                bias = col("total") / (col(f"{side}_cells") + shrinkage)
                biases[side] = materialize(
                    residual_sums.withColumn(f"{side}_bias", bias).drop("total")
                )
        bias_dfs = (
            matrix.ids[side]
            .join(biases[side], side)
            .select(f"{side}_id", f"{side}_bias")
            for side in OTHER_SIDE
        )
        return cls(mean_stars, *bias_dfs)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `user_bias`, `business_bias` and the unclipped `prediction`. Unseen ids get a bias of zero."""
        prediction = lit(self.mean_stars) + col("user_bias") + col("business_bias")
        return (
            df.join(self.users, "user_id", "left")
            .join(self.businesses, "business_id", "left")
            .fillna(0.0, ["user_bias", "business_bias"])
            .select(
                *df.columns,
                "user_bias",
                "business_bias",
                prediction.alias("prediction"),
            )
        )
