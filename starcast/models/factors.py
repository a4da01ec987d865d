"""Matrix factorisation: collaborative filtering without a table of business pairs.

A rating is modelled as the global mean, plus user and business biases, plus the dot product of their latent vectors.
The factors are fitted by alternating least squares (Zhou et al., 2008). Each id's normal equations are sums over its
ratings, so even the most popular business can be aggregated across many tasks and still get a single vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    xxhash64,
)

from starcast.functions.numeric import clip
from starcast.operators.sweeps import (
    OTHER_SIDE,
    DualPartitionedMatrix,
    materialize_matrix,
    swept_matrix,
)
from starcast.settings import NEUTRAL_STARS, STAR_SCALE
from starcast.storage.scratch import materialize


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of the latent factor model.

    Attributes:
        regularisation: L2 penalty on each latent vector, scaled by its id's number of ratings.
        shrinkage: Shrinks each bias towards zero, as if its id had this many extra ratings with zero bias.
    """

    rank: int = 8
    regularisation: float = 0.25
    shrinkage: float = 5.0
    iterations: int = 6
    seed: int = 1


def predict_latent_factors(
    cells: DataFrame, requests: DataFrame, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Add `is_cold` and a `prediction` on the star scale to every request.

    A request is a cold start if its user or business has no ratings. It falls back to the business mean, then the
    user mean, then the global mean. The result does not depend on how `cells` is partitioned.
    """
    cells = materialize_matrix(cells)
    global_mean = cells.agg(avg("stars")).first()[0]
    if global_mean is None:
        return requests.withColumns(
            {"is_cold": lit(True), "prediction": lit(NEUTRAL_STARS)}
        )

    with swept_matrix(cells) as matrix:
        factors_by_side = {
            "user": matrix.ids["user"].withColumn("factors", _initial_factors(settings))
        }
        for side in ("business", "user") * settings.iterations:
            factors_by_side[side] = materialize(
                _solve_factors(
                    matrix,
                    side,
                    factors_by_side[OTHER_SIDE[side]],
                    global_mean,
                    settings,
                )
            )

    scored = requests
    for side, factors in factors_by_side.items():
        factors_by_id = matrix.ids[side].join(
            factors.select(side, col("factors").alias(f"{side}_factors")), side
        )
        scored = scored.join(factors_by_id, f"{side}_id", "left")
    user = col("user_factors")
    business = col("business_factors")
    raw_score = (
        global_mean
        + user[0]
        + business[0]
        + sum(user[k] * business[k] for k in range(1, settings.rank + 1))
    )
    prediction = clip(
        coalesce(raw_score, "business_mean", "user_mean", lit(global_mean)), *STAR_SCALE
    )
    is_cold = user.isNull() | business.isNull()
    return scored.select(
        *requests.columns, is_cold.alias("is_cold"), prediction.alias("prediction")
    )


def _initial_factors(settings: FactorSettings) -> Column:
    """Build a user's initial `factors`: a zero bias followed by a latent vector hashed from the user id."""
    hashes = (
        xxhash64(lit(settings.seed), lit(k), "user_id") for k in range(settings.rank)
    )
    return array(lit(0.0), *(value / 2.0**64 for value in hashes))


def _solve_factors(
    matrix: DualPartitionedMatrix,
    side: str,
    fixed_factors: DataFrame,
    global_mean: float,
    settings: FactorSettings,
) -> DataFrame:
    """Solve for one side's `factors` by regularised least squares, holding the other side fixed."""
    size = settings.rank + 1
    rows, columns = np.triu_indices(size)
    regularisation = settings.regularisation
    shrinkage = settings.shrinkage

    @arrow_udf("ARRAY<DOUBLE>")
    def solve(packed: pa.Array) -> pa.Array:
        targets, products = np.hsplit(
            packed.flatten().to_numpy().reshape(len(packed), -1), [size]
        )
        systems = np.empty((len(packed), size, size))
        systems[:, rows, columns] = systems[:, columns, rows] = products
        systems[:, range(size), range(size)] += np.where(
            np.arange(size) == 0, shrinkage, regularisation * products[:, :1]
        )
        solutions = np.linalg.solve(systems, targets[:, :, None])
        return pa.ListArray.from_arrays(
            np.arange(len(packed) + 1) * size, solutions.ravel()
        )

    features = ["1D", *(f"factors[{k}]" for k in range(1, size))]
    terms = [f"residual * {value}" for value in features] + [
        f"{features[i]} * {features[j]}" for i, j in zip(rows, columns)
    ]
    sums = array(*(expr(f"sum({term})") for term in terms))
    residual = col("stars") - global_mean - col("factors")[0]
    cells = matrix.cells_with(OTHER_SIDE[side], fixed_factors)
    is_hot_key = col(f"{side}_is_spread")

    def aggregate_equations(df: DataFrame) -> DataFrame:
        aggregates = count("*").alias(f"{side}_cells"), sums.alias("sums")
        return df.withColumn("residual", residual).groupBy(side).agg(*aggregates)

    # Partial sums are several times larger than a vector, so pre-aggregate only ids with many ratings per partition.
    repartitioned = (
        cells.filter(~is_hot_key).select(side, "stars", "factors").repartition(side)
    )
    equations = aggregate_equations(repartitioned).union(
        aggregate_equations(cells.filter(is_hot_key))
    )
    return equations.select(side, f"{side}_cells", solve("sums").alias("factors"))
