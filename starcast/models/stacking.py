"""Linear stacking: blend model scores with weights learned from labelled requests."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, isnotnull, lit

from starcast.functions.numeric import clip
from starcast.models.tuning import pair_fold
from starcast.operators.evaluation import filter_labelled
from starcast.settings import NEUTRAL_STARS, STAR_SCALE
from starcast.sources.literals import create_literal_table

_META_MODEL_KEY = ["has_cf", "has_model", "fold"]


def _clip_and_center(column: str) -> Column:
    """Clip to the star scale so that an outlier cannot distort the fit, then subtract `NEUTRAL_STARS`. Nulls become 0."""
    return coalesce(clip(column, *STAR_SCALE) - NEUTRAL_STARS, lit(0.0))


def with_stacked_blend(
    scores: DataFrame, n_folds: int = 10, ridge: float = 1.0
) -> DataFrame:
    """Add a finite `prediction` that combines `cf_score` and `model_score` linearly.

    Each combination of available scores (both, either one or neither) has its own meta-model. These are
    cross-fitted: every prediction is out-of-fold, so a pair's own label never leaks into it.
    A single aggregation computes the normal equations of all meta-models, only a few values per fold.

    Args:
        ridge: Strength of the L2 penalty towards using `model_score` alone. This prior dominates when labels are scarce.
    """
    if n_folds < 2:
        raise ValueError("n_folds must be at least 2")
    keyed = scores.withColumns(
        {
            "has_cf": isnotnull("cf_score"),
            "has_model": isnotnull("model_score"),
            "fold": pair_fold(n_folds),
        }
    )
    features = [lit(1.0), _clip_and_center("cf_score"), _clip_and_center("model_score")]
    prior = np.array([0.0, 0.0, 1.0])
    equations = array(
        *(
            array(*(F.sum(x * y) for y in (*features, _clip_and_center("stars"))))
            for x in features
        )
    )
    sums = {
        tuple(key): np.array(value)
        for *key, value in filter_labelled(keyed)
        .groupBy(_META_MODEL_KEY)
        .agg(equations)
        .collect()
    }

    meta_models = []
    for has_cf, has_model, fold in product(
        (False, True), (False, True), range(n_folds)
    ):
        train_sums = (
            sums.get((has_cf, has_model, train_fold), 0.0)
            for train_fold in range(n_folds)
            if train_fold != fold
        )
        system = sum(
            train_sums, ridge * np.column_stack([np.eye(len(features)), prior])
        )
        meta_models.append(
            (
                has_cf,
                has_model,
                fold,
                np.linalg.solve(system[:, :-1], system[:, -1]).tolist(),
            )
        )
    schema = "has_cf BOOLEAN, has_model BOOLEAN, fold INT, weights ARRAY<DOUBLE>"

    prediction = sum(
        (col("weights")[idx] * x for idx, x in enumerate(features)), lit(NEUTRAL_STARS)
    )
    with_weights = keyed.join(
        broadcast(create_literal_table(scores.sparkSession, meta_models, schema)),
        _META_MODEL_KEY,
    )
    return with_weights.select(*scores.columns, prediction.alias("prediction"))
