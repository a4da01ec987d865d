"""Test payload size and task count per pass of the tree learner, which runs many short Spark jobs in sequence."""

from __future__ import annotations

import gc
import pickle
import socket

import pytest
from starcast.models.trees import TrainingSet
from starcast.settings import TreeSettings


@pytest.mark.parametrize(("repeats", "size"), [(1, 1), (255, 1), (256, 4)])
def test_weights_are_serialized_with_smallest_supported_dtype(spark, repeats, size):
    training_df = spark.range(4 * repeats, numPartitions=1).selectExpr(
        "id % 4 AS a", "3d AS stars"
    )
    batches = TrainingSet.of(
        training_df, TreeSettings(features=("a",))
    ).examples.collect()
    weights = [weight for (batch,) in batches for weight in pickle.loads(batch)[2]]
    assert weights == [repeats] * 4
    assert {weight.itemsize for weight in weights} == {size}
