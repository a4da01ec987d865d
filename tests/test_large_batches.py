"""Large batches are scored directly against the stored model without materializing a copy."""

from __future__ import annotations

import pytest

from starcast.models.neighbourhood import (
    StoredNeighbourModel,
    fit_neighbour_model,
    save_neighbour_model,
)
from starcast.operators.matrix import distinct_pairs
from starcast.sources import schemas
from starcast.storage import key_ranges
from tests.comparison import assert_same_rows
from tests.test_corating import random_ratings


@pytest.fixture(autouse=True)
def few_keys_are_broadcast(monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 200)


def test_large_batch_scores_match_without_materializing_model(
    spark, table, tmp_path, monkeypatch
):
    ratings = table(random_ratings(5), schemas.RATINGS)
    model = fit_neighbour_model(ratings)
    requests = distinct_pairs(ratings).filter("hash(user_id) % 3 != 0")
    save_neighbour_model(spark, model, str(tmp_path))
    monkeypatch.setattr(
        key_ranges, "materialize", lambda _: pytest.fail("a table was copied")
    )
    pruned_model = StoredNeighbourModel.open(spark, str(tmp_path)).narrowed_to(requests)
    assert_same_rows(pruned_model.score(requests), model.score(requests))


def test_sparse_keys_still_filter_table(spark):
    range_table = key_ranges.HashRangeTable.write(spark.range(1000), ["id"])
    assert_same_rows(range_table.covering(spark.range(3)), [(0,), (1,), (2,)])
