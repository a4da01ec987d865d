"""Test that cells are in user history order after being centered by business."""

from __future__ import annotations

from itertools import pairwise

from starcast.models.neighbourhood import predict_centered
from starcast.operators import neighbours
from starcast.sources import schemas
from tests.test_corating import random_ratings


def test_centered_histories_are_contiguous_and_ordered_before_paging(
    table, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    positions = []
    original_cell_pages = neighbours.cell_pages

    def cell_pages_spy(cells):
        positions.extend(cells.select("user_id", "position").collect())
        return original_cell_pages(cells)

    monkeypatch.setattr(neighbours, "cell_pages", cell_pages_spy)
    ratings_df = table(random_ratings(5), schemas.RATINGS)
    predict_centered(ratings_df, ratings_df.drop("stars").limit(1))
    assert positions
    assert all(
        position == 0 or previous == (user, position - 1)
        for previous, (user, position) in pairwise(positions)
    )
