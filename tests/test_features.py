"""Test attribute feature extraction and profile enrichment against hand-computed examples."""

from __future__ import annotations

import pytest

from starcast.operators.features import (
    Profiles,
    extract_business_features,
    build_training_rows,
    with_features,
)
from starcast.sources import schemas
from tests.comparison import assert_same_rows


def attributes(price, tv, meals):
    return {"RestaurantsPriceRange2": price, "HasTV": tv, "GoodForMeal": meals}


# Each case is an input attribute map followed by the expected price_range, has_tv by value, has_tv by presence and lunch.
CASES = [
    (None, 2.0, 0.0, 0.0, 0.0),
    ({}, 2.0, 0.0, 0.0, 0.0),
    ({"hastv": "True"}, 2.0, 0.0, 0.0, 0.0),
    (attributes("3", "True", "{'lunch': True}"), 3.0, 1.0, 1.0, 1.0),
    (attributes("None", "False", "None"), 2.0, 0.0, 1.0, 0.0),
    (attributes(None, None, None), 2.0, 0.0, 1.0, 0.0),
    (attributes(" 1 ", "TRUE", "{'lunch': False}"), 1.0, 1.0, 1.0, 0.0),
    (attributes("7.5", " True", '{"lunch": true}'), 7.5, 0.0, 1.0, 0.0),
    (attributes("1e999", "true\n", "{'lunch':True}"), 2.0, 0.0, 1.0, 0.0),
]


@pytest.mark.parametrize(("flags", "tv_place"), [("value", 2), ("presence", 3)])
def test_attribute_features(table, flags, tv_place):
    businesses_df = table(
        [(str(n), 4.0, 1, 1, case[0]) for n, case in enumerate(CASES)],
        schemas.BUSINESSES,
    )
    assert_same_rows(
        extract_business_features(businesses_df, flags).select(
            "business_id", "price_range", "has_tv", "lunch"
        ),
        [(str(n), case[1], case[tv_place], case[4]) for n, case in enumerate(CASES)],
    )


@pytest.fixture
def profiles(table):
    users_df = table([("u", 4.0, 12, 3, 1, 0, 2)], schemas.USERS)
    return Profiles(
        users_df,
        table(
            [(business_id, 3.5, 40, 1, None) for business_id in "abc"],
            schemas.BUSINESSES,
        ),
    )


def test_unmatched_ids_are_dropped_from_training_but_kept_in_requests(table, profiles):
    ratings_df = table(
        [("u", "a", 4.0), ("nobody", "a", 4.0), ("u", "nowhere", 4.0)], schemas.RATINGS
    )
    assert build_training_rows(ratings_df, profiles).count() == 1
    enriched_df = with_features(ratings_df, profiles).select(
        "average_stars", "price_range"
    )
    assert_same_rows(enriched_df, [(4.0, 2.0), (None, 2.0), (4.0, None)])
