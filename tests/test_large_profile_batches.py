"""A batch that references most profiles joins the stored tables without materializing a copy."""

from __future__ import annotations

import pytest

from starcast.operators.features import ProfileIndex, Profiles
from starcast.storage import key_ranges
from tests.comparison import assert_same_rows


def test_large_batch_does_not_materialize_profiles(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 200)
    pairs = spark.range(100).selectExpr(
        "'u' || id AS user_id", "'b' || id AS business_id"
    )
    index = ProfileIndex.of(
        Profiles(pairs.select("user_id"), pairs.select("business_id"))
    )
    monkeypatch.setattr(
        key_ranges, "materialize", lambda _: pytest.fail("a table was copied")
    )
    users, businesses, _ = index.narrowed_to(pairs)
    assert_same_rows(users, pairs.select("user_id"))
    assert_same_rows(businesses, pairs.select("business_id"))
