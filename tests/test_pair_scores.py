"""Single-page pairs are scored row by row and match the scores aggregated from their ranked runs."""

from __future__ import annotations

import pytest

from starcast.operators import neighbours
from starcast.sources.schemas import PAIR_KEY
from tests.comparison import assert_same_rows

NEIGHBOUR_LOOKUP_SCHEMA = (
    "user_id STRING, business_id STRING, page_no BIGINT, hits ARRAY<STRUCT<offset: INT, similarity: DOUBLE>>,"
    " ids ARRAY<STRING>, stars ARRAY<DOUBLE>"
)


@pytest.mark.parametrize("k", [1, 3, 100])
def test_single_page_pair_is_scored_without_shuffle(table, capsys, k):
    hits_by_business = {
        None: [],
        "a": [(0, -0.9), (3, 0.8)],
        "b": [(1, 0.5), (2, 0.1), (4, 0.1)],
        "c": [(4, 1.0), (1, 1.0)],
    }
    rows = [
        ("u", business, 0, hits, list("vwxyz"), [1.0, 2.5, 3.0, 4.0, 5.0])
        for business, hits in hits_by_business.items()
    ]
    lookups = table(rows, NEIGHBOUR_LOOKUP_SCHEMA).selectExpr(
        "*", "true AS is_early", "true AS is_alone"
    )
    scores = neighbours.compute_pair_scores(lookups, k, 0.5)
    scores.explain()
    single_page_plan, _, _ = capsys.readouterr().out.partition("HashAggregate")
    assert "Scan" in single_page_plan and "Exchange" not in single_page_plan
    agg_exprs = neighbours.neighbour_count(k).alias(
        "n_neighbours"
    ), neighbours.weighted_rating(k).alias("cf_score")
    assert_same_rows(
        scores,
        neighbours.build_ranked_runs(lookups, k, 0.5).groupBy(PAIR_KEY).agg(*agg_exprs),
    )
