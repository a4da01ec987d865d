"""All joins between requests and the neighbour link lists reuse a single shuffle of those lists."""

from __future__ import annotations

from starcast.models.neighbourhood import PearsonNeighbours
from starcast.operators.matrix import distinct_pairs
from starcast.sources import schemas
from tests.test_corating import random_ratings


def test_scoring_scans_and_shuffles_link_lists_once(table, configure, capsys):
    ratings = table(random_ratings(5), schemas.RATINGS)
    scores = PearsonNeighbours.fit(ratings).score_pairs(distinct_pairs(ratings))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    scores.explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert sum("linked_ids" in line for line in scans) == 1
