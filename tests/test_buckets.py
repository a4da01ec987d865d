"""Test that joins on bucketed profiles match unbucketed results without shuffling the profiles."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pytest

from starcast import cli
from starcast.operators.features import build_training_rows
from starcast.plans import features
from starcast.sources.tables import read_profile_tables, read_table
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folders(request, spark, tmp_path_factory):
    """Return the paths of a data directory and a copy of it with bucketed profiles."""
    unbucketed_dir = request.getfixturevalue(request.param)
    bucketed_dir = tmp_path_factory.mktemp("buckets") / "it's here"
    cli.main(["bucket-profiles", unbucketed_dir, str(bucketed_dir), "--buckets", "4"])
    for name in ("ratings", "requests"):
        shutil.copy(f"{unbucketed_dir}/{name}.parquet", bucketed_dir)
    return unbucketed_dir, str(bucketed_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (features.enrich_ratings, features.ENRICH_RATINGS_SQL),
        (features.enrich_requests, features.ENRICH_REQUESTS_SQL),
    ],
    ids=["ratings", "requests"],
)
def test_join_does_not_shuffle_bucketed_profiles(
    spark, folders, configure, capsys, query, statement
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed_dir, bucketed_dir = folders
    enriched_df = query(spark, bucketed_dir)
    enriched_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"\bExchange \w+\((\w+)", plan) == ["_route", "_route"]
        and plan.count("SortMergeJoin") == 2
    )
    assert enriched_df.columns == query(spark, unbucketed_dir).columns
    assert_matches_sql(enriched_df, statement, unbucketed_dir)
    assert spark.catalog.listTables() == []


def test_skewed_business_key_is_spread_across_buckets(spark, awkward_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    profiles = read_profile_tables(spark, awkward_dir).in_buckets(n_buckets=4)
    ratings_df = read_table(spark, awkward_dir, "ratings").selectExpr(
        "user_id", "'z5' AS business_id", "stars"
    )
    partition_sizes = Counter(
        build_training_rows(ratings_df, profiles)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(partition_sizes.values()) < 0.6 * partition_sizes.total()
    )


def test_bucketing_does_not_overwrite_existing_data(spark, awkward_dir):
    with pytest.raises(FileExistsError):
        read_profile_tables(spark, awkward_dir).in_buckets(awkward_dir)
