"""Model features from user and business profiles, and the joins that enrich rows with them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, spark_partition_id, xxhash64

from starcast.functions import attributes
from starcast.functions.numeric import finite_or_null, is_finite
from starcast.operators.joins import join_bucketed_table, with_membership_flag
from starcast.settings import MODEL_FEATURES, FlagMode
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.buckets import (
    read_bucket_count,
    read_bucketed_table,
    write_bucketed_table,
)
from starcast.storage.key_ranges import HashRangeTable
from starcast.storage.scratch import new_scratch_path

PROFILE_TABLES = ("user_profiles", "business_profiles")

ATTRIBUTE_FEATURES = (
    "price_range",
    "card_accepted",
    "takeout",
    "reservations",
    "delivery",
    "breakfast",
    "lunch",
    "dinner",
    "brunch",
    "wheelchair_accessible",
    "outdoor_seating",
    "has_tv",
)

USER_FEATURES = (
    "average_stars",
    "user_review_count",
    "useful",
    "fans",
    "compliment_note",
    "compliment_hot",
)
BUSINESS_FEATURES = (
    "business_stars",
    "business_review_count",
    "is_open",
    *ATTRIBUTE_FEATURES,
)

# Maps each cold-start scenario to the features that are missing in it.
COLD_START_MASKS = {
    "without_user": USER_FEATURES,
    "without_business": BUSINESS_FEATURES,
    "without_both": USER_FEATURES + BUSINESS_FEATURES,
}


class Profiles(NamedTuple):
    """The user and business profile tables, each with one row per id.

    Attributes:
        n_buckets: Positive if both tables are bucketed by their id. Joins then shuffle only the rows being enriched.
    """

    users: DataFrame
    businesses: DataFrame
    n_buckets: int = 0

    def in_buckets(
        self, directory: str | None = None, n_buckets: int | None = None
    ) -> Profiles:
        """Write and return a bucketed copy. Useful when profiles too large to broadcast are joined more than once.

        Args:
            directory: Output directory, with the same table names as a data directory. Defaults to a `new_scratch_path`.
            n_buckets: Number of buckets, and so of tasks in each join. Defaults to the session's shuffle partitions.
        """
        spark = self.users.sparkSession
        directory = directory or new_scratch_path(spark)
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        for df, name, key in zip(
            (self.users, self.businesses), PROFILE_TABLES, PAIR_KEY
        ):
            write_bucketed_table(df, f"{directory}/{name}.parquet", key, n_buckets)
        return self.from_buckets(spark, directory)

    @classmethod
    def from_buckets(cls, spark: SparkSession, directory: str) -> Profiles | None:
        """Read the profiles that `in_buckets` wrote to `directory`, or return None if they are not bucketed."""
        paths = [f"{directory}/{name}.parquet" for name in PROFILE_TABLES]
        n_buckets = min(read_bucket_count(spark, path) for path in paths)
        return (
            cls(*(read_bucketed_table(spark, path) for path in paths), n_buckets)
            if n_buckets
            else None
        )


class ProfileIndex(NamedTuple):
    """A copy of the profiles that lets each micro-batch read only the key ranges containing its ids."""

    users: HashRangeTable
    businesses: HashRangeTable

    @classmethod
    def of(cls, profiles: Profiles) -> ProfileIndex:
        return cls(
            *(
                HashRangeTable.write(df, [key])
                for df, key in zip((profiles.users, profiles.businesses), PAIR_KEY)
            )
        )

    def narrowed_to(self, batch: DataFrame) -> Profiles:
        """Return the profiles of the users and businesses in `batch`, or all profiles if it references many of them."""
        return Profiles(self.users.covering(batch), self.businesses.covering(batch))


def select_user_features(users: DataFrame) -> DataFrame:
    review_count = col("review_count").alias("user_review_count")
    return users.select(
        "user_id",
        "average_stars",
        review_count,
        "useful",
        "fans",
        "compliment_note",
        "compliment_hot",
    )


def extract_business_features(
    businesses: DataFrame, flag_mode: FlagMode = "value"
) -> DataFrame:
    """Select the nullable profile fields and derive the `ATTRIBUTE_FEATURES`, which are never null."""
    attribute_map = col("attributes")
    derived = {
        "price_range": attributes.price_range(attribute_map),
        **attributes.service_flags(attribute_map, flag_mode),
        **attributes.meal_flags(attribute_map),
    }
    return businesses.select(
        "business_id",
        col("stars").alias("business_stars"),
        col("review_count").alias("business_review_count"),
        "is_open",
        *(derived[name].alias(name) for name in ATTRIBUTE_FEATURES),
    )


def _join_profiles(
    df: DataFrame, profiles: Profiles, flag_mode: FlagMode, how: str
) -> DataFrame:
    users = select_user_features(profiles.users)
    businesses = extract_business_features(profiles.businesses, flag_mode)
    if not profiles.n_buckets:
        return df.join(users, "user_id", how).join(businesses, "business_id", how)
    # In one pass and without a shuffle, `freqItems` finds every id above this frequency, and at most 1 / support ids.
    support = min(max(1 / profiles.n_buckets, 0.0001), 0.01)
    salt = xxhash64(spark_partition_id(), *PAIR_KEY)
    for table, key, hot_keys in zip(
        (users, businesses), PAIR_KEY, df.freqItems(PAIR_KEY, support).first()
    ):
        df = join_bucketed_table(
            df, table, key, sorted(set(hot_keys) - {None}), salt, how
        )
    return df


def build_training_rows(
    ratings: DataFrame, profiles: Profiles, flag_mode: FlagMode = "value"
) -> DataFrame:
    """Return the ratings that have finite stars and both profiles, with all features. Duplicates are kept."""
    return _join_profiles(
        ratings.filter(is_finite("stars")).select(*PAIR_KEY, "stars"),
        profiles,
        flag_mode,
        "inner",
    )


def with_features(
    requests: DataFrame, profiles: Profiles, flag_mode: FlagMode = "value"
) -> DataFrame:
    """Add all features to every request. Features of an unknown user or business are null, not defaults."""
    return _join_profiles(requests, profiles, flag_mode, "left")


def with_profile_flags(df: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `has_user_profile` and `has_business_profile`."""
    df = with_membership_flag(df, profiles.users.select("user_id"), "has_user_profile")
    return with_membership_flag(
        df, profiles.businesses.select("business_id"), "has_business_profile"
    )


def feature_columns(names: Sequence[str] = MODEL_FEATURES) -> list[Column]:
    return [col(name).cast("double").alias(name) for name in names]


def known_value(name: str) -> Column:
    """Return a feature as a double, or null if it is missing or not finite."""
    return finite_or_null(col(name).cast("double"))


def mask_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Set the named features to null, ignoring any that are not columns of `df`."""
    return df.withColumns(
        {name: lit(None).cast("double") for name in df.columns if name in names}
    )


def compute_feature_means(
    df: DataFrame, names: Sequence[str] = MODEL_FEATURES
) -> dict[str, float]:
    """Compute the mean of each feature's finite values, or 0 if it has none."""
    means = df.agg(*(avg(known_value(name)).alias(name) for name in names)).first()
    return {name: means[name] or 0.0 for name in names}


def imputed_columns(fill_values: Mapping[str, float]) -> list[Column]:
    return [
        coalesce(known_value(name), lit(value)).alias(name)
        for name, value in fill_values.items()
    ]


def count_missing(names: Sequence[str] = MODEL_FEATURES) -> Column:
    return sum((known_value(name).isNull().cast("int") for name in names), lit(0))
