"""HyperLogLog sketches of each business's raters, which can be stored and merged incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from starcast.operators.matrix import filter_valid_ratings

# 2 ** 13 registers give a standard error of 1.2% in at most 8 kB. Low-cardinality sketches are much smaller.
_REGISTER_BITS = 13


def rater_sketches(ratings: DataFrame, source: str) -> DataFrame:
    """Build one rater sketch per business, with its exact row count and a `source` label."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)
    return (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(
            lit(source).alias("source"),
            count("*").alias("n_rows"),
            sketch.alias("raters"),
        )
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Merge `rater_sketches` outputs to estimate distinct raters per business. Users in several sketches count once."""
    return sketches.groupBy("business_id").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters"),
    )
