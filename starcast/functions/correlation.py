"""Pearson correlation from sufficient statistics that can be aggregated in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when

from starcast.functions.numeric import clip, squared

MOMENTS = ("n_coraters", "sum_a", "sum_b", "sum_ab", "sum_aa", "sum_bb")

# Relative tolerance for treating a variance or covariance as zero. Sums of whole- and half-star ratings
# are exact, but other values leave floating-point error where the result is mathematically zero.
_EPSILON = 1e-12


def moment_terms(a: Column, b: Column) -> dict[str, Column]:
    """Return one co-rater's contribution to each of the `MOMENTS`, given their ratings `a` and `b`."""
    return dict(zip(MOMENTS, (lit(1), a, b, a * b, a * a, b * b)))


def moment_sums(a: Column, b: Column) -> list[Column]:
    """Return aggregate expressions for the `MOMENTS`. Expects one row per co-rater."""
    return [F.sum(term).alias(name) for name, term in moment_terms(a, b).items()]


def _scaled_variance(side: str) -> Column:
    return col("n_coraters") * col(f"sum_{side}{side}") - squared(f"sum_{side}")


def _scaled_covariance() -> Column:
    return col("n_coraters") * col("sum_ab") - col("sum_a") * col("sum_b")


def has_zero_variance() -> Column:
    """Check whether either business got the same rating from all co-raters. Requires the `MOMENTS` columns."""
    return (_scaled_variance("a") <= _EPSILON * squared("sum_a")) | (
        _scaled_variance("b") <= _EPSILON * squared("sum_b")
    )


def is_uncorrelated() -> Column:
    """Check whether the covariance is zero. Requires the `MOMENTS` columns."""
    return F.abs(_scaled_covariance()) <= _EPSILON * F.abs(col("sum_a") * col("sum_b"))


def pearson_correlation() -> Column:
    """Return the correlation, or null if it is undefined or zero. Requires the `MOMENTS` columns."""
    correlation = try_divide(
        _scaled_covariance(), sqrt(_scaled_variance("a") * _scaled_variance("b"))
    )
    return when(~has_zero_variance() & ~is_uncorrelated(), clip(correlation, -1.0, 1.0))


def amplify(similarity: Column) -> Column:
    """Apply case amplification by cubing, which preserves the sign and shrinks weak similarities the most."""
    return similarity * similarity * similarity
