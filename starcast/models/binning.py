"""Feature binning for the tree learner. Bins depend only on the feature values of the full training set.

Missing values get a dedicated bin. For a feature with missing values, the split search considers several views that
differ only in where those values are placed (Twala, Jones and Hand, 2008): in the lowest bin, or in a separate bin
above the highest. This lets a split choose their direction, or separate them from all non-missing values. The first
view places them in the median's bin, and breaks the tie when the training data does not favor either direction.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, signum

from starcast.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Relative width of the log-scale histogram buckets: at most 2,303 buckets per feature per order of magnitude.
_RESOLUTION = 0.001


class SplitRule(NamedTuple):
    """A tree split. Values less than or equal to `threshold` go to the left child."""

    feature: str
    threshold: float
    missing_left: bool


@dataclass(frozen=True)
class Bins:
    """A mapping from feature values to the bin indices used by the tree learner.

    Attributes:
        edges: For each feature, the upper edges of its non-missing bins, excluding the last bin.
        missing_bins: For each feature, the bin assigned to missing values in each view.
    """

    edges: dict[str, list[float]]
    missing_bins: dict[str, list[int]]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_bins: int,
        all_have_gaps: bool = False,
    ) -> Bins:
        """Fit bins to `df`. Only features with missing values get multiple views, unless `all_have_gaps` is set."""
        value_counts = df.select(_cast_to_doubles(features)).mapInArrow(
            _value_counts, "feature_no INT, value DOUBLE, n BIGINT"
        )
        buckets = value_counts.groupBy(
            "feature_no", signum("value"), floor(log(F.abs("value")) / _RESOLUTION)
        )
        histograms = [Counter() for _ in features]
        for feature_idx, _, _, max_value, count in buckets.agg(
            F.max("value"), F.sum("n")
        ).collect():
            histograms[feature_idx][max_value] = count

        edges, missing_bins = {}, {}
        for name, histogram in zip(features, histograms):
            has_missing = histogram.pop(None, 0) > 0 or all_have_gaps
            edges[name] = equal_frequency_edges(histogram, max_bins)
            outer_bins = [0, len(edges[name]) + 1] if histogram and has_missing else []
            missing_bins[name] = list(
                dict.fromkeys(
                    [bisect_left(edges[name], _median(histogram)), *outer_bins]
                )
            )
        return cls(edges, missing_bins)

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature, including a final bin for missing values."""
        return [len(feature_edges) + 2 for feature_edges in self.edges.values()]

    def inputs(self) -> list[Column]:
        """Return the feature columns cast to double, as `numbered` expects."""
        return _cast_to_doubles(self.edges)

    def numbered(self, inputs: Sequence[pa.Array]) -> list[np.ndarray]:
        """Return the bin indices for each feature. A non-missing value's index is the number of edges below it."""
        columns = (column.to_numpy(zero_copy_only=False) for column in inputs)
        return [
            np.where(
                np.isfinite(values), np.searchsorted(edges, values), size - 1
            ).astype(np.min_scalar_type(size - 1))
            for values, edges, size in zip(
                columns, self.edges.values(), self.sizes, strict=True
            )
        ]

    def splits(self) -> list[tuple[int, int, bool]]:
        """Return all candidate splits in view order as (feature index, last left bin, whether missing goes left)."""
        splits = (
            (feature_idx, last_left_bin, missing_bin <= last_left_bin)
            for feature_idx, (name, edges) in enumerate(self.edges.items())
            for missing_bin in self.missing_bins[name]
            for last_left_bin in range(max(len(edges), missing_bin))
        )
        return list(dict.fromkeys(splits))

    def rule(
        self, feature_idx: int, last_left_bin: int, missing_left: bool
    ) -> SplitRule:
        """Convert a candidate from `splits` to a rule with a threshold in the feature's original units."""
        name = list(self.edges)[feature_idx]
        return SplitRule(
            name, [*self.edges[name], sys.float_info.max][last_left_bin], missing_left
        )


def unpack_bins(packed: pa.Array, dtype: np.dtype) -> dict[str, np.ndarray]:
    """Unpack binary records of the given structured dtype into one array of bin indices per feature."""
    packed = packed.cast(pa.binary(dtype.itemsize))
    records = np.frombuffer(
        packed.buffers()[1], dtype, len(packed), packed.offset * dtype.itemsize
    )
    return {name: records[name].copy() for name in dtype.names}


def _cast_to_doubles(features: Sequence[str]) -> list[Column]:
    return [col(name).cast("double") for name in features]


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-column value counts for each batch. Missing and non-finite values are counted as null."""
    for batch in batches:
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        values, counts = zip(
            *(np.unique(column, return_counts=True) for column in columns)
        )
        feature_indices = np.repeat(
            np.arange(len(values), dtype=np.int32), list(map(len, values))
        )
        values = np.concatenate(values)
        masked_values = pa.array(values, mask=~np.isfinite(values))
        yield pa.record_batch(
            {
                "feature_no": feature_indices,
                "value": masked_values,
                "n": np.concatenate(counts),
            }
        )


def equal_frequency_edges(counts: Mapping[float, int], max_bins: int) -> list[float]:
    """Compute bin edges: one bin per value if they fit, else close each bin at its share of the remaining rows."""
    edges = []
    rows_in_bin = 0
    remaining_rows = sum(counts.values())
    for idx, value in enumerate(sorted(counts)[:-1]):
        rows_in_bin += counts[value]
        remaining_bins = max_bins - len(edges)
        if (
            rows_in_bin * remaining_bins >= remaining_rows
            or len(counts) - idx <= remaining_bins
        ):
            edges.append(value)
            rows_in_bin, remaining_rows = 0, remaining_rows - rows_in_bin
    return edges


def _median(counts: Counter[float]) -> float:
    values = sorted(counts)
    return (
        values[
            bisect_left(list(accumulate(map(counts.get, values))), counts.total() / 2)
        ]
        if values
        else 0.0
    )
