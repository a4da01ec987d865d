"""Predict how users will rate businesses, with Spark.

The main entry points are `starcast.jobs.predict` for files, `starcast.models` for DataFrames and
`starcast.plans` for a folder of Parquet tables.
"""

from starcast.settings import HybridSettings, NeighbourSettings, TreeSettings

__all__ = ["HybridSettings", "NeighbourSettings", "TreeSettings"]
