"""Iterative graph algorithms. Each iteration is materialized, so losing an executor costs at most one iteration."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from starcast.functions.numeric import at_nine_decimals
from starcast.operators.joins import join_aggregate
from starcast.operators.similarity import drop_self_links
from starcast.operators.sweeps import OTHER_SIDE, materialize_matrix, swept_matrix
from starcast.sources.schemas import PAIR_KEY
from starcast.storage.scratch import materialize, materialize_counted


def find_dense_core(
    cells: DataFrame, min_user_cells: int = 5, min_business_cells: int = 10
) -> DataFrame:
    """Return the largest set of cells in which every user and every business meets its minimum cell count.

    Users and businesses are pruned alternately, and their cells are subtracted from the other
    side's counts. Each iteration therefore shuffles only what it removes.
    """
    min_cells = {"user": min_user_cells, "business": min_business_cells}
    with swept_matrix(materialize_matrix(cells)) as matrix:
        remaining = {
            side: ids.select(
                side, f"{side}_cells", col(f"{side}_cells").alias("n_left")
            )
            for side, ids in matrix.ids.items()
        }
        for iteration, (side, other_side) in enumerate(cycle(OTHER_SIDE.items())):
            is_sparse = col("n_left") < min_cells[side]
            pruned, remaining[side] = remaining[side].filter(is_sparse), remaining[
                side
            ].filter(~is_sparse)
            if iteration > 0 and pruned.isEmpty():
                break
            counts = remaining[other_side].join(
                matrix.cells_with(side, pruned).groupBy(other_side).count(),
                other_side,
                "left",
            )
            n_remaining = col("n_left") - zeroifnull("count")
            remaining[other_side] = materialize(
                counts.withColumn("n_left", n_remaining).drop("count")
            )
    users, businesses = (
        matrix.ids[side].join(
            core_ids.select(side, col("n_left").alias(f"{side}_left")), side
        )
        for side, core_ids in remaining.items()
    )
    core = matrix.cells_with("user", users).join(materialize(businesses), "business")
    return core.select(
        *PAIR_KEY,
        "stars",
        *(col(f"{side}_left").alias(f"{side}_cells") for side in OTHER_SIDE),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given (`node`, `neighbour`) edges in both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the minimum of itself
    and its neighbours, ordered by hash. Each new hash seed eliminates a constant fraction of the nodes,
    even along a chain, and the edge count never grows. A seed is reused for three iterations,
    because a star of any size collapses in two. The label is one of the component's nodes.
    """
    mappings = []
    n_edges = None
    while n_edges != 0:
        seed = lit(len(mappings) // 3)
        sort_keys = [
            struct(xxhash64(seed, endpoint), col(endpoint).alias("id"))
            for endpoint in ("node", "neighbour")
        ]
        mapping = materialize(
            edges.groupBy("node").agg(F.min(least(*sort_keys))["id"].alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("node", "neighbour"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges, n_edges = materialize_counted(
            edges.filter(col("node") != col("neighbour")).distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        resolved = mapping.join(final_labels, "component", "left")
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def find_similarity_clusters(
    links: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Cluster businesses connected by strong links from `compute_similarity_links`, using the smallest id as the label."""
    strong_links = drop_self_links(links).filter(
        at_nine_decimals("similarity") >= min_similarity
    )
    edges = materialize(
        strong_links.select(
            col("business_id").alias("node"), col("neighbour_id").alias("neighbour")
        )
    )
    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    members = materialize(connected_components(edges).join(degrees, "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_aggregate(members, clusters, "component").select(
        col("node").alias("business_id"), "cluster_id", "cluster_size", "n_links"
    )
