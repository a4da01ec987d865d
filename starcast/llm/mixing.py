"""Sample a corpus to target mixture weights by allocating a token budget over a domain/language/source hierarchy.

Each node splits its budget among its children by weight. A child's allocation is capped at its available tokens,
and the shortfall is redistributed to its siblings; it moves up a level only when all siblings are exhausted. Each
leaf then repeats its documents in epochs, each with a seeded shuffle, and takes the prefix that fills its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    xxhash64,
)

from starcast.llm.inputs import deduplicate_by_id
from starcast.llm.tasks import materialize_step
from starcast.llm.words import WORD_PATTERN
from starcast.sources.literals import create_literal_table
from starcast.storage.scratch import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"

# Leaf budgets are computed on the driver and broadcast, so larger hierarchies are rejected.
MAX_LEAVES = 200_000

Leaf = tuple[str, ...]


@dataclass(frozen=True)
class Mixture:
    """Target composition of a training set.

    Attributes:
        source_domains: Mapping from source to domain. Unmapped sources are assigned to `UNKNOWN`.
        domain_weights, language_weights, source_weights: Weights relative to sibling nodes, keyed by name. Missing
            names default to 1, and a weight of 0 excludes the node from sampling.
        size: Token budget as a multiple of the corpus token count.
        total_tokens: Absolute token budget. Overrides `size`.
        max_epochs: Maximum number of times a document is sampled. An exhausted corpus leaves the result under budget.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    size: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        values = chain(
            (self.size, self.total_tokens or 0),
            *(level.values() for level in self.weights),
        )
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "max_epochs must be at least 1, and weights and sizes finite and not negative"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights


def allocate_leaf_budgets(
    tokens: Mapping[Leaf, int], mixture: Mixture
) -> dict[Leaf, int]:
    """Return integer token budgets per leaf, summing to the total budget or the available tokens if fewer."""

    def allocate_subtree(
        budget: int, capacities: Mapping[Leaf, int], level: int
    ) -> dict[Leaf, int]:
        if level == len(LEVELS):
            return dict.fromkeys(capacities, budget)
        children: dict[str, dict[Leaf, int]] = {}
        for leaf in sorted(capacities):
            children.setdefault(leaf[level], {})[leaf] = capacities[leaf]
        weights = [Fraction(mixture.weights[level].get(name, 1)) for name in children]
        allocations = _allocate_budget(
            budget, weights, [sum(child.values()) for child in children.values()]
        )
        return dict(
            chain(
                *(
                    allocate_subtree(*args, level + 1).items()
                    for args in zip(allocations, children.values())
                )
            )
        )

    eligible = [
        leaf
        for leaf in tokens
        if all(weights.get(name, 1) for weights, name in zip(mixture.weights, leaf))
    ]
    budget = (
        round(mixture.size * sum(tokens.values()))
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    return dict.fromkeys(tokens, 0) | allocate_subtree(
        budget, {leaf: tokens[leaf] * mixture.max_epochs for leaf in eligible}, 0
    )


def mix_documents(
    documents: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: leaf keys, `n_tokens`, 0-based `epoch`, `n_taken`, `leaf_budget`.

    `n_taken` sums exactly to each leaf's budget and is less than `n_tokens` only for the leaf's last document.

    A null language or source maps to `UNKNOWN`. Documents with no tokens, such as null or empty text, are dropped;
    a single long document may consume an entire budget. Ties in the sampling order are broken by ascending id, so
    the result is independent of partitioning. Ids are handled by `deduplicate_by_id`. Empty input gives empty output.

    Args:
        tokens: Token count expression for each document. Defaults to the word count of `text`.
    """
    spark = documents.sparkSession
    tokens = (
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )

    def sample_documents() -> DataFrame:
        level_cols = [
            coalesce(col(level).cast("string"), lit(UNKNOWN)).alias(level)
            for level in LEVELS[1:]
        ]
        token_counts = documents.select(
            col("doc_id").cast("long"),
            *level_cols,
            tokens.cast("long").alias("n_tokens"),
        )
        domains = create_literal_table(
            spark, list(mixture.source_domains.items()), "source STRING, domain STRING"
        )
        with_domain = token_counts.join(broadcast(domains), "source", "left").fillna(
            {"domain": UNKNOWN}
        )
        token_counts = deduplicate_by_id(materialize(with_domain))
        token_counts = token_counts.filter(col("n_tokens") > 0)

        leaf_stats = (
            token_counts.groupBy(*LEVELS)
            .agg(F.sum("n_tokens"), count("*"))
            .limit(MAX_LEAVES + 1)
            .collect()
        )
        if len(leaf_stats) > MAX_LEAVES:
            raise ValueError(
                f"the tree has more than {MAX_LEAVES} leaves; merge small sources first"
            )
        leaf_tokens = {tuple(leaf): n_tokens for *leaf, n_tokens, _ in leaf_stats}
        budgets = allocate_leaf_budgets(leaf_tokens, mixture)
        budget_rows = [
            (*leaf, budget, *divmod(budget, leaf_tokens[leaf]))
            for leaf, budget in budgets.items()
        ]
        schema = "domain STRING, lang STRING, source STRING, leaf_budget BIGINT, whole_epochs INT, rest BIGINT"
        with_budget = token_counts.join(
            broadcast(create_literal_table(spark, budget_rows, schema)), list(LEVELS)
        )

        epochs = explode(sequence(lit(0), col("whole_epochs") - 1))
        full_epochs = with_budget.filter(col("whole_epochs") > 0).withColumns(
            {"epoch": epochs, "n_taken": col("n_tokens")}
        )
        last_epoch = _sample_last_epoch(
            with_budget,
            mixture.seed,
            largest_leaf=max((n_rows for *_, n_rows in leaf_stats), default=0),
        )
        columns = ["doc_id", *LEVELS, "n_tokens", "epoch", "n_taken", "leaf_budget"]
        return full_epochs.select(columns).union(last_epoch.select(columns))

    return materialize_step(spark, sample_documents)


def _sample_last_epoch(documents: DataFrame, seed: int, largest_leaf: int) -> DataFrame:
    """Sample the final partial epoch, taking documents in hash order up to each leaf's remaining budget (`rest`).

    To avoid sorting a whole leaf in one task, the cumulative sum is computed in two stages: across hash-range
    slices, then within each slice. The slice count is roughly the square root of the largest leaf's row count.
    """
    slice_bits = max(1, largest_leaf.bit_length() // 2)
    sort_hash = xxhash64(lit(seed), "whole_epochs", "doc_id")
    hashed = documents.filter(col("rest") > 0).withColumns(
        {"draw": sort_hash, "slice": shiftright(sort_hash, 64 - slice_bits)}
    )

    def sum_preceding_tokens(partition_cols: Sequence[str], *order_cols: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col("n_tokens")

    slice_key = [*LEVELS, "slice"]
    slice_totals = hashed.groupBy(*slice_key, "rest").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    slice_budgets = slice_totals.select(
        *slice_key, (col("rest") - sum_preceding_tokens(LEVELS, "slice")).alias("room")
    )
    candidates = hashed.join(slice_budgets.filter(col("room") > 0), slice_key)
    n_taken = least(
        "n_tokens", col("room") - sum_preceding_tokens(slice_key, "draw", "doc_id")
    )
    return candidates.withColumns(
        {"epoch": col("whole_epochs"), "n_taken": n_taken}
    ).filter(col("n_taken") > 0)


def _allocate_budget(
    budget: int, weights: Sequence[Fraction], capacities: Sequence[int]
) -> list[int]:
    """Split a budget by weight, capped at capacity, redistributing shortfalls in ascending capacity/weight order."""
    allocations = [0] * len(weights)
    remaining_weight = sum(weights)
    for child in sorted(
        range(len(weights)), key=lambda child: capacities[child] / weights[child]
    ):
        allocations[child] = min(
            capacities[child], math.ceil(budget * weights[child] / remaining_weight)
        )
        budget -= allocations[child]
        remaining_weight -= weights[child]
    return allocations
