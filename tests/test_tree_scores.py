"""Test single-tree scoring of binned rows against a reference root-to-leaf traversal."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from starcast.models.boosting import Split, Tree, tree_scores

SIZES = [3, 40, 257]


def random_tree(depth: int, split_probability: float) -> Tree:
    rng, splits, values = random.Random(depth), {}, {}
    for node in range(1, 2 << depth):
        if node == 1 or node // 2 in splits:
            values[node] = rng.random()
            if node < 1 << depth and (node == 1 or rng.random() < split_probability):
                feature_index = rng.randrange(len(SIZES))
                splits[node] = Split(
                    feature_index,
                    rng.randrange(SIZES[feature_index] - 1),
                    rng.random() < 0.5,
                )
    return Tree(splits, values, {})


def random_rows(n_rows: int) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    return [
        rng.integers(n_bins, size=n_rows).astype(np.min_scalar_type(n_bins - 1))
        for n_bins in SIZES
    ]


def traverse_tree(tree: Tree, row: tuple) -> float:
    node = 1
    while split := tree.splits.get(node):
        bin_index = row[split.feature_no]
        is_missing = bin_index == SIZES[split.feature_no] - 1
        node = 2 * node + (
            not (split.missing_left if is_missing else bin_index <= split.last_left_bin)
        )
    return tree.values[node]


@pytest.mark.parametrize(
    ("depth", "share_split"), [(0, 1), (1, 1), (5, 0.7), (8, 1), (10, 1), (12, 0.85)]
)
def test_tree_scores_match_reference_traversal(depth, share_split):
    tree = random_tree(depth, share_split)
    binned_features = random_rows(2000)
    assert tree_scores(tree, binned_features, SIZES).tolist() == [
        traverse_tree(tree, row) for row in zip(*binned_features)
    ]


def test_memory_per_row_does_not_grow_with_leaf_count():
    tree = random_tree(7, 1)
    binned_features = random_rows(50_000)
    tracemalloc.start()
    try:
        tree_scores(tree, binned_features, SIZES)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 50_000 < 32
