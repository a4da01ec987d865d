"""Gradient-boosted regression trees, grown level-wise from histograms aggregated across partitions.

The binned rows and their residuals are cached on the executors in columnar blocks. Each tree level takes one pass over
the data, and only the sums per node and bin are collected to the driver. Three optimisations reduce the cost (the first
two follow Ke et al., 2017):

- Histogram subtraction: only the lower-weight child of a split is aggregated. Its sibling is the parent minus that child.
- Feature bundling: features with few bins are encoded in one column and aggregated together.
- The next tree's root histogram is derived from the previous tree's leaves, so it needs no pass.

The pass that computes a tree's leaf weight histograms also speculatively computes the next tree's first level, using
the predicted root split. On a misprediction that level is recomputed, so speculation never affects the trees.

Histograms are complex arrays: the real part sums weight times residual, and the imaginary part sums the weight.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import count, islice
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from starcast.functions.workers import promptly
from starcast.models.binning import Bins
from starcast.session import pickle_module_by_value
from starcast.storage.filesystem import TemporaryFolder
from starcast.storage.scratch import get_checkpoint_folder

pickle_module_by_value(__name__)

# Update interval for the cached residuals. Between updates, each pass applies the pending trees to the rows it aggregates.
_TREES_PER_UPDATE = 5
# Interval for writing residuals to the shared checkpoint folder, which bounds recomputation after an executor is lost.
_TREES_PER_CHECKPOINT = 75

_BATCHES_PER_BLOCK = 13
_HISTOGRAMS_AT_ONCE = 64

# Relative tolerance for rounding error, used to compare means (scaled by the label magnitude) and split gains.
_NOISE = 1e-10


class Split(NamedTuple):
    feature_no: int
    last_left_bin: int
    missing_left: bool


class Tree(NamedTuple):
    """A regression tree where node 1 is the root and node k has children 2k and 2k + 1. Parents precede their children.

    Attributes:
        values: The tree's mean contribution to the predictions of the training rows that reach each node.
    """

    splits: dict[int, Split]
    values: dict[int, float]
    weights: dict[int, float]


class _FeatureLayout:
    """Bundles features into shared columns using mixed-radix encoding."""

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes, self.groups = sizes, []
        for feature_idx in sorted(range(len(sizes)), key=sizes.__getitem__):
            if (
                not self.groups
                or math.prod(sizes[idx] for idx in self.groups[-1]) * sizes[feature_idx]
                > 256
            ):
                self.groups.append([])
            self.groups[-1].append(feature_idx)
        self.shapes = [[sizes[idx] for idx in group] for group in self.groups]
        self.widths = [math.prod(shape) for shape in self.shapes]

    def columns(self, binned: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [
            np.ravel_multi_index([binned[idx] for idx in group], shape).astype(
                np.min_scalar_type(width - 1)
            )
            for group, shape, width in zip(self.groups, self.shapes, self.widths)
        ]

    def features(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        binned = [None] * len(self.sizes)
        for group, column in zip(self.groups, columns):
            for idx in group[:0:-1]:
                quotient = column // self.sizes[idx]
                binned[idx], column = column - quotient * self.sizes[idx], quotient
            binned[group[0]] = column
        return binned

    def by_feature(self, histograms: np.ndarray) -> np.ndarray:
        """Marginalise the joint histograms of bundled columns into per-feature histograms."""
        marginals = [None] * len(self.sizes)
        for group, joint in zip(
            self.groups, np.hsplit(histograms, np.cumsum(self.widths)[:-1])
        ):
            for idx in group:
                joint = joint.reshape(len(histograms), self.sizes[idx], -1)
                marginals[idx], joint = joint.sum(2), joint.sum(1)
        return np.hstack(marginals)


def _goes_left(
    split: Split, binned: Sequence[np.ndarray], sizes: Sequence[int]
) -> np.ndarray:
    feature_idx, last_left_bin, missing_left = split
    left_mask = binned[feature_idx] <= last_left_bin
    if missing_left:
        left_mask |= binned[feature_idx] == sizes[feature_idx] - 1
    return left_mask


def _leaf_masks(
    splits: dict[int, Split], binned: Sequence[np.ndarray], sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows that reach each leaf."""
    masks = {1: np.ones(len(binned[0]), bool)}
    for node, split in splits.items():
        left_mask = _goes_left(split, binned, sizes)
        node_mask = masks.pop(node)
        left_mask &= node_mask
        node_mask ^= left_mask
        masks[2 * node], masks[2 * node + 1] = left_mask, node_mask
    return masks


def _assign_leaf_indices(
    tree: Tree,
    node: int,
    binned: Sequence[np.ndarray],
    sizes: Sequence[int],
    leaf_values: list[float],
) -> np.ndarray | int:
    """Append the subtree's leaf values to `leaf_values`, right to left, and return each row's index into that list."""
    if node not in tree.splits:
        leaf_values.append(tree.values[node])
        return len(leaf_values) - 1
    right, left = (
        _assign_leaf_indices(tree, child, binned, sizes, leaf_values)
        for child in (2 * node + 1, 2 * node)
    )
    leaf_indices = _goes_left(tree.splits[node], binned, sizes).view(np.uint8)
    if len(leaf_values) > 256:
        leaf_indices = leaf_indices.astype(np.uint32)
    if isinstance(right, int):
        leaf_indices *= left - right
        return np.add(leaf_indices, right, out=leaf_indices)
    leaf_indices *= left
    return np.maximum(leaf_indices, right, out=leaf_indices)


def tree_scores(
    tree: Tree, binned: Sequence[np.ndarray], sizes: Sequence[int]
) -> np.ndarray:
    """Return the tree's contribution to the prediction of each binned row. `sizes` comes from `Bins.sizes`."""
    leaf_values = []
    leaf_indices = _assign_leaf_indices(tree, 1, binned, sizes, leaf_values)
    return (
        np.array(leaf_values).take(leaf_indices)
        if tree.splits
        else np.full(len(binned[0]), leaf_values[0])
    )


def pack_examples(examples: DataFrame, bins: Bins) -> DataFrame:
    """Bin the features and serialise them with `stars` and `weight` into one compact `batch` value per Arrow batch."""
    layout = _FeatureLayout(bins.sizes)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, stars, weights = batch.columns
            weights = weights.to_numpy()
            downcasts = weights.clip(0, 255).astype(np.uint8), weights.astype(
                np.float32
            )
            weights = next(
                (
                    downcast
                    for downcast in downcasts
                    if np.array_equal(downcast, weights)
                ),
                weights,
            )
            payload = layout.columns(bins.numbered(features)), stars.to_numpy(), weights
            yield pa.record_batch({"batch": [pickle.dumps(payload)]})

    return examples.select(
        *bins.inputs(), examples.stars.cast("double"), "weight"
    ).mapInArrow(pack_batches, "batch BINARY")


def _iter_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
    batches = (pickle.loads(batch) for (batch,) in rows)
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        columns, stars, weights = zip(*chunk)
        yield [np.concatenate(parts) for parts in zip(*columns)], np.concatenate(
            stars
        ), np.concatenate(weights)


def _update_residuals(
    layout: _FeatureLayout, trees: Sequence[Tree], block: tuple
) -> tuple:
    columns, residuals, weights = block
    binned = layout.features(columns) if trees else None
    for tree in trees:
        residuals = residuals - tree_scores(tree, binned, layout.sizes)
    return columns, residuals, weights


class _HistogramRequest(NamedTuple):
    """A request for the histograms of `nodes` under `splits`. `weights_only` computes just the imaginary part."""

    splits: dict[int, Split]
    nodes: Sequence[int]
    weights_only: bool = False


def _partition_histograms(
    layout: _FeatureLayout,
    newer: Sequence[tuple],
    questions: Sequence[tuple],
    blocks: Iterable[tuple],
) -> Iterator[np.ndarray]:
    trees = [Tree(*tree, {}) for tree in newer]
    stride = max(layout.widths)
    sums = [
        np.zeros(
            (len(layout.widths), len(nodes) * stride),
            float if weights_only else complex,
        )
        for _, nodes, weights_only in questions
    ]
    for columns, residuals, weights in promptly(blocks):
        binned = layout.features(columns)
        for (splits, nodes, weights_only), totals in zip(questions, sums):
            masks = _leaf_masks(splits, binned, layout.sizes)
            node_rows = [np.flatnonzero(masks[node]) for node in nodes]
            rows, offsets = np.concatenate(node_rows), np.repeat(
                np.arange(len(nodes)) * stride, list(map(len, node_rows))
            )
            node_columns = [column.take(rows) for column in columns]
            terms = weights.take(rows).astype(totals.dtype)
            if not weights_only:
                terms.imag = terms.real
                terms.real *= _update_residuals(
                    layout, trees, (node_columns, residuals.take(rows), None)
                )[1]
            for total, column in zip(totals, node_columns):
                np.add.at(total, offsets + column, terms)
    histograms = []
    for (_, nodes, weights_only), totals in zip(questions, sums):
        by_column = [
            total.reshape(len(nodes), stride)[:, :width]
            for total, width in zip(totals, layout.widths)
        ]
        histograms.append(
            layout.by_feature(np.hstack(by_column)) * (1j if weights_only else 1)
        )
    yield np.vstack(histograms)


def _histograms(
    blocks: RDD,
    summing: bytes,
    newer: Sequence[Tree],
    questions: Sequence[_HistogramRequest],
) -> np.ndarray:
    """Compute a histogram for every requested node in one pass, after applying the `newer` trees to the residuals.

    Args:
        summing: Pickled `_partition_histograms` with its layout. Code is slow to pickle, so a pass adds only built-in types.
    """

    def to_plain_tuples(node_splits: dict[int, Split]) -> dict[int, tuple]:
        return {node: tuple(split) for node, split in node_splits.items()}

    trees = [(to_plain_tuples(tree.splits), tree.values) for tree in newer]
    args = trees, [(to_plain_tuples(splits), *rest) for splits, *rest in questions]
    partial_histograms = blocks.mapPartitions(
        lambda partition: pickle.loads(summing)(*args, partition)
    )
    can_collect = blocks.getNumPartitions() <= _HISTOGRAMS_AT_ONCE
    return (
        sum(partial_histograms.collect())
        if can_collect
        else partial_histograms.treeReduce(add)
    )


class _SplitSearch:
    """Finds the split that minimises a node's squared error. Ties are broken by the order of `Bins.splits`."""

    def __init__(self, bins: Bins, min_weight: float, min_difference: float) -> None:
        self._candidates = [Split(*candidate) for candidate in bins.splits()]
        self._min_weight = min_weight
        self._min_difference = min_difference
        features, last_left_bins, missing_left = (
            np.array(self._candidates, int).reshape(-1, 3).T
        )
        offsets = np.cumsum([0, *bins.sizes])
        self._spans = list(zip(offsets, offsets[1:]))
        self._places = missing_left * offsets[-1] + offsets[features] + last_left_bins

    def best(self, histograms: np.ndarray) -> list[tuple[Split, bool] | None]:
        """Return each node's best split and whether its right child has less weight, or None if no split qualifies."""
        if not self._candidates:
            return [None] * len(histograms)
        cumulative = np.empty((len(histograms), 2, histograms.shape[1]), complex)
        for start, end in self._spans:
            cumulative[:, 0, start:end] = histograms[:, start:end].cumsum(1)
            cumulative[:, 1, start:end] = (
                cumulative[:, 0, start:end] + histograms[:, end - 1 : end]
            )
        left = cumulative.reshape(len(histograms), -1).take(self._places, axis=1)
        right = cumulative[:, 0, -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diffs = np.abs(left.real / left.imag - right.real / right.imag)
            is_valid = (np.minimum(left.imag, right.imag) >= self._min_weight) & (
                mean_diffs > self._min_difference
            )
            gains = np.where(is_valid, left.imag * right.imag * mean_diffs**2, 0.0)
        best_indices = (gains >= gains.max(1, keepdims=True) * (1 - _NOISE)).argmax(1)
        return [
            (
                (
                    self._candidates[idx],
                    bool(right[row, idx].imag < left[row, idx].imag),
                )
                if is_valid[row, idx]
                else None
            )
            for row, idx in enumerate(best_indices)
        ]

    def left_of(
        self, histogram: np.ndarray, split: Split
    ) -> tuple[complex, np.ndarray]:
        """Return the left child's exact total and its estimated per-bin weights, assuming independent features."""
        start, end = self._spans[split.feature_no]
        goes_left = np.arange(end - start) <= split.last_left_bin
        goes_left[-1] = split.missing_left
        left_histogram = histogram[start:end] * goes_left
        weights = histogram.imag * (
            left_histogram.imag.sum() / histogram[start:end].imag.sum()
        )
        weights[start:end] = left_histogram.imag
        return complex(left_histogram.sum()), weights


def _add_level_histograms(
    histograms: dict[int, np.ndarray],
    nodes: Sequence[int],
    computed: Iterable[np.ndarray],
) -> None:
    """Store the histograms of `nodes`, and derive each sibling's by subtracting from the parent."""
    for node, histogram in zip(nodes, computed):
        histograms[node], histograms[node ^ 1] = (
            histogram,
            histograms[node // 2] - histogram,
        )


def _grow_tree(
    root: np.ndarray,
    depth: int,
    search: _SplitSearch,
    get_histograms: Callable[[_HistogramRequest], np.ndarray],
) -> tuple[dict[int, Split], dict[int, np.ndarray], list[int]]:
    """Grow one tree. Return its splits, its histograms above `depth`, and the lower-weight leaf of each pair at `depth`."""
    splits, histograms, level_nodes = {}, {1: root}, [1]
    for level in count(1):
        smaller_children = []
        for node, best in zip(
            level_nodes,
            search.best(np.array([histograms[node] for node in level_nodes])),
        ):
            if best:
                splits[node], right_is_smaller = best
                smaller_children.append(2 * node + right_is_smaller)
        if not smaller_children or level == depth:
            return splits, histograms, smaller_children
        _add_level_histograms(
            histograms,
            smaller_children,
            get_histograms(_HistogramRequest(splits, smaller_children)),
        )
        level_nodes = sorted(
            child for node in smaller_children for child in (node, node ^ 1)
        )


def _next_root_histogram(
    histograms: dict[int, np.ndarray], leaf_values: dict[int, float]
) -> np.ndarray:
    return histograms[1] - sum(
        value * histograms[leaf].imag for leaf, value in leaf_values.items()
    )


def _first_level(root: np.ndarray, search: _SplitSearch) -> list[_HistogramRequest]:
    """Return the first-level histogram request for this root, or an empty list if it has no valid split."""
    return [
        _HistogramRequest({1: best[0]}, [2 + best[1]])
        for best in search.best(root[None])
        if best
    ]


def fit_boosted_trees(
    packed: DataFrame,
    bins: Bins,
    depth: int,
    learning_rate: float,
    min_leaf_share: float,
    min_row_weight: float,
) -> Iterator[Tree]:
    """Yield trees fitted to the output of `pack_examples` until the iterator is closed.

    The first tree fits the stars without shrinkage. Each later tree fits the residuals, scaled by `learning_rate`.
    """
    spark = packed.sparkSession
    layout = _FeatureLayout(bins.sizes)
    pickled_aggregator = cloudpickle.dumps(partial(_partition_histograms, layout))
    cached_rdds = []
    pending_trees = []
    speculative_requests, speculative_histograms = [], None

    def persist_blocks(blocks: RDD, checkpoint_stack: ExitStack | None) -> None:
        if checkpoint_stack:
            with checkpoint_stack.pop_all():
                path = f"{checkpoint_stack.enter_context(TemporaryFolder(spark, get_checkpoint_folder(spark))).path}/blocks"
                blocks.saveAsPickleFile(path, batchSize=1)
            blocks = spark.sparkContext.pickleFile(path, 1).coalesce(
                blocks.getNumPartitions()
            )
        cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def unpersist_oldest(n_retained: int) -> None:
        while len(cached_rdds) > n_retained:
            cached_rdds.pop(0).unpersist()

    def compute_histograms(*questions: _HistogramRequest) -> np.ndarray:
        histograms = _histograms(
            cached_rdds[-1], pickled_aggregator, pending_trees, questions
        )
        unpersist_oldest(1)
        return histograms

    def get_histograms(request: _HistogramRequest) -> np.ndarray:
        return (
            speculative_histograms
            if request in speculative_requests
            else compute_histograms(request)
        )

    with ExitStack() as cleanup_stack, ExitStack() as checkpoint_stack:
        cleanup_stack.callback(unpersist_oldest, 0)
        persist_blocks(packed.rdd.mapPartitions(_iter_blocks), checkpoint_stack)
        [root], first_feature = compute_histograms(_HistogramRequest({}, [1])), slice(
            bins.sizes[0]
        )
        total_weight = root[first_feature].imag.sum()
        label_scale = np.abs(root.real).sum() / (total_weight * len(bins.sizes))
        search = _SplitSearch(
            bins,
            max(min_leaf_share * total_weight, min_row_weight / 2),
            _NOISE * label_scale,
        )
        for iteration in count(1):
            splits, histograms, smaller_leaves = _grow_tree(
                root, depth, search, get_histograms
            )
            totals = {
                node: complex(histograms[node][first_feature].sum())
                for node in sorted(histograms)
            }
            estimated = dict(histograms)
            for parent in (leaf // 2 for leaf in smaller_leaves):
                left_total, left_weights = search.left_of(
                    histograms[parent], splits[parent]
                )
                totals[2 * parent], totals[2 * parent + 1] = (
                    left_total,
                    totals[parent] - left_total,
                )
                _add_level_histograms(estimated, [2 * parent], [1j * left_weights])
            shrinkage = 1.0 if iteration == 1 else learning_rate
            values = {
                node: shrinkage * total.real / total.imag
                for node, total in totals.items()
            }
            yield Tree(
                splits, values, {node: total.imag for node, total in totals.items()}
            )

            leaf_values = {
                node: value for node, value in values.items() if node not in splits
            }
            pending_trees.append(Tree(splits, leaf_values, {}))
            if (should_checkpoint := iteration % _TREES_PER_CHECKPOINT == 0) or len(
                pending_trees
            ) == _TREES_PER_UPDATE:
                updated = (
                    cached_rdds[-1]
                    .mapPartitions(promptly)
                    .map(partial(_update_residuals, layout, tuple(pending_trees)))
                )
                persist_blocks(updated, checkpoint_stack if should_checkpoint else None)
                pending_trees.clear()

            speculative_requests = (
                _first_level(_next_root_histogram(estimated, leaf_values), search)
                if smaller_leaves and depth > 1
                else []
            )
            if smaller_leaves:
                computed = compute_histograms(
                    _HistogramRequest(splits, smaller_leaves, weights_only=True),
                    *speculative_requests,
                )
                _add_level_histograms(histograms, smaller_leaves, computed)
                speculative_histograms = computed[len(smaller_leaves) :]
            root = _next_root_histogram(histograms, leaf_values)
