"""A small causal self-attention language model in NumPy.

The model has one attention layer with a learned relative position bias and a residual connection. It predicts the
next token with a hierarchical softmax (Morin and Bengio, 2005): a token's probability is a product of binary decisions
along its Huffman tree path, so it is exactly normalised and costs about ten dot products instead of one per token id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import (
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_starts,
)

# Logits are converted to bits because `exp2` and `log2` take half the time of `exp` and `log`.
_BITS_PER_NAT = math.log2(math.e)

# Clipping logits to this magnitude prevents overflow without an extra pass to find each row's maximum.
_MAX_BITS = 30 * _BITS_PER_NAT

# Batch sizes chosen so that each step's arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 121
_TREE_DESCENT_BATCH_SIZE = 100_000
_GATHER_BATCH_SIZE = 4_096

# Number of same-key rows in each partial sum of `_sum_by_key`.
_SUM_GROUP_SIZE = 8


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions.

    Attributes:
        width: Embedding dimension.
        context: Context length in tokens.
        stride: Step between scoring windows. Each window scores this many tokens and uses the rest as context.
    """

    width: int = 16
    context: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.stride <= self.context:
            raise ValueError("expected width >= 1 and 1 <= stride <= context")


class HuffmanTree(NamedTuple):
    """A Huffman tree over the token ids. Internal node n has branches 2n and 2n + 1.

    Attributes:
        branches: Concatenated leaf-to-root paths. The path of token i is `branches[bounds[i]:bounds[i + 1]]`.
        log_odds: Log odds of each internal node's first branch versus its second, based on token counts.
    """

    branches: np.ndarray
    bounds: np.ndarray
    depths: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> HuffmanTree:
        """Build the tree from token counts with add-one smoothing. Requires at least two token ids."""
        vocab_size = len(counts)
        parent_branch = np.full(2 * vocab_size - 1, -1)
        odds = np.empty(vocab_size - 1, np.float32)
        heap = sorted((count + 1, leaf) for leaf, count in enumerate(counts.tolist()))
        for node in range(vocab_size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parent_branch[left], parent_branch[right], odds[node] = (
                2 * node,
                2 * node + 1,
                left_count / right_count,
            )
            heapq.heappush(heap, (left_count + right_count, vocab_size + node))

        levels = [parent_branch[:vocab_size]]
        while levels[-1].max() >= 0:
            levels.append(
                np.where(
                    levels[-1] >= 0, parent_branch[vocab_size + levels[-1] // 2], -1
                )
            )
        paths = np.stack(levels, axis=1)
        depths = np.count_nonzero(paths >= 0, axis=1)
        return cls(
            paths[paths >= 0],
            sizes_to_offsets(depths),
            depths.astype(np.uint8),
            np.log(odds),
        )


class Weights(NamedTuple):
    """Model weights, as views into one flat parameter vector.

    With a single head, the query and key projections only appear as a product, so they are fused into `query_key`.
    Each row of `forks` holds the weight vector of an internal tree node, followed by its bias.
    """

    embeddings: np.ndarray
    forks: np.ndarray
    query_key: np.ndarray
    value: np.ndarray
    distance_biases: np.ndarray

    @staticmethod
    def shapes(vocab_size: int, shape: ModelShape) -> list[tuple[int, ...]]:
        width = shape.width
        return [
            (vocab_size, width),
            (vocab_size - 1, width + 1),
            (width, width),
            (width, width),
            (shape.context,),
        ]

    @classmethod
    def over(cls, flat: np.ndarray, vocab_size: int, shape: ModelShape) -> Weights:
        shapes = cls.shapes(vocab_size, shape)
        parts = np.split(flat, np.cumsum([np.prod(dims) for dims in shapes])[:-1])
        return cls(*(part.reshape(dims) for part, dims in zip(parts, shapes)))


class _ForwardCache(NamedTuple):
    """Forward-pass activations for a batch of windows, saved for the backward pass.

    Attributes:
        queries: This batch's slice of the queries across all windows.
        inputs: Input embeddings, indexed by window and position.
        attention: Attention weights, with a row per key position and a column per query. NumPy is fast on long rows.
    """

    queries: slice
    inputs: np.ndarray
    attention: np.ndarray


class _TargetBlocks(NamedTuple):
    """Targets grouped into blocks by token id. A block shares one tree path, so its logits take a single matmul.

    Attributes:
        rows: Each target's row index in the concatenated blocks.
        sources: Each row's target index, or the number of targets for padding rows.
        branches: The concatenated tree paths of all blocks.
        stacks: One (block count, row slice, branch slice) tuple per tree depth.
    """

    rows: np.ndarray
    sources: np.ndarray
    branches: np.ndarray
    stacks: list[tuple[int, slice, slice]]

    @classmethod
    def of(cls, tree: HuffmanTree, targets: np.ndarray) -> _TargetBlocks:
        """Group targets into blocks, each sized to roughly the expected count of a token at its depth."""
        order = _stable_argsort(targets)
        starts = run_starts(targets.take(order))
        depth_order = np.argsort(tree.depths[targets[order[starts]]], kind="stable")
        starts, counts = (
            starts[depth_order],
            np.diff(starts, append=len(targets))[depth_order],
        )
        unique_ids = targets[order[starts]]
        depths = tree.depths[unique_ids].astype(np.int64)
        block_sizes = np.clip((3 * len(targets) >> depths + 1) + 2, 2, 128)
        n_blocks = -(-counts // block_sizes)
        block_offsets, row_offsets, branch_offsets = (
            sizes_to_offsets(n_blocks * n) for n in (1, block_sizes, depths)
        )

        rows = np.empty_like(order)
        sources = np.full(row_offsets[-1], len(targets))
        target_idx = order.take(concat_ranges(starts, counts))
        row_idx = concat_ranges(row_offsets[:-1], counts)
        rows[target_idx], sources[row_idx] = row_idx, target_idx
        branches = tree.branches.take(
            concat_ranges(
                tree.bounds[unique_ids].repeat(n_blocks), depths.repeat(n_blocks)
            )
        )
        splits = np.append(run_starts(depths), len(depths))
        slices = (
            [slice(*pair) for pair in pairwise(offsets[splits].tolist())]
            for offsets in (row_offsets, branch_offsets)
        )
        return cls(
            rows,
            sources,
            branches,
            list(zip(np.diff(block_offsets[splits]).tolist(), *slices)),
        )

    def operands(
        self, states: np.ndarray, vectors: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each depth's row and branch slices, with its per-block `states` and `vectors` (indexed by `keys`)."""
        for n_blocks, rows, branches in self.stacks:
            block_states = states.take(self.sources[rows].reshape(n_blocks, -1), axis=0)
            yield rows, branches, block_states, vectors.take(
                keys[branches].reshape(n_blocks, -1), axis=0
            )


@dataclass(frozen=True)
class AttentionModel:
    """Causal attention model. The largest id is the EOS token, which ends every text and also left-pads it."""

    shape: ModelShape
    tree: HuffmanTree
    flat: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, shape: ModelShape, seed: int
    ) -> AttentionModel:
        """Initialise a model that predicts the add-one smoothed unigram distribution of `counts` in any context."""
        n_params = sum(np.prod(dims) for dims in Weights.shapes(len(counts), shape))
        model = cls(shape, HuffmanTree.of(counts), np.zeros(n_params, np.float32))
        weights = model.weights
        rng = np.random.default_rng(seed)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        weights.value[:] = rng.normal(
            0, 0.5 / np.sqrt(shape.width), weights.value.shape
        )
        weights.forks[:, -1] = model.tree.log_odds
        weights.distance_biases[1:2] = 2.0
        return model

    @property
    def end_id(self) -> int:
        return len(self.tree.depths) - 1

    @property
    def weights(self) -> Weights:
        return Weights.over(self.flat, self.end_id + 1, self.shape)

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows with step `stride`, so that each token is a target exactly once.

        Returns the windows, each window's text index, and a mask of the non-padding targets. A window holds
        `context` input tokens plus one more; its last `stride` tokens are the targets.
        """
        sizes = np.diff(offsets)
        n_windows = -(-sizes // stride)
        left_pad = self.shape.context + 1 - stride
        starts = sizes_to_offsets(left_pad + n_windows * stride)
        padded = np.full(starts[-1], self.end_id, ids.dtype)
        for dst_start, src_start, size in zip(
            (starts + left_pad).tolist(), offsets.tolist(), sizes.tolist()
        ):
            padded[dst_start : dst_start + size] = ids[src_start : src_start + size]
        text_idx = parent_row_indices(n_windows)
        positions = concat_ranges(0, n_windows) * stride
        windows = np.lib.stride_tricks.sliding_window_view(padded, left_pad + stride)[
            starts[text_idx] + positions
        ]
        return (
            windows,
            text_idx,
            np.arange(stride) < (sizes[text_idx] - positions)[:, None],
        )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its window."""
        stride, weights = self.shape.stride, self.weights
        windows, _, target_mask = self.windows(ids, offsets, stride)
        neg_branch_weights = np.hstack((-weights.forks, weights.forks)).reshape(
            -1, self.shape.width + 1
        )
        neg_branch_weights *= _BITS_PER_NAT

        batch_losses = []
        for batch in np.array_split(
            windows,
            min(len(windows), len(windows) * stride // _TREE_DESCENT_BATCH_SIZE + 1),
        ):
            states = self._attend(weights, batch[:, :-1], stride)
            blocks = _TargetBlocks.of(self.tree, batch[:, -stride:].ravel())
            loss_bits = np.empty(len(blocks.sources), states.dtype)
            for rows, _, block_states, vectors in blocks.operands(
                states, neg_branch_weights, blocks.branches
            ):
                odds = _clipped_exp2_inplace(
                    _matmul_and_concat(vectors.mT.copy().mT, block_states.mT)
                )
                odds += 1
                np.log2(odds, out=odds).sum(axis=0, out=loss_bits[rows])
            batch_losses.append(loss_bits.take(blocks.rows))
        return np.divide(
            np.concatenate(batch_losses)[target_mask.ravel()],
            -_BITS_PER_NAT,
            dtype=float,
        )

    def gradients(self, windows: np.ndarray, target_mask: np.ndarray) -> list[tuple]:
        """Return the sparse log-likelihood gradient as a (row indices, values) pair for each field of `Weights`.

        Every position set in `target_mask` is a target and contributes all the decisions on its tree path.
        """
        weights = self.weights
        context = self.shape.context
        width = self.shape.width
        input_ids = windows[:, :-1]
        padding_idx = np.flatnonzero(~target_mask)
        caches = []
        states = self._attend(weights, input_ids, context, caches)
        states[padding_idx] = 0
        d_states, d_nodes = self._descend(weights, states, windows[:, 1:].ravel())
        d_states[padding_idx] = 0

        # Each input is used as a query, a value and a key; `d_qvk` concatenates the three gradients in that order.
        projections = np.ascontiguousarray(
            np.vstack((weights.query_key.T, weights.value.T, weights.query_key))
        )
        value = np.asfortranarray(weights.value)
        d_projections = np.zeros((width, 2 * width), states.dtype)
        d_logits = np.zeros((context, context))
        for query_slice, embedded, attention in caches:
            d_batch_states = d_states[query_slice]
            n_windows = len(embedded)
            d_scores = _matmul_and_concat(
                embedded, _view_as_stack(value @ d_batch_states.T, n_windows)
            )
            d_scores -= np.einsum("kq,kq->q", d_scores, attention)
            d_scores *= attention
            d_logits += np.ones(n_windows, states.dtype) @ d_scores.reshape(
                context, n_windows, context
            )
            d_scores = _view_as_stack(d_scores, n_windows)
            d_qvk = np.empty((n_windows, context, 3, width), states.dtype)
            np.matmul(d_scores.mT, embedded, out=d_qvk[:, :, 0])
            np.matmul(
                _view_as_stack(attention, n_windows),
                d_batch_states.reshape(embedded.shape),
                out=d_qvk[:, :, 1],
            )
            np.matmul(d_scores, embedded, out=d_qvk[:, :, 2])
            d_qvk = d_qvk.reshape(-1, 3 * width)
            d_projections += embedded.reshape(-1, width).T @ d_qvk[:, : 2 * width]
            d_batch_states += d_qvk @ projections
        d_biases = np.bincount(
            np.maximum(self._distances(context), 0).ravel(), d_logits.ravel()
        )

        d_dense = (
            d_projections[:, :width],
            d_projections[:, width:],
            d_biases.astype(states.dtype),
        )
        return [
            _sum_by_key(input_ids.ravel(), d_states),
            d_nodes,
            *((np.arange(len(grad)), grad) for grad in d_dense),
        ]

    def _distances(self, n_queries: int) -> np.ndarray:
        """Return the signed distance from each window position (rows) to each of the last `n_queries` (columns)."""
        context = self.shape.context
        return np.arange(context - n_queries, context) - np.arange(context)[:, None]

    def _attend(
        self,
        weights: Weights,
        ids: np.ndarray,
        n_queries: int,
        caches: list | None = None,
    ) -> np.ndarray:
        """Apply causal self-attention for the last `n_queries` positions of each window.

        Returns the hidden states with a bias column of ones and a final zero row. Appends to `caches`, if given.
        """
        width = self.shape.width
        distances = self._distances(n_queries)
        bias_factors = np.tile(
            np.exp(weights.distance_biases)[distances] * (distances >= 0),
            _WINDOW_BATCH_SIZE,
        )
        query_key = weights.query_key * _BITS_PER_NAT
        states = _allocate_padded_rows(len(ids) * n_queries, width + 1, self.flat.dtype)
        for start in range(0, len(ids), _WINDOW_BATCH_SIZE):
            inputs = weights.embeddings.take(
                ids[start : start + _WINDOW_BATCH_SIZE], axis=0
            )
            queries = inputs[:, -n_queries:].reshape(-1, width)
            attention = _clipped_exp2_inplace(
                _matmul_and_concat(
                    inputs, _view_as_stack(query_key.T @ queries.T, len(inputs))
                )
            )
            attention *= bias_factors[:, : len(queries)]
            attention *= 1 / attention.sum(axis=0)
            outputs = (_view_as_stack(attention, len(inputs)).mT @ inputs).reshape(
                -1, width
            ) @ weights.value
            outputs += queries
            query_slice = slice(start * n_queries, start * n_queries + len(queries))
            states[query_slice, :-1], states[query_slice, -1] = outputs, 1
            if caches is not None:
                caches.append(_ForwardCache(query_slice, inputs, attention))
        return states

    def _descend(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the hierarchical softmax gradients for the hidden states and the node weights (summed per node)."""
        blocks = _TargetBlocks.of(self.tree, targets)
        width = self.shape.width
        nodes = blocks.branches >> 1
        signs = 1 - 2 * (blocks.branches & 1).astype(states.dtype)
        d_rows = _allocate_padded_rows(len(blocks.sources), width, states.dtype)
        d_nodes = _allocate_padded_rows(len(nodes), width + 1, states.dtype)
        for rows, branches, block_states, vectors in blocks.operands(
            states, weights.forks, nodes
        ):
            # The derivative of log sigmoid(sign * logit) is (sign - tanh(logit / 2)) / 2, which cannot overflow.
            d_logits = block_states @ vectors.mT.copy()
            d_logits *= -0.5
            np.tanh(d_logits, out=d_logits)
            d_logits += signs[branches].reshape(len(d_logits), 1, -1)
            d_logits *= 0.5
            np.matmul(
                d_logits,
                vectors[:, :, :-1],
                out=d_rows[rows].reshape(len(d_logits), -1, width),
            )
            np.matmul(
                d_logits.mT, block_states, out=d_nodes[branches].reshape(vectors.shape)
            )
        return d_rows.take(np.append(blocks.rows, -1), axis=0), _sum_by_key(
            nodes, d_nodes
        )


def _allocate_padded_rows(n_rows: int, width: int, dtype: np.dtype) -> np.ndarray:
    """Allocate `n_rows` uninitialised rows, plus a final zero row used for padding."""
    rows = np.empty((n_rows + 1, width), dtype)
    rows[-1] = 0
    return rows


def _view_as_stack(matrix: np.ndarray, n_matrices: int) -> np.ndarray:
    """View `n_matrices` horizontally concatenated matrices as a 3D stack."""
    return matrix.reshape(len(matrix), n_matrices, -1).swapaxes(0, 1)


def _matmul_and_concat(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two stacks of matrices and concatenate the products horizontally."""
    products = np.empty((left.shape[1], len(right) * right.shape[2]), left.dtype)
    np.matmul(left, right, out=_view_as_stack(products, len(left)))
    return products


def _clipped_exp2_inplace(bits: np.ndarray) -> np.ndarray:
    """Clip the values and apply `exp2`, both in place."""
    return np.exp2(bits.clip(-_MAX_BITS, _MAX_BITS, out=bits), out=bits)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative keys. Runs in linear time if all keys are below 65,536."""
    return np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the rows for each. `values` must end with an extra zero row.

    `reduceat` adds one element at a time, so each key's rows are first reduced to vectorised partial sums.
    """
    order = _stable_argsort(keys)
    starts = run_starts(keys.take(order))
    counts = np.diff(starts, append=len(keys))
    group_offsets = sizes_to_offsets(-(-counts // _SUM_GROUP_SIZE))
    gather_idx = np.full(group_offsets[-1] * _SUM_GROUP_SIZE, len(keys))
    gather_idx[concat_ranges(group_offsets[:-1] * _SUM_GROUP_SIZE, counts)] = order
    batches = np.array_split(
        gather_idx.reshape(-1, _SUM_GROUP_SIZE),
        len(gather_idx) // _GATHER_BATCH_SIZE + 1,
    )
    partial_sums = np.concatenate(
        [values.take(batch.T, axis=0).sum(axis=0) for batch in batches]
    )
    return keys.take(order.take(starts)), np.add.reduceat(
        partial_sums, group_offsets[:-1]
    )


def train(
    model: AttentionModel,
    ids: np.ndarray,
    offsets: np.ndarray,
    steps: int,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Run one epoch of Adagrad over the texts in `steps` shuffled batches and return the flat weight delta."""
    trained = AttentionModel(model.shape, model.tree, model.flat.copy())
    weights = trained.weights
    accumulators = Weights.over(
        np.full_like(model.flat, 30.0), model.end_id + 1, model.shape
    )
    windows, _, target_mask = model.windows(ids, offsets, model.shape.context)
    rng = np.random.default_rng(seed)
    for batch in np.array_split(
        rng.permutation(len(windows)), min(steps, len(windows))
    ):
        gradients = trained.gradients(
            windows.take(batch, axis=0), target_mask.take(batch, axis=0)
        )
        for param, accumulator, (rows, gradient) in zip(
            weights, accumulators, gradients
        ):
            accumulator[rows] = sum_squares = (
                accumulator.take(rows, axis=0) + gradient * gradient
            )
            param[rows] = param.take(rows, axis=0) + learning_rate * gradient / np.sqrt(
                sum_squares
            )
    return trained.flat - model.flat
