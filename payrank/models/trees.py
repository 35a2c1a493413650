"""Level-wise, histogram-based training of a single gradient boosting tree.

Each level is one Spark job. Tasks sum the negative gradients and Hessians per node, feature and bin, and only
those sums are collected. A histogram is built only for the sibling with the smaller Hessian sum; the other is
derived by subtraction from the parent. The negative gradient and Hessian are stored as the real and imaginary
parts of a complex number, so that one addition accumulates both.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle

from payrank.models.binning import MAX_BINS, N_KEYS, Bins, Block, regrouped
from payrank.models.workers import PickledOnce, without_pauses
from payrank.settings import BoostingSettings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A lower bound on the Hessian limits the Newton step for confidently misclassified rows.
_MIN_HESSIAN = 0.01
# Multiples of this value sum without rounding error, so the tree does not depend on partitioning.
_QUANTIZATION_STEP = 2.0**-20
# Large enough to amortise zeroing and reducing each packed word's histogram, small enough for the CPU cache.
_ROWS_PER_BATCH = 100_000

# One entry per split: the node ID followed by the (word, mask, threshold) from `Bins.above`.
Route = list[tuple[int, int, int, int]]
# The tree representation sent to tasks: its route and each node's log-odds contribution.
Rule = tuple[Route, np.ndarray]


class Split(NamedTuple):
    node: int
    feature: int
    edge: int
    gain: float


class Tree(NamedTuple):
    """A tree's splits and per-node gradient statistics. Split i creates nodes 2i + 1 and 2i + 2."""

    splits: list[Split]
    sums: list[complex]

    @property
    def steps(self) -> list[float]:
        """The Newton step for each node."""
        return [total.real / total.imag if total.imag else 0.0 for total in self.sums]

    def rule(self, bins: Bins, learning_rate: float) -> Rule:
        """Convert the tree to a rule over packed words, with node values scaled by the learning rate."""
        return [
            (s.node, *bins.above(s.feature, s.edge)) for s in self.splits
        ], learning_rate * np.array(self.steps)


def fit_tree(
    rows: RDD[Block],
    pending: Sequence[Rule],
    bins: Bins,
    settings: BoostingSettings,
    counts: tuple[int, int],
    seed: tuple[int, int],
) -> Tree:
    """Fit a tree on a subsample of rows and features, after adding the `pending` trees to the log-odds.

    `counts` holds the non-payer and payer counts, which are used to balance the class weights.
    """
    non_payers, payers = counts
    rng = np.random.default_rng(seed)
    multiplier, offset = rng.integers(N_KEYS, size=2).tolist()
    sampling_params = (multiplier | 1, offset, round(settings.row_share * N_KEYS))
    n_features = len(bins.edges)
    features = np.sort(
        rng.permutation(n_features)[: math.ceil(settings.feature_share * n_features)]
    )
    # Tasks return only the valid bins of the sampled features and of feature 0, which provides the totals.
    bin_mask = (
        np.arange(MAX_BINS) <= np.array([len(edges) for edges in bins.edges])[:, None]
    )
    bin_mask[np.setdiff1d(np.arange(1, n_features), features)] = False

    def collect_histograms(route: Route, nodes: list[int]) -> np.ndarray:
        task = partial(
            _get_histogram_builder(),
            bins.words,
            bin_mask,
            non_payers / payers,
            sampling_params,
            pending,
            route,
            nodes,
        )
        histograms = np.zeros((len(nodes), *bin_mask.shape), dtype=complex)
        histograms[:, bin_mask] = sum(rows.mapPartitions(task).collect())
        return histograms

    level_histograms = {0: collect_histograms([], [0])[0]}
    tree = Tree([], [complex(level_histograms[0][0].sum())])
    # Each leaf must have at least the weight of four rows.
    min_child_weight = max(
        _QUANTIZATION_STEP, min(0.25, 4 / (2 * non_payers)) * tree.sums[0].imag
    )
    for depth in range(1, settings.max_depth + 1):
        level_splits = []
        for node, histogram in sorted(level_histograms.items()):
            if split := _find_best_split(node, histogram, features, min_child_weight):
                left = complex(histogram[split.feature, : split.edge + 1].sum())
                tree.splits.append(split)
                tree.sums.extend([left, tree.sums[node] - left])
                children = sorted(
                    range(len(tree.sums))[-2:], key=lambda child: tree.sums[child].imag
                )
                level_splits.append((histogram, *children))
        if not level_splits or depth == settings.max_depth:
            break
        smaller_histograms = collect_histograms(
            tree.rule(bins, 1.0)[0], [smaller for _, smaller, _ in level_splits]
        )
        level_histograms = {}
        for (parent_histogram, smaller, larger), histogram in zip(
            level_splits, smaller_histograms, strict=True
        ):
            level_histograms |= {
                smaller: histogram,
                larger: parent_histogram - histogram,
            }
    return tree


def advance(rules: Sequence[Rule], block: Block) -> Block:
    """Return a new block with the predictions of `rules` added to its log-odds."""
    log_odds = block["log_odds"].copy()
    for route, steps in rules:
        log_odds += steps.take(
            _lookup_leaf_values(route, range(len(steps)), block["words"]), mode="wrap"
        )
    return block | {"log_odds": log_odds}


def _find_best_split(
    node: int, histogram: np.ndarray, features: np.ndarray, min_child_weight: float
) -> Split | None:
    left = histogram[features].cumsum(axis=1)
    right = left[:, -1:] - left
    with np.errstate(all="ignore"):
        step_diff = left.real / left.imag - right.real / right.imag
        gains = left.imag * right.imag / (left.imag + right.imag) * step_diff**2
    gains[np.minimum(left.imag, right.imag) < min_child_weight] = 0
    index, edge = divmod(int(gains.argmax()), MAX_BINS)
    return (
        Split(node, int(features[index]), edge, float(gains[index, edge]))
        if gains[index, edge] > 0
        else None
    )


def _lookup_leaf_values(
    route: Route, node_values: Sequence[int], words: np.ndarray
) -> np.ndarray:
    """Return the entry of `node_values` for each row's leaf, evaluating the splits bottom-up.

    In NumPy, evaluating every split on all rows is faster than selecting the rows of each node.
    """
    dtype = np.min_scalar_type(max(node_values))
    subtree_values = list(np.array(node_values, dtype=dtype))
    for node, word, mask, threshold in reversed(route):
        right = subtree_values.pop()
        left = subtree_values.pop()
        selected = (
            ((words[word] & mask) > threshold).view(np.uint8).astype(dtype, copy=False)
        )
        right ^= left
        selected *= right
        selected ^= left
        subtree_values[node] = selected
    return subtree_values[0] if route else np.full(words.shape[1], subtree_values[0])


def _compute_loss_derivatives(
    log_odds: np.ndarray, labels: np.ndarray, payer_weight: float
) -> np.ndarray:
    with np.errstate(over="ignore"):
        probability = 1 / (1 + np.exp(-log_odds))
    scaled_weights = np.where(
        labels, payer_weight / _QUANTIZATION_STEP, 1 / _QUANTIZATION_STEP
    )
    derivatives = np.empty(len(labels), dtype=complex)
    derivatives.real = (
        np.rint(scaled_weights * (labels - probability)) * _QUANTIZATION_STEP
    )
    derivatives.imag = (
        np.ceil(
            scaled_weights * np.maximum(probability * (1 - probability), _MIN_HESSIAN)
        )
        * _QUANTIZATION_STEP
    )
    return derivatives


def _sample_node_rows(
    nodes: list[int], route: Route, draw: tuple[int, int, int], block: Block
) -> Block:
    """Return the sampled rows that belong to `nodes`, with each row's index into `nodes` under `places`."""
    multiplier, offset, threshold = draw
    node_to_index = [len(nodes)] * (2 * len(route) + 1)
    for index, node in enumerate(nodes):
        node_to_index[node] = index
    node_indices = _lookup_leaf_values(route, node_to_index, block["words"])
    row_indices = np.flatnonzero(
        (node_indices < len(nodes)) & (block["keys"] * multiplier + offset < threshold)
    )
    arrays = {"places": node_indices} | {
        name: block[name] for name in ("words", "paid", "log_odds")
    }
    return {
        name: array.take(row_indices, axis=-1, mode="wrap")
        for name, array in arrays.items()
    }


@cache
def _get_histogram_builder() -> PickledOnce:
    return PickledOnce(_build_histograms)


def _build_histograms(
    layout: list[list[tuple[int, int]]],
    wanted: np.ndarray,
    payer_weight: float,
    draw: tuple[int, int, int],
    pending: Sequence[Rule],
    route: Route,
    nodes: list[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Build histograms for `nodes` from one partition's sampled rows, keeping only the bins in the `wanted` mask."""
    histograms = np.zeros((len(nodes), *wanted.shape), dtype=complex)
    widths = [sum(bits for _, bits in bit_fields) for bit_fields in layout]
    ones = np.ones(1 << max(widths), dtype=complex)
    for block in regrouped(
        map(partial(_sample_node_rows, nodes, route, draw), without_pauses(blocks)),
        _ROWS_PER_BATCH,
    ):
        derivatives = _compute_loss_derivatives(
            advance(pending, block)["log_odds"], block["paid"], payer_weight
        )
        node_indices = block["places"].astype(
            np.min_scalar_type((len(nodes) << max(widths)) - 1)
        )
        offsets = {width: node_indices << width for width in set(widths)}
        for bit_fields, width, word in zip(layout, widths, block["words"], strict=True):
            sums = np.zeros(len(nodes) << width, dtype=complex)
            np.add.at(sums, (offsets[width] + word).astype(np.intp), derivatives)
            for feature, bits in reversed(bit_fields):
                by_bin = sums.reshape(len(nodes), 1 << bits, -1)
                histograms[:, feature, : 1 << bits] += by_bin @ ones[: by_bin.shape[2]]
                sums = ones[: 1 << bits] @ by_bin
    yield histograms[:, wanted]
