"""A compressed trie of sorted sets for batched Jaccard threshold search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from payrank.llm.batches import Ragged


def _meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    return overlap * (100 + percent) >= total_size * percent


@dataclass
class _Node:
    """A trie node with the tokens on its incoming edge and the pruning bounds for its subtree."""

    edge: np.ndarray
    last_leaf: int
    smallest_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A trie of sorted token sets, where sets with a common prefix share a path. Requires at least one set.

    `leaves` holds the input index of the set at each leaf, from left to right.
    """

    def __init__(self, sets: Ragged):
        self.vocabulary, ranks = np.unique(sets.values, return_inverse=True)
        paths = Ragged(ranks, sets.offsets).rows()
        self.leaves = sorted(
            range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
        )
        self._root = _build_trie([paths[index] for index in self.leaves])

    def matches(
        self, probes: Ragged, percent: int, after_leaf: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, probe indices) for each matched leaf. A probe only matches leaves past its `after_leaf`.

        Overlap with a shared edge is computed once for the whole subtree. A probe is pruned when its current
        overlap, plus the shorter of its own suffix and the subtree's longest suffix, cannot meet the threshold.
        """
        n_tokens = len(self.vocabulary)
        sizes = probes.lengths
        ranks = np.searchsorted(self.vocabulary, probes.values).clip(max=n_tokens - 1)
        known_ranks = Ragged(ranks, probes.offsets).where(
            self.vocabulary[ranks] == probes.values
        )
        membership = np.zeros((n_tokens, len(sizes)), np.uint8)
        membership[known_ranks.values, known_ranks.row_numbers] = 1
        sorted_keys = known_ranks.row_numbers * n_tokens + known_ranks.values

        stack = [(self._root, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            next_token = node.edge[0] if len(node.edge) else 0
            suffix_lengths = known_ranks.offsets[active + 1] - np.searchsorted(
                sorted_keys, active * n_tokens + next_token
            )
            max_overlap = overlap + np.minimum(suffix_lengths, node.longest_rest)
            can_match = _meets_jaccard_threshold(
                max_overlap, sizes[active] + node.smallest_size, percent
            )
            can_match &= after_leaf[active] < node.last_leaf
            if not can_match.any():
                continue
            active = active[can_match]
            overlap = (
                overlap[can_match]
                + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            stack.extend((child, active, overlap) for child in node.children)
            if not node.children:
                matched = active[
                    _meets_jaccard_threshold(
                        overlap, sizes[active] + node.smallest_size, percent
                    )
                ]
                if len(matched):
                    yield node.last_leaf, matched


def _build_trie(paths: list[np.ndarray]) -> _Node:
    """Build a trie from lexicographically sorted paths. A prefix of another path becomes a leaf with an empty edge."""
    sizes = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(left, right) for left, right in pairwise(paths)],
        np.int64,
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, start, stop, depth = stack.pop()
        subtree_sizes = sizes[start:stop]
        subtree_prefix_lengths = prefix_lengths[start : stop - 1]
        edge_end = subtree_prefix_lengths.min(initial=subtree_sizes[0])
        node = _Node(
            paths[start][depth:edge_end],
            stop - 1,
            subtree_sizes.min(),
            subtree_sizes.max() - depth,
        )
        siblings.append(node)
        if len(subtree_prefix_lengths):
            child_bounds = [
                start,
                *(start + 1 + np.flatnonzero(subtree_prefix_lengths == edge_end)),
                stop,
            ]
            stack.extend(
                (node.children, left, right, edge_end)
                for left, right in pairwise(child_bounds)
            )
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
