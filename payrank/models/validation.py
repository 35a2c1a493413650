"""Exact ROC AUC on binned rows after each boosting iteration.

As in `curves`, rows are aggregated to counts per distinct score, and each tree's scores are range-partitioned
for ranking, so no task holds them all. Counts are shuffled as arrays instead of one row per tree and score.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle

from payrank.models.binning import N_KEYS, Block, concat_blocks, regrouped
from payrank.models.trees import Rule, advance

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLES_PER_RANGE = 50
_ROWS_PER_BATCH = 120_000

# One (distinct scores, row counts) pair per class: non-payers first, then payers.
_ScoreCounts = list[tuple[np.ndarray, np.ndarray]]


def sample_for_range_bounds(blocks: RDD[Block], n_rows: int) -> Block:
    """Sample a few rows per partition to choose the score range bounds. The bounds do not affect the AUC."""
    threshold = math.ceil(
        N_KEYS * _SAMPLES_PER_RANGE * blocks.getNumPartitions() / n_rows
    )
    sampled = blocks.map(
        lambda block: {
            name: array[..., block["keys"] < threshold] for name, array in block.items()
        }
    )
    return concat_blocks(sampled.collect())


def compute_staged_auc(
    blocks: RDD[Block], sample: Block, grown: Sequence[Rule]
) -> list[tuple[int, float]]:
    """Return the row count and exact AUC of the cached `blocks` after adding each tree in `grown` to the log-odds."""
    range_bounds = [
        np.sort(scores)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        for scores in _iter_staged_log_odds(grown, sample)
    ]
    batches = blocks.mapPartitions(partial(regrouped, n_rows=_ROWS_PER_BATCH))
    counts_by_range = batches.flatMap(
        partial(_count_scores_by_range, grown, range_bounds)
    ).groupByKey(2 * blocks.getNumPartitions())
    range_stats = counts_by_range.mapValues(_count_concordant_pairs)
    totals = [(0, 0, 0)] * len(grown)
    for (tree_index, _), (non_payers, payers, twice_concordant) in sorted(
        range_stats.collect()
    ):
        non_payers_below, payers_below, twice_concordant_below = totals[tree_index]
        totals[tree_index] = (
            non_payers_below + non_payers,
            payers_below + payers,
            twice_concordant_below + twice_concordant + 2 * payers * non_payers_below,
        )
    range_stats.cleanShuffleDependencies()
    return [
        (non_payers + payers, twice_concordant / (2 * non_payers * payers))
        for non_payers, payers, twice_concordant in totals
    ]


def _iter_staged_log_odds(grown: Sequence[Rule], block: Block) -> Iterator[np.ndarray]:
    for rule in grown:
        block = advance([rule], block)
        yield block["log_odds"]


def _count_scores_by_range(
    grown: Sequence[Rule], cuts: Sequence[np.ndarray], block: Block
) -> Iterator[tuple[tuple[int, int], _ScoreCounts]]:
    for tree_index, scores in enumerate(_iter_staged_log_odds(grown, block)):
        ranges_by_class = []
        for class_mask in (~block["paid"], block["paid"]):
            values, counts = np.unique(scores[class_mask], return_counts=True)
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            split_indices = values.searchsorted(cuts[tree_index])
            ranges_by_class.append(
                zip(
                    np.split(values, split_indices),
                    np.split(counts, split_indices),
                    strict=True,
                )
            )
        for range_index, score_counts in enumerate(zip(*ranges_by_class, strict=True)):
            yield (tree_index, range_index), list(score_counts)


def _count_concordant_pairs(parts: Iterable[_ScoreCounts]) -> tuple[int, int, int]:
    """Return a range's non-payer count, payer count and doubled concordant pair count.

    A payer/non-payer pair counts as 2 if the payer scores higher, and as 1 if the scores are tied.
    """
    counts_by_class = []
    for class_parts in zip(*parts, strict=True):
        values, counts = map(np.concatenate, zip(*class_parts, strict=True))
        order = values.argsort(kind="stable")
        counts_by_class.append((values[order], counts[order].astype(np.int64)))
    (non_payer_scores, non_payers), (payer_scores, payers) = counts_by_class
    non_payers_below = np.append(0, non_payers.cumsum())
    twice_concordant = (
        non_payers_below[non_payer_scores.searchsorted(payer_scores, "left")]
        + non_payers_below[non_payer_scores.searchsorted(payer_scores, "right")]
    )
    return int(non_payers_below[-1]), int(payers.sum()), int(payers @ twice_concordant)
