"""L2-regularised logistic regression, fitted in as few passes over the data as possible.

Lag and mean features are nearly collinear, so MLlib's L-BFGS needs hundreds of passes, while Newton's method
needs about ten. Both converge to the same optimum. Each Newton step is one Spark job over cached row blocks,
whose tasks accumulate the gradient and Hessian with matrix products. The per-row cost is quadratic in the
number of features, so configure L-BFGS as the only solver when there are thousands of features.
"""

import logging
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from payrank.models.examples import TARGET, VECTOR, WEIGHT, with_feature_vector
from payrank.models.workers import without_pauses
from payrank.operators.chunks import Chunk, map_chunks
from payrank.operators.scaling import Scaler
from payrank.session import cached
from payrank.settings import LogisticSettings

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

_PRIOR_SCALE = 1e-3
_TOLERANCE = 1e-6
_LOSS_ROUNDING = 1e-10
_MAX_COLLECTED_CELLS = 8_000_000
_COLUMN_PARAMS = {"featuresCol": VECTOR, "labelCol": TARGET, "weightCol": WEIGHT}


def fit_coefficients(
    df: DataFrame,
    columns: Sequence[str],
    total_weight: float,
    settings: LogisticSettings,
) -> tuple[Scaler, list[float], bool]:
    """Fit a scaler and the coefficients that minimise the weighted loss plus `|slopes|^2 / 2c`.

    Return the scaler, the intercept and standardised slopes, and a convergence flag. If no solver converges,
    return the last solver's final coefficients. The scaler and all Newton steps share a single scan of `df`.
    """
    with cached(
        map_chunks(df, [*columns, TARGET, WEIGHT], [], _pack, "block binary").rdd
    ) as packed:
        blocks = packed.mapPartitions(without_pauses).map(_unpack)
        scaler = Scaler.fit_blocks(blocks.map(lambda lines: lines[1:]), columns)
        for solver in settings.solvers:
            if solver == "newton":
                coefficients, converged = _fit_newton(blocks, scaler, settings)
            else:
                coefficients, converged = _fit_quasi_newton(
                    scaler.apply(df), columns, total_weight, settings
                )
            if converged:
                break
            log.warning("the logistic solver %r did not converge", solver)
    return scaler, coefficients, converged


def _fit_newton(
    blocks: RDD[np.ndarray], scaler: Scaler, settings: LogisticSettings
) -> tuple[list[float], bool]:
    centers, spreads = np.array(
        [(scale.center, scale.spread) for scale in scaler.scales]
    ).T[:, :, None]
    scaled_blocks = blocks.map(partial(_standardise, centers, spreads))
    prior = _build_prior_rows(len(centers), settings.c)
    best_coefs = np.zeros(len(centers) + 1)
    step = 0.0
    best_loss = math.inf
    reduce_depth = (
        1
        if blocks.getNumPartitions() * len(best_coefs) ** 2 <= _MAX_COLLECTED_CELLS
        else 3
    )
    for _ in range(min(settings.newton_steps, settings.max_iterations)):
        candidate = best_coefs + step
        sums = scaled_blocks.map(
            partial(_compute_loss_and_derivatives, candidate)
        ).treeReduce(add, reduce_depth) + _compute_loss_and_derivatives(
            candidate, prior
        )
        hessian = sums[:-1, :-1]
        gradient = sums[-1, :-1]
        loss = sums[-1, -1]
        # Backtracking line search: halve the step if the loss increases or any value is non-finite.
        if not (np.isfinite(sums).all() and loss <= best_loss * (1 + _LOSS_ROUNDING)):
            step = step / 2
            continue
        best_coefs = candidate
        step = -np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.abs(step).max() < _TOLERANCE:
            return (best_coefs + step).tolist(), True
    return (best_coefs + step).tolist(), False


def _build_prior_rows(n_slopes: int, c: float) -> np.ndarray:
    """Encode the L2 penalty as one pseudo-observation per slope (Greenland's data augmentation, 2003).

    An observation with label 0.5, weight w and a single small feature value s adds `w * (s * slope)^2 / 8`
    to the loss, up to a constant and negligible higher-order terms in s. The layout matches `_unpack`.
    """
    ones = np.ones(n_slopes)
    return np.vstack(
        [
            0 * ones,
            np.diag(_PRIOR_SCALE * ones),
            ones / 2,
            ones * 4 / (c * _PRIOR_SCALE**2),
        ]
    )


def _pack(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    """Serialise each chunk to one binary value.

    Most features have low cardinality, so columns are dictionary-encoded when that saves space.
    """
    for matrix, _ in chunks:
        columns = []
        for raw in map(pa.array, matrix):
            encoded = raw.dictionary_encode()
            indices = encoded.indices.cast(
                pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary)))
            )
            columns.append(
                min(
                    raw,
                    pa.DictionaryArray.from_arrays(indices, encoded.dictionary),
                    key=lambda a: a.nbytes,
                )
            )
        block = pa.record_batch(columns, names=[""] * len(columns))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            [pa.array([sink.getvalue().to_pybytes()])], names=["block"]
        )


def _unpack(packed: tuple[bytes]) -> np.ndarray:
    """Deserialise a block into a matrix whose rows are the intercept (all ones), features, labels and weights."""
    block = pa.ipc.open_stream(packed[0]).read_next_batch()
    matrix = np.ones((block.num_columns + 1, block.num_rows))
    for matrix_row, column in zip(matrix[1:], block.columns, strict=True):
        is_encoded = pa.types.is_dictionary(column.type)
        matrix_row[:] = (
            np.asarray(column.dictionary).take(np.asarray(column.indices))
            if is_encoded
            else np.asarray(column)
        )
    return matrix


def _standardise(
    centers: np.ndarray, spreads: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    lines[1:-2] -= centers
    lines[1:-2] /= spreads
    return lines


def _compute_loss_and_derivatives(
    coefficients: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Return one matrix holding the block's Hessian (top left), gradient (last row) and loss (bottom right)."""
    sums = np.zeros((len(coefficients) + 1,) * 2)
    # Batches of a few thousand samples stay in the CPU cache between matrix products.
    for batch in np.array_split(lines, lines.shape[1] // 2048 + 1, axis=1):
        features = batch[:-2]
        labels = batch[-2]
        weights = batch[-1]
        log_odds = coefficients @ features
        softplus = np.logaddexp(0, log_odds)
        weighted_features = features * np.sqrt(
            weights * np.exp(log_odds - 2 * softplus)
        )
        sums[:-1, :-1] += weighted_features @ weighted_features.T
        sums[-1, :-1] += features @ (weights * (np.exp(log_odds - softplus) - labels))
        sums[-1, -1] += weights @ (softplus - labels * log_odds)
    return sums


def _fit_quasi_newton(
    df: DataFrame,
    columns: Sequence[str],
    total_weight: float,
    settings: LogisticSettings,
) -> tuple[list[float], bool]:
    # MLlib divides the loss by the total weight, so scale the penalty to match.
    model = LogisticRegression(
        regParam=1 / (settings.c * total_weight),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=1e-10,
        **_COLUMN_PARAMS,
    ).fit(with_feature_vector(df, columns))
    coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    return coefficients, model.summary.totalIterations < settings.max_iterations
