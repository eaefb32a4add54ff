"""Distributed Newton solver that fits multiple logistic regressions to their exact optima.

Each pass is one Spark job: tasks compute partial sums of the loss, gradient and Hessian, and a
shuffle aggregates them. Rows and Hessians stay sparse, so cost depends on the non-zero inputs per
row rather than the number of categories. Newton's method needs about seven passes where L-BFGS
needs hundreds for the same accuracy. Large fits are warm-started on a sample of blocks, so they
reach the same optimum in fewer full passes.
"""

import pickle
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import ConvergenceError, SizeError
from riskscope.session import core_count
from riskscope.settings import Settings
from riskscope.sources.storage import cached

# Convergence is quadratic, so after a step this small the remaining error is about its square.
STEP_TOLERANCE = 1e-5

# Sample size and pass count for the warm start, used for fits with at least 4 * ROUGH_ROWS rows.
ROUGH_ROWS = 250_000
WARM_START_PASSES = 5

# Sentinel index in the sparse matrix of sums: row _MARGIN holds the gradient, and entry
# (_MARGIN, _MARGIN) holds the loss.
_MARGIN = -1


@dataclass
class _LineSearchState:
    """Line search state for one regression: last accepted weights, their loss and the trial step."""

    weights: np.ndarray
    step: np.ndarray
    loss: float = np.inf

    @property
    def trial(self) -> np.ndarray:
        return self.weights - self.step

    def advance(self, rows: np.ndarray, columns: np.ndarray, sums: np.ndarray) -> bool:
        """Update the search from the sums at the trial weights and return whether it converged."""
        weights = self.trial
        ridge = np.sign(np.arange(len(weights)))
        loss_and_grad = np.bincount(
            columns[rows == _MARGIN] + 1, sums[rows == _MARGIN], len(weights) + 1
        )
        loss = loss_and_grad[0] + ridge @ weights**2 / 2
        if loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
            return False
        hessian = (part[rows != _MARGIN] for part in (rows, columns, sums))
        self.weights, self.loss = weights, loss
        self.step = _solve_newton_step(
            *hessian, ridge, loss_and_grad[1:] + ridge * weights
        )
        return np.abs(self.step).max() < STEP_TOLERANCE


def initial_weights(num_slots: int, positive_share: float) -> np.ndarray:
    """Return an intercept that predicts ``positive_share``, followed by ``num_slots`` zeros."""
    return np.r_[np.log(positive_share / (1 - positive_share)), np.zeros(num_slots)]


def minimise_log_loss(
    design_df: DataFrame,
    init_weights: Mapping[int, np.ndarray],
    settings: Settings,
    rows: int = 0,
) -> dict[int, np.ndarray]:
    """Minimise the summed log loss plus half the sum of squared weights for each problem.

    Weight 0 is the unpenalised intercept. ``design_df`` is read once and has the columns
    ``problem`` (a key of ``init_weights``), ``target`` (from 0 to 1), ``numbers`` (the numeric
    inputs for weights 1, 2, ...) and ``hot`` (the ascending weight indices of the active one-hot
    inputs). ``rows`` is the row count of the smallest problem, if known.

    Raises ``ConvergenceError`` if any problem fails to converge.
    """
    return minimise_over_blocks(_build_blocks(design_df), init_weights, settings, rows)


def minimise_over_blocks(
    blocks: DataFrame,
    init_weights: Mapping[int, np.ndarray],
    settings: Settings,
    rows: int,
) -> dict[int, np.ndarray]:
    """Like :func:`minimise_log_loss`, for data already in the :func:`_build_blocks` format."""
    with cached(blocks):
        if rows >= 4 * ROUGH_ROWS:
            init_weights = _warm_start_weights(
                blocks.sample(ROUGH_ROWS / rows, seed=0), init_weights, settings
            )
        states = {
            key: _LineSearchState(w, np.zeros_like(w))
            for key, w in init_weights.items()
        }
        unconverged = set(states)
        for _ in range(settings.logistic_iterations):
            trials = {key: states[key].trial for key in unconverged}
            sums = _summed_derivatives(blocks, trials, settings.max_model_entries)
            unconverged = {
                key for key in unconverged if not states[key].advance(*sums[key])
            }
            if not unconverged:
                return {key: state.trial for key, state in states.items()}
    raise ConvergenceError(
        f"the fit did not converge in {settings.logistic_iterations} passes"
    )


def _warm_start_weights(
    sample_df: DataFrame, init_weights: Mapping[int, np.ndarray], settings: Settings
) -> dict[int, np.ndarray]:
    """Refine the initial weights on sampled blocks. Problems not in the sample are unchanged."""
    states = {
        key: _LineSearchState(w, np.zeros_like(w)) for key, w in init_weights.items()
    }
    with cached(
        sample_df.repartition(
            min(4 * len(init_weights), core_count(sample_df.sparkSession))
        )
    ) as blocks:
        for _ in range(WARM_START_PASSES):
            trials = {key: state.trial for key, state in states.items()}
            sums = _summed_derivatives(blocks, trials, settings.max_model_entries)
            for key, entries in sums.items():
                states[key].advance(*entries)
    return {key: state.weights for key, state in states.items()}


def _solve_newton_step(
    rows, columns, sums, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using preconditioned conjugate gradients.

    ``rows``, ``columns`` and ``sums`` hold the Hessian's upper triangle in coordinate (COO) format.
    """
    num_weights = len(gradient)
    off_diagonal = sums * (rows != columns)
    diagonal = np.bincount(rows, sums - off_diagonal, num_weights) + ridge
    step = np.zeros(num_weights)
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    for _ in range(10 * num_weights):
        if error <= 1e-24 * initial_error:
            break
        hess_product = ridge * direction + np.bincount(
            rows, sums * direction[columns], num_weights
        )
        hess_product += np.bincount(
            columns, off_diagonal * direction[rows], num_weights
        )
        step_size = error / (direction @ hess_product)
        step = step + step_size * direction
        residual = residual - step_size * hess_product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return step


def _build_blocks(design_df: DataFrame) -> DataFrame:
    """Pack rows into blocks of arrays to avoid converting and sorting them on every pass.

    Each column of ``hot`` is dictionary-encoded as the block's distinct weight indices and a code
    per row. Each column of ``numbers`` is stored in a similar ``(values, index)`` form, where
    ``values[index]`` gives the value for each row.
    """

    def to_matrix(column: pa.Array) -> np.ndarray:
        flat = column.flatten().to_numpy()
        return flat.reshape(len(column), len(flat) // len(column))

    def dictionary_encode(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dictionary, codes = np.unique(indices, return_inverse=True)
        return dictionary.astype(np.int64), codes.astype(
            np.min_scalar_type(len(dictionary))
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problem_keys = batch["problem"].to_numpy()
            for key in np.unique(problem_keys).tolist():
                rows = batch.filter(problem_keys == key)
                one_hot = list(map(dictionary_encode, to_matrix(rows["hot"]).T))
                numeric = [
                    (values, slice(None)) for values in to_matrix(rows["numbers"]).T
                ]
                block = pickle.dumps((numeric, one_hot, rows["target"].to_numpy()))
                yield pa.record_batch([[key], [block]], ["problem", "block"])

    return design_df.mapInArrow(pack_partition, "problem long, block binary")


def _summed_derivatives(
    blocks: DataFrame, trials: Mapping[int, np.ndarray], max_entries: int
) -> dict[int, list[np.ndarray]]:
    """Aggregate each problem's loss, gradient and Hessian at its trial weights.

    Each result is a sparse matrix in COO format: row indices, column indices and values.
    """
    key_cols = ["problem", "row", "column"]

    def sum_by_category_pair(left: tuple, right: tuple, curvature: np.ndarray) -> tuple:
        (left_dict, left_codes), (right_dict, right_codes) = left, right
        pair_codes = left_codes * len(right_dict) + right_codes
        if len(left_dict) * len(right_dict) <= len(pair_codes):
            sums = np.bincount(pair_codes, curvature)
            pairs = np.flatnonzero(sums)
            sums = sums[sums != 0]
        else:
            pairs, pair_codes = np.unique(pair_codes, return_inverse=True)
            sums = np.bincount(pair_codes, curvature)
        return (
            left_dict[pairs // len(right_dict)],
            right_dict[pairs % len(right_dict)],
            sums,
        )

    def compute_derivatives(block: pa.Scalar, weights: np.ndarray) -> Iterator[tuple]:
        numeric, packed_one_hot, target = pickle.loads(block.as_buffer())
        dense = np.ones((1 + len(numeric), len(target)))
        for dense_row, (values, index) in zip(dense[1:], numeric, strict=True):
            dense_row[:] = values[index]
        one_hot = [
            (indices, codes.astype(np.intp)) for indices, codes in packed_one_hot
        ]
        categorical_term = sum(
            weights[indices].take(codes) for indices, codes in one_hot
        )
        log_odds = weights[: len(dense)] @ dense + categorical_term
        softplus = np.logaddexp(0, log_odds)
        residual = np.exp(log_odds - softplus) - target
        curvature = np.exp(log_odds - 2 * softplus)
        yield _MARGIN, _MARGIN, [np.sum(softplus - target * log_odds)]

        # Factors for the gradient, then for the Hessian rows of the intercept and numeric features.
        weighted = dense * curvature
        factors = [residual, *weighted]
        products = [dense @ residual, *(weighted @ dense.T)]
        for row, (factor, product) in enumerate(
            zip(factors, products, strict=True), _MARGIN
        ):
            upper_cols = np.arange(max(row, 0), len(dense))
            yield row, upper_cols, product[upper_cols]
            yield from (
                (row, indices, np.bincount(codes, factor)) for indices, codes in one_hot
            )
        for i, left in enumerate(one_hot):
            yield from (
                sum_by_category_pair(left, right, curvature) for right in one_hot[i:]
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, block in zip(
                batch["problem"].to_pylist(), batch["block"], strict=True
            ):
                if key in trials:
                    derivatives = compute_derivatives(block, trials[key])
                    sums = [
                        np.broadcast_arrays(key, *entries) for entries in derivatives
                    ]
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*sums))), [*key_cols, "part"]
                    )

    partials_df = blocks.mapInArrow(
        sum_partition, "problem long, row long, column long, part double"
    )
    totals_df = partials_df.groupBy(*key_cols).agg(F.sum("part").alias("total"))
    if sum(len(trial) ** 2 for trial in trials.values()) > max_entries:
        if totals_df.count() > max_entries:
            raise SizeError(
                f"more than {max_entries:,} pairs of inputs; see max_model_entries"
            )
    sorted_pdf = totals_df.toArrow().to_pandas().sort_values(key_cols)
    return {
        key: [group[name].to_numpy() for name in ("row", "column", "total")]
        for key, group in sorted_pdf.groupby("problem")
    }
