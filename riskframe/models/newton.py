"""Fit logistic regressions for multiple L2 penalties in a few shared passes over the data.

MLlib's L-BFGS needs about 60 passes per model, and a hyperparameter search fits dozens of models. With
few features, the Hessian of the loss is a small matrix that tasks can aggregate along with the gradient.
Newton's method then converges in about ten passes, shared across all penalties.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.sources.small import TooLargeError

# Each model's Hessian is collected to the driver, at 8 bytes per pair of features.
_MAX_WIDTH = 2_048
_MAX_PASSES = 200
_TOLERANCE = 1e-10


def fit_logistic(rows: DataFrame, width: int, penalties: Sequence[float]) -> np.ndarray:
    """Fit one model per penalty and return its `width` weights followed by the intercept.

    `rows` must have `values`, `label` and `weight` columns. Each model minimizes the weighted sum of
    log losses plus half the penalty times the squared L2 norm of the weights.
    """
    if width > _MAX_WIDTH:
        raise TooLargeError(
            f"Newton's method takes at most {_MAX_WIDTH:,} features; choose the solver lbfgs"
        )
    ridge = np.outer(penalties, [1.0] * width + [0.0])
    coefficients = np.zeros_like(ridge)
    steps = np.zeros_like(ridge)
    best_objectives = np.full(len(penalties), np.inf)
    unconverged = list(range(len(penalties)))
    for _ in range(_MAX_PASSES):
        candidates = (coefficients + steps)[unconverged]
        for model_index, candidate, (loss, gradient, hessian) in zip(
            list(unconverged), candidates, _compute_loss_terms(rows, candidates)
        ):
            objective = loss + ridge[model_index] @ candidate**2 / 2
            if not objective <= best_objectives[model_index] * (1 + _TOLERANCE):
                steps[model_index] /= 2
                continue
            gradient = gradient + ridge[model_index] * candidate
            coefficients[model_index], best_objectives[model_index] = (
                candidate,
                objective,
            )
            steps[model_index] = -_solve(
                hessian + np.diag(ridge[model_index]), gradient
            )
            if -gradient @ steps[model_index] <= _TOLERANCE * objective:
                unconverged.remove(model_index)
        if not unconverged:
            return coefficients + steps
    raise RuntimeError(
        f"The logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a linear system scaled to a unit diagonal, since features such as days and amounts differ widely in scale."""
    scale = np.sqrt(np.maximum(matrix.diagonal(), np.finfo(float).tiny))
    return np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale)[0] / scale


def _compute_loss_terms(
    rows: DataFrame, candidates: np.ndarray
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Compute the log loss, gradient and Hessian for each coefficient vector in `candidates`, in a single pass."""
    num_terms = candidates.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(candidates), 1 + num_terms + num_terms * num_terms))
        for batch in batches:
            values = (
                batch["values"].flatten().to_numpy().reshape(len(batch), num_terms - 1)
            )
            x = np.column_stack([values, np.ones(len(batch))])
            label = batch["label"].to_numpy()
            weight = batch["weight"].to_numpy()
            for acc, logits in zip(sums, candidates @ x.T):
                loss_if_1 = np.logaddexp(0, -logits)
                loss_if_0 = np.logaddexp(0, logits)
                p, q = np.exp(-loss_if_1), np.exp(-loss_if_0)
                acc[0] += weight @ np.where(label, loss_if_1, loss_if_0)
                acc[1 : 1 + num_terms] += (weight * np.where(label, -q, p)) @ x
                acc[1 + num_terms :] += ((x.T * (weight * p * q)) @ x).ravel()
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = rows.mapInArrow(compute_partial_sums, "place bigint, part double")
    totals = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("part").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    sums_by_candidate = totals["total"].to_numpy().reshape(len(candidates), -1)
    return [
        (
            sums[0],
            sums[1 : 1 + num_terms],
            sums[1 + num_terms :].reshape(num_terms, num_terms),
        )
        for sums in sums_by_candidate
    ]
