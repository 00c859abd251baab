"""Fit multiple linear models in shared passes over the data, using a damped Newton method.

MLlib caches a copy of the features for every fit and scans it about a hundred times. Here a single Spark pass
aggregates the loss, gradient and Hessian of all active fits over all their rows, and features are computed per batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.ml.passes import sum_by_fit

# Maps signed margins (positive for correctly classified rows) to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
_ROW_BATCH_SIZE = 2048
_MIN_DAMPING = 1e-6
_MAX_SWEEPS = 100


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(-np.abs(margins))
    error_prob = np.where(margins > 0, odds, 1) / (1 + odds)
    return (
        np.log1p(odds) - np.minimum(margins, 0),
        -error_prob,
        error_prob * (1 - error_prob),
    )


def rounded_hinge(
    width: float, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hinge loss smoothed quadratically within ``width`` of margin 1 (Chapelle, 2007), adding at most ``width / 4``."""
    slack = 1 + width - margins
    clipped = np.clip(slack, 0, 2 * width)
    return (
        clipped * clipped / (4 * width) + np.maximum(slack - clipped, 0),
        -clipped / (2 * width),
        (slack == clipped) / (2 * width),
    )


@dataclass(frozen=True)
class Objective:
    """``cost`` times the summed loss plus an L1 or L2 penalty. ``losses`` are minimised in order, with warm starts.

    A loss has converged once the predicted relative decrease in the objective is at most ``tolerance``.
    """

    cost: float
    is_l1: bool
    losses: Sequence[Loss]
    tolerance: float
    max_passes: int


def minimise(
    df: DataFrame,
    features_of: Callable[[pa.RecordBatch], np.ndarray],
    feature_count: int,
    fits: Sequence[tuple[Objective, int]],
) -> list[np.ndarray]:
    """Return the weights (intercept last) for each (objective, held-out fold). ``df`` needs ``label`` and ``fold``."""
    states = [
        _OptimizerState(objective, held_out_fold, feature_count + 1)
        for objective, held_out_fold in fits
    ]
    while active_states := [state for state in states if not state.is_finished]:
        # Deduplicate evaluations: fits that differ only in their penalty start from the same weights.
        keys = [
            (state.losses[0], state.held_out, tuple(state.trial.tolist()))
            for state in active_states
        ]
        trials = list(dict.fromkeys(keys))
        totals = dict(
            zip(trials, sum_by_fit(df, partial(_loss_sums, features_of, trials)))
        )
        for state, key in zip(active_states, keys):
            state.advance(totals[key])
    return [state.weights for state in states]


def _loss_sums(
    features_of: Callable, trials: Sequence[tuple], batch: pa.RecordBatch
) -> np.ndarray:
    """Sum the loss, gradient and flattened Hessian over ``batch`` for each (loss, held-out fold, weights) trial."""
    weights = np.array([trial_weights for _, _, trial_weights in trials])
    losses = np.zeros(len(trials))
    gradients = np.zeros(weights.shape)
    hessians = np.zeros((len(trials), weights.shape[1] ** 2))
    for start in range(0, len(batch), _ROW_BATCH_SIZE):
        chunk = batch.slice(start, _ROW_BATCH_SIZE)
        features, folds = (
            np.pad(features_of(chunk), [(0, 0), (0, 1)], constant_values=1),
            chunk["fold"].to_numpy(),
        )
        features *= 2 * chunk["label"].to_numpy()[:, None] - 1
        # Only the Hessian may use the features' lower precision, since it affects the steps but not the optimum.
        features_f64 = features.astype(float, copy=False)
        margins, first_derivs = weights @ features_f64.T, np.zeros(
            (len(trials), len(chunk))
        )
        for i, (loss_fn, held_out_fold, _) in enumerate(trials):
            row_losses, first_derivs[i], second_derivs = (
                term * (folds != held_out_fold) for term in loss_fn(margins[i])
            )
            nonzero_rows = np.flatnonzero(second_derivs)
            scaled = features.take(nonzero_rows, axis=0)
            scaled *= np.sqrt(second_derivs[nonzero_rows, None], dtype=scaled.dtype)
            losses[i] += row_losses.sum()
            hessians[i] += (scaled.T @ scaled).ravel()
        gradients += first_derivs @ features_f64
    return np.column_stack([losses, gradients, hessians])


class _OptimizerState:
    """Tracks one fit's best ``weights`` so far and the ``trial`` weights to evaluate in the next pass."""

    def __init__(self, objective: Objective, held_out_fold: int, size: int):
        self.objective = objective
        self.held_out = held_out_fold
        self.losses = list(objective.losses)
        self.weights = self.trial = np.zeros(size)
        self._value = np.inf
        self._damping = _MIN_DAMPING
        self._passes = 0
        self._gradient = self._curvature = self._first_curvature = None

    @property
    def is_finished(self) -> bool:
        return not self.losses or self._passes > self.objective.max_passes

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial if it lowers the objective, otherwise increase damping; then compute the next trial."""
        size, self._passes = len(self.weights), self._passes + 1
        (loss,), gradient, hessian = np.split(self.objective.cost * sums, [1, 1 + size])
        if (trial_value := loss + self._penalty(self.trial)) < self._value:
            self.weights, self._value, self._damping = (
                self.trial,
                trial_value,
                max(self._damping / 3, _MIN_DAMPING),
            )
            self._gradient, self._curvature = gradient, hessian.reshape(size, size)
        else:
            self._damping = max(self._damping * 8, 0.05)
        if self._first_curvature is None:
            self._first_curvature = self._curvature
        step_fn = _l1_step if self.objective.is_l1 else _l2_step
        step = step_fn(
            self.weights,
            self._gradient,
            self._curvature + self._damping * self._first_curvature,
        )
        self.trial = self.weights + step
        predicted_decrease = (
            self._penalty(self.weights)
            - self._penalty(self.trial)
            - self._gradient @ step
        )
        if predicted_decrease <= self.objective.tolerance * self._value:
            self.losses, self.trial, self._value = self.losses[1:], self.weights, np.inf

    def _penalty(self, weights: np.ndarray) -> float:
        return (
            np.abs(weights[:-1]).sum()
            if self.objective.is_l1
            else weights[:-1] @ weights[:-1] / 2
        )


def _l2_step(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    penalty_mask = np.append(np.ones(len(weights) - 1), 0)
    return -np.linalg.solve(
        curvature + np.diag(penalty_mask), gradient + penalty_mask * weights
    )


def _l1_step(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Compute the step by coordinate descent, which gives exact zeros. The intercept stays optimal at every update."""
    intercept_coupling = curvature[-1, :-1] / curvature[-1, -1]
    reduced_hessian = curvature[:-1, :-1] - np.outer(
        intercept_coupling, curvature[-1, :-1]
    )
    new_weights = weights[:-1].copy()
    reduced_gradient = gradient[:-1] - gradient[-1] * intercept_coupling
    nonconstant_features = np.flatnonzero(
        reduced_hessian.diagonal() > 1e-12 * curvature.diagonal()[:-1]
    ).tolist()
    for _ in range(_MAX_SWEEPS):
        prev_weights = new_weights.copy()
        for feature in nonconstant_features:
            second_deriv = reduced_hessian[feature, feature]
            linear_term = (
                second_deriv * new_weights[feature] - reduced_gradient[feature]
            )
            weight = (linear_term - max(-1.0, min(1.0, linear_term))) / second_deriv
            reduced_gradient += (weight - new_weights[feature]) * reduced_hessian[
                feature
            ]
            new_weights[feature] = weight
        if np.abs(new_weights - prev_weights).max(initial=0) <= 1e-3 * np.abs(
            new_weights - weights[:-1]
        ).max(initial=0):
            break
    step = new_weights - weights[:-1]
    return np.append(
        step, -gradient[-1] / curvature[-1, -1] - intercept_coupling @ step
    )
