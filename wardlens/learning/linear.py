"""Batched training of logistic regression and kernel SVM models with Newton's method.

Each iteration is one pass over the samples, in which every partition contributes to the gradient
and Hessian of every unconverged fit. A few passes therefore replace the hundreds of jobs that MLlib
runs per model, and no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame

from wardlens.learning.samples import (
    SampleBlock,
    FitSpec,
    Samples,
    LearnerVariant,
    apply_models,
    blocks_of,
    reduce_training_rows,
)
from wardlens.operators.ranking import sample_rows

# Keeps the Hessian invertible with duplicate landmarks or only one class.
RIDGE = 1e-8
BACKTRACK_FACTOR = 3

# Oversample landmark candidates by this factor, because some of the sampled rows are held out.
LANDMARK_POOL_FACTOR = 4


@dataclass(frozen=True)
class SmoothLoss:
    """The softplus loss ``log(1 + exp(sharpness * (margin - signed score))) / sharpness``.

    Margin 0 and sharpness 1 give logistic loss; margin 1 and high sharpness approximate hinge loss.
    The first step uses ``first_curvature`` because hinge loss has no curvature at zero weights.
    """

    margin: float
    sharpness: float
    first_curvature: float


LOGISTIC_LOSS = SmoothLoss(margin=0.0, sharpness=1.0, first_curvature=0.25)
HINGE_LOSS = SmoothLoss(margin=1.0, sharpness=10.0, first_curvature=0.5)


class Basis(Protocol):
    """A set of basis functions of ``x``. A model is their weighted sum plus an intercept."""

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Expand ``x`` into one column per basis function."""

    def penalty(self) -> np.ndarray:
        """Return the matrix ``P`` of the regularisation term ``w' P w / 2``."""


@dataclass(frozen=True)
class _LinearBasis:
    width: int
    cost: float = 1.0

    def expand(self, x: np.ndarray) -> np.ndarray:
        return x

    def penalty(self) -> np.ndarray:
        return np.eye(self.width) / self.cost


@dataclass(frozen=True)
class _RbfBasis:
    landmarks: np.ndarray
    gamma: float
    cost: float

    def expand(self, x: np.ndarray) -> np.ndarray:
        squared_norms = (x**2).sum(axis=1)[:, None] + (self.landmarks**2).sum(axis=1)
        return np.exp(
            -self.gamma * np.maximum(squared_norms - 2 * x @ self.landmarks.T, 0)
        )

    def penalty(self) -> np.ndarray:
        return self.expand(self.landmarks) / self.cost


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimising ``cost`` times the summed log loss plus ``||w||^2 / 2``.

    The features are not scaled, and the intercept is not penalised.
    """

    max_iterations: int = 2000
    tolerance: float = 1e-6
    threshold: float = 0.5
    cost: float = 1.0
    shares_passes: ClassVar[bool] = True

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Fit every model and score rows with the probability of class 1."""
        return self.score_variants(
            samples, [LearnerVariant(self, fit) for fit in fits], all_rows=all_rows
        )

    @staticmethod
    def score_variants(
        samples: Samples, variants: Sequence[LearnerVariant], *, all_rows: bool = False
    ) -> DataFrame:
        """Fit and score ``cost`` variants in shared passes, using the strictest stopping criteria."""
        fits = [fit for _, fit in variants]
        bases = [
            _LinearBasis(len(fit.features), learner.cost) for learner, fit in variants
        ]
        max_iterations = max(learner.max_iterations for learner, _ in variants)
        tolerance = min(learner.tolerance for learner, _ in variants)
        weights = minimise_loss(
            samples, fits, bases, LOGISTIC_LOSS, max_iterations, tolerance
        )

        def predict_probability(fit_idx: int, block: SampleBlock) -> np.ndarray:
            return _sigmoid(
                _build_design_matrix(bases[fit_idx], block.x) @ weights[fit_idx]
            )

        return apply_models(samples, fits, predict_probability, all_rows)


@dataclass(frozen=True)
class KernelSvm:
    """A support vector classifier with a Gaussian (RBF) kernel. The score is the margin.

    The exact kernel matrix is quadratic in the row count, so the decision function is restricted to
    kernels centred on ``landmarks`` training rows (the Nystroem method) and fitted on all rows.
    ``gamma`` is ``1 / (n_features * variance)``, using the variance of all training feature values.
    """

    landmarks: int = 128
    max_iterations: int = 100
    tolerance: float = 1e-4
    threshold: float = 0.0
    cost: float = 1.0

    def score(
        self, samples: Samples, fits: Sequence[FitSpec], *, all_rows: bool = False
    ) -> DataFrame:
        """Fit every model and score rows with the signed margin."""
        bases = self._bases(samples, fits)
        weights = minimise_loss(
            samples, fits, bases, HINGE_LOSS, self.max_iterations, self.tolerance
        )

        def predict_margin(fit_idx: int, block: SampleBlock) -> np.ndarray:
            # Floating-point error in matrix products varies by row position; round so equal rows tie.
            return np.round(
                _build_design_matrix(bases[fit_idx], block.x) @ weights[fit_idx], 8
            )

        return apply_models(samples, fits, predict_margin, all_rows)

    def _bases(self, samples: Samples, fits: Sequence[FitSpec]) -> list[Basis]:
        def compute_moment_sums(_: int, block: SampleBlock) -> np.ndarray:
            return np.array([block.x.size, block.x.sum(), (block.x**2).sum()])

        def compute_gamma(fit_idx: int, sums: np.ndarray) -> np.ndarray:
            mean, mean_square = sums[1:] / max(sums[0], 1)
            scaled_variance = len(fits[fit_idx].features) * (mean_square - mean**2)
            return np.array([1 / scaled_variance if scaled_variance > 0 else 1.0])

        gammas = reduce_training_rows(
            samples, dict(enumerate(fits)), compute_moment_sums, compute_gamma
        )
        if not gammas:
            return [_LinearBasis(len(fit.features)) for fit in fits]
        candidates_df = sample_rows(
            samples.rows, "id", LANDMARK_POOL_FACTOR * self.landmarks
        )
        blocks = map(blocks_of(candidates_df.toArrow()), fits)
        return [
            _RbfBasis(
                block.x[~block.held_out][: self.landmarks],
                gammas[fit_idx][0],
                self.cost,
            )
            for fit_idx, block in enumerate(blocks)
        ]


def minimise_loss(
    samples: Samples,
    fits: Sequence[FitSpec],
    bases: Sequence[Basis],
    loss: SmoothLoss,
    max_iterations: int,
    tolerance: float,
) -> list[np.ndarray]:
    """Return the weights (intercept last) that minimise summed loss plus penalty for each fit.

    A fit converges when the expected relative decrease in its objective is within ``tolerance``.
    A step that increases the objective is shortened and retried (backtracking line search).
    """
    weights = [np.zeros(len(basis.penalty()) + 1) for basis in bases]
    steps = [np.zeros_like(fit_weights) for fit_weights in weights]
    best_objectives = [np.inf] * len(fits)
    active_fits = dict(enumerate(fits))
    for _ in range(max_iterations):
        trial_weights = {
            fit_idx: weights[fit_idx] + steps[fit_idx] for fit_idx in active_fits
        }
        results = _compute_newton_steps(
            samples, active_fits, bases, loss, trial_weights
        )
        active_fits = {}
        for fit_idx, result in results.items():
            objective, expected_decrease = result[:2]
            if objective > best_objectives[fit_idx]:
                steps[fit_idx] = steps[fit_idx] / BACKTRACK_FACTOR
            else:
                weights[fit_idx], steps[fit_idx] = trial_weights[fit_idx], result[2:]
                best_objectives[fit_idx] = objective
                if expected_decrease <= tolerance * max(objective, 1.0):
                    continue
            active_fits[fit_idx] = fits[fit_idx]
        if not active_fits:
            break
    return [fit_weights + step for fit_weights, step in zip(weights, steps)]


def _compute_newton_steps(
    samples: Samples,
    fits: dict[int, FitSpec],
    bases: Sequence[Basis],
    loss: SmoothLoss,
    trial_weights: dict[int, np.ndarray],
) -> dict[int, np.ndarray]:
    """Return each fit's objective, expected decrease and Newton step at its trial weights."""

    def compute_derivatives(fit_idx: int, block: SampleBlock) -> np.ndarray:
        design = _build_design_matrix(bases[fit_idx], block.x)
        sign = 2.0 * block.labels - 1
        margin_violation = loss.sharpness * (
            loss.margin - sign * (design @ trial_weights[fit_idx])
        )
        slope = _sigmoid(margin_violation)
        curvature = loss.sharpness * slope * (1 - slope)
        if not trial_weights[fit_idx].any():
            curvature[:] = loss.first_curvature
        weighted = design * np.sqrt(curvature)[:, None]
        total_loss = np.logaddexp(0, margin_violation).sum() / loss.sharpness
        return np.concatenate(
            [[total_loss], -(sign * slope) @ design, (weighted.T @ weighted).ravel()]
        )

    def solve_newton_step(fit_idx: int, sums: np.ndarray) -> np.ndarray:
        weights = trial_weights[fit_idx]
        penalty = np.pad(bases[fit_idx].penalty(), (0, 1))
        gradient = sums[1 : len(weights) + 1] + penalty @ weights
        hessian = sums[len(weights) + 1 :].reshape(penalty.shape) + penalty
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), -gradient)
        return np.concatenate(
            [[sums[0] + weights @ penalty @ weights / 2, -gradient @ step], step]
        )

    return reduce_training_rows(samples, fits, compute_derivatives, solve_newton_step)


def _build_design_matrix(basis: Basis, x: np.ndarray) -> np.ndarray:
    return np.column_stack([basis.expand(x), np.ones(len(x))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
