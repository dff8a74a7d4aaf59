"""Newton conjugate gradient (Newton-CG) optimiser for losses that need a full pass over the data.

An optimiser is a generator that yields a request for the next pass and receives the aggregates, so
several optimisers can share each pass. The full Hessian is never materialized. Tasks aggregate
Hessian-vector products, the diagonal, and the block for a few stiff (badly scaled) features whose
large values would otherwise slow CG convergence.
"""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

# Line search step multipliers, all evaluated in one pass. The full step comes first.
STEP_SIZES = 2.0 ** np.array([0, 1, 2, 3, 4, -1, -2, -3, -4, -6, -8, -12, -16, -24])
# Accept a step if it achieves at least this fraction of the best decrease across all step sizes.
SUFFICIENT_DECREASE = 0.8
# Stop CG once the residual falls to this fraction of its initial norm.
RELATIVE_RESIDUAL_TOLERANCE = 0.2

_ROUNDING_TOLERANCE = 1e-14
_BLOCK_DAMPING = 1e-12


class LossRequest(NamedTuple):
    """A request for a Hessian-vector product or a trial step at `point` along `direction`."""

    point: np.ndarray
    direction: np.ndarray
    is_trial: bool


class LossAggregates(NamedTuple):
    """The result of a `LossRequest`, summed over `n` samples.

    For a Hessian-vector product, `vector` holds the product. For a trial step, `losses` has one
    entry per `STEP_SIZES` value, and the gradient (`vector`) and the Hessian's `diagonal` and
    `block` are evaluated at the end of the full step.
    """

    n: float
    losses: np.ndarray
    vector: np.ndarray
    diagonal: np.ndarray
    block: np.ndarray


class OptimisationResult(NamedTuple):
    """The final iterate, with its objective value and Hessian diagonal."""

    point: np.ndarray
    value: float
    curvature: np.ndarray
    n: int


Optimiser = Generator[LossRequest, LossAggregates, OptimisationResult]


def minimise(
    initial_point: np.ndarray,
    prior_precision: np.ndarray,
    mu: float,
    stiff_indices: np.ndarray,
    tolerance: float,
) -> Optimiser:
    """Minimise a convex loss summed over n samples, plus n * mu * |w|^2 and a Gaussian prior term.

    The prior term is half of `prior_precision` times each weight's squared distance from
    `initial_point`. The penalties bound the optimality gap, so `tolerance` is a guaranteed bound
    on the relative gap.
    """
    point = initial_point
    aggregates = yield LossRequest(point, np.zeros_like(initial_point), is_trial=True)
    if aggregates.n == 0:
        return OptimisationResult(initial_point, 0.0, prior_precision, 0)
    weight_decay = 2 * mu * aggregates.n
    penalty_curvature = weight_decay + prior_precision

    def compute_penalty(weights: np.ndarray) -> float:
        return (
            weight_decay * weights @ weights
            + prior_precision @ (weights - initial_point) ** 2
        ) / 2

    while True:
        objective = aggregates.losses[0] + compute_penalty(point)
        gradient = (
            aggregates.vector
            + weight_decay * point
            + prior_precision * (point - initial_point)
        )
        if gradient @ (gradient / penalty_curvature) / 2 <= tolerance * objective:
            return OptimisationResult(
                point,
                objective,
                aggregates.diagonal + penalty_curvature,
                int(aggregates.n),
            )
        step = yield from _solve_newton_step(
            point, gradient, aggregates, penalty_curvature, stiff_indices
        )
        while True:
            aggregates = yield LossRequest(point, step, is_trial=True)
            decreases = (
                objective
                - aggregates.losses
                - [compute_penalty(point + size * step) for size in STEP_SIZES]
            )
            if (
                decreases[0]
                >= SUFFICIENT_DECREASE * max(decreases.max(), 0)
                - _ROUNDING_TOLERANCE * objective
            ):
                break
            step = step * (
                STEP_SIZES[decreases.argmax()]
                if decreases.max() > 0
                else STEP_SIZES.min()
            )
        point = point + step


def _solve_newton_step(
    point: np.ndarray,
    gradient: np.ndarray,
    aggregates: LossAggregates,
    penalty_curvature: np.ndarray,
    stiff_indices: np.ndarray,
) -> Generator[LossRequest, LossAggregates, np.ndarray]:
    """Approximately solve Hessian * step = -gradient by preconditioned CG, one pass per iteration."""
    diagonal = aggregates.diagonal + penalty_curvature
    scales = np.sqrt(diagonal[stiff_indices])
    block = aggregates.block / np.outer(scales, scales)
    np.fill_diagonal(block, 1 + _BLOCK_DAMPING)
    inverse_cholesky = np.linalg.inv(np.linalg.cholesky(block)) / scales

    def precondition(residual: np.ndarray) -> np.ndarray:
        result = residual / diagonal
        result[stiff_indices] = inverse_cholesky.T @ (
            inverse_cholesky @ residual[stiff_indices]
        )
        return result

    step, residual = np.zeros_like(point), -gradient
    direction = precondition(residual)
    squared_norm = residual @ direction
    stop_threshold = RELATIVE_RESIDUAL_TOLERANCE**2 * squared_norm
    while squared_norm > stop_threshold:
        product = (
            yield LossRequest(point, direction, is_trial=False)
        ).vector + penalty_curvature * direction
        step_size = squared_norm / (direction @ product)
        step, residual = step + step_size * direction, residual - step_size * product
        preconditioned_residual = precondition(residual)
        squared_norm, previous_squared_norm = (
            residual @ preconditioned_residual,
            squared_norm,
        )
        direction = (
            preconditioned_residual + squared_norm / previous_squared_norm * direction
        )
    return step
