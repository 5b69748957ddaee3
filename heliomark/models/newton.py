"""Newton's method for regularized logistic regression.

The solver depends on the data only through `loss_terms`, whose results are additive, so Spark can
sum them over any number of partitions. The optimization itself uses one small matrix per model.

Coefficient vectors store the intercept last.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from heliomark.session import register_module_by_value

register_module_by_value(__name__)

# A fit has converged when the predicted decrease from its next step is at most this fraction of the objective.
TOLERANCE = 1e-8
MAX_PASSES = 200


@dataclass(frozen=True, eq=False)
class Penalty:
    """Regularization term: half the squared `precision`-weighted distance from `center`, plus an `l1`-weighted L1 norm."""

    precision: np.ndarray
    center: np.ndarray
    l1: np.ndarray

    @classmethod
    def elastic_net(
        cls, n_features: int, c: float = 1.0, l1_ratio: float = 0.0
    ) -> "Penalty":
        """Build an elastic-net penalty of strength `1 / c`, excluding the intercept. Defaults to half the squared L2 norm."""
        strength = np.append(np.full(n_features, 1 / c), 0.0)
        return cls(
            np.diag((1 - l1_ratio) * strength),
            np.zeros(n_features + 1),
            l1_ratio * strength,
        )


def design_matrix(
    values: np.ndarray, center: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Standardize the feature rows and append a column of ones for the intercept."""
    return np.column_stack([(values - center) / spread, np.ones(len(values))])


def loss_terms(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Return the weighted log loss, its gradient and its flattened Hessian, concatenated into one vector."""
    log_odds = design @ coefficients
    loss_if_low = np.logaddexp(0, log_odds)
    loss_if_high = loss_if_low - log_odds
    gradient = (weights * (np.exp(-loss_if_high) - labels)) @ design
    weighted_design = (
        design * np.sqrt(weights * np.exp(-loss_if_high - loss_if_low))[:, None]
    )
    return np.concatenate(
        [
            [weights @ (loss_if_low - labels * log_odds)],
            gradient,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


def _solve_lasso(
    hessian: np.ndarray, linear_term: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize `w H w / 2 - linear_term w + l1 |w|` by feature-sign search (Lee, Battle, Raina and Ng, 2006)."""
    current, unpenalized = start.copy(), l1 == 0
    signs = np.where(unpenalized, 0.0, np.sign(start))
    # Every iteration decreases the objective, so hitting the iteration limit only costs the caller another pass.
    for _ in range(10 * len(start)):
        active = unpenalized | (signs != 0)
        candidate = np.zeros_like(current)
        candidate[active] = np.linalg.solve(
            hessian[active][:, active], (linear_term - l1 * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if len(sign_flips):
            step_sizes = current[sign_flips] / (current - candidate)[sign_flips]
            current += step_sizes.min() * (candidate - current)
            current[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0.0
            continue
        current = candidate
        neg_gradient = linear_term - hessian @ candidate
        kkt_violation = np.where(active, 0.0, np.abs(neg_gradient) - l1 * (1 + 1e-6))
        if kkt_violation.max() <= 0:
            break
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    return current


class NewtonSolver:
    """Optimizer state for one model. `coefficients` holds the next iterate to evaluate, or the solution once converged."""

    def __init__(self, penalty: Penalty, start: np.ndarray | None = None):
        self.coefficients = penalty.center if start is None else start
        self.hessian = penalty.precision
        self.objective = np.inf
        self.converged = False
        self._penalty, self._accepted = penalty, self.coefficients

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step given all rows' `loss_terms` at `coefficients`, or halve the last step if the objective rose."""
        current = self.coefficients
        penalty = self._penalty
        size = len(self.coefficients)
        l2_gradient = penalty.precision @ (current - penalty.center)
        objective = (
            terms[0]
            + l2_gradient @ (current - penalty.center) / 2
            + penalty.l1 @ np.abs(current)
        )
        if objective > self.objective:
            self.coefficients = (self._accepted + current) / 2
            return
        gradient = terms[1 : size + 1] + l2_gradient
        self.hessian = terms[size + 1 :].reshape(size, size) + penalty.precision
        self._accepted, self.objective = current, objective
        self.coefficients = _solve_lasso(
            self.hessian, self.hessian @ current - gradient, penalty.l1, current
        )
        predicted_decrease = gradient @ (current - self.coefficients) + penalty.l1 @ (
            np.abs(current) - np.abs(self.coefficients)
        )
        self.converged = predicted_decrease <= TOLERANCE * objective


def run_solvers(
    solvers: Sequence[NewtonSolver],
    evaluate: Callable[[list[int]], Mapping[int, np.ndarray]],
) -> None:
    """Run all solvers to convergence, sharing each pass over the data.

    `evaluate` makes one pass. It takes the indexes of the unconverged solvers and returns the
    `loss_terms` at their current coefficients, keyed by index.
    """
    for _ in range(MAX_PASSES):
        pending = [
            index for index, solver in enumerate(solvers) if not solver.converged
        ]
        if not pending:
            return
        for index, terms in evaluate(pending).items():
            solvers[index].advance(terms)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )
