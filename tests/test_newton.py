import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliomark.models.newton import NewtonSolver, Penalty, run_solvers, loss_terms
from tests.checks import predict_probabilities, add_intercept_column


def make_logistic_problem(seed, n_rows, noise):
    """Generate data with collinear, duplicate and constant features, both classes, and non-uniform sample weights."""
    rng = np.random.default_rng(seed)
    latent = rng.normal(size=(n_rows, 3))
    features = latent @ rng.normal(size=(3, 8)) + 0.05 * rng.normal(size=(n_rows, 8))
    features = np.column_stack([features, features[:, 0], np.zeros(n_rows)])
    signal = latent[:, 0] + noise * rng.normal(size=n_rows)
    return (
        features,
        (signal > np.median(signal)).astype(float),
        rng.uniform(0.5, 2, n_rows),
    )


def run_newton_solver(features, labels, weights, penalty):
    solver = NewtonSolver(penalty)
    run_solvers(
        [solver],
        lambda _: {
            0: loss_terms(
                add_intercept_column(features), labels, weights, solver.coefficients
            )
        },
    )
    return solver


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(2, 200),
    noise=st.sampled_from([0.0, 1.0]),
    c=st.sampled_from([1e-4, 0.05, 1.0, 1e4]),
    l1_ratio=st.sampled_from([0.0, 0.1, 0.9]),
)
def test_solution_satisfies_optimality_conditions(seed, n_rows, noise, c, l1_ratio):
    features, labels, weights = make_logistic_problem(seed, n_rows, noise)
    penalty = Penalty.elastic_net(features.shape[1], c, l1_ratio)
    coefs = run_newton_solver(features, labels, weights, penalty).coefficients
    gradient = (
        weights * (predict_probabilities(features, coefs) - labels)
    ) @ add_intercept_column(features) + penalty.precision @ coefs
    kkt_violations = np.where(
        coefs == 0,
        np.abs(gradient) - penalty.l1,
        np.abs(gradient + penalty.l1 * np.sign(coefs)),
    )
    assert kkt_violations.max() < 1e-5
    assert coefs[-2] == 0


def test_loss_terms_are_additive_across_partitions():
    features, labels, weights = make_logistic_problem(0, 50, 1.0)
    design = add_intercept_column(features)
    coefficients = np.linspace(-1, 1, 11)
    partial_terms = [
        loss_terms(design[i::3], labels[i::3], weights[i::3], coefficients)
        for i in range(3)
    ]
    assert sum(partial_terms) == pytest.approx(
        loss_terms(design, labels, weights, coefficients)
    )


def test_incremental_fit_approximates_full_batch_fit():
    features, labels, weights = make_logistic_problem(1, 3000, 1.0)
    prior = penalty = Penalty(np.eye(11), np.zeros(11), np.zeros(11))
    for batch in range(10):
        solver = run_newton_solver(
            features[batch::10], labels[batch::10], weights[batch::10], penalty
        )
        penalty = Penalty(solver.hessian, solver.coefficients, np.zeros(11))
    full_fit = run_newton_solver(features, labels, weights, prior)
    assert predict_probabilities(features, penalty.center) == pytest.approx(
        predict_probabilities(features, full_fit.coefficients), abs=0.01
    )
