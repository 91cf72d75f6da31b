"""L-BFGS fitting of linear models on datasets too large for MLlib to copy. All models share each pass over the data.

The regularised loss matches ``linear.fit_linear``. Each pass is one Spark job that returns a gradient per model.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence
from functools import partial

import numpy as np

from platewise.models.blocks import Block, RowBlocks, Sums
from platewise.models.census import DatasetStats, Examples
from platewise.models.linear import COEFFICIENT_SPREAD, add_missing_outcomes
from platewise.models.network import Network, compute_metric_sums_and_gradient

# A fit has converged once a full step is predicted to reduce the mean loss by less than this.
TOLERANCE = 1e-9

# Selects a model's training rows from a block and standardises them.
ExampleSelector = Callable[[Block], Examples]
Preconditioner = Callable[[np.ndarray], np.ndarray]


def _compute_gram_matrices(
    pickers: Mapping[int, ExampleSelector], block: Block
) -> Sums:
    inputs_by_model = {
        model_id: selector(block).inputs.astype(np.float64)
        for model_id, selector in pickers.items()
    }
    return {model_id: inputs.T @ inputs for model_id, inputs in inputs_by_model.items()}


def _compute_gradients(
    trials: Mapping[int, tuple[ExampleSelector, np.ndarray, Network]], block: Block
) -> Sums:
    sums = {}
    for model_id, (selector, class_indices, network) in trials.items():
        inputs, labels = selector(block)
        sums[model_id] = compute_metric_sums_and_gradient(
            network, inputs.astype(np.float64), class_indices[labels]
        )
    return sums


def _build_preconditioner(
    gram_matrix: np.ndarray, label_counts: np.ndarray
) -> Preconditioner:
    """Approximate the initial inverse Hessian, so that correlated features and rare outcomes don't slow convergence."""
    priors = label_counts / label_counts.sum()
    feature_eigvals, feature_eigvecs = np.linalg.eigh(gram_matrix)
    outcome_eigvals, outcome_eigvecs = np.linalg.eigh(
        np.diag(priors) - np.outer(priors, priors)
    )
    curvature = np.outer(feature_eigvals, outcome_eigvals) + COEFFICIENT_SPREAD**-2

    def precondition(gradient: np.ndarray) -> np.ndarray:
        weights = (
            feature_eigvecs
            @ (feature_eigvecs.T @ gradient[:-1] @ outcome_eigvecs / curvature)
            @ outcome_eigvecs.T
        )
        return np.vstack([weights, gradient[-1] / label_counts])

    return precondition


def _compute_lbfgs_step(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = precondition(direction)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)) * step
        )
    return direction


def _minimise_lbfgs(
    gram_matrix: np.ndarray, label_counts: np.ndarray
) -> Generator[Network, Sums, Network]:
    """Yield candidate networks, receive each one's summed loss and gradient, and return the best on convergence."""

    def to_network(params: np.ndarray) -> Network:
        return Network.of([(params[:-1], params[-1])])

    best_params = np.vstack(
        [
            np.zeros((len(gram_matrix), len(label_counts))),
            np.log(label_counts / label_counts.sum()),
        ]
    )
    precondition = _build_preconditioner(gram_matrix, label_counts)
    history = []
    step = np.zeros_like(best_params)
    gradient = np.zeros_like(best_params)
    best_loss = np.inf
    while True:
        trial = best_params + step
        sums = yield to_network(trial)
        l2_grad = (
            np.vstack([trial[:-1], np.zeros(len(label_counts))]) / COEFFICIENT_SPREAD**2
        )
        loss = sums["loss"] + np.vdot(l2_grad, trial) / 2
        trial_grad = sums["gradient"].reshape(trial.shape) + l2_grad
        if not loss < best_loss:
            step = step / 2
            continue
        if np.vdot(step, trial_grad - gradient) > 0:
            history.append((step, trial_grad - gradient))
        best_params = trial
        gradient = trial_grad
        best_loss = loss
        step = _compute_lbfgs_step(gradient, history, precondition)
        if -np.vdot(gradient, step) <= TOLERANCE * label_counts.sum():
            return to_network(best_params)


def fit_linear_models(
    blocks: RowBlocks,
    pickers: Mapping[int, ExampleSelector],
    dataset_stats: Sequence[DatasetStats],
    max_passes: int,
) -> dict[int, Network]:
    """Fit one linear model per selector. The returned models take unscaled features.

    Each selector's rows must contain at least two outcomes. Raises ``ArithmeticError`` if a fit does not converge
    within ``max_passes``.
    """
    seen = {
        model_id: dataset_stats[model_id].training_labels > 0 for model_id in pickers
    }
    gram_matrices = blocks.sum_over_blocks(partial(_compute_gram_matrices, pickers))
    optimisers = {
        i: _minimise_lbfgs(gram_matrices[i], dataset_stats[i].training_labels[seen[i]])
        for i in pickers
    }
    candidates = {
        model_id: next(optimiser) for model_id, optimiser in optimisers.items()
    }
    networks = {}
    for _ in range(max_passes):
        trials = {
            i: (pickers[i], np.cumsum(seen[i]) - 1, candidate)
            for i, candidate in candidates.items()
            if i not in networks
        }
        for model_id, sums in blocks.sum_over_blocks(
            partial(_compute_gradients, trials)
        ).items():
            try:
                candidates[model_id] = optimisers[model_id].send(sums)
            except StopIteration as converged:
                stats = dataset_stats[model_id]
                (layer,) = converged.value.for_unscaled_inputs(
                    stats.mean, stats.scale
                ).layers
                networks[model_id] = add_missing_outcomes(layer, stats)
        if len(networks) == len(pickers):
            return networks
    raise ArithmeticError(f"a linear model has not converged after {max_passes} passes")
