"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node takes one of a small set of states. Each parent-child state pair has a potential that is
log-linear in the child's features. Messages are passed level by level, vectorised across trees.
"""

from dataclasses import dataclass

import numpy as np

STEPS = 60
L2_PENALTY = 0.3
# Number of past updates that L-BFGS keeps to approximate the inverse Hessian.
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as per-node `features`, `parents` (-1 for a root) and `depths`."""

    features: np.ndarray
    parents: np.ndarray
    depths: np.ndarray


def group_nodes_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting with the roots."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)


def edge_marginals(
    forest: Forest, weights: np.ndarray, above_roots: int
) -> tuple[np.ndarray, float]:
    """Return the edge marginals `[parent state, node state, node]` and the log partition function.

    `weights` is indexed by `[parent state, node state, feature]`. `above_roots` is the fixed state
    of the virtual parent shared by all roots.
    """
    nodes_by_depth = group_nodes_by_depth(forest.depths)
    edges = (weights.reshape(-1, weights.shape[2]) @ forest.features.T).astype(
        np.float64
    )
    edges = edges.reshape(*weights.shape[:2], -1)
    # The extra last column represents the roots' virtual parent (index -1).
    upward_messages = np.zeros((len(weights), len(forest.parents) + 1))
    for nodes in reversed(nodes_by_depth):
        scores = edges[:, :, nodes] + upward_messages[:, nodes]
        max_scores = scores.max(axis=1, keepdims=True)
        potentials = np.exp(scores - max_scores)
        totals = potentials.sum(axis=1, keepdims=True)
        edges[:, :, nodes] = potentials / totals
        for incoming, message in zip(
            upward_messages, (max_scores + np.log(totals))[:, 0]
        ):
            np.add.at(incoming, forest.parents[nodes], message)

    # Each edge now holds P(node state | parent state), with the node's subtree marginalised out.
    marginals = np.zeros_like(upward_messages)
    marginals[above_roots, -1] = 1
    for nodes in nodes_by_depth:
        joint = edges[:, :, nodes] * marginals[:, None, forest.parents[nodes]]
        edges[:, :, nodes], marginals[:, nodes] = joint, joint.sum(axis=0)
    return edges, upward_messages[above_roots, -1]


def fit_weights(
    forest: Forest,
    states: np.ndarray,
    state_count: int,
    above_roots: int,
    steps: int = STEPS,
) -> np.ndarray:
    """Fit maximum a posteriori weights to the observed node `states` under a Gaussian prior."""
    features = forest.features.astype(np.float64)
    one_hot = np.zeros((state_count, state_count, len(states)))
    one_hot[
        np.append(states, above_roots)[forest.parents], states, np.arange(len(states))
    ] = 1
    observed = one_hot @ features

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, log_z = edge_marginals(forest, weights, above_roots)
        loss = (
            log_z
            - np.vdot(weights, observed)
            + L2_PENALTY * np.vdot(weights, weights) / 2
        )
        return loss, marginals @ features - observed + L2_PENALTY * weights

    weights, history = np.zeros_like(observed), []
    loss, gradient = loss_and_gradient(weights)
    for _ in range(steps):
        step = -_newton_step(gradient, history)
        while (trial := loss_and_gradient(weights + step))[0] > loss and abs(
            step
        ).max() > 1e-9:
            step /= 2
        if abs(step).max() <= 1e-9:
            break
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        weights, (loss, gradient) = weights + step, trial
    return weights


def _newton_step(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction
