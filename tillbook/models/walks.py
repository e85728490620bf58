"""Markov chain absorption probabilities, solved on transition arrays without building a matrix."""

from __future__ import annotations

import sys
from collections import deque

import numpy as np
from pyspark import cloudpickle

TOLERANCE = 1e-15
_MAX_SEARCH_DIRECTIONS = 40

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def absorption_probabilities(
    chain_ids: np.ndarray,
    visits: np.ndarray,
    is_goal: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each state's probability of absorption in a goal state; exactly 0 if unreachable.

    States must be numbered in `chain_ids` order. `counts` holds the observed count of each
    transition, and a state's remaining `visits` count as absorptions. States with at most one
    outgoing transition, such as one-off error messages, are eliminated by substitution first, one
    random independent set per pass. The reduced system is solved iteratively.
    """
    num_states = len(visits)
    rng = np.random.default_rng(0)
    outflow = visits.astype(float)
    weight = counts.astype(float)
    goal_weight = (outflow - np.bincount(source, weight, num_states)) * is_goal
    remaining = np.ones(num_states, bool)
    substitutions = []
    while (
        eligible := remaining & (np.bincount(source, minlength=num_states) <= 1)
    ).any():
        selected = eligible & (rng.random(num_states) < 0.5)
        selected[source[selected[target]]] = False
        successor = np.arange(num_states)
        transition_prob = np.zeros(num_states)
        from_selected = selected[source]
        successor[source[from_selected]], transition_prob[source[from_selected]] = (
            target[from_selected],
            weight[from_selected] / outflow[source[from_selected]],
        )
        substitutions.append(
            (np.flatnonzero(selected), successor[selected], transition_prob[selected])
        )
        remaining &= ~selected

        goal_weight += np.bincount(
            source, weight * (selected * goal_weight / outflow)[target], num_states
        )
        weight = (
            weight * np.where(selected, transition_prob, 1)[target] * ~from_selected
        )
        target = successor[target]
        outflow -= np.bincount(source, weight * (source == target), num_states)
        edge_mask = (source != target) & (weight > 0)
        edges, edge_idx = np.unique(
            (source << 32 | target)[edge_mask], return_inverse=True
        )
        source = edges >> 32
        target = edges & 0xFFFFFFFF
        weight = np.bincount(edge_idx, weight[edge_mask])

    probs = goal_weight / outflow
    order = np.lexsort((target, source))
    for edges in filter(
        len, np.split(order, np.flatnonzero(np.diff(chain_ids[source[order]])) + 1)
    ):
        states, endpoints = np.unique(
            [source[edges], target[edges]], return_inverse=True
        )
        scale = outflow[states] ** -0.5
        row_idx, col_idx = endpoints.reshape(2, -1)
        values = weight[edges] * scale[row_idx] * scale[col_idx]
        probs[states] = (
            _solve(row_idx, col_idx, values, goal_weight[states] * scale) * scale
        )
    for states, successor, transition_prob in reversed(substitutions):
        probs[states] += transition_prob * probs[successor]
    return probs.clip(0, 1)


def _solve(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve x - Px = `rhs` for sparse P using conjugate residuals (Eisenstat et al., 1983).

    Neither a state's incoming nor outgoing transition count exceeds its visit count, so the system
    is positive definite and every iteration reduces the residual. There is no iteration limit.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    history = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
    while residual @ residual > TOLERANCE**2 * (rhs @ rhs):
        direction = residual
        matvec = direction - np.bincount(row_idx, values * direction[col_idx], len(rhs))
        for prev_direction, prev_matvec in history:
            coeff = matvec @ prev_matvec
            direction = direction - coeff * prev_direction
            matvec = matvec - coeff * prev_matvec
        norm = np.linalg.norm(matvec)
        if norm <= 1e-10 * np.linalg.norm(residual) and history:
            # Rounding error caused a numerical breakdown; restart from the current residual.
            history.clear()
            continue
        history.append((direction / norm, matvec / norm))
        step_size = residual @ matvec / norm**2
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
    return solution
