"""A gated recurrent layer in NumPy, forwards and backwards.

Arrays are ordered (steps, lanes, features). Inputs come already projected to
three parts of the state's size: update gate, reset gate, candidate.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run(x: np.ndarray, there: np.ndarray, u: np.ndarray, keep: bool = False, h: np.ndarray | None = None) -> tuple[np.ndarray, list]:
    """States after each step, from state ``h`` or 0 on. Where ``there`` is 0 a lane keeps its state. ``keep`` saves what run_back needs."""
    size = len(u)
    h = np.zeros((x.shape[1], size), np.float32) if h is None else h
    states, saved = np.empty((*x.shape[:2], size), np.float32), []
    for t in range(len(x)):
        gates = sigmoid(x[t, :, :2 * size] + h @ u[:, :2 * size])
        z, r = gates[:, :size] * there[t], gates[:, size:]
        c = np.tanh(x[t, :, 2 * size:] + (r * h) @ u[:, 2 * size:])
        if keep:
            saved.append((h, z, r, c))
        h = h + z * (c - h)
        states[t] = h
    return states, saved


def run_back(grad: np.ndarray, there: np.ndarray, u: np.ndarray, saved: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for the inputs and the weights ``u``, from those for the states."""
    size = len(u)
    dx, du, dh = np.empty((*grad.shape[:2], 3 * size), np.float32), np.zeros_like(u), np.zeros(grad.shape[1:], np.float32)
    for t in range(len(grad) - 1, -1, -1):
        h, z, r, c = saved[t]
        dh = dh + grad[t]
        dc = dh * z * (1 - c * c)
        dz = dh * (c - h) * z * (1 - z) * there[t]
        drh = dc @ u[:, 2 * size:].T
        dgates = np.concatenate([dz, drh * h * r * (1 - r)], 1)
        dx[t] = np.concatenate([dgates, dc], 1)
        du += np.concatenate([h.T @ dgates, (r * h).T @ dc], 1)
        dh = dh * (1 - z) + drh * r + dgates @ u[:, :2 * size].T
    return dx, du
