"""A gated recurrent language model in NumPy.

The vocabulary is a square grid of classes and members: a token's probability
is that of its class times that of the member within the class, so each softmax
stays narrow.  The grid grows with the corpus.  A document is an array of
tokens; every one of them is predicted and moves the state.

Documents run side by side in lanes, one after another; the state carries on
from window to window and starts at zero with each document.  Gradients are
cut at the window's edge.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np

HIDDEN, WINDOW, LANES = 16, 16, 512
STEP_TOKENS = 1 << 14  # at least
WEIGHTS_A_TOKEN = 48
ROWS_AT_ONCE = 256
SCORED_AT_ONCE = 1 << 16
STEP_WEIGHTS = 1 << 14  # weights changed at once, few enough for the processor's cache
LEAST_SIDE = 32
END = 0


def grid_side(tokens: int) -> int:
    """Classes, and members of each, for a corpus: the vocabulary grows with the square root of its tokens."""
    return max(LEAST_SIDE, int(2 * tokens**0.25))


def shapes(side: int) -> dict[str, tuple[int, ...]]:
    return {
        "embed": (side * side, HIDDEN),
        "read": (HIDDEN, 3 * HIDDEN),
        "carry": (HIDDEN, 3 * HIDDEN),
        "bias": (3 * HIDDEN,),
        "to_class": (HIDDEN + 1, side),  # the last row is the bias
        "to_member": (side, HIDDEN + 1, side),
    }


def first_weights(counts: np.ndarray) -> np.ndarray:
    """Small random weights for a full grid of tokens; the output biases already give the tokens' frequencies."""
    rng, side = np.random.default_rng(0), isqrt(len(counts))
    w = {k: rng.normal(0, 0.3 if k in ("embed", "read") else 0.1, s).astype(np.float32) for k, s in shapes(side).items()}
    grid = (counts + 0.5).reshape(side, side)
    w["to_class"][-1] = np.log(grid.sum(1) / grid.sum())
    w["to_member"][:, -1] = np.log(grid / grid.sum(1, keepdims=True))
    return np.concatenate([v.ravel() for v in w.values()]).astype(np.float32)


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one weight vector by name; its length tells the grid's side."""
    out, at = {}, 0
    fixed = 6 * HIDDEN * HIDDEN + 3 * HIDDEN
    for k, shape in shapes(isqrt((len(flat) - fixed) // (2 * HIDDEN + 1))).items():
        size = int(np.prod(shape))
        out[k] = flat[at : at + size].reshape(shape)
        at += size
    return out


def lanes(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Documents dealt to lanes, by step and lane: tokens (-1 where none) and starts; and each one's place.

    The longest lane comes first, so the lanes still running are always the first ones.
    """
    width = min(LANES, len(docs))
    heap = [(0, k) for k in range(width)]
    where: list[tuple[int, int]] = [(0, 0)] * len(docs)
    for i in sorted(range(len(docs)), key=lambda i: -len(docs[i])):
        used, k = heapq.heappop(heap)
        where[i] = (used, k)
        heapq.heappush(heap, (used + len(docs[i]), k))
    rank = {k: r for r, (_, k) in enumerate(sorted(heap, reverse=True))}
    steps = max(used for used, _ in heap)
    tokens = np.full((steps, width), -1, np.int32)
    starts = np.zeros((steps, width), bool)
    for i, (at, k) in enumerate(where):
        where[i] = (at, rank[k])
        tokens[at : at + len(docs[i]), rank[k]] = docs[i]
        starts[at, rank[k]] = True
    return tokens, starts, where


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def choose(out: np.ndarray, weights: np.ndarray, want: np.ndarray, back: np.ndarray | None, grad: np.ndarray | None) -> np.ndarray:
    """Log-probability of each row's wanted column under a softmax; adds to the gradients if given.

    The rows of exponentials are never divided by their sums; the narrow sides
    of the products are.
    """
    rows, ones = np.arange(len(want)), np.ones(weights.shape[1], out.dtype)
    x = out @ weights
    logs = x[rows, want]
    total = np.exp(x, out=x) @ ones
    if not 1e-30 < total.min() <= total.max() < 1e30:  # beyond what plain exponentials can hold
        x = out @ weights
        x -= x.max(1, keepdims=True)
        logs = x[rows, want]
        total = np.exp(x, out=x) @ ones
    if grad is not None:
        x[rows, want] -= total
        grad += (out / total[:, None]).T @ x
        back += (x @ weights[:-1].T) / total[:, None]
    return logs - np.log(total)


def predict(w: dict, states: np.ndarray, targets: np.ndarray, grads: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each target after its state (0 for targets below 0), and with ``grads`` the states' gradients."""
    side = w["to_class"].shape[1]
    order = np.argsort(targets)[np.count_nonzero(targets < 0) :]  # by class, so that each class is one slice
    out = np.ones((len(order), HIDDEN + 1), states.dtype)
    out[:, :HIDDEN] = states[order]
    cls, member = np.divmod(targets[order], side)
    back = None if grads is None else np.zeros((len(order), HIDDEN), states.dtype)
    logs = np.empty(len(order), states.dtype)
    with np.errstate(over="ignore"):
        for a in range(0, len(order), ROWS_AT_ONCE):
            part = slice(a, a + ROWS_AT_ONCE)
            logs[part] = choose(out[part], w["to_class"], cls[part], *((None, None) if grads is None else (back[part], grads["to_class"])))
        edges = np.searchsorted(cls, np.arange(side + 1)).tolist()
        for c, (a, b) in enumerate(pairwise(edges)):
            if a < b:
                logs[a:b] += choose(out[a:b], w["to_member"][c], member[a:b], *((None, None) if grads is None else (back[a:b], grads["to_member"][c])))
    scores = np.zeros(len(targets), np.float32)
    scores[order] = logs
    if grads is None:
        return scores, None
    outer = np.zeros((len(targets), HIDDEN), states.dtype)
    outer[order] = back
    return scores, outer


def read_window(w: dict, state: np.ndarray, inputs: np.ndarray, starts: np.ndarray, kept: list | None = None) -> np.ndarray:
    """The states after each step of a window; appends to ``kept`` what backpropagation needs."""
    h = state
    reads = w["embed"][inputs] @ w["read"] + w["bias"]
    states = np.empty((*inputs.shape, HIDDEN), reads.dtype)
    for t in range(len(inputs)):
        if starts[t].any():
            h = np.where(starts[t][:, None], np.float32(0), h)
        carried = h @ w["carry"]
        gates = sigmoid(reads[t][:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(reads[t][:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        if kept is not None:
            kept.append((h, carried[:, 2 * HIDDEN :], keep, reset, fresh))
        h = np.add(fresh, keep * (h - fresh), out=states[t])
    return states


def run_window(
    w: dict, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, starts: np.ndarray, grads: dict | None
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log-probabilities of a window's targets and the state after it; adds to ``grads`` if given."""
    kept: list = []
    states = read_window(w, state, inputs, starts, kept)
    scores, outer = predict(w, states.reshape(-1, HIDDEN), targets.ravel(), grads)
    if grads is not None:
        unroll(w, kept, outer.reshape(*targets.shape, HIDDEN), inputs, starts, grads)
    return scores.reshape(targets.shape), states[-1]


def unroll(w: dict, kept: list, outer: np.ndarray, inputs: np.ndarray, starts: np.ndarray, grads: dict) -> None:
    """Backpropagation through the steps of one window."""
    later = np.zeros_like(outer[0])
    into, carried_back = np.empty((2, *inputs.shape, 3 * HIDDEN), outer.dtype)
    for t in reversed(range(len(inputs))):
        h, carried, keep, reset, fresh = kept[t]
        d = outer[t] + later
        d_new = d * (1 - keep)
        d_fresh = d_new * (1 - fresh * fresh)
        d_reset = d_fresh * reset
        into[t, :, :HIDDEN] = d_new * keep * (h - fresh)
        into[t, :, HIDDEN : 2 * HIDDEN] = d_reset * carried * (1 - reset)
        into[t, :, 2 * HIDDEN :] = d_fresh
        carried_back[t, :, : 2 * HIDDEN] = into[t, :, : 2 * HIDDEN]
        carried_back[t, :, 2 * HIDDEN :] = d_reset
        later = d * keep + carried_back[t] @ w["carry"].T
        if starts[t].any():
            later[starts[t]] = 0
    flat, ids = into.reshape(-1, 3 * HIDDEN), inputs.ravel()
    grads["carry"] += np.concatenate([k[0] for k in kept]).T @ carried_back.reshape(-1, 3 * HIDDEN)
    grads["bias"] += flat.sum(0)
    grads["read"] += w["embed"][ids].T @ flat
    order = np.argsort(ids)
    present, first = np.unique(ids[order], return_index=True)
    grads["embed"][present] += np.add.reduceat((flat @ w["read"].T)[order], first)


class Trainer:
    """Adam steps.  As each one changes all weights, a larger model learns from more tokens at once."""

    def __init__(self, weights: np.ndarray, rate: float = 0.02):
        self.weights, self.rate, self.steps, self.tokens = weights.copy(), rate, 0, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)
        self.step_tokens = max(STEP_TOKENS, len(weights) // WEIGHTS_A_TOKEN)

    def step(self, grad: np.ndarray, n: int) -> None:
        self.steps += 1
        self.tokens += n
        spread = (1 - 0.99**self.steps) ** 0.5
        rate = self.rate * min(1, n / self.step_tokens) * spread / (1 - 0.9**self.steps)
        for k in range(0, len(grad), STEP_WEIGHTS):
            part = slice(k, k + STEP_WEIGHTS)
            g, mean, square = grad[part] * (LANES / max(n, 1)), self.mean[part], self.square[part]
            np.clip(g, -5, 5, out=g)
            mean *= 0.9
            mean += 0.1 * g
            g *= g
            g *= 0.01
            square *= 0.99
            square += g
            np.sqrt(square, out=g)
            g += 1e-6 * spread
            np.divide(mean, g, out=g)
            g *= rate
            self.weights[part] -= g


def run_documents(weights: np.ndarray, docs: list[np.ndarray], trainer: Trainer | None = None) -> np.ndarray:
    """Natural log-probability of each document's tokens; with a trainer, learns from every window instead."""
    if not docs:
        return np.zeros(0)
    tokens, starts, where = lanes(docs)
    inputs = np.vstack([np.full((1, tokens.shape[1]), END, np.int32), np.maximum(tokens[:-1], END)])
    state = np.zeros((tokens.shape[1], HIDDEN), np.float32)
    if trainer is not None:
        learn_windows(trainer, state, tokens, inputs, starts)
        return np.zeros(0)
    w, scores = named(weights), np.zeros(tokens.shape, np.float32)
    for part in windows(tokens, SCORED_AT_ONCE):
        states = read_window(w, state[: part[1].stop], inputs[part], starts[part])
        state = states[-1]
        scores[part] = predict(w, states.reshape(-1, HIDDEN), tokens[part].ravel(), None)[0].reshape(tokens[part].shape)
    return np.array([scores[at : at + len(d), k].sum(dtype=np.float64) for d, (at, k) in zip(docs, where, strict=True)])


def windows(tokens: np.ndarray, size: int) -> Iterator[tuple[slice, slice]]:
    """Steps and running lanes of one window after another; the fewer lanes still run, the longer it is."""
    at = 0
    while at < len(tokens):
        live = int(np.count_nonzero(tokens[at] >= 0))
        end = min(len(tokens), at + max(WINDOW, size // max(live, 1)))
        yield slice(at, end), slice(0, live)
        at = end


def learn_windows(trainer: Trainer, state: np.ndarray, tokens: np.ndarray, inputs: np.ndarray, starts: np.ndarray) -> None:
    """A training step for every window."""
    w, grad = named(trainer.weights), np.zeros_like(trainer.weights)
    for part in windows(tokens, trainer.step_tokens):
        _, state = run_window(w, state[: part[1].stop], inputs[part], tokens[part], starts[part], named(grad))
        trainer.step(grad, int(np.count_nonzero(tokens[part] >= 0)))
        grad[:] = 0
