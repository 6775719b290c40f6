"""A small gated recurrent network over token classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Cell:
    """`inputs` holds what each class adds to the three gates, `carry` what the
    state adds; `output` and `bias` give the logits of the next class."""

    inputs: np.ndarray
    carry: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """State after one more token in each row, and what learning needs."""
        n = state.shape[1]
        given, own = self.inputs[tokens], state @ self.carry
        gates = 1 / (1 + np.exp(-(given[:, : 2 * n] + own[:, : 2 * n])))
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
        return fresh + keep * (state - fresh), (state, keep, reset, fresh, own[:, 2 * n :])

    def log_probability(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log-probability of each row's next token."""
        logits = states @ self.output + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        picked = logits[np.arange(len(tokens)), tokens]
        return picked - np.log(np.exp(logits, out=logits).sum(axis=1))


def new_cell(frequencies: np.ndarray, width: int) -> Cell:
    rng = np.random.default_rng(5)
    n = len(frequencies)
    shares = (frequencies + 0.5) / (frequencies + 0.5).sum()
    return Cell(
        rng.normal(0, 0.3, (n, 3 * width)).astype(np.float32),
        rng.normal(0, width**-0.5, (width, 3 * width)).astype(np.float32),
        rng.normal(0, 0.1, (width, n)).astype(np.float32),
        np.log(shares).astype(np.float32),
    )


def _gradients(cell: Cell, tokens: np.ndarray, state: np.ndarray, end: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the loss over one window (`rows` x `steps`), and the state
    after it. States start afresh after an end token."""
    rows, steps = tokens.shape
    tokens = np.ascontiguousarray(tokens.T)
    kept, befores = [], []
    for current in tokens:
        befores.append(state)
        state, memory = cell.step(current, state)
        going = (current != end)[:, None]
        state = state * going
        kept.append((memory, going))
    before, flat = np.concatenate(befores), tokens.ravel()
    chances = before @ cell.output + cell.bias
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=1, keepdims=True)
    chances[np.arange(len(flat)), flat] -= 1
    chances /= len(flat)
    pulls = (chances @ cell.output.T).reshape(steps, rows, -1)
    back = np.zeros_like(state)
    given, through = [None] * steps, [None] * steps
    for t in reversed(range(steps)):
        (old, keep, reset, fresh, own), going = kept[t]
        back = back * going
        d_fresh = back * (1 - keep) * (1 - fresh * fresh)
        d_keep = back * (old - fresh) * keep * (1 - keep)
        d_reset = d_fresh * own * reset * (1 - reset)
        given[t] = np.hstack([d_keep, d_reset, d_fresh])
        through[t] = np.hstack([d_keep, d_reset, d_fresh * reset])
        back = back * keep + through[t] @ cell.carry.T + pulls[t]
    chosen = np.zeros((len(flat), len(cell.bias)), np.float32)
    chosen[np.arange(len(flat)), flat] = 1
    return [chosen.T @ np.concatenate(given), before.T @ np.concatenate(through), before.T @ chances, chances.sum(axis=0)], state


class Learner:
    """Truncated backpropagation through time with Adam. Its numbers can be
    taken out, averaged with those of other learners and put back."""

    def __init__(self, cell: Cell, end: int, numbers: np.ndarray | None = None):
        self.cell, self.end = cell, end
        self.weights = [cell.inputs, cell.carry, cell.output, cell.bias]
        self.means, self.squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        self.updates = 0.0
        if numbers is not None:
            self.updates, at = float(numbers[0]), 1
            for x in self.weights + self.means + self.squares:
                x[...] = numbers[at : at + x.size].reshape(x.shape)
                at += x.size

    def numbers(self) -> np.ndarray:
        """The count of updates, weights and running means, in one array."""
        return np.concatenate([[self.updates], *(x.ravel() for x in self.weights + self.means + self.squares)]).astype(np.float64)

    def learn(self, stream: np.ndarray, rate: float, rows: int = 64, steps: int = 24) -> None:
        """Read all of a stream of texts once, in up to `rows` lanes, window after
        window, with the state carried over. The last lanes may overlap."""
        if not len(stream):
            return
        rows = max(1, min(rows, len(stream) // steps))
        width = -(-len(stream) // rows)
        lanes = stream[np.minimum(np.arange(rows) * width, len(stream) - width)[:, None] + np.arange(width)]
        state = np.zeros((rows, self.cell.carry.shape[0]), np.float32)
        for at in range(0, width, steps):
            grads, state = _gradients(self.cell, lanes[:, at : at + steps], state, self.end)
            self.updates += 1
            size = max(1.0, float(np.sqrt(sum((g * g).sum() for g in grads))))
            for w, g, m, s in zip(self.weights, grads, self.means, self.squares, strict=True):
                g = g / size
                m += 0.1 * (g - m)
                s += 0.005 * (g * g - s)
                w -= rate * (m / (1 - 0.9**self.updates)) / (np.sqrt(s / (1 - 0.995**self.updates)) + 1e-8)


def score_texts(cell: Cell, tokens: np.ndarray, first: np.ndarray, rows: int = 512, window: int = 48) -> np.ndarray:
    """Log-probability of each whole text, `tokens[first[i]:first[i + 1]]`.

    Texts of similar length run side by side. Each window starts with the state
    that the one before it ended with, so no text is cut.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    totals = np.zeros(len(lengths))
    for at in range(0, len(order), rows):
        group = order[at : at + rows]
        size, start = lengths[group], first[:-1][group]
        state = np.zeros((len(group), cell.carry.shape[0]), np.float32)
        for low in range(0, int(size[0]), window):
            states, targets, owners = [], [], []
            for t in range(low, min(low + window, int(size[0]))):
                active = int(np.searchsorted(-size, -t))
                current = tokens[start[:active] + t]
                state = state[:active]
                states.append(state)
                targets.append(current)
                owners.append(group[:active])
                state, _ = cell.step(current, state)
            found = cell.log_probability(np.concatenate(states), np.concatenate(targets))
            totals += np.bincount(np.concatenate(owners), found, len(totals))
    return totals
