"""A small linear-chain conditional random field: training by gradient, decoding by Viterbi.

Sequences are arrays ``[sequence, step, feature slot]`` of feature numbers, padded with -1.
Label 0 stands before the first and after the last step of every sequence. All steps of a
batch are computed together in numpy.
"""

from __future__ import annotations

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainField:
    def __init__(self, features: int, labels: int):
        # The last row serves the padding and stays zero.
        self.weights = np.zeros((features + 1, labels))
        self.moves = np.zeros((labels, labels))

    def _emissions(self, x: np.ndarray) -> np.ndarray:
        return self.weights[x].sum(axis=2)

    def fit(self, x: np.ndarray, y: np.ndarray, lengths: np.ndarray, rounds: int = 120, rate: float = 0.1, decay: float = 1e-3) -> "ChainField":
        """Maximise the likelihood of labels ``y`` with Adam; deterministic."""
        n, steps, _ = x.shape
        labels = self.moves.shape[0]
        live = np.arange(steps)[None, :] < lengths[:, None]
        last = lengths - 1
        rows = np.arange(n)
        grads = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        first, second = [g.copy() for g in grads], [g.copy() for g in grads]
        for turn in range(1, rounds + 1):
            emit = self._emissions(x)
            ahead = np.zeros((n, steps, labels))
            behind = np.zeros((n, steps, labels))
            ahead[:, 0] = self.moves[0] + emit[:, 0]
            for t in range(1, steps):
                ahead[:, t] = np.where(live[:, t, None], _log_sum(ahead[:, t - 1, :, None] + self.moves, 1) + emit[:, t], ahead[:, t - 1])
            total = _log_sum(ahead[rows, last] + self.moves[:, 0], 1)
            behind[:, steps - 1] = self.moves[:, 0]
            for t in range(steps - 2, -1, -1):
                onward = _log_sum(self.moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(live[:, t + 1, None], onward, self.moves[:, 0])
            for g in grads:
                g[:] = 0
            share = np.exp(ahead + behind - total[:, None, None]) * live[:, :, None]
            share[rows[:, None], np.arange(steps), y] -= live
            np.add.at(grads[0], x, share[:, :, None, :])
            grads[1][0] += share[:, 0].sum(0)
            grads[1][:, 0] += share[rows, last].sum(0)
            for t in range(1, steps):
                pair = np.exp(ahead[:, t - 1, :, None] + self.moves + (emit[:, t] + behind[:, t])[:, None, :] - total[:, None, None])
                grads[1] += (pair * live[:, t, None, None]).sum(0)
                np.subtract.at(grads[1], (y[live[:, t], t - 1], y[live[:, t], t]), 1)
            for value, g, m, v in zip((self.weights, self.moves), grads, first, second):
                g /= n
                g += decay * value
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                value -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
            self.weights[-1] = 0
        return self

    def decode(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most probable labels ``[sequence, step]``; steps past a sequence's end are 0."""
        emit = self._emissions(x)
        n, steps, labels = emit.shape
        came = np.zeros((n, steps, labels), np.int8)
        score = self.moves[0] + emit[:, 0]
        best = np.zeros((n, steps), np.int64)
        ends = np.where(lengths[:, None] == 1, score, -np.inf)
        for t in range(1, steps):
            paths = score[:, :, None] + self.moves
            came[:, t] = paths.argmax(1)
            score = paths.max(1) + emit[:, t]
            ends = np.where(lengths[:, None] == t + 1, score, ends)
        at = (ends + self.moves[:, 0]).argmax(1)
        for t in range(steps - 1, -1, -1):
            inside = t < lengths
            best[inside, t] = at[inside]
            at = np.where(inside, came[np.arange(n), t, at], at)
        return best
