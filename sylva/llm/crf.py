"""A linear-chain conditional random field in numpy, for short sequences in batches.

Each position has a fixed number of features, given as row numbers of a weight table;
row 0 stands for features that training never saw and stays at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class ChainModel:
    """``weights`` is features by labels; ``steps`` scores a label after another."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each sequence of feature rows, by Viterbi.

        Sequences run side by side, the longest first, so those that have ended drop out.
        """
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in order])
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(sequences)
        if not len(lengths) or not lengths[0]:
            return found
        starts = np.cumsum(lengths) - lengths
        scores = self.weights[np.concatenate([sequences[i] for i in order])].sum(1)
        back = np.zeros(scores.shape, np.int8)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences longer than t
        best = scores[starts[: active[0]]].copy()
        for t in range(1, lengths[0]):
            n = active[t]
            ways = best[:n, :, None] + self.steps
            back[starts[:n] + t] = ways.argmax(1)
            best[:n] = ways.max(1) + scores[starts[:n] + t]
        labels = np.zeros(len(scores), np.int64)
        now = np.zeros(len(order), np.int64)
        now[: len(best)] = best.argmax(1)
        for t in range(lengths[0] - 1, -1, -1):
            n = active[t]
            labels[starts[:n] + t] = now[:n]
            now[:n] = back[starts[:n] + t, now[:n]]
        for place, i in enumerate(order):
            found[i] = labels[starts[place] : starts[place] + lengths[place]]
        return found


def fit(
    sequences: list[np.ndarray], labels: list[np.ndarray], n_features: int, n_labels: int,
    rounds: int = 150, rate: float = 0.1, decay: float = 1e-3,
) -> ChainModel:
    """Maximise the likelihood of ``labels`` by gradient steps over all sequences."""
    longest = max(map(len, sequences))
    shape = (len(sequences), longest)
    x = np.zeros((*shape, sequences[0].shape[1]), np.int64)
    y, real = np.zeros(shape, np.int64), np.zeros(shape, bool)
    for i, (features, tags) in enumerate(zip(sequences, labels, strict=True)):
        x[i, : len(tags)], y[i, : len(tags)], real[i, : len(tags)] = features, tags, True
    pairs = real[:, 1:]
    seen_steps = np.zeros((n_labels, n_labels))
    np.add.at(seen_steps, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    params = [np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    truth = np.eye(n_labels)[y]
    for k in range(1, rounds + 1):
        weights, steps = params
        scores = weights[x].sum(2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            new = _log_sum(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = _log_sum(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        share = np.exp(ahead + behind - total) * real[..., None]
        joint = np.exp(
            ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None, :] - total[..., None]
        ) * pairs[..., None, None]
        slope = np.zeros_like(weights)
        np.add.at(slope, x[real], ((truth - share)[real])[:, None, :])
        slopes = [slope / len(y) - decay * weights, (seen_steps - joint.sum((0, 1))) / len(y) - decay * steps]
        slopes[0][0] = 0
        for p, g, m in zip(params, slopes, moments, strict=True):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            p += rate * (m[0] / (1 - 0.9**k)) / (np.sqrt(m[1] / (1 - 0.99**k)) + 1e-8)
    return ChainModel(*params)
