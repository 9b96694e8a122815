"""An additive classifier of lookup tables: one per feature and one per pair of features that interact."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

BINS, PAIR_BINS = 48, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 300, 100, 6
RATE, SMOOTH, LEAST_ROWS = 0.1, 5.0, 10


def _leaves(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Values of a tree with up to three leaves over ordered bins, from sums per bin."""
    edges = [0, len(rows)]
    for _ in range(2):
        best = (1e-9, 0)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            g, w, n = (np.cumsum(x[a:b]) for x in (gradient, weight, rows))
            gain = g**2 / (w + SMOOTH) + (g[-1] - g) ** 2 / (w[-1] - w + SMOOTH) - g[-1] ** 2 / (w[-1] + SMOOTH)
            gain[(n < LEAST_ROWS) | (n[-1] - n < LEAST_ROWS)] = 0
            best = max(best, (float(gain.max()), a + int(gain.argmax()) + 1))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    sums = [(gradient[a:b].sum(), weight[a:b].sum(), b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.concatenate([np.full(n, g / (w + SMOOTH)) for g, w, n in sums])


@dataclass
class AdditiveModel:
    """Scores are the sigmoid of the base plus one table entry per feature and per pair."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.base)
        for x, cuts, table in zip(features.T, self.cuts, self.tables, strict=True):
            total += table[np.searchsorted(cuts, x)]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.pair_cuts[i], features[:, i]), np.searchsorted(self.pair_cuts[j], features[:, j])]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boosts each feature's table in turn, then those of the pairs that explain most of what is left.

    Without labels, or with one class only, every score is the smoothed share of label 1.
    """
    n, width = features.shape
    share = (labels.sum() + 1) / (n + 2)
    total = np.full(n, np.log(share / (1 - share)))

    def cuts_of(bins: int) -> list[np.ndarray]:
        if not n:
            return [np.zeros(0)] * width
        return [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in features.T]

    cuts, pair_cuts = cuts_of(BINS), cuts_of(PAIR_BINS)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], pair_cuts, [], [])
    if len(np.unique(labels)) < 2:
        return model
    places = [np.searchsorted(c, x) for c, x in zip(cuts, features.T, strict=True)]

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size), np.bincount(place, minlength=size)

    for _ in range(ROUNDS):
        for place, table in zip(places, model.tables, strict=True):
            step = RATE * _leaves(*sums(place, len(table)))
            table += step
            total += step[place]

    coarse = [np.searchsorted(c, x) for c, x in zip(pair_cuts, features.T, strict=True)]
    gains = []
    for i, j in itertools.combinations(range(width), 2):
        g, w, _ = sums(coarse[i] * PAIR_BINS + coarse[j], PAIR_BINS**2)
        gains.append((float((g**2 / (w + SMOOTH)).sum()), (i, j)))
    for _, (i, j) in sorted(gains, reverse=True)[:PAIRS]:
        model.pairs.append((i, j))
        model.pair_tables.append(np.zeros((PAIR_BINS, PAIR_BINS)))
    for turn in range(PAIR_ROUNDS):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            # A cut along one feature, then a tree along the other on each side of it.
            a, b = (coarse[i], coarse[j]) if turn % 2 else (coarse[j], coarse[i])
            g, w, rows = (x.reshape(PAIR_BINS, PAIR_BINS) for x in sums(a * PAIR_BINS + b, PAIR_BINS**2))
            side = np.unique(_leaves(g.sum(axis=1), w.sum(axis=1), rows.sum(axis=1)), return_inverse=True)[1]
            step = np.zeros((PAIR_BINS, PAIR_BINS))
            for s in np.unique(side):
                own = side == s
                step[own] = RATE * _leaves(g[own].sum(axis=0), w[own].sum(axis=0), rows[own].sum(axis=0))
            total += step[a, b]
            table += step if turn % 2 else step.T
    return model
