"""A linear-chain conditional random field over sparse text features, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class LinearChain:
    """Tags for runs of tokens; each token is a list of feature names.

    Trained by maximising the L2-penalised log-likelihood with Adam, decoded
    by Viterbi over all runs of a batch at once.  Features that were not seen
    in training have no weight.
    """

    def __init__(self, tags: Sequence[str]) -> None:
        self.tags = list(tags)
        self.features: dict[str, int] = {}
        self.weights = np.zeros((0, len(self.tags)))
        self.moves = np.zeros((len(self.tags) + 1, len(self.tags)))  # the last row starts a run

    def _scores(self, tokens: Iterable[Sequence[str]]) -> np.ndarray:
        get = self.features.get
        return np.array([self.weights[[i for f in t if (i := get(f)) is not None]].sum(axis=0) for t in tokens]).reshape(-1, len(self.tags))

    def fit(self, runs: list[list[Sequence[str]]], tagged: list[list[str]], steps: int = 300, penalty: float = 0.02) -> LinearChain:
        """Learn from runs and their tags."""
        self.features = {f: i for i, f in enumerate(sorted({f for run in runs for token in run for f in token}))}
        self.weights = np.zeros((len(self.features), len(self.tags)))
        index = [[[self.features[f] for f in token] for token in run] for run in runs]
        truth = [[self.tags.index(t) for t in tags] for tags in tagged]
        parameters = [self.weights, self.moves]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            slopes = [-penalty * p for p in parameters]
            for run, tags in zip(index, truth):
                self._add_slope(run, tags, *slopes)
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self

    def _add_slope(self, run, tags, slope_weights, slope_moves) -> None:
        """Add observed minus expected counts of one run, by the forward-backward algorithm."""
        scores = np.array([self.weights[t].sum(axis=0) for t in run])
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        inner = self.moves[:-1]
        forward[0] = scores[0] + self.moves[-1]
        for i in range(1, len(run)):
            forward[i] = scores[i] + np.logaddexp.reduce(forward[i - 1][:, None] + inner, axis=0)
        for i in range(len(run) - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(inner + scores[i + 1] + backward[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        for i, token in enumerate(run):
            expected = np.exp(forward[i] + backward[i] - total)
            slope_weights[token] -= expected
            slope_weights[token, tags[i]] += 1
            if i:
                slope_moves[:-1] -= np.exp(forward[i - 1][:, None] + inner + scores[i] + backward[i] - total)
                slope_moves[tags[i - 1], tags[i]] += 1
            else:
                slope_moves[-1] -= expected
                slope_moves[-1, tags[0]] += 1

    def decode(self, runs: list[list[Sequence[str]]]) -> list[list[str]]:
        """The likeliest tags of each run."""
        if not runs:
            return []
        sizes = np.array([len(r) for r in runs])
        order = np.argsort(-sizes, kind="stable")  # the runs that are still going on come first at each step
        starts = np.cumsum(sizes) - sizes
        scores = self._scores(token for run in runs for token in run)
        best = scores[starts[order]] + self.moves[-1]
        came_from = []
        for step in range(1, int(sizes.max())):
            going = int((sizes > step).sum())
            paths = best[:going, :, None] + self.moves[None, :-1]
            came_from.append(paths.argmax(axis=1))
            best[:going] = paths.max(axis=1) + scores[starts[order[:going]] + step]
        tag = best.argmax(axis=1)
        found = np.zeros(len(scores), np.int64)
        found[starts[order] + sizes[order] - 1] = tag
        for step in range(len(came_from), 0, -1):
            going = len(came_from[step - 1])
            tag[:going] = came_from[step - 1][np.arange(going), tag[:going]]
            found[starts[order[:going]] + step - 1] = tag[:going]
        names = [self.tags[i] for i in found]
        return [names[s : s + n] for s, n in zip(starts, sizes)]
