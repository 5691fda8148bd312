"""A small character tagger: a bidirectional LSTM under a CRF, in numpy.

Inputs are windows of one length, as arrays of character numbers; outputs are
one label per character, label 0 being none.
"""

from __future__ import annotations

import numpy as np

#: ASCII characters have numbers of their own; all others share 0.
CHARACTERS = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class Tagger:
    """Weights and the passes over them. ``weights`` is a plain dict of arrays."""

    def __init__(self, labels: int, hidden: int = 16, seed: int = 0) -> None:
        random = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)

        self.hidden = hidden
        #: How far a span's labels must beat "none" to count; training sets it.
        self.margin = np.inf
        self.weights = {"out": draw(2 * hidden, labels), "bias": np.zeros(labels, np.float32), "follow": np.zeros((labels, labels), np.float32)}
        for side in ("fore", "back"):
            self.weights |= {f"{side}_in": draw(CHARACTERS, 4 * hidden), f"{side}_own": draw(hidden, 4 * hidden)}

    def _read(self, side: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """Run one direction over windows of shape (time, batch)."""
        h = self.hidden
        state = cell = np.zeros((x.shape[1], h), np.float32)
        into, own = self.weights[f"{side}_in"], self.weights[f"{side}_own"]
        out = np.empty((*x.shape, h), np.float32)
        for t in range(len(x)):
            z = into[x[t]] + state @ own
            gates = _sigmoid(z[:, : 3 * h])
            new = np.tanh(z[:, 3 * h :])
            before, cell = cell, gates[:, :h] * cell + gates[:, h : 2 * h] * new
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((state, before, gates, new, bent))
            state = gates[:, 2 * h :] * bent
            out[t] = state
        return out

    def _learn_side(self, side: str, x: np.ndarray, kept: list, d_out: np.ndarray, grads: dict) -> None:
        h, own = self.hidden, self.weights[f"{side}_own"]
        d_in, d_own = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(own)
        d_state = d_cell = np.zeros_like(d_out[0])
        for t in range(len(x) - 1, -1, -1):
            state, before, gates, new, bent = kept[t]
            forget, enter, leave = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            d = d_out[t] + d_state
            d_cell = d_cell + d * leave * (1 - bent**2)
            d_gates = np.concatenate([d_cell * before, d_cell * new, d * bent], axis=1) * gates * (1 - gates)
            dz = np.concatenate([d_gates, d_cell * enter * (1 - new**2)], axis=1)
            d_own += state.T @ dz
            d_in += np.eye(CHARACTERS, dtype=np.float32)[x[t]].T @ dz
            d_state, d_cell = dz @ own.T, d_cell * forget
        grads[f"{side}_in"], grads[f"{side}_own"] = d_in, d_own

    def scores(self, windows: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        """Label scores of each character, shape (time, batch, labels)."""
        x = windows.T
        fore, back = keep or (None, None)
        both = np.concatenate([self._read("fore", x, fore), self._read("back", x[::-1], back)[::-1]], axis=2)
        if keep is not None:
            keep[0].append(both)
        return both @ self.weights["out"] + self.weights["bias"]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Raise the likelihood of the labels by Adam's gradient steps, over as many rounds of the windows as these take."""
        random = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        while step < steps:
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                grads = self._gradient(windows[picked], labels[picked])
                step += 1
                for name, g in grads.items():
                    g = np.clip(g / len(picked), -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    spread[name] = 0.99 * spread[name] + 0.01 * g**2
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)

    def _gradient(self, windows: np.ndarray, labels: np.ndarray) -> dict:
        fore, back = [], []
        score = self.scores(windows, (fore, back))
        both = fore.pop()
        follow, y = self.weights["follow"], labels.T
        # Forward and backward sums over all label paths.
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, len(score)):
            ahead[t] = score[t] + _log_sum(ahead[t - 1][:, :, None] + follow, 1)
        for t in range(len(score) - 2, -1, -1):
            behind[t] = _log_sum(follow + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        truth = np.eye(score.shape[2], dtype=np.float32)[y]
        d_score = np.exp(ahead + behind - total[:, None]) - truth
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        grads = {
            "out": np.einsum("tbh,tbl->hl", both, d_score),
            "bias": d_score.sum((0, 1)),
            "follow": pairs.sum((0, 1)) - np.einsum("tbi,tbj->ij", truth[:-1], truth[1:]),
        }
        d_both = d_score @ self.weights["out"].T
        self._learn_side("fore", windows.T, fore, d_both[:, :, : self.hidden], grads)
        self._learn_side("back", windows.T[::-1], back, d_both[::-1, :, self.hidden :], grads)
        return grads

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best label path of each window, and by how much each label beats none."""
        score, follow = self.scores(windows), self.weights["follow"]
        best, came = score[0], np.empty(score.shape, np.int8)
        for t in range(1, len(score)):
            ways = best[:, :, None] + follow
            came[t] = ways.argmax(1)
            best = score[t] + ways.max(1)
        path = np.empty(score.shape[:2], np.int8)
        path[-1] = best.argmax(1)
        rows = np.arange(score.shape[1])
        for t in range(len(score) - 1, 0, -1):
            path[t - 1] = came[t][rows, path[t]]
        margin = np.take_along_axis(score, path[:, :, None].astype(np.int64), 2)[:, :, 0] - score[:, :, 0]
        return path.T, margin.T
