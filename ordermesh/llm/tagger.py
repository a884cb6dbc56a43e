"""A character-level bidirectional LSTM with a CRF on top, in numpy.

The network reads fixed-length windows of characters in both directions and
scores a tag for each; learnt transitions between tags (the CRF) make whole tag
sequences compete instead of single characters. Training minimises the negative
log-likelihood of the right sequences with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Characters: padding, printable ASCII, other letters, anything else.
ALPHABET = 98


def codes(text: str) -> np.ndarray:
    """Each character's index in the alphabet."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    plain = (points >= 32) & (points < 127)
    return np.where(plain, points - 31, np.where(points > 0xBF, 96, 97))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """``weights`` by name; ``f_`` and ``b_`` are the forward and the backward direction."""

    tags: int
    hidden: int = 16
    embedded: int = 12
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.weights:
            return
        rng = np.random.default_rng(self.seed)
        h, d = self.hidden, self.embedded
        w = {"chars": rng.normal(0, 0.3, (ALPHABET, d)), "out": rng.normal(0, 0.2, (2 * h, self.tags)), "bias": np.zeros(self.tags), "moves": np.zeros((self.tags, self.tags))}
        for side in "fb":
            gate = np.zeros(4 * h)
            gate[h : 2 * h] = 1  # remember by default
            w |= {f"{side}_in": rng.normal(0, 0.2, (d, 4 * h)), f"{side}_own": rng.normal(0, 0.2, (h, 4 * h)), f"{side}_gate": gate}
        self.weights = {k: v.astype(np.float32) for k, v in w.items()}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states over time-major input ``x``, and what the backward pass needs."""
        w, h = self.weights, self.hidden
        inputs = x @ w[f"{side}_in"] + w[f"{side}_gate"]
        state = np.zeros((x.shape[1], h), np.float32)
        cell = np.zeros_like(state)
        out, steps = np.empty((*x.shape[:2], h), np.float32), []
        for t in range(len(x)):
            z = inputs[t] + state @ w[f"{side}_own"]
            gates = _sigmoid(z[:, : 3 * h])
            new = np.tanh(z[:, 3 * h :])
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            before, cell = cell, f * cell + i * new
            squashed = np.tanh(cell)
            steps.append((state, before, i, f, o, new, squashed))
            state = out[t] = o * squashed
        return out, steps

    def _back(self, x: np.ndarray, steps: list, grad: np.ndarray, side: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w, h = self.weights, self.hidden
        dz = np.empty((*x.shape[:2], 4 * h), np.float32)
        own = np.zeros_like(w[f"{side}_own"])
        d_state, d_cell = np.zeros(grad.shape[1:], np.float32), np.zeros(grad.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            state, before, i, f, o, new, squashed = steps[t]
            d_state = d_state + grad[t]
            d_cell = d_cell + d_state * o * (1 - squashed**2)
            dz[t] = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - new**2)], 1)
            own += state.T @ dz[t]
            d_state, d_cell = dz[t] @ w[f"{side}_own"].T, d_cell * f
        return dz @ w[f"{side}_in"].T, {f"{side}_in": np.einsum("tbd,tbg->dg", x, dz), f"{side}_own": own, f"{side}_gate": dz.sum((0, 1))}

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores of (window, character): time-major (length, windows, tags)."""
        x = self.weights["chars"][windows.T]
        both = np.concatenate([self._run(x, "f")[0], self._run(x[::-1], "b")[0][::-1]], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores, moves = self.scores(windows), self.weights["moves"]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            options = best[:, :, None] + moves
            back.append(options.argmax(1))
            best = options.max(1) + scores[t]
        tags = np.empty(windows.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        rows = np.arange(len(windows))
        for t in range(len(back) - 1, -1, -1):
            tags[:, t] = back[t][rows, tags[:, t + 1]]
        return tags

    def loss(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient."""
        w = self.weights
        x, gold = w["chars"][windows.T], tags.T
        forward, f_steps = self._run(x, "f")
        backward, b_steps = self._run(x[::-1], "b")
        both = np.concatenate([forward, backward[::-1]], 2)
        scores = (both @ w["out"] + w["bias"]).astype(np.float64)
        length, count, moves = len(scores), len(windows), w["moves"].astype(np.float64)
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _logsumexp(alpha[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            beta[t] = _logsumexp(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _logsumexp(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        at = np.arange(length)[:, None], np.arange(count), gold
        value = total.sum() - scores[at].sum() - moves[gold[:-1], gold[1:]].sum()
        d_scores[at] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        d_scores = (d_scores / count).astype(np.float32)
        grads = {"moves": pairs / count, "out": np.einsum("tbh,tbk->hk", both, d_scores), "bias": d_scores.sum((0, 1))}
        d_both = d_scores @ w["out"].T
        dx, more = self._back(x, f_steps, d_both[:, :, : self.hidden], "f")
        grads |= more
        dx_back, more = self._back(x[::-1], b_steps, d_both[::-1, :, self.hidden :], "b")
        grads |= more
        grads["chars"] = np.zeros_like(w["chars"])
        np.add.at(grads["chars"], windows.T, dx + dx_back[::-1])
        return value / count, grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.02) -> None:
        """Adam over random batches, with a falling learning rate."""
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            _, grads = self.loss(windows[rows], tags[rows])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1, 5 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - 0.9 * step / steps) * move).astype(np.float32)
