"""A bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with running means of the gradients and their squares."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, slopes: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.step), self.square[k] / (1 - 0.999**self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)


class AttentiveRecurrent:
    """Scores windows of shape (rows, steps, inputs): the log-odds that a window is of class 1."""

    def __init__(self, inputs: int, hidden: int = 6, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        make = lambda *s: (rng.normal(size=s) * 0.3).astype(np.float32)
        self.w = {f"{n}{d}": x for d in "fb" for n, x in (("in", make(inputs, 3 * hidden)), ("rec", make(hidden, 3 * hidden)), ("bias", np.zeros(3 * hidden, np.float32)))}
        self.w |= {"att": make(2 * hidden), "out": make(2 * hidden), "base": np.zeros(1, np.float32)}

    def _direction(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, with what the way back needs."""
        n, h = self.hidden, np.zeros((x.shape[0], self.hidden), np.float32)
        states, steps = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(x.shape[1]) if d == "f" else reversed(range(x.shape[1])):
            a = x[:, t] @ self.w["in" + d] + self.w["bias" + d]
            b = h @ self.w["rec" + d]
            gates = _sigmoid(a[:, : 2 * n] + b[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(a[:, 2 * n :] + reset * b[:, 2 * n :])
            steps.append((t, h, keep, reset, new, b[:, 2 * n :]))
            h = states[:, t] = keep * h + (1 - keep) * new
        return states, steps

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.exp(states @ self.w["att"])
        weight /= weight.sum(1, keepdims=True)
        return weight, np.einsum("rt,rth->rh", weight, states)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._direction(x, d)[0] for d in "fb"], axis=2)
        return self._pool(states)[1] @ self.w["out"] + self.w["base"]

    def slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the rows."""
        n = self.hidden
        both = {d: self._direction(x, d) for d in "fb"}
        states = np.concatenate([both[d][0] for d in "fb"], axis=2)
        weight, pooled = self._pool(states)
        error = (_sigmoid(pooled @ self.w["out"] + self.w["base"]) - y) / len(y)
        out = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        back = error[:, None] * self.w["out"]
        logit = weight * (np.einsum("rth,rh->rt", states, back) - (pooled * back).sum(1, keepdims=True))
        out["att"] = np.einsum("rt,rth->h", logit, states)
        down = weight[:, :, None] * back[:, None] + logit[:, :, None] * self.w["att"]
        for d, part in (("f", down[:, :, :n]), ("b", down[:, :, n:])):
            g_in, g_rec, g_bias = (np.zeros_like(self.w[k + d]) for k in ("in", "rec", "bias"))
            carry = np.zeros((len(x), n), np.float32)
            for t, h, keep, reset, new, rec in reversed(both[d][1]):
                g = carry + part[:, t]
                g_new = g * (1 - keep) * (1 - new * new)
                g_gates = np.concatenate([g * (h - new) * keep * (1 - keep), g_new * rec * reset * (1 - reset)], axis=1)
                a = np.concatenate([g_gates, g_new], axis=1)
                b = np.concatenate([g_gates, g_new * reset], axis=1)
                g_in += x[:, t].T @ a
                g_bias += a.sum(0)
                g_rec += h.T @ b
                carry = g * keep + b @ self.w["rec" + d].T
            out |= {"in" + d: g_in, "rec" + d: g_rec, "bias" + d: g_bias}
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.02, batch: int = 128) -> None:
        rng, adam = np.random.default_rng(11), Adam(self.w, rate)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), batch):
                adam.update(self.slopes(x[order[i : i + batch]], y[order[i : i + batch]]))
