"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

Texts come as fixed-width rows of character classes.  Tag 0 is "outside"; each
kind of span has a begin and an inside tag, and transitions that would enter a
span in its middle are ruled out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BANNED = -1e4


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x, axis):
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights by name: per direction ``e`` (class inputs), ``u`` (recurrent); then ``o``, ``b`` (tags) and ``t``."""

    weights: dict[str, np.ndarray]
    hidden: int

    def _run(self, rows: np.ndarray, side: str):
        """Hidden states of one direction and what its gradient needs; ``rows`` is batch x width."""
        h = np.zeros((len(rows), self.hidden), np.float32)
        c, kept = np.zeros_like(h), []
        out = np.zeros((rows.shape[1], *h.shape), np.float32)
        steps = range(rows.shape[1]) if side == "f" else range(rows.shape[1] - 1, -1, -1)
        e, u, n = self.weights["e" + side], self.weights["u" + side], self.hidden
        for t in steps:
            z = e[rows[:, t]] + h @ u
            gate = _sigmoid(z[:, :3 * n])
            new = np.tanh(z[:, 3 * n:])
            before, c = c, gate[:, :n] * c + gate[:, n:2 * n] * new
            kept.append((t, h, before, gate, new, np.tanh(c)))
            h = gate[:, 2 * n:] * kept[-1][5]
            out[t] = h
        return out, kept

    def emissions(self, rows: np.ndarray):
        """Tag scores, width x batch x tags, and the state for :meth:`_learn`."""
        (f, kf), (b, kb) = self._run(rows, "f"), self._run(rows, "b")
        both = np.concatenate([f, b], axis=2)
        return both @ self.weights["o"] + self.weights["b"], (both, kf, kb)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row (Viterbi), batch x width."""
        trans, back = self.weights["t"], []
        best = scores[0] + np.where(np.arange(scores.shape[2]) % 2 == 0, np.where(np.arange(scores.shape[2]) > 0, BANNED, 0), 0)
        for t in range(1, len(scores)):
            step = best[:, :, None] + trans[None]
            back.append(step.argmax(axis=1))
            best = step.max(axis=1) + scores[t]
        tags = np.zeros((scores.shape[1], len(scores)), dtype=np.int8)
        tags[:, -1] = best.argmax(axis=1)
        every = np.arange(scores.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = back[t - 1][every, tags[:, t]]
        return tags

    def _gradients(self, rows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags`` (batch x width)."""
        scores, (both, kf, kb) = self.emissions(rows)
        w, trans, width, batch = self.weights, self.weights["t"], len(scores), len(rows)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, width):
            ahead[t] = _logsum(ahead[t - 1][:, :, None] + trans[None], 1) + scores[t]
        for t in range(width - 2, -1, -1):
            behind[t] = _logsum(trans[None] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsum(ahead[-1], 1)
        wrong = np.exp(ahead + behind - total[None, :, None])
        every = np.arange(batch)
        moves = np.zeros_like(trans)
        for t in range(width - 1):
            moves += np.exp(ahead[t][:, :, None] + trans[None] + (scores[t + 1] + behind[t + 1])[:, None, :]
                            - total[:, None, None]).sum(axis=0)
            np.add.at(moves, (tags[:, t], tags[:, t + 1]), -1)
        for t in range(width):
            wrong[t, every, tags[:, t]] -= 1
        wrong /= batch
        out = {"t": np.where(trans > BANNED / 2, moves / batch, 0), "b": wrong.sum(axis=(0, 1)),
               "o": np.tensordot(both, wrong, ((0, 1), (0, 1)))}
        into, n = wrong @ w["o"].T, self.hidden
        for side, kept, part in (("f", kf, into[:, :, :n]), ("b", kb, into[:, :, n:])):
            de, du = np.zeros_like(w["e" + side]), np.zeros_like(w["u" + side])
            dh, dc = np.zeros((batch, n), np.float32), np.zeros((batch, n), np.float32)
            for t, h, before, gate, new, cell in reversed(kept):
                dh = dh + part[t]
                dc = dc + dh * gate[:, 2 * n:] * (1 - cell ** 2)
                dgate = np.concatenate([dc * before, dc * new, dh * cell], axis=1) * gate * (1 - gate)
                dz = np.concatenate([dgate, dc * gate[:, n:2 * n] * (1 - new ** 2)], axis=1)
                np.add.at(de, rows[:, t], dz)
                du += h.T @ dz
                dh, dc = dz @ w["u" + side].T, dc * gate[:, :n]
            out["e" + side], out["u" + side] = de, du
        return out


def train(rows: np.ndarray, tags: np.ndarray, classes: int, kinds: int, hidden: int = 16, steps: int = 360,
          batch: int = 64, rate: float = 0.015) -> Tagger:
    """Fits a tagger with Adam in ``steps`` batches; the same rows always give the same weights."""
    rng = np.random.default_rng(7)
    count = 1 + 2 * kinds
    trans = np.zeros((count, count), np.float32)
    for kind in range(kinds):
        trans[[x for x in range(count) if x not in (1 + 2 * kind, 2 + 2 * kind)], 2 + 2 * kind] = BANNED

    def start(*shape):
        return rng.normal(0, 0.2, shape).astype(np.float32)

    weights = {"o": start(2 * hidden, count), "b": np.zeros(count, np.float32), "t": trans}
    for side in "fb":
        weights |= {"e" + side: start(classes, 4 * hidden), "u" + side: start(hidden, 4 * hidden)}
    model, order = Tagger(weights, hidden), np.zeros(0, dtype=np.int64)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.concatenate([order, *(rng.permutation(len(rows)) for _ in range(1 + batch // len(rows)))])
        some, order = order[:batch], order[batch:]
        pace = rate * 0.5 * (1 + np.cos(np.pi * step / steps))
        for k, g in model._gradients(rows[some], tags[some]).items():
            g = np.clip(g, -1, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] -= (pace * (mean[k] / (1 - 0.9 ** step))
                           / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model
