"""A character tagger: bidirectional LSTM with a CRF on top, in numpy.

Texts come as windows of character classes; each character gets a label
``B-kind``, ``I-kind`` or outside. Training follows the gradient of the CRF's
log likelihood through both directions with Adam steps; tagging finds the best
label sequence of each window. Windows are handled together, one character per
step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 16
LEARNING_RATE = 0.015

# Characters with a class of their own; digits, lower case, upper case and the rest share one each.
OWN_CLASS = "@.-+() _%/:,#$=\n"
CLASSES = len(OWN_CLASS) + 4


def character_classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _class_table()[np.minimum(codes, 128)]


def _class_table() -> np.ndarray:
    table = np.full(129, len(OWN_CLASS) + 3, np.uint8)
    table[48:58] = len(OWN_CLASS)
    table[97:123] = len(OWN_CLASS) + 1
    table[65:91] = len(OWN_CLASS) + 2
    # Other scripts count as letters.
    table[128] = len(OWN_CLASS) + 1
    for i, c in enumerate(OWN_CLASS):
        table[ord(c)] = i
    return table


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """``classes`` arrays have shape (windows, characters); labels are numbers from 0."""

    def __init__(self, labels: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            **{f"in{d}": rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN)).astype(np.float32) for d in (0, 1)},
            **{f"rec{d}": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32) for d in (0, 1)},
            "out": rng.normal(0, 0.2, (2 * HIDDEN, labels)).astype(np.float32),
            "bias": np.zeros(labels, np.float32),
            "step": np.zeros((labels, labels), np.float32),
        }

    def _read(self, classes: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction, (characters, windows, HIDDEN)."""
        n, length = classes.shape
        w_in, w_rec = self.weights[f"in{direction}"], self.weights[f"rec{direction}"]
        h, c = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32)
        out = np.zeros((length, n, HIDDEN), np.float32)
        for t in range(length) if direction == 0 else range(length - 1, -1, -1):
            gates = w_in[classes[:, t]] + h @ w_rec
            ifo = _sigmoid(gates[:, :3 * HIDDEN])
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before = c
            c = ifo[:, HIDDEN:2 * HIDDEN] * c + ifo[:, :HIDDEN] * g
            tanh_c = np.tanh(c)
            if keep is not None:
                keep.append((t, h, before, ifo, g, tanh_c))
            h = ifo[:, 2 * HIDDEN:] * tanh_c
            out[t] = h
        return out

    def _scores(self, classes: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._read(classes, d, keep[d] if keep else None) for d in (0, 1)], axis=2)
        return states, states @ self.weights["out"] + self.weights["bias"]

    def tag(self, classes: np.ndarray) -> np.ndarray:
        """The best label sequence of each window."""
        scores, step = self._scores(classes)[1], self.weights["step"]
        length, n, labels = scores.shape
        back = np.zeros((length, n, labels), np.uint8)
        best = scores[0]
        for t in range(1, length):
            options = best[:, :, None] + step
            back[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        path = np.zeros((n, length), np.uint8)
        path[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[t, np.arange(n), path[:, t]]
        return path

    def _gradient(self, classes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log likelihood per window."""
        kept = ([], [])
        states, scores = self._scores(classes, kept)
        step = self.weights["step"]
        length, n, k = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + step, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(step + (behind[t + 1] + scores[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)[:, None]
        d_scores = np.exp(ahead + behind - total)
        d_step = np.zeros_like(step)
        rows = np.arange(n)
        for t in range(length):
            d_scores[t, rows, labels[:, t]] -= 1
            if t:
                joint = ahead[t - 1][:, :, None] + step + (scores[t] + behind[t])[:, None, :] - total[:, :, None]
                d_step += np.exp(joint).sum(axis=0)
                np.subtract.at(d_step, (labels[:, t - 1], labels[:, t]), 1)
        grads = {"out": np.einsum("tnh,tnk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)), "step": d_step}
        d_states = d_scores @ self.weights["out"].T
        for d in (0, 1):
            w_rec = self.weights[f"rec{d}"]
            g_in, g_rec = np.zeros((CLASSES, 4 * HIDDEN), np.float32), np.zeros_like(w_rec)
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, h, before, ifo, g, tanh_c in reversed(kept[d]):
                dh = dh + d_states[t][:, d * HIDDEN:(d + 1) * HIDDEN]
                i, f, o = ifo[:, :HIDDEN], ifo[:, HIDDEN:2 * HIDDEN], ifo[:, 2 * HIDDEN:]
                dc = dc + dh * o * (1 - tanh_c ** 2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                        dh * tanh_c * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                np.add.at(g_in, classes[:, t], gates)
                g_rec += h.T @ gates
                dh, dc = gates @ w_rec.T, dc * f
            grads[f"in{d}"], grads[f"rec{d}"] = g_in, g_rec
        return {name: g / n for name, g in grads.items()}

    def train(self, classes: np.ndarray, labels: np.ndarray, steps: int, batch: int = 64, seed: int = 7) -> None:
        """Adam steps over random batches of the labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(classes), batch)
            rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in self._gradient(classes[rows], labels[rows]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                spread[name] = 0.99 * spread[name] + 0.01 * g * g
                self.weights[name] = self.weights[name] - (
                    rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-7)
                ).astype(np.float32)


def labelled_runs(path: Sequence[int]) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the runs in a label sequence, where kind ``k`` begins with
    label ``2k + 1`` and goes on with ``2k + 2``."""
    path = np.asarray(path)
    runs = []
    for start in np.flatnonzero(path % 2 == 1):
        end = start + 1
        while end < len(path) and path[end] == path[start] + 1:
            end += 1
        runs.append((int(start), int(end), int(path[start]) // 2))
    return runs
