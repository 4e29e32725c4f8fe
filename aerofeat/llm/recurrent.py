"""A small bidirectional gated recurrent network with attention pooling, in numpy.

A word's input is the sum of an embedding of the word and the mean of embeddings of its
character runs, so an unseen word still has a meaning.  Both directions read a window of
words; attention weighs the states, and a logistic unit scores the weighted state.
"""

from __future__ import annotations

import numpy as np

WORD_ROWS, CHAR_ROWS = 1 << 14, 1 << 15
#: Lengths in bytes of the character runs; the ends of a word count as characters.
RUNS = (3, 5)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed row of each word; rows of all its character runs, and their number.

    Letters count without case, and signs around a word are left off for its own row.
    """
    lower = [w.lower() for w in words]
    marked = [b"<" + w.encode("utf-8", "surrogatepass") + b">" for w in lower]
    bare = [w.strip(".,;:!?\"'()[]*").encode("utf-8", "surrogatepass") + b">" for w in lower]

    def rolled(raw: np.ndarray, length: int) -> np.ndarray:
        code = np.full(len(raw) - length + 1, length, np.uint64)
        for i in range(length):
            code = (code ^ raw[i:i + len(code)]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return code

    def ends(parts: list[bytes]) -> np.ndarray:
        return np.cumsum([0, *map(len, parts)])

    pad = b"\0" * max(RUNS)
    raw = np.frombuffer(b"".join(marked) + pad, np.uint8).astype(np.uint64)
    at = ends(marked)
    owner, room = np.repeat(np.arange(len(words)), np.diff(at)), np.repeat(at[1:], np.diff(at)) - np.arange(at[-1])
    owners, rows = [], []
    for length in RUNS:
        fits = (room >= length) | ((np.arange(at[-1]) == at[owner]) if length == RUNS[0] else False)
        owners.append(owner[fits])
        rows.append((rolled(raw, length)[:at[-1]][fits] >> np.uint64(20)).astype(np.int64) % CHAR_ROWS)
    owners, rows = np.concatenate(owners), np.concatenate(rows)
    order = np.argsort(owners, kind="stable")
    whole = np.frombuffer(b"".join(bare), np.uint8).astype(np.uint64)
    bytes_at = ends(bare)
    power = np.cumprod(np.full(int(np.diff(bytes_at).max(initial=1)), 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    place = np.arange(len(whole)) - np.repeat(bytes_at[:-1], np.diff(bytes_at))
    of_word = np.add.reduceat(whole * power[place], bytes_at[:-1]) if len(words) else np.empty(0, np.uint64)
    return ((of_word >> np.uint64(33)).astype(np.int64) % WORD_ROWS, rows[order],
            np.bincount(owners, minlength=len(words)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.tanh(x * 0.5)
    out *= 0.5
    out += 0.5
    return out


class AttentiveGru:
    """The network: scoring, and training with Adam on cross-entropy."""

    def __init__(self, size: int = 12, hidden: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.hidden = hidden
        self.w = {"word": normal(WORD_ROWS, size, scale=0.1), "char": normal(CHAR_ROWS, size, scale=0.3),
                  "attend": normal(2 * hidden, scale=0.3), "out": normal(2 * hidden, scale=0.3),
                  "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.w |= {f"in_{side}": normal(size, 3 * hidden, scale=0.4), f"b_{side}": np.zeros(3 * hidden, np.float32),
                       f"rec_{side}": normal(hidden, 3 * hidden, scale=0.3)}

    def inputs(self, features, with_word: np.ndarray | None = None) -> np.ndarray:
        """Input vector of each word; ``with_word`` switches the words' own rows on or off."""
        word_rows, char_rows, counts = features
        if not len(word_rows):
            return np.zeros((0, self.w["word"].shape[1]), np.float32)
        chars = np.add.reduceat(self.w["char"][char_rows], np.cumsum(counts) - counts) / np.sqrt(counts)[:, None]
        own = self.w["word"][word_rows]
        return (chars + (own if with_word is None else own * with_word[:, None])).astype(np.float32)

    def projected(self, features) -> np.ndarray:
        """What each word adds to the gates of both directions, for ``score``."""
        x = self.inputs(features)
        return np.hstack([x @ self.w["in_f"] + self.w["b_f"], x @ self.w["in_b"] + self.w["b_b"]])

    def _run(self, gates: np.ndarray, mask: np.ndarray, side: str, keep: bool):
        """States of one direction over ``gates`` (steps, windows, 3 * hidden)."""
        h, size = np.zeros((gates.shape[1], self.hidden), np.float32), self.hidden
        states, tape = np.empty((*gates.shape[:2], size), np.float32), []
        steps = range(len(gates)) if side == "f" else range(len(gates) - 1, -1, -1)
        for t in steps:
            back = h @ self.w[f"rec_{side}"]
            zr = _sigmoid(gates[t, :, :2 * size] + back[:, :2 * size])
            z, r = zr[:, :size], zr[:, size:]
            new = np.tanh(gates[t, :, 2 * size:] + r * back[:, 2 * size:])
            step = mask[t][:, None] * (1 - z)
            if keep:
                tape.append((t, h, back[:, 2 * size:], z, r, new, step))
            h = h + step * (new - h)
            states[t] = h
        return states, tape

    def _pool(self, states: np.ndarray, mask: np.ndarray):
        heat = np.where(mask > 0, states @ self.w["attend"], -1e9)
        weight = np.exp(heat - heat.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return weight, pooled, pooled @ self.w["out"] + self.w["bias"]

    def score(self, gates: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability for each window, from ``projected`` rows laid out in steps."""
        half = gates.shape[2] // 2
        states = np.concatenate([self._run(gates[:, :, :half], mask, "f", False)[0],
                                 self._run(gates[:, :, half:], mask, "b", False)[0]], 2)
        return _sigmoid(self._pool(states, mask)[2])

    def gradients(self, features, at: np.ndarray, mask: np.ndarray, label: np.ndarray, with_word: np.ndarray):
        """Gradients of the mean cross-entropy; ``at`` (steps, windows) points to words."""
        x_words, size = self.inputs(features, with_word), self.hidden
        x, runs = x_words[at], {}
        for side in "fb":
            runs[side] = self._run(x @ self.w[f"in_{side}"] + self.w[f"b_{side}"], mask, side, True)
        states = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        weight, pooled, logit = self._pool(states, mask)
        d_logit = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        grad = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * self.w["out"]
        d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
        d_heat = weight * (d_weight - (weight * d_weight).sum(0))
        grad["attend"] = np.einsum("tn,tnh->h", d_heat, states)
        d_states = weight[:, :, None] * d_pooled + d_heat[:, :, None] * self.w["attend"]
        d_x = np.zeros_like(x)
        for side, part in (("f", slice(0, size)), ("b", slice(size, None))):
            rec, d_h = self.w[f"rec_{side}"], np.zeros((at.shape[1], size), np.float32)
            d_in, d_rec = np.zeros((*at.shape, 3 * size), np.float32), np.zeros_like(rec)
            for t, h, back_n, z, r, new, step in reversed(runs[side][1]):
                d_h = d_h + d_states[t, :, part]
                d_new = d_h * step * (1 - new * new)
                d_z = -d_h * mask[t][:, None] * (new - h) * z * (1 - z)
                d_r = d_new * back_n * r * (1 - r)
                d_in[t] = np.hstack([d_z, d_r, d_new])
                d_back = np.hstack([d_z, d_r, d_new * r])
                d_rec += h.T @ d_back
                d_h = d_h * (1 - step) + d_back @ rec.T
            grad[f"rec_{side}"], grad[f"b_{side}"] = d_rec, d_in.sum((0, 1))
            grad[f"in_{side}"] = np.tensordot(x, d_in, ((0, 1), (0, 1)))
            d_x += d_in @ self.w[f"in_{side}"].T
        word_rows, char_rows, counts = features
        d_words = np.zeros_like(x_words)
        np.add.at(d_words, at.ravel(), d_x.reshape(-1, x.shape[2]))
        grad["word"], grad["char"] = np.zeros_like(self.w["word"]), np.zeros_like(self.w["char"])
        np.add.at(grad["word"], word_rows, d_words * with_word[:, None])
        np.add.at(grad["char"], char_rows, np.repeat(d_words / np.sqrt(counts)[:, None], counts, 0))
        return grad


class Adam:
    """Adam steps for a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grad: dict[str, np.ndarray]) -> None:
        self.turn += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.turn) / (1 - 0.9 ** self.turn)
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)
