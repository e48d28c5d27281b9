"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of words. A word's vector is the sum of its own vector, if training
saw the word often enough, and the vectors of its first five and last three bytes, so that
unknown, compound and misspelt words have one too.
"""

from __future__ import annotations

import numpy as np

from moodflow.llm.words import Words, mix, word_hashes

WINDOW, STEP = 40, 32
SIZE, HIDDEN, CHAR_ROWS = 8, 8, 16384
BUCKETS = 1 << 18
FLOOR = 0.01


def word_inputs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the rows of their first five and last three bytes in the character table."""
    data = np.concatenate([words.data, np.zeros(5, np.uint8)]).astype(np.uint64)
    ends = []
    for at, side, size in ((words.starts, 1, 5), (np.maximum(words.ends - 3, words.starts), 2, 3)):
        code = np.full(len(at), side, np.uint64)
        for k in range(size):
            code = code * np.uint64(257) + np.where(at + k < words.ends, data[at + k], 0)
        ends.append(mix(code) % np.uint64(CHAR_ROWS))
    return word_hashes(words), np.stack(ends).astype(np.int32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row of each window, word numbers [WINDOW, windows]); -1 where a window has no word.

    Windows overlap and cover every word of every text; a text without words has none.
    """
    counts = words.counts
    n = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STEP), 0)
    rows = np.repeat(np.arange(len(n)), n)
    first = words.row_words[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    at = first + np.arange(WINDOW)[:, None]
    return rows, np.where(at < words.row_words[rows + 1], at, -1).astype(np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Scores windows; ``weights`` holds all trained arrays by name."""

    def __init__(self, vocabulary: np.ndarray, log_odds: np.ndarray, seed: int = 1) -> None:
        pick = np.random.default_rng(seed)
        rand = lambda *shape: pick.normal(0, 0.3, shape).astype(np.float32)
        words = np.zeros((len(vocabulary) + 1, SIZE), np.float32)
        words[:-1, 0] = log_odds
        self.weights = {"words": words, "chars": rand(CHAR_ROWS, SIZE) * 0.1, "attend": rand(2 * HIDDEN),
                        "out": rand(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.weights |= {f"{side}_in": rand(SIZE, 3 * HIDDEN), f"{side}_again": rand(HIDDEN, 3 * HIDDEN),
                             f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.vocabulary = vocabulary
        self.buckets = np.full(BUCKETS, -1, np.int32)
        self.buckets[(vocabulary % np.uint64(BUCKETS)).astype(np.int64)] = np.arange(len(vocabulary))

    def word_rows(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the word table; unknown words have the last one, which stays zero."""
        row = self.buckets[(hashes % np.uint64(BUCKETS)).astype(np.int64)]
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int32)
        return np.where((row >= 0) & (self.vocabulary[row] == hashes), row, len(self.vocabulary))

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logits of windows with word vectors ``x`` [steps, windows, SIZE] and ``mask`` [steps, windows]."""
        w, h3, kept = self.weights, 2 * HIDDEN, {}
        states = np.zeros((*mask.shape, 2 * HIDDEN), np.float32)
        seen = mask[..., None].astype(np.float32)
        for k, side in enumerate("fb"):
            given = x @ w[f"{side}_in"] + w[f"{side}_bias"]
            h = np.zeros((mask.shape[1], HIDDEN), np.float32)
            steps = range(len(x)) if k == 0 else range(len(x) - 1, -1, -1)
            for t in steps:
                again = h @ w[f"{side}_again"]
                gates = sigmoid(given[t, :, :h3] + again[:, :h3])
                new = np.tanh(given[t, :, h3:] + gates[:, HIDDEN:] * again[:, h3:])
                if keep:
                    kept[side, t] = (h, gates, new, again[:, h3:])
                h = h + seen[t] * (1 - gates[:, :HIDDEN]) * (new - h)
                states[t, :, k * HIDDEN:(k + 1) * HIDDEN] = h
        attend = np.where(mask, states @ w["attend"], -1e9)
        share = np.exp(attend - attend.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ w["out"] + w["bias"], {"x": x, "seen": seen, "states": states, "share": share, "pooled": pooled, "kept": kept}

    def backward(self, slope: np.ndarray, c: dict) -> tuple[dict, np.ndarray]:
        """Gradients of all weights but the two tables, and of the word vectors."""
        w, h3 = self.weights, 2 * HIDDEN
        out = {"out": slope @ c["pooled"], "bias": slope.sum(keepdims=True)}
        d_pooled = slope[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, c["states"])
        d_attend = c["share"] * (d_share - (c["share"] * d_share).sum(0))
        out["attend"] = np.einsum("tb,tbh->h", d_attend, c["states"])
        d_states = c["share"][..., None] * d_pooled + d_attend[..., None] * w["attend"]
        d_x = np.zeros_like(c["x"])
        for k, side in enumerate("fb"):
            d_given = np.zeros((*c["share"].shape, 3 * HIDDEN), np.float32)
            out[f"{side}_again"] = np.zeros_like(w[f"{side}_again"])
            d_h = np.zeros((len(slope), HIDDEN), np.float32)
            steps = range(len(d_x) - 1, -1, -1) if k == 0 else range(len(d_x))
            for t in steps:
                h, gates, new, again = c["kept"][side, t]
                d_h = d_h + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                moved, z, r = c["seen"][t] * d_h, gates[:, :HIDDEN], gates[:, HIDDEN:]
                d_new = moved * (1 - z) * (1 - new * new)
                d_z = -moved * (new - h) * z * (1 - z)
                d_r = d_new * again * r * (1 - r)
                d_given[t] = np.concatenate([d_z, d_r, d_new], axis=1)
                d_again = np.concatenate([d_z, d_r, d_new * r], axis=1)
                out[f"{side}_again"] += h.T @ d_again
                d_h = d_h - moved * (1 - z) + d_again @ w[f"{side}_again"].T
            out[f"{side}_bias"] = d_given.sum((0, 1))
            out[f"{side}_in"] = np.tensordot(c["x"], d_given, ([0, 1], [0, 1]))
            d_x += d_given @ w[f"{side}_in"].T
        return out, d_x

    def vectors(self, word_rows: np.ndarray, char_rows: np.ndarray) -> np.ndarray:
        w = self.weights
        return w["words"][word_rows] + w["chars"][char_rows[0]] + w["chars"][char_rows[1]]

    def score(self, word_rows: np.ndarray, char_rows: np.ndarray, at: np.ndarray, some: int = 4096) -> np.ndarray:
        """Logits of all windows ``at`` over words with these table rows; only ``some`` windows have vectors at a time."""
        parts = [at[:, i:i + some] for i in range(0, at.shape[1], some)]
        return np.concatenate([np.zeros(0, np.float32), *(
            self.forward(self.vectors(word_rows[p], char_rows[:, p]), p >= 0)[0] for p in parts)])


class Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, slopes: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in slopes.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.01 * (g * g - self.second[k])
            size = self.first[k] / (1 - 0.9 ** self.step)
            # The rows of rare words have small slopes; a floor keeps their steps small too.
            self.weights[k] -= self.rate * size / (np.sqrt(self.second[k] / (1 - 0.99 ** self.step)) + FLOOR)
