"""A small causal self-attention model over subword ids, in numpy.

The next id is predicted in two steps: its class, by attention over the ids before it, and the
id within that class, from how often it follows the last id in the corpus. The class scores
start from the corpus counts too, so training only has to learn what a wider context adds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 8  # ids seen before the first scored one of a window
SCORED = 16  # ids scored per window
WIDTH = 16
CLASSES = 48
BATCH = 512  # windows scored at once
TRAINED = 256  # windows per training step


@dataclass
class Model:
    """``places`` maps an id to its row in the tables; ids outside the most frequent share the last row."""

    places: np.ndarray
    classes: np.ndarray  # class of each row
    prior: np.ndarray  # log probability of a class after a row
    within: np.ndarray  # log probability of a row after a row, given its class
    rare: np.ndarray  # log probability of an id, given that it is outside the most frequent
    weights: dict[str, np.ndarray]

    def laid_out(self, texts: list[np.ndarray]) -> tuple:
        """The texts end to end: ids, their rows, the row before each, where each text begins, and their windows."""
        pad = len(self.classes) - 1
        sizes = np.array([len(t) for t in texts])
        ids = np.concatenate(texts)
        rows = self.places[ids]
        before = np.concatenate([[pad], rows[:-1]])
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        before[first] = pad
        return ids, rows, before, first, windows_of(before, first, sizes, pad)

    def lessons(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Windows that cover every id of the texts once, and the class wanted at each scored place (-1: none)."""
        _, rows, _, _, (windows, places) = self.laid_out(texts)
        return windows.astype(np.int16), np.where(places >= 0, self.classes[rows[places]], -1).astype(np.int16)

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log probability of each text's ids (none may be empty). Every id is scored once."""
        ids, rows, before, first, (windows, places) = self.laid_out(texts)
        wanted = self.classes[rows]
        out = self.within[before, rows]
        unusual = np.flatnonzero(rows == len(self.classes) - 1)
        out[unusual] += self.rare[ids[unusual]]
        for at in range(0, len(windows), BATCH):
            scores = forward(self.weights, self.prior, windows[at : at + BATCH])[0].reshape(-1, self.prior.shape[1])
            to = places[at : at + BATCH].ravel()
            real = np.flatnonzero(to >= 0)
            to = to[real]
            hit = scores[real, wanted[to]]
            np.exp(scores, out=scores)
            out[to] += hit - np.log((scores @ np.ones(scores.shape[1], np.float32))[real])
        return np.add.reduceat(out.astype(np.float64), first)


def windows_of(before: np.ndarray, first: np.ndarray, sizes: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end, and the places each one scores (-1: none).

    ``before`` holds the row before each place. A window shows CONTEXT rows more than it scores.
    """
    many = -(-sizes // SCORED)
    text = np.repeat(np.arange(len(sizes)), many)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * SCORED
    at = begin[:, None] + np.arange(-CONTEXT, SCORED)
    inside = (at >= 0) & (at < sizes[text][:, None])
    at += first[text][:, None]
    windows = np.where(inside, before[np.where(inside, at, 0)], pad)
    return windows, np.where(inside, at, -1)[:, CONTEXT:]


MASK = np.where(np.arange(CONTEXT + SCORED) <= np.arange(CONTEXT, CONTEXT + SCORED)[:, None], 1, 0).astype(np.float32)


def start(rows: int, classes: int, seed: int = 5) -> dict[str, np.ndarray]:
    make = np.random.default_rng(seed)
    return {
        "row": make.normal(0, 0.3, (rows, WIDTH)).astype(np.float32),
        "place": make.normal(0, 0.1, (CONTEXT + SCORED, WIDTH)).astype(np.float32),
        "match": (np.eye(WIDTH) / WIDTH**0.5).astype(np.float32),
        "out": np.zeros((WIDTH, classes), np.float32),
    }


def forward(w: dict[str, np.ndarray], prior: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Class scores of the scored places of each window, and what the gradient needs."""
    x = w["row"][windows] + w["place"]
    query = x[:, CONTEXT:] @ w["match"]
    a = query @ x.transpose(0, 2, 1)
    np.clip(a, -60, 60, out=a)
    np.exp(a, out=a)
    a *= MASK
    a /= a @ np.ones((a.shape[2], 1), np.float32)
    seen = a @ x
    return seen @ w["out"] + prior[windows[:, CONTEXT:]], (x, query, a, seen)


def gradient(w: dict[str, np.ndarray], prior: np.ndarray, windows: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss of the wanted classes (-1: none, past the end of a text) and its gradient."""
    p, (x, query, a, seen) = forward(w, prior, windows)
    np.exp(p, out=p)
    p /= p @ np.ones((p.shape[2], 1), np.float32)
    real = (wanted >= 0)[:, :, None]
    n = np.count_nonzero(real)
    hit = np.take_along_axis(p, wanted[:, :, None], 2)
    loss = float(-np.log(np.maximum(hit, 1e-20))[real].sum() / n)
    np.put_along_axis(p, wanted[:, :, None], hit - 1, 2)
    p *= real / np.float32(n)
    d_seen = p @ w["out"].T
    d_a = d_seen @ x.transpose(0, 2, 1)
    d_a = a * (d_a - (d_a * a) @ np.ones((a.shape[2], 1), np.float32))
    d_query = d_a @ x
    d_x = a.transpose(0, 2, 1) @ d_seen + d_a.transpose(0, 2, 1) @ query
    d_x[:, CONTEXT:] += d_query @ w["match"].T
    rows = windows.ravel()
    return loss, {
        "row": np.stack([np.bincount(rows, d, len(w["row"])) for d in d_x.reshape(-1, WIDTH).T], 1).astype(d_x.dtype),
        "place": d_x.sum(axis=0),
        "match": np.tensordot(x[:, CONTEXT:], d_query, ((0, 1), (0, 1))),
        "out": np.tensordot(seen, p, ((0, 1), (0, 1))),
    }


class Training:
    """Adam over windows that come in parts."""

    def __init__(self, weights: dict[str, np.ndarray], prior: np.ndarray, rate: float):
        self.weights = {k: v.copy() for k, v in weights.items()}
        self.prior, self.rate, self.step = prior, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))

    def learn(self, windows: np.ndarray, wanted: np.ndarray) -> None:
        """One pass over the windows, in their order."""
        w, mean, square = self.weights, self.mean, self.square
        for at in range(0, len(windows), TRAINED):
            self.step += 1
            _, found = gradient(w, self.prior, windows[at : at + TRAINED], wanted[at : at + TRAINED])
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= self.rate * (mean[k] / (1 - 0.9**self.step)) / (np.sqrt(square[k] / (1 - 0.99**self.step)) + 1e-8)


def tables(pairs: np.ndarray, classes: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of rows and the smoothed log tables ``prior`` and ``within``, from counts[before, next].

    Rows are grouped by what stands before them (k-means); the last row is a class of its own.
    """
    n = len(pairs)
    counts = pairs.astype(np.float64)
    total = counts.sum(axis=0) + 1
    near = np.sqrt((counts / total).T)  # by next row, how it is reached
    make = np.random.default_rng(seed)
    near = near @ make.normal(0, 1 / 32**0.5, (n, 32))
    k = max(1, min(classes - 1, n - 1))
    centres = near[np.argsort(-total[:-1])[:k]].copy()
    weight = np.sqrt(total[:-1])
    for _ in range(15):
        own = (-2 * near[:-1] @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        held = np.bincount(own, weight, k)
        for j in range(centres.shape[1]):
            centres[:, j] = np.where(held > 0, np.bincount(own, weight * near[:-1, j], k) / np.maximum(held, 1e-9), centres[:, j])
    own = np.append(own, k)
    member = np.zeros((n, k + 1))
    member[np.arange(n), own] = 1
    share = total / (total @ member)[own]  # of a row in its class
    reached = counts @ member
    kinds = (counts > 0) @ member + 1.0  # Witten-Bell: the more different followers, the more is left to the rest
    within = np.log((counts + kinds[:, own] * share) / (reached + kinds)[:, own])
    common = np.maximum((total @ member) / total.sum(), 1e-12)  # a class may be empty
    after, open_ = reached.sum(axis=1, keepdims=True), (reached > 0).sum(axis=1, keepdims=True) + 1.0
    prior = np.log((reached + open_ * common) / (after + open_))
    return own, prior.astype(np.float32), within.astype(np.float32)
