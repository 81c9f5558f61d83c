"""A small bidirectional gated recurrent network over words, in numpy.

A word enters as two vectors: one of its own, and the mean of the vectors of
its character sequences, so unseen words are read by their spelling.  The
network reads a text in overlapping windows.  One attention over all windows of
a text pools their states, so every part of a text of any length counts, and a
logistic unit scores the pooled state.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from petrolens.llm.words import ALPHANUMERIC, Texts, hash_spans, mix, portions, texts_of, words_of

WINDOW = 48
STEP = 36
UNITS = 8
WIDTH = 8
BUCKETS = 1 << 15
FAMILIAR_TEXTS = 4
SEQUENCE_BYTES = (3, 4, 5, 7)
_WINDOWS_AT_ONCE = 1024
_BYTES_AT_ONCE = 1 << 19
_BYTES_TO_LEARN = 1 << 17  # what learning keeps takes some 200 times as much memory


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Vocabulary:
    """The distinct words of some texts with their hashed word and character inputs."""

    def __init__(self, texts: Texts):
        words = words_of(texts, ALPHANUMERIC)
        hashes, at, self.ids = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.first = words.first
        self.word = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        lengths = (words.ends - words.starts)[at]
        data = np.concatenate([np.empty(0, np.uint8), *(texts.data[a:a + n] for a, n in zip(words.starts[at], lengths))])
        ends = np.cumsum(lengths)
        owner = np.repeat(np.arange(len(at)), lengths)
        owners, buckets = [np.arange(len(at))], [self.word]
        for n in SEQUENCE_BYTES:
            place = np.flatnonzero(np.arange(len(data)) + n <= ends[owner])
            keys = hash_spans(data, place, place + n, _LETTERS) + np.uint64(n)
            opening = place == (ends - lengths)[owner[place]]
            owners.append(owner[place])
            buckets.append((mix(keys + opening.astype(np.uint64) * np.uint64(97)) % np.uint64(BUCKETS)).astype(np.int64))
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.parts = np.concatenate(buckets)[order]
        self.part_owner = np.concatenate(owners)[order]
        self.part_first = np.searchsorted(self.part_owner, np.arange(len(at)))
        self.scale = np.sqrt(np.bincount(self.part_owner, minlength=len(at))).astype(np.float32)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (-1: none) of every window, and each window's text.  Wordless texts have one."""
        sizes = np.diff(self.first)
        count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP))
        text = np.repeat(np.arange(len(sizes)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        at = (self.first[text] + nth * STEP)[:, None] + np.arange(WINDOW)
        inside = at < self.first[text + 1][:, None]
        words = np.append(self.ids, -1)
        return np.where(inside, words[np.where(inside, at, -1)], -1), text


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_LETTERS[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]


def new_parameters(seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {"words": (BUCKETS, WIDTH), "letters": (BUCKETS, WIDTH), "in": (2, 2 * WIDTH, 3 * UNITS),
              "bias": (2, 3 * UNITS), "state": (2, UNITS, 3 * UNITS), "attend": (2 * UNITS,), "out": (2 * UNITS,), "shift": (1,)}
    scale = {"words": 0.1, "letters": 0.3, "bias": 0.0, "shift": 0.0}
    return {k: (random.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}


def _inputs(p: dict, vocabulary: Vocabulary) -> np.ndarray:
    """The input vector of each distinct word, and a last one of zeros for places without a word."""
    letters = p["letters"][vocabulary.parts]
    sums = np.add.reduceat(letters, vocabulary.part_first, axis=0) if len(letters) else letters
    vectors = np.concatenate([p["words"][vocabulary.word], sums / vocabulary.scale[:, None]], axis=1)
    return np.concatenate([vectors, np.zeros((1, 2 * WIDTH), np.float32)])


def _read(gates: np.ndarray, mask: np.ndarray, state: np.ndarray, trace: list | None) -> np.ndarray:
    """States after each step; ``trace`` collects what learning needs."""
    u = UNITS
    h = np.zeros((gates.shape[1], u), np.float32)
    states = np.empty((*gates.shape[:2], u), np.float32)
    for t, x in enumerate(gates):
        inner = h @ state
        zr = _sigmoid(x[:, :2 * u] + inner[:, :2 * u])
        z, r = zr[:, :u], zr[:, u:]
        new = np.tanh(x[:, 2 * u:] + r * inner[:, 2 * u:])
        if trace is not None:
            trace.append((h, z, r, new, inner[:, 2 * u:]))
        h = (new + z * (h - new)) * mask[t]
        states[t] = h
    return states


def _both_ways(p: dict, gates: list[np.ndarray], mask: np.ndarray, traces: tuple = (None, None)) -> np.ndarray:
    ahead = _read(gates[0], mask, p["state"][0], traces[0])
    back = _read(gates[1][::-1], mask[::-1], p["state"][1], traces[1])[::-1]
    return np.concatenate([ahead, back], axis=2)


def _pooled(p: dict, texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of attention over each text, and the text's mean state by attention.

    The texts are read in portions of about ``size`` bytes."""
    total, pooled = np.full(len(texts), 1e-9), np.zeros((len(texts), 2 * UNITS))
    for part, text in portions(texts, size):
        vocabulary = Vocabulary(part)
        vectors = _inputs(p, vocabulary)
        gates = [vectors @ p["in"][k] + p["bias"][k] for k in (0, 1)]
        windows, owner = vocabulary.windows()
        for k in range(0, len(windows), _WINDOWS_AT_ONCE):
            ids = windows[k:k + _WINDOWS_AT_ONCE].T
            mask = (ids >= 0).astype(np.float32)[:, :, None]
            states = _both_ways(p, [g[ids] for g in gates], mask)
            weight = np.exp(states @ p["attend"]) * mask[:, :, 0]
            own = text[owner[k:k + _WINDOWS_AT_ONCE]]
            np.add.at(total, own, weight.sum(axis=0))
            np.add.at(pooled, own, np.einsum("tb,tbu->bu", weight, states))
    return total, pooled / total[:, None]


def scores(p: dict, texts: Texts) -> np.ndarray:
    """The probability of label 1 for each text."""
    return _sigmoid(_pooled(p, texts, _BYTES_AT_ONCE)[1] @ p["out"] + p["shift"])


def gradients(p: dict, texts: Texts, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean log loss over the texts and its slope for every parameter.

    A text's score depends on all its words, so the texts are read once for their
    scores and once more for the slopes, both times in portions.  Memory does not
    follow their length."""
    total, pooled = _pooled(p, texts, _BYTES_TO_LEARN)
    score = _sigmoid(pooled @ p["out"] + p["shift"])
    loss = -np.mean(np.log(np.where(labels == 1, score, 1 - score) + 1e-9))
    off = (score - labels) / len(labels)
    g = {k: np.zeros_like(v) for k, v in p.items()}
    g["out"] += off @ pooled
    g["shift"] += off.sum()
    total, pooled, d_pooled = (x.astype(np.float32) for x in (total, pooled, off[:, None] * p["out"]))
    for part, text in portions(texts, _BYTES_TO_LEARN):
        _add_slopes(g, p, part, total[text], pooled[text], d_pooled[text])
    return float(loss), g


def _add_slopes(g: dict, p: dict, texts: Texts, total: np.ndarray, pooled: np.ndarray, d_pooled: np.ndarray) -> None:
    """Add to ``g`` what these texts, or parts of texts, contribute through their pooled states."""
    u = UNITS
    vocabulary = Vocabulary(texts)
    vectors = _inputs(p, vocabulary)
    ids, owner = vocabulary.windows()
    ids = ids.T
    mask = (ids >= 0).astype(np.float32)[:, :, None]
    entered = vectors[ids]
    traces: tuple[list, list] = ([], [])
    states = _both_ways(p, [entered @ p["in"][k] + p["bias"][k] for k in (0, 1)], mask, traces)
    weight = np.exp(states @ p["attend"]) * mask[:, :, 0]
    share = weight / total[owner]
    d_own = d_pooled[owner]
    d_energy = share * (np.einsum("tbu,bu->tb", states, d_own) - np.einsum("bu,bu->b", pooled[owner], d_own))
    g["attend"] += np.einsum("tb,tbu->u", d_energy, states)
    d_states = share[:, :, None] * d_own + d_energy[:, :, None] * p["attend"]

    d_entered = np.zeros_like(entered)
    for way in (0, 1):
        back = slice(None, None, -1 if way else 1)
        d_out, m = d_states[back, :, way * u:(way + 1) * u], mask[back]
        d_gates = np.empty((*ids.shape, 3 * u), np.float32)
        carry = np.zeros_like(d_out[0])
        for t in range(len(ids) - 1, -1, -1):
            h, z, r, new, inner = traces[way][t]
            d = (d_out[t] + carry) * m[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (h - new) * z * (1 - z), d_new * inner * r * (1 - r)
            d_gates[t] = np.concatenate([d_z, d_r, d_new], axis=1)
            d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
            g["state"][way] += h.T @ d_inner
            carry = d * z + d_inner @ p["state"][way].T
        d_gates = d_gates[back]
        g["in"][way] += np.tensordot(entered, d_gates, axes=([0, 1], [0, 1]))
        g["bias"][way] += d_gates.sum(axis=(0, 1))
        d_entered += d_gates @ p["in"][way].T

    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, ids.ravel(), d_entered.reshape(-1, 2 * WIDTH))
    d_vectors = d_vectors[:-1]
    np.add.at(g["words"], vocabulary.word, d_vectors[:, :WIDTH])
    np.add.at(g["letters"], vocabulary.parts, (d_vectors[:, WIDTH:] / vocabulary.scale[:, None])[vocabulary.part_owner])


def familiar(texts: list[str]) -> dict[str, np.ndarray]:
    """For both kinds of input, which buckets occur in ``FAMILIAR_TEXTS`` texts at least."""
    counts = {"words": np.zeros(BUCKETS, np.int64), "letters": np.zeros(BUCKETS, np.int64)}
    for text in texts:
        held = {name: np.zeros(BUCKETS, bool) for name in counts}
        for part, _ in portions(texts_of(pa.array([text], pa.large_string())), _BYTES_AT_ONCE):
            vocabulary = Vocabulary(part)
            held["words"][vocabulary.word] = True
            held["letters"][vocabulary.parts] = True
        for name, flags in held.items():
            counts[name] += flags
    return {name: (count >= FAMILIAR_TEXTS).astype(np.float32)[:, None] for name, count in counts.items()}


def train(texts: list[str], labels: np.ndarray, steps: int, batch: int = 32,
          rate: float = 0.01, seed: int = 7) -> dict[str, np.ndarray]:
    """Parameters fitted by ``steps`` Adam steps on shuffled batches.

    Words and character sequences that few texts hold keep a vector of zeros, so
    they can neither be learned by heart nor add noise later."""
    p = new_parameters(seed)
    known = familiar(texts)
    for name, flags in known.items():
        p[name] *= flags
    random = np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    order = np.concatenate([random.permutation(len(texts)) for _ in range(1 + steps * batch // len(texts))])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch:step * batch]
        _, slopes = gradients(p, texts_of(pa.array([texts[i] for i in chosen], pa.large_string())), labels[chosen])
        pace = rate * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for name, slope in slopes.items():
            slope *= known.get(name, 1)
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope * slope - square[name])
            p[name] -= (pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return p
