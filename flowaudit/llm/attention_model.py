"""A small causal self-attention model over subword units, in NumPy.

One attention layer reads the units before a position; its output picks a mixture of ``STATES``
distributions over the vocabulary. A unit's probability is then a short sum, exact and normalised, and
needs no pass over the vocabulary.

Texts are scored in overlapping windows of ``CONTEXT`` units. Each window scores its last ``STRIDE`` units,
so every unit is scored once, with at least ``CONTEXT - STRIDE`` units before it where the text has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CONTEXT = 32
STRIDE = 24
WIDTH = 32
STATES = 64
BATCH = 128
STEPS = 900
# Windows scored at once: few enough for all steps to stay in the CPU's cache.
SCORED = 64

Weights = dict[str, np.ndarray]


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the last axis. Values stay far below the clip, which only keeps a sum finite."""
    np.minimum(x, np.float32(80), out=x)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True) + np.float32(1e-30)
    return x


# Entry (s, t): how far position t of a window lies before scored position s, and what is hidden from s.
_BACK = np.arange(CONTEXT - STRIDE, CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]
_FUTURE = np.where(_BACK < 0, np.float32(-1e9), np.float32(0))


def windows(units: np.ndarray, first: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (n, CONTEXT), targets (n, STRIDE) and text of every window over concatenated texts.

    Text i is ``units[first[i]:first[i + 1]]``. Places outside a text hold ``blank``.
    """
    lengths = np.diff(first)
    counts = -(-lengths // STRIDE)
    text = np.repeat(np.arange(len(lengths)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    place = start[:, None] + np.arange(STRIDE - CONTEXT, STRIDE)[None, :]
    padded = np.append(units, blank)

    def at(places: np.ndarray) -> np.ndarray:
        inside = (places >= 0) & (places < lengths[text][:, None])
        return padded[np.where(inside, first[:-1][text][:, None] + places, len(units))]

    return at(place - 1), at(place[:, -STRIDE:]), text


def start_weights(unit_counts: np.ndarray) -> Weights:
    """Random weights around the units' own frequencies. The last unit is the blank."""
    rng, size = np.random.default_rng(11), len(unit_counts)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    share = np.log((unit_counts + 0.1) / (unit_counts + 0.1).sum())
    return {"query": normal(size, WIDTH, scale=0.3), "key": normal(size, WIDTH, scale=0.3),
            "value": normal(size, WIDTH, scale=0.3), "last": normal(size, WIDTH, scale=0.5),
            "back": np.zeros(CONTEXT, np.float32), "mix": normal(WIDTH, STATES, scale=0.5),
            "bias": np.zeros(STATES, np.float32),
            "units": (share[None, :] + rng.normal(0, 0.5, (STATES, size))).astype(np.float32)}


def _read(w: Weights, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention, hidden values and state probabilities at the scored places."""
    last = inputs[:, -STRIDE:]
    scores = np.take(w["query"], last, 0) @ np.take(w["key"], inputs, 0).transpose(0, 2, 1)
    scores *= np.float32(WIDTH ** -0.5)
    scores += w["back"][np.maximum(_BACK, 0)] + _FUTURE
    attention = _softmax(scores)
    inner = attention @ np.take(w["value"], inputs, 0)
    inner += np.take(w["last"], last, 0)
    np.tanh(inner, out=inner)
    logits = inner @ w["mix"]
    logits += w["bias"]
    return attention, inner, _softmax(logits)


def _may_overflow(w: Weights) -> bool:
    """Whether any attention or state score could pass the clip of ``_softmax``."""
    attention = np.linalg.norm(w["query"], axis=1).max() * np.linalg.norm(w["key"], axis=1).max() * WIDTH ** -0.5
    states = np.abs(w["mix"]).sum(0).max()  # tanh keeps inner values within 1
    return max(attention + w["back"].max(), states + w["bias"].max(), states) > 80


def log_probabilities(w: Weights, emitted: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of every target; 0 for blanks. ``emitted`` is ``emissions(w)``.

    The same sums as in ``_read``, with tables of the same unit read at once, the clip left out where
    the weights make it needless, and shares divided last.
    """
    blank, tiny = emitted.shape[0] - 1, np.float32(1e-30)
    read = np.hstack([w["key"] * np.float32(WIDTH ** -0.5), w["value"]])
    asked = np.hstack([w["query"], w["last"]])
    back, limit = w["back"][np.maximum(_BACK, 0)] + _FUTURE, np.float32(80) if _may_overflow(w) else None
    ones = np.ones(max(CONTEXT, STATES), np.float32)
    out = np.empty(targets.shape, np.float32)

    def raised(x: np.ndarray) -> None:
        if limit is not None:
            np.minimum(x, limit, out=x)
        np.exp(x, out=x)

    for a in range(0, len(inputs), SCORED):
        before = np.take(read, inputs[a:a + SCORED], 0)
        here = np.take(asked, inputs[a:a + SCORED, -STRIDE:], 0)
        attention = here[..., :WIDTH] @ before[..., :WIDTH].transpose(0, 2, 1)
        attention += back
        raised(attention)
        inner = attention @ before[..., WIDTH:]
        inner /= (attention.reshape(-1, CONTEXT) @ ones[:CONTEXT] + tiny).reshape(-1, STRIDE, 1)
        inner += here[..., WIDTH:]
        np.tanh(inner, out=inner)
        states = inner.reshape(-1, WIDTH) @ w["mix"]
        states += w["bias"]
        raised(states)
        seen = np.take(emitted, targets[a:a + SCORED].ravel(), 0)
        out[a:a + SCORED] = (np.einsum("sk,sk->s", states, seen) / (states @ ones[:STATES] + tiny)).reshape(-1, STRIDE)
    return np.where(targets == blank, np.float32(0), np.log(out + tiny))


def emissions(w: Weights) -> np.ndarray:
    """(unit, state): probability of each unit in each state."""
    return np.ascontiguousarray(_softmax(w["units"].copy()).T)


def _scatter(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values`` by row of a table with ``size`` rows."""
    rows, values = rows.ravel(), values.reshape(-1, values.shape[-1])
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    out = np.zeros((size, values.shape[1]), np.float32)
    out[rows[order][starts]] = np.add.reduceat(values[order], starts, axis=0)
    return out


def gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over a batch of windows, and its gradient."""
    size = w["units"].shape[1]
    last, scale = inputs[:, -STRIDE:], np.float32(WIDTH ** -0.5)
    attention, inner, states = _read(w, inputs)
    emitted = emissions(w)
    seen = emitted[targets]
    real = targets != size - 1
    chance = np.einsum("bsk,bsk->bs", states, seen) + np.float32(1e-30)
    pull = (real / (-chance * max(1, real.sum()))).astype(np.float32)[..., None]
    d_emitted = _scatter(targets, pull * states, size)
    d_states = pull * seen
    d_logits = states * (d_states - (states * d_states).sum(-1, keepdims=True))
    d_inner = (d_logits @ w["mix"].T) * (1 - inner ** 2)
    d_attention = d_inner @ w["value"][inputs].transpose(0, 2, 1)
    d_scores = attention * (d_attention - (attention * d_attention).sum(-1, keepdims=True))
    grads = {
        "query": _scatter(last, d_scores @ w["key"][inputs] * scale, size),
        "key": _scatter(inputs, d_scores.transpose(0, 2, 1) @ w["query"][last] * scale, size),
        "value": _scatter(inputs, attention.transpose(0, 2, 1) @ d_inner, size),
        "last": _scatter(last, d_inner, size),
        "back": np.bincount(np.maximum(_BACK, 0).ravel(), d_scores.sum(0).ravel(), CONTEXT).astype(np.float32),
        "mix": inner.reshape(-1, WIDTH).T @ d_logits.reshape(-1, STATES),
        "bias": d_logits.sum((0, 1)),
        "units": (emitted * (d_emitted - (emitted * d_emitted).sum(0))).T}
    return float(-(np.log(chance) * real).sum() / max(1, real.sum())), grads


def batches(count: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    while True:
        order = rng.permutation(count)
        yield from (order[a:a + BATCH] for a in range(0, count, BATCH))


class Adam:
    """Weights that follow gradients, with running means of the gradients and of their squares."""

    def __init__(self, w: Weights) -> None:
        self.weights = {k: v.copy() for k, v in w.items()}
        self.slope = {k: np.zeros_like(v) for k, v in w.items()}
        self.curve = {k: np.zeros_like(v) for k, v in w.items()}
        self.steps = 0

    def follow(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One step on a batch of windows."""
        self.steps += 1
        _, grads = gradients(self.weights, inputs, targets)
        scaled = np.float32(rate * (1 - 0.98 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps))
        for k, g in grads.items():
            self.slope[k] += np.float32(0.1) * (g - self.slope[k])
            self.curve[k] += np.float32(0.02) * (g * g - self.curve[k])
            self.weights[k] -= scaled * self.slope[k] / (np.sqrt(self.curve[k]) + np.float32(1e-8))


def train(inputs: np.ndarray, targets: np.ndarray, unit_counts: np.ndarray, steps: int = STEPS) -> Weights:
    """Fit with a falling step on windows over the counted units, the last of them the blank."""
    fitted = Adam(start_weights(unit_counts))
    for step, rows in zip(range(1, steps + 1 if len(inputs) else 1), batches(len(inputs), np.random.default_rng(3))):
        fitted.follow(inputs[rows], targets[rows], 0.05 * (1 - step / (steps + 1)))
    return fitted.weights


def packed(w: Weights) -> np.ndarray:
    """All weights in one row of numbers."""
    return np.concatenate([w[k].ravel() for k in sorted(w)])


def unpacked(values: np.ndarray, like: Weights) -> Weights:
    """The weights of ``packed``, in the shapes of ``like``."""
    ends = np.cumsum([like[k].size for k in sorted(like)])
    return {k: part.reshape(like[k].shape).astype(np.float32)
            for k, part in zip(sorted(like), np.split(values, ends[:-1]))}
