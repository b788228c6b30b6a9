"""A small causal self-attention model in numpy.

It learns how the words read so far shift the odds of the next subword's class.
For the class k of the next subword it predicts a score s[k]; with the odds
a[k] that the previous subword alone gives, the chance of class k is
a[k] exp(s[k]) / sum(a exp(s)).
"""

from __future__ import annotations

import numpy as np

#: Subwords that one window scores, and those before them that it can see.
SCORED, CONTEXT = 32, 32
_KEYS = SCORED + CONTEXT
#: A scored place sees everything up to itself.
_VISIBLE = np.arange(_KEYS)[None] <= np.arange(SCORED)[:, None] + CONTEXT
#: How far each visible place lies before a scored one.
_APART = np.clip(np.arange(SCORED)[:, None] + CONTEXT - np.arange(_KEYS)[None], 0, _KEYS - 1)
_ONES = np.ones((_KEYS, 1), np.float32)
#: Weights before the exponential stop here, so that their sums stay finite.
_MOST = np.float32(30)

#: Windows worked on at once: few enough for their arrays to stay in a core's cache.
BLOCK = 32
#: Added to running means, so that they never get so small that a processor computes slowly with them.
_TINY = np.float32(1e-30)


def _turned(m: np.ndarray) -> np.ndarray:
    """Each matrix transposed and copied: products with it take a third of the time."""
    return np.ascontiguousarray(m.transpose(0, 2, 1))


def _wide(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def _added_by(numbers: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each number below ``size``."""
    total = np.empty((size, rows.shape[1]), rows.dtype)
    for i, column in enumerate(np.ascontiguousarray(rows.T)):
        total[:, i] = np.bincount(numbers, column, size)
    return total


def windows(ids: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts given end to end.

    Returns the inputs (window, CONTEXT + SCORED) and for each scored place the
    position of its target in ``ids``, or -1 beyond the end of a text.  Each
    subword is a target once, and sees only what comes before it in its text.
    """
    counts = -(-lengths // SCORED)
    begins = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * SCORED
    place = first[:, None] + np.arange(SCORED)
    targets = np.where(place < lengths[text][:, None], place + begins[text][:, None], -1)
    seen = first[:, None] + np.arange(-CONTEXT - 1, SCORED - 1)
    inside = (seen >= 0) & (seen < lengths[text][:, None])
    inputs = np.where(inside, ids[np.where(inside, seen + begins[text][:, None], 0)], start)
    return inputs, targets


class Attention:
    """One head over subword embeddings, with learned weights by distance."""

    def __init__(self, vocabulary: int, classes: int, width: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)
        self.w = {"embed": normal(vocabulary, width, scale=0.5), "query": normal(width, width, scale=0.2),
                  "key": normal(width, width, scale=0.2), "value": normal(width, width, scale=0.3),
                  "out": normal(width, classes, scale=0.1), "bias": np.zeros(classes, np.float32),
                  "distance": np.zeros(_KEYS, np.float32)}
        self.steps = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self.t = 0

    def tables(self) -> tuple[np.ndarray, ...]:
        """Query, key and value of every subword, and the weight of every place in a window for each scored one."""
        w = self.w
        scale = np.float32(w["query"].shape[1] ** -0.5)
        near = np.where(_VISIBLE, w["distance"][_APART], np.float32(-np.inf))
        return w["embed"] @ (w["query"] * scale), w["embed"] @ w["key"], w["embed"] @ w["value"], near

    def forward(self, inputs: np.ndarray, tables: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, tuple]:
        """Class scores (window, SCORED, class) and what the backward pass needs.

        ``tables`` saves making them anew while the weights stay the same.
        """
        queries, keys, values, near = tables or self.tables()
        q, k, v = queries.take(inputs[:, CONTEXT:], 0), keys.take(inputs, 0), values.take(inputs, 0)
        a = q @ _turned(k)
        a += near
        if a.max() > _MOST:
            np.minimum(a, _MOST, out=a)
        np.exp(a, out=a)
        total = a @ _ONES
        c = a @ v
        c /= total
        scores = (_wide(c) @ self.w["out"]).reshape(*c.shape[:2], -1)
        scores += self.w["bias"]
        return scores, (q, k, v, a, total, c)

    def learn(self, inputs: np.ndarray, odds: np.ndarray, classes: np.ndarray, counted: np.ndarray,
              rate: float) -> float:
        """One Adam step on windows; returns the mean loss of the counted places."""
        n = np.float32(max(1, counted.sum()))
        loss, gradients, moved, tables = 0.0, {}, [], self.tables()
        for i in range(0, len(inputs), BLOCK):
            some = slice(i, i + BLOCK)
            part, dx, found = self._gradients(inputs[some], odds[some], classes[some], counted[some] / n, tables)
            loss += part
            moved.append(dx)
            for name, g in found.items():
                gradients[name] = gradients[name] + g if i else g
        gradients["embed"] = _added_by(inputs.ravel(), np.concatenate(moved), len(self.w["embed"]))
        self._step(gradients, rate)
        return loss

    def _gradients(self, inputs: np.ndarray, odds: np.ndarray, classes: np.ndarray, share: np.ndarray,
                   tables: tuple[np.ndarray, ...]) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
        """The loss of some windows, its gradient by each input's embedding, and by the other weights.

        ``share`` is what each place counts for.
        """
        w = self.w
        scores, (q, k, v, a, weight, c) = self.forward(inputs, tables)
        place = np.arange(classes.size), classes.ravel()
        reached = _wide(scores)[place].reshape(classes.shape)
        ds = np.exp(scores, out=scores)
        ds *= odds
        total = np.einsum("ijk->ij", ds)
        loss = float(((np.log(total) - reached) * share).sum())
        ds *= (share / total)[..., None]
        _wide(ds)[place] -= share.ravel()
        dc = (_wide(ds) @ w["out"].T).reshape(c.shape)
        dc /= weight  # ``a`` is not divided by its sums
        de = dc @ _turned(v)
        de -= np.einsum("ijk,ijk->ij", dc, c)[..., None]
        de *= a
        x = w["embed"].take(inputs, 0)
        dq, dk, dv = de @ k, de.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc
        dq *= np.float32(q.shape[-1] ** -0.5)
        dx = _wide(dk) @ w["key"].T
        dx += _wide(dv) @ w["value"].T
        dx.reshape(x.shape)[:, CONTEXT:] += (_wide(dq) @ w["query"].T).reshape(dq.shape)
        return loss, dx, {
            "query": _wide(x[:, CONTEXT:]).T @ _wide(dq), "key": _wide(x).T @ _wide(dk), "value": _wide(x).T @ _wide(dv),
            "out": _wide(c).T @ _wide(ds), "bias": np.ones(share.size, np.float32) @ _wide(ds),
            "distance": np.bincount(_APART.ravel(), de.sum(0).ravel(), _KEYS).astype(np.float32)}

    def _step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.t += 1
        for name, g in gradients.items():
            m, s = self.steps[name]
            m *= np.float32(0.9)
            m += np.float32(0.1) * g + _TINY
            s *= np.float32(0.99)
            g *= g
            g *= np.float32(0.01)
            s += g
            s += _TINY
            # The same as m / (1 - 0.9 ** t) / (sqrt(s / (1 - 0.99 ** t)) + 1e-8), in fewer passes.
            wide = (1 - 0.99 ** self.t) ** 0.5
            moved = np.sqrt(s, out=g)
            moved += np.float32(1e-8 * wide)
            np.divide(m, moved, out=moved)
            moved *= np.float32(rate * wide / (1 - 0.9 ** self.t))
            self.w[name] -= moved
