"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Trained from texts with labelled spans.  A text is read in overlapping windows;
each is decoded by itself and the spans found are reconciled over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 96
STRIDE = 48  # longer than any span, so that each lies whole in some window
SIGNS = "@.-+()_%:/ ,=\"'\n"
CLASSES = len(SIGNS) + 4  # other, digit, letter, non-ASCII, then the signs

_TABLE = np.zeros(128, np.int64)
_TABLE[48:58] = 1
_TABLE[[*range(65, 91), *range(97, 123)]] = 2
_TABLE[[ord(c) for c in SIGNS]] = np.arange(len(SIGNS)) + 4


def character_classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _TABLE[np.minimum(points, 127)], 3)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _both_ways(x: np.ndarray) -> np.ndarray:
    """(texts, length, ...) as (2, texts, length, ...): as it is and reversed."""
    return np.stack([x, x[:, ::-1]])


@dataclass
class Tagger:
    """``kinds`` are tags 1 and up; tag 0 is any other text."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, kinds: tuple[str, ...], hidden: int, seed: int) -> Tagger:
        rng, tags = np.random.default_rng(seed), len(kinds) + 1
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape)
        bias = np.zeros((2, 1, 4 * hidden))
        bias[..., hidden : 2 * hidden] = 1  # remember at first
        return cls(kinds, {
            "input": draw(2, CLASSES, 4 * hidden), "state": draw(2, hidden, 4 * hidden), "bias": bias,
            "output": draw(2 * hidden, tags), "tag_bias": np.zeros(tags), "moves": np.zeros((tags, tags)),
        })

    def _run(self, classes: np.ndarray, keep: bool = False):
        """Hidden states in both directions; with ``keep`` also what the backward pass needs."""
        w, hidden = self.weights, self.weights["state"].shape[1]
        x = _both_ways(classes)
        h = c = np.zeros((2, len(classes), hidden))
        states, saved = [], []
        for t in range(classes.shape[1]):
            z = np.stack([w["input"][d][x[d, :, t]] for d in (0, 1)]) + h @ w["state"] + w["bias"]
            i, f, o = np.split(_sigmoid(z[..., : 3 * hidden]), 3, axis=-1)
            g, before, h_before = np.tanh(z[..., 3 * hidden :]), c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states.append(h)
            if keep:
                saved.append((i, f, o, g, before, c, h_before))
        states = np.stack(states, axis=2)
        return np.concatenate([states[0], states[1][:, ::-1]], axis=-1), x, saved

    def emissions(self, classes: np.ndarray) -> np.ndarray:
        return self._run(classes)[0] @ self.weights["output"] + self.weights["tag_bias"]

    def gradients(self, classes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradients."""
        w, (n, length) = self.weights, classes.shape
        hidden = w["state"].shape[1]
        states, x, saved = self._run(classes, keep=True)
        scores, moves = states @ w["output"] + w["tag_bias"], w["moves"]
        ahead, back = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(_logsum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            back.append(_logsum(moves + (scores[:, length - t] + back[-1])[:, None, :], 2))
        ahead, back = np.stack(ahead, 1), np.stack(back[::-1], 1)
        total = _logsum(ahead[:, -1], 1)
        hot = np.eye(scores.shape[2])[tags]
        gold = (scores * hot).sum((1, 2)) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
        d_scores = (np.exp(ahead + back - total[:, None, None]) - hot) / n
        pairs = ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        d_moves = (np.exp(pairs).sum((0, 1)) - np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])) / n
        d_states = d_scores @ w["output"].T
        d_states = np.stack([d_states[..., :hidden], d_states[:, ::-1, hidden:]])
        out = {k: np.zeros_like(v) for k, v in w.items()} | {
            "output": np.einsum("nth,ntk->hk", states, d_scores), "tag_bias": d_scores.sum((0, 1)), "moves": d_moves,
        }
        d_h = d_c = np.zeros((2, n, hidden))
        for t in reversed(range(length)):
            i, f, o, g, before, c, h_before = saved[t]
            d_h, squashed = d_h + d_states[:, :, t], np.tanh(c)
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate(
                [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], -1
            )
            for d in (0, 1):
                out["input"][d] += np.eye(CLASSES)[x[d, :, t]].T @ d_z[d]
            out["state"] += h_before.transpose(0, 2, 1) @ d_z
            out["bias"] += d_z.sum(1, keepdims=True)
            d_h, d_c = d_z @ w["state"].transpose(0, 2, 1), d_c * f
        return float((total - gold).mean()), out

    def decode(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each row, and how much each character's tag is preferred to none."""
        scores, moves = self.emissions(classes), self.weights["moves"]
        best, came = scores[:, 0], []
        for t in range(1, classes.shape[1]):
            through = best[:, :, None] + moves
            came.append(through.argmax(1))
            best = through.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        tags = np.stack(tags[::-1], 1)
        return tags, np.take_along_axis(scores, tags[..., None], 2)[..., 0] - scores[..., 0]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Spans of the whole text: kind, begin and end, without overlaps.

        Every labelled kind has a digit or an ``@`` in it, so windows without one
        can't hold a span and aren't decoded.
        """
        classes = np.pad(character_classes(text), (0, WINDOW))
        marked = np.flatnonzero((classes == 1) | (classes == SIGNS.index("@") + 4))
        if not len(marked):
            return []
        last = max(0, -(-(len(text) - WINDOW) // STRIDE))
        numbers = np.unique(np.clip(np.concatenate([marked // STRIDE - 1, marked // STRIDE]), 0, last))
        found = []
        for some in np.array_split(numbers, -(-len(numbers) // 512)):
            begins = some * STRIDE
            tags, margins = self.decode(classes[begins[:, None] + np.arange(WINDOW)])
            for begin, row, margin in zip(begins.tolist(), tags, margins):
                edges = np.flatnonzero(np.diff(row, prepend=0, append=0)).tolist()
                for a, b in zip(edges, edges[1:]):
                    cut = (a == 0 and begin > 0) or (b == WINDOW and begin + b < len(text))
                    if row[a] and not cut:  # the next window holds a cut one whole
                        end = min(begin + b, len(text))
                        found.append((end, begin + a, float(margin[a:b].sum()), self.kinds[row[a] - 1]))
        return reconcile(found)


def reconcile(found: list[tuple[int, int, float, str]]) -> list[tuple[str, int, int]]:
    """Of spans (end, begin, score, kind) from all windows, the disjoint ones with the greatest total score."""
    import bisect

    found = sorted({(e, b, k): s for e, b, s, k in found if s > 0}.items())
    ends, totals, chosen = [], [0.0], [None]
    for (end, begin, kind), score in found:
        before = bisect.bisect_right(ends, begin)
        take = totals[before] + score > totals[-1]
        totals.append(totals[before] + score if take else totals[-1])
        chosen.append((before, (kind, begin, end)) if take else None)
        ends.append(end)
    spans, at = [], len(found)
    while at:
        if chosen[at]:
            at, span = chosen[at]
            spans.append(span)
        else:
            at -= 1
    return spans[::-1]


def train(
    examples: list[tuple[str, list[tuple[str, int, int]]]], kinds: tuple[str, ...],
    hidden: int = 16, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 7,
) -> Tagger:
    """Fit a tagger by Adam, in ever smaller steps, to texts of up to a window, each with its labelled spans."""
    tagger, rng = Tagger.new(kinds, hidden, seed), np.random.default_rng(seed)
    classes, tags = np.zeros((2, len(examples), WINDOW), np.int64)
    for row, (text, spans) in enumerate(examples):
        own = character_classes(text[:WINDOW])
        classes[row, : len(own)] = own
        for kind, begin, end in spans:
            tags[row, begin:end] = kinds.index(kind) + 1
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square, step = {k: np.zeros_like(v) for k, v in tagger.weights.items()}, 0
    batches = max(1, len(examples) // batch)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(examples)), batches):
            _, gradients = tagger.gradients(classes[rows], tags[rows])
            size = np.sqrt(sum((g**2).sum() for g in gradients.values()))
            step += 1
            for k, g in gradients.items():
                g = g * min(1, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                tagger.weights[k] -= rate * (1.05 - step / (epochs * batches)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return tagger
