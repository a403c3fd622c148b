"""CTC over many utterances at once: total probability and best alignment.

A label of ``n`` ids has ``2 n + 1`` states: each id, with a blank before,
between and after. Utterances are laid side by side, longest first, so each
frame is one NumPy step for all utterances that still have it.

Only the frames' token scores are held, not one for each state. The sum over
all paths keeps two rows of states. The best path keeps every n-th row and computes
those between again, so half an hour of speech fits in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa

#: How much the utterances of one lattice may hold, in cells of 8 bytes.
BLOCK_CELLS = 1 << 22


def log_softmax(x: np.ndarray) -> np.ndarray:
    z = x - x.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def frame_matrix(logits: pa.ListArray, i: int) -> np.ndarray | None:
    """Row ``i`` of a ``list<list<float>>`` column as a frames x tokens matrix."""
    if not logits[i].is_valid:
        return None
    frames = logits[i].values
    n = len(frames)
    if n == 0:
        return np.zeros((0, 0), dtype=np.float32)
    flat = frames.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(n, len(flat) // n)


class Lattice:
    """The states of several utterances, each with at least one frame, longest first.

    ``scores[t, i]`` holds the token scores of utterance ``i`` in frame ``t``;
    ``ids`` the token of each state; ``skip`` the states that can follow
    the one two before them.
    """

    def __init__(self, scores: list[np.ndarray], labels: list[np.ndarray], blanks: list[int]):
        self.frames = np.array([len(x) for x in scores])
        self.ends = np.array([2 * len(y) for y in labels])
        n, n_states = len(scores), int(self.ends.max()) + 1
        self.ids = np.repeat(np.array(blanks, np.int64)[:, None], n_states, axis=1)
        self.scores = np.zeros((int(self.frames[0]), n, max(x.shape[1] for x in scores)))
        for i, (x, y) in enumerate(zip(scores, labels)):
            self.ids[i, 1:2 * len(y):2] = y
            self.scores[:len(x), i, :x.shape[1]] = x
        self.beyond = np.arange(n_states) > self.ends[:, None]
        self.skip = np.zeros((n, n_states), bool)
        self.skip[:, 2:] = (self.ids[:, 2:] != self.ids[:, :-2]) & (np.arange(2, n_states) % 2 == 1)

    def alive(self, t: int) -> int:
        """How many utterances have a frame ``t``; they are the first ones."""
        return int(np.searchsorted(-self.frames, -t, side="left"))

    def emit(self, t: int) -> np.ndarray:
        """The score of each state in frame ``t``, for the utterances that have it."""
        n = self.alive(t)
        found = np.take_along_axis(self.scores[t, :n], self.ids[:n], axis=1)
        found[self.beyond[:n]] = -np.inf
        return found

    def total(self) -> np.ndarray:
        """Log of the summed probability of all paths, for scores that are log probabilities."""
        a = self.emit(0)
        a[:, 2:] = -np.inf
        for t in range(1, len(self.scores)):
            emit = self.emit(t)
            old, new = a[:len(emit)], a[:len(emit)].copy()
            new[:, 1:] = np.logaddexp(new[:, 1:], old[:, :-1])
            skip = self.skip[:len(emit), 2:]
            new[:, 2:] = np.where(skip, np.logaddexp(new[:, 2:], old[:, :-2]), new[:, 2:])
            a[:len(emit)] = new + emit
        row = np.arange(len(a))
        before = np.where(self.ends > 0, a[row, self.ends - 1], -np.inf)
        return np.logaddexp(a[row, self.ends], before)

    def _best_onward(self, t: int, after: np.ndarray | None) -> np.ndarray:
        """The highest sum from each state of frame ``t`` to the end, given those of the next frame."""
        best = self.emit(t)
        k, state = self.alive(t + 1), np.arange(best.shape[1])
        last = self.ends[k:len(best), None]
        best[k:][(state != last) & (state != last - 1)] = -np.inf
        if k:
            onward = after.copy()
            onward[:, :-1] = np.maximum(onward[:, :-1], after[:, 1:])
            onward[:, :-2] = np.maximum(onward[:, :-2], np.where(self.skip[:k, 2:], after[:, 2:], -np.inf))
            best[:k] += onward
        return best

    def best_path(self) -> tuple[np.ndarray, np.ndarray]:
        """The state of every frame (frames x utterances) on the path with the highest sum, and that sum.

        Of equal sums the path with the lower token in the first differing
        frame wins, so the best continuations are found from the end and the
        path is then read from the start. A sum of ``-inf`` means no path.
        """
        n_frames = len(self.scores)
        stride, kept, best = isqrt(n_frames) + 1, {}, None
        for t in range(n_frames - 1, -1, -1):
            best = self._best_onward(t, best)
            if t % stride == 0:
                kept[t] = best
        path, total = np.zeros((n_frames, len(self.ends)), np.int64), None
        for start in range(0, n_frames, stride):
            rows = {start: kept[start]}
            best = kept.get(start + stride)
            for t in range(min(start + stride, n_frames) - 1, start, -1):
                best = rows[t] = self._best_onward(t, best)
            for t in range(start, start + len(rows)):
                n = len(rows[t])
                at = np.array([[0, 1]]).repeat(n, 0) if t == 0 else path[t - 1, :n, None] + np.arange(3)
                inside = at < rows[t].shape[1]
                at = np.minimum(at, rows[t].shape[1] - 1)
                row = np.arange(n)
                if t:
                    inside[:, 2] &= self.skip[row, at[:, 2]]
                value = np.where(inside, rows[t][row[:, None], at], -np.inf)
                top = inside & (value == value.max(axis=1, keepdims=True))
                token = np.where(top, self.ids[row[:, None], at], np.iinfo(np.int64).max)
                path[t, :n] = at[row, token.argmin(axis=1)]
                if t == 0:
                    total = value.max(axis=1)
        return path, total


def lattices(scores: list[np.ndarray], labels: list[np.ndarray], blanks: list[int]) -> Iterator[tuple[list[int], Lattice]]:
    """Lattices of bounded size over all utterances with frames, and which ones each holds."""
    order = sorted((i for i, x in enumerate(scores) if len(x)), key=lambda i: -len(scores[i]))
    while order:
        n_frames, tokens, widest, n = len(scores[order[0]]), 0, 0, 0
        for i in order:
            tokens, widest = max(tokens, scores[i].shape[1]), max(widest, 2 * len(labels[i]) + 1)
            if n and (n_frames * tokens + 2 * isqrt(n_frames) * widest) * (n + 1) > BLOCK_CELLS:
                break
            n += 1
        block, order = order[:n], order[n:]
        yield block, Lattice([scores[i] for i in block], [labels[i] for i in block], [blanks[i] for i in block])
