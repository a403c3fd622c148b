import itertools
import math
import tracemalloc

import numpy as np
import pytest

from voxframe.operators.ctc_lattice import lattices, log_softmax
from voxframe.operators.ctc_loss import ctc_nll, ctc_nlls
from voxframe.operators.word_times import word_times


def _uniform(frames):
    return np.zeros((frames, 2))


def test_goldens():
    assert math.isclose(ctc_nll(_uniform(2), np.array([1]), 0), -math.log(0.75), rel_tol=1e-9)
    assert math.isclose(ctc_nll(_uniform(3), np.array([1, 1]), 0), -math.log(0.125), rel_tol=1e-9)
    assert ctc_nll(_uniform(2), np.array([1, 1]), 0) == float("inf")


def _collapse(path, blank):
    out = [k for k, _ in itertools.groupby(path)]
    return [x for x in out if x != blank]


@pytest.mark.parametrize("seed", range(5))
def test_matches_path_enumeration(seed):
    rng = np.random.default_rng(seed)
    frames, vocab = 4, 3
    logits = rng.normal(size=(frames, vocab))
    labels = [int(x) for x in rng.integers(1, vocab, size=rng.integers(1, 3))]
    p = np.exp(log_softmax(logits))
    total = sum(np.prod([p[t, s] for t, s in enumerate(path)])
                for path in itertools.product(range(vocab), repeat=frames)
                if _collapse(path, 0) == labels)
    expected = -math.log(total) if total > 0 else float("inf")
    assert math.isclose(ctc_nll(logits, np.array(labels), 0), expected, rel_tol=1e-9)


def _utterances(n, seed):
    rng = np.random.default_rng(seed)
    for _ in range(n):
        # Whole scores, so that many paths tie.
        yield rng.integers(0, 3, size=(int(rng.integers(1, 6)), 3)), rng.integers(1, 3, size=int(rng.integers(1, 4)))


def test_utterances_side_by_side_get_the_loss_of_one_alone():
    scores, labels = zip(*_utterances(40, 1))
    together = ctc_nlls(list(scores), list(labels), [0] * 40)
    assert np.allclose(together, [ctc_nll(x, y, 0) for x, y in zip(scores, labels)])


def test_best_path_has_the_highest_sum_and_the_lowest_ids_on_ties():
    scores, labels = zip(*_utterances(60, 2))
    seen = 0
    for rows, lattice in lattices([x.astype(float) for x in scores], list(labels), [0] * 60):
        path, total = lattice.best_path()
        for k, i in enumerate(rows):
            spelling = [p for p in itertools.product(range(3), repeat=len(scores[i]))
                        if _collapse(p, 0) == labels[i].tolist()]
            if not spelling:
                assert total[k] == -np.inf
                continue
            best = min(spelling, key=lambda p: (-sum(scores[i][t, s] for t, s in enumerate(p)), p))
            assert tuple(lattice.ids[k, path[:len(scores[i]), k]]) == best
            seen += 1
    assert seen > 20


def test_words_are_timed_from_their_first_to_their_last_frame():
    frames = [0, 1, 1, 2, 3, 0, 4]  # _ h h i | _ a
    found = word_times([np.eye(5)[frames] * 9], [np.array([1, 2, 3, 4])], [0], [3])[0]
    assert [(w["word_no"], w["ids"], w["first_frame"], w["last_frame"]) for w in found] == [
        (0, [1, 2], 1, 3), (1, [4], 6, 6)]
    assert all(math.isclose(w["confidence"], math.exp(9) / (math.exp(9) + 4)) for w in found)
    assert word_times([np.eye(5)[[3, 3]]], [np.array([3])], [0], [3]) == [[]]


def test_long_recordings_need_little_memory():
    """All states of all frames would take 400 MB here."""
    rng = np.random.default_rng(4)
    labels = rng.integers(1, 8, size=2500)
    frames = np.repeat(labels, 4)
    frames[3::4] = 0
    scores = np.eye(8)[frames] * 12
    tracemalloc.start()
    loss = ctc_nll(scores, labels, 0)
    (rows, lattice), = lattices([scores], [labels], [0])
    path, _ = lattice.best_path()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert lattice.ids[0, path[:, 0]].tolist() == frames.tolist()
    assert 0 < loss < 10
