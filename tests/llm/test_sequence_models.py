"""The sequence models against all labellings of short made-up sequences."""

from __future__ import annotations

from itertools import product

import numpy as np

from tessera.llm import languages, quality


def test_line_marginals_equal_sums_over_all_labellings():
    chance = np.random.default_rng(3)
    counts = np.array([3, 1, 6, 4, 6])
    own, links = chance.normal(size=counts.sum()), chance.normal(size=4)
    forward, backward = quality.forward_backward(own, links, counts)
    for start, n in zip(np.cumsum(counts) - counts, counts):
        sums = np.zeros((n, 2))
        for good in product([1, 0], repeat=n):
            score = sum(own[start + i] for i in range(n) if good[i])
            score += sum(links[2 * (1 - a) + 1 - b] for a, b in zip(good, good[1:]))
            sums[np.arange(n), good] += np.exp(score)
        found = forward[start : start + n] + backward[start : start + n]
        assert np.allclose(found, np.log(sums[:, 1] / sums[:, 0]))


def test_word_languages_are_the_best_labelling():
    chance = np.random.default_rng(5)
    counts = np.array([2, 0, 6, 1, 5, 6])
    scores = chance.normal(scale=languages.SWITCH, size=(counts.sum(), 3))

    def total(part: np.ndarray, labels) -> float:
        switches = sum(a != b for a, b in zip(labels, labels[1:]))
        return part[np.arange(len(part)), list(labels)].sum() - languages.SWITCH * switches

    found = languages.best_languages(scores.copy(), counts)
    for start, n in zip(np.cumsum(counts) - counts, counts):
        if n:
            part = scores[start : start + n]
            assert np.isclose(total(part, found[start : start + n]), max(total(part, labels) for labels in product(range(3), repeat=n)))
