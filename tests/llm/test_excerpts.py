import random

import numpy as np
import pytest

from obslake.llm.excerpts import COVERED, OPEN, OUTSIDE, _align_at_seed, search_excerpts


@pytest.mark.parametrize("seed_words, least", [(8, 50), (5, 20), (3, 20)])
@pytest.mark.parametrize("seed", range(3))
def test_search_coverage_matches_brute_force_alignment(seed, seed_words, least):
    rng = random.Random(seed)
    num_rows = 70
    width = 2 * least + seed_words
    lines = [
        rng.choices(range(1, 40), k=rng.randint(3, least // 2)) for _ in range(5)
    ] + [[1] * 12, [2, 3] * 7]
    words = np.zeros((num_rows, width), np.uint32)
    states = np.full((num_rows, width), OPEN, np.uint8)

    def generate_context() -> list[int]:
        sampled_words = [
            word for line in rng.choices(lines, k=rng.randint(0, 6)) for word in line
        ]
        variants = (
            rng.choices([[word], [], [99], [word, 98]], [60, 1, 1, 1])[0]
            for word in sampled_words
        )
        return ([word for variant in variants for word in variant] + [0] * least)[
            :least
        ]

    for row in range(num_rows):
        words[row] = generate_context()[::-1] + [1] * seed_words + generate_context()
        if rng.random() < 0.5:
            states[row, rng.randrange(width) :][:least] = COVERED
    states[words == 0] = OUTSIDE
    ids = np.arange(num_rows) // 2

    expected, actual = states == OPEN, states == OPEN
    for row, source in zip(*np.nonzero(ids[:, None] > ids)):
        for match in _align_at_seed(
            words[[row, source]], states[[row, source]], least, seed_words
        ):
            if match.end - match.start >= least:
                expected[row, match.start : match.end] = False
    for row, source, match in search_excerpts(ids, words, states, seed_words, least):
        assert ids[source] < ids[row]
        actual[row, match.start : match.end] = False
    assert actual.tolist() == expected.tolist() != (states == OPEN).tolist()
