import itertools
import random

import numpy as np
import pytest

from tessera.operators.agreement import adjusted_rand, agreements, best_matching


def test_best_matching_equals_trying_all():
    draw = np.random.default_rng(1)
    for shape in [(1, 1), (2, 4), (4, 3), (5, 5)] * 10:
        shared = draw.integers(0, 20, shape)
        wide = shared if shape[0] <= shape[1] else shared.T
        best = max(sum(wide[i, j] for i, j in enumerate(order)) for order in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        assert best_matching(shared) == best


def test_equal_and_unrelated_groupings(spark):
    draw = random.Random(3)
    rows = [(g, (g + 1) % 4, draw.randrange(3)) for g in (draw.randrange(4) for _ in range(3000))]
    df = spark.createDataFrame(rows, "a int, renamed int, other int")
    equal, unrelated = agreements(df, [("a", "renamed"), ("a", "other")])
    assert equal == ("a", "renamed", 3000, 3000, 1.0)
    assert unrelated[4] == pytest.approx(0, abs=0.01)


def test_index_by_counting_pairs():
    a, b = [0, 0, 0, 1, 1, 2, 2, 2], [0, 0, 1, 1, 1, 1, 0, 2]
    shared = np.zeros((3, 3), dtype=int)
    np.add.at(shared, (a, b), 1)
    pairs = list(itertools.combinations(range(8), 2))
    same_a, same_b = [a[i] == a[j] for i, j in pairs], [b[i] == b[j] for i, j in pairs]
    both, expected = sum(x and y for x, y in zip(same_a, same_b)), sum(same_a) * sum(same_b) / len(pairs)
    assert adjusted_rand(shared) == pytest.approx((both - expected) / ((sum(same_a) + sum(same_b)) / 2 - expected))
    assert adjusted_rand(np.zeros((0, 0), dtype=int)) == adjusted_rand(np.ones((1, 1), dtype=int)) == 1
