"""The binomial bound behind the certified cutoffs."""

from __future__ import annotations

import math
import time

import pytest

from dassflow.llm.quality import at_most, upper_bound


@pytest.mark.parametrize("n", [1, 2, 30, 200])
def test_equals_the_sum_of_all_terms(n):
    for k in {0, n // 3, n - 1}:
        for rate in (1e-6, 0.01, 0.5, 0.77, 0.99):
            terms = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
            assert at_most(k, n, rate) == pytest.approx(terms, abs=1e-12)


def test_bounds():
    assert upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100)) and upper_bound(7, 7, 0.05) == 1
    began = time.process_time()
    assert 0.01 < upper_bound(50_000_000, 5_000_000_000, 0.001) < 0.0101
    assert time.process_time() - began < 0.5  # whatever the number of labels
