"""Tail probabilities against direct sums over the whole support, and at large counts."""

from __future__ import annotations

import math
import time
from fractions import Fraction

import pytest

from funnelchurn.functions import distributions as dist


def table_probabilities(a, b, c, d):
    row, col, n = a + b, a + c, a + b + c + d
    return {x: Fraction(math.comb(col, x) * math.comb(n - col, row - x), math.comb(n, row))
            for x in range(max(0, row + col - n), min(row, col) + 1)}


@pytest.mark.parametrize("cells", [(3, 1, 1, 3), (0, 7, 5, 2), (12, 5, 3, 40), (1, 0, 0, 1),
                                   (30, 70, 45, 55), (9, 200, 1, 300), (5, 5, 5, 5)])
def test_fisher_equals_sum_over_all_tables(cells):
    p = table_probabilities(*cells)
    cut = p[cells[0]] * (1 + Fraction(1, 10**7))
    assert dist.fisher_exact_2x2(*cells) == pytest.approx(
        float(sum(v for v in p.values() if v <= cut)), rel=1e-9)


@pytest.mark.parametrize("n, k, p", [(10, 3, 0.5), (50, 49, 0.9), (50, 2, 0.9), (200, 100, 0.01)])
def test_binomial_tail_equals_direct_sum(n, k, p):
    direct = math.fsum(math.comb(n, x) * p**x * (1 - p)**(n - x) for x in range(k, n + 1))
    assert dist.binom_sf_at_least(k, n, p) == pytest.approx(direct, rel=1e-9)


def test_interval_bounds_have_the_stated_tails():
    low, high = dist.clopper_pearson(7, 40)
    assert dist.binom_sf_at_least(7, 40, low) == pytest.approx(0.025, rel=1e-6)
    assert 1 - dist.binom_sf_at_least(8, 40, high) == pytest.approx(0.025, rel=1e-6)


@pytest.mark.parametrize("x, df, tail", [(3.841459, 1, 0.05), (5.991465, 2, 0.05),
                                         (18.307038, 10, 0.05), (37.652484, 25, 0.05)])
def test_chi_square_tail(x, df, tail):
    assert dist.chi2_sf(x, df) == pytest.approx(tail, rel=1e-5)


def test_cells_of_a_hundred_million_take_seconds():
    start = time.perf_counter()
    big = 10**8
    estimate, low, high = dist.conditional_odds_ratio(big, big, big, big + 20_000)
    assert low < estimate < high and estimate == pytest.approx(1.0002, rel=1e-6)
    assert dist.fisher_exact_2x2(big, big, big, big + 20_000) == pytest.approx(0.3173, abs=2e-3)
    assert time.perf_counter() - start < 20
