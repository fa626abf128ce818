"""Random tables with given margins, against numpy's sampler and exact moments."""

from __future__ import annotations

import math

import numpy as np

from funnelchurn.functions.random_tables import hypergeometric, log_factorial
from funnelchurn.operators.inference import chi_square_tests, fisher_monte_carlo

CELLS = "attribute string, origin string, level string, n bigint"


def test_log_factorial_matches_lgamma():
    n = np.array([0, 1, 2, 10, 254, 255, 256, 1000, 10**10])
    np.testing.assert_allclose(log_factorial(n), [math.lgamma(int(v) + 1) for v in n], rtol=1e-13)


def test_draws_have_the_exact_distribution():
    for good, bad, draws in ((3, 5, 4), (40, 3, 20), (1, 1, 1), (200, 900, 1000)):
        size = 200_000
        x = hypergeometric(np.random.default_rng(5), *(np.full(size, v) for v in (good, bad, draws)))
        for k in range(max(0, draws - bad), min(good, draws) + 1):
            p = math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
            assert abs((x == k).mean() - p) < 5 * math.sqrt(p * (1 - p) / size) + 2 / size


def test_draws_from_ten_billion_items():
    good, bad, draws = 4 * 10**9, 6 * 10**9, 5 * 10**9
    x = hypergeometric(np.random.default_rng(5), *(np.full(20_000, v) for v in (good, bad, draws)))
    deviation = math.sqrt(draws * 0.4 * 0.6 * 0.5)
    assert abs(x.mean() - 2e9) < 5 * deviation / math.sqrt(20_000)
    assert abs(x.std() / deviation - 1) < 0.03


def test_independence_test_of_a_table_above_a_billion_rows(spark):
    even, skewed = 10**9, 10**9 + 10**6
    cells = spark.createDataFrame(
        [("even", o, v, even) for o in "ab" for v in "xy"]
        + [("skewed", o, v, skewed if o + v in ("ax", "by") else even) for o in "ab" for v in "xy"],
        CELLS)
    p = {r.attribute: r.p_value for r in fisher_monte_carlo(spark, cells, replicates=400).collect()}
    assert p["even"] > 0.9 and p["skewed"] == 1 / 401


def test_attributes_without_cases_keep_a_row(spark):
    cells = spark.createDataFrame([], CELLS)
    assert [(r.attribute, r.n, r.status) for r in fisher_monte_carlo(
        spark, cells, attributes=["x"]).collect()] == [("x", 0, "degenerate")]
    assert [(r.attribute, r.n, r.p_value) for r in chi_square_tests(
        spark, cells, attributes=["x"]).collect()] == [("x", 0, None)]
