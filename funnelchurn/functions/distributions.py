"""Scalar distribution functions for finishing tests from aggregated counts.

Spark aggregates the counts; these helpers turn a handful of numbers into tail probabilities and
intervals on the driver. Discrete distributions are summed outward from one value until further
terms no longer count, so the work grows with the spread of the distribution, not with the counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

#: Terms below this share (as a logarithm) of the largest are left out.
_NEGLIGIBLE = -46.0


def log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom.

    Two more degrees add one term to the tail of fewer, which is known for one and two.
    """
    if x is None or df is None or df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half, shape = x / 2.0, (df % 2) / 2.0 or 1.0
    tail = math.erfc(math.sqrt(half)) if df % 2 else math.exp(-half)
    while shape < df / 2.0:
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1.0))
        shape += 1.0
    return min(1.0, tail)


def _outward(log_ratio: Callable[[np.ndarray], np.ndarray], start: int, end: int) -> np.ndarray:
    """Log-weights of ``start``, its neighbour and so on up to ``end``, relative to ``start``.

    ``log_ratio(x)`` is the log of the weight of the value after ``x``, in the direction of
    ``end``, over that of ``x``. Weights must fall from ``start`` on.
    """
    step, parts, last, size = (1 if end >= start else -1), [np.zeros(1)], 0.0, 1024
    at = start
    while at != end and last > _NEGLIGIBLE:
        count = min(size, abs(end - at))
        parts.append(last + np.cumsum(log_ratio(at + step * np.arange(count, dtype=np.float64))))
        last, at, size = float(parts[-1][-1]), at + step * count, 2 * size
    return np.concatenate(parts)


def _bisect(f: Callable[[float], float], lo: float, hi: float, steps: int = 100) -> float:
    """Root of an increasing function."""
    for _ in range(steps):
        mid = 0.5 * (lo + hi)
        if f(mid) < 0:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def binom_sf_at_least(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if k <= 0 or p >= 1.0:
        return 1.0 if k <= n else 0.0
    if k > n or p <= 0.0:
        return 0.0
    odds = math.log(p) - math.log1p(-p)
    upper = k > (n + 1) * p  # sum the tail in which terms fall
    at = k if upper else k - 1
    first = math.exp(log_choose(n, at) + at * math.log(p) + (n - at) * math.log1p(-p))
    if upper:
        logs = _outward(lambda x: np.log(n - x) - np.log(x + 1) + odds, at, n)
    else:
        logs = _outward(lambda x: np.log(x) - np.log(n - x + 1) - odds, at, 0)
    tail = min(1.0, first * float(np.exp(logs).sum()))
    return tail if upper else 1.0 - tail


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided binomial interval for a proportion x / n."""
    alpha = (1.0 - level) / 2.0
    lower = 0.0 if x == 0 else _bisect(lambda p: binom_sf_at_least(x, n, p) - alpha, 0.0, 1.0)
    upper = 1.0 if x == n else _bisect(
        lambda p: binom_sf_at_least(x + 1, n, p) - (1.0 - alpha), 0.0, 1.0)
    return lower, upper


class _TopLeftCell:
    """Distribution of the top-left cell of a 2x2 table with fixed margins and given odds ratio."""

    def __init__(self, row1: int, col1: int, n: int):
        self.row1, self.col1, self.n = row1, col1, n
        self.low, self.high = max(0, row1 + col1 - n), min(row1, col1)

    def log_up(self, x, log_odds: float = 0.0):
        """Log of the weight of x + 1 over that of x."""
        return (np.log(self.row1 - x) + np.log(self.col1 - x) - np.log(x + 1)
                - np.log(self.n - self.row1 - self.col1 + x + 1) + log_odds)

    def log_down(self, x, log_odds: float = 0.0):
        return -self.log_up(x - 1, log_odds)

    def log_pmf(self, x: int) -> float:
        """Under an odds ratio of 1."""
        return (log_choose(self.col1, x) + log_choose(self.n - self.col1, self.row1 - x)
                - log_choose(self.n, self.row1))

    def mode(self, log_odds: float = 0.0) -> int:
        low, high = self.low, self.high
        while low < high:
            mid = (low + high) // 2
            if self.log_up(float(mid), log_odds) > 0:
                low = mid + 1
            else:
                high = mid
        return low

    def around_mode(self, log_odds: float) -> tuple[np.ndarray, np.ndarray]:
        """Values that count and their probabilities."""
        mode = self.mode(log_odds)
        up = _outward(lambda x: self.log_up(x, log_odds), mode, self.high)
        down = _outward(lambda x: self.log_down(x, log_odds), mode, self.low)
        weights = np.exp(np.concatenate([down[:0:-1], up]))
        return mode - len(down) + 1 + np.arange(len(weights)), weights / weights.sum()


def fisher_exact_2x2(a: int, b: int, c: int, d: int) -> float:
    """Two-sided exact p-value for [[a, b], [c, d]]: the sum of the probabilities of all tables
    with the same margins that are at most (1 + 1e-7) times as likely as the observed one."""
    row1, col1, n = a + b, a + c, a + b + c + d
    if n == 0 or row1 in (0, n) or col1 in (0, n):
        return 1.0
    cell = _TopLeftCell(row1, col1, n)
    mode, cut = cell.mode(), cell.log_pmf(a) + math.log1p(1e-7)
    if cell.log_pmf(mode) <= cut:
        return 1.0

    def outer(start: int, end: int) -> float:
        ratio = cell.log_up if end > start else cell.log_down
        return math.exp(cell.log_pmf(start)) * float(np.exp(_outward(ratio, start, end)).sum())

    # On either side of the mode, the first value that is unlikely enough begins the tail.
    total = 0.0
    for end in (cell.low, cell.high):
        if cell.log_pmf(end) > cut:
            continue
        near, far = mode, end
        while abs(far - near) > 1:
            mid = (near + far) // 2
            near, far = (near, mid) if cell.log_pmf(mid) <= cut else (mid, far)
        total += outer(far, end)
    return min(1.0, total)


def conditional_odds_ratio(a: int, b: int, c: int, d: int, level: float = 0.95
                           ) -> tuple[float, float, float]:
    """Conditional maximum-likelihood odds ratio of a 2x2 table and its exact interval.

    Given the margins, the top-left cell follows Fisher's noncentral hypergeometric
    distribution. The estimate solves E[A] = a; the bounds solve P(A >= a) = alpha / 2 and
    P(A <= a) = alpha / 2.
    """
    cell = _TopLeftCell(a + b, a + c, a + b + c + d)
    alpha = (1.0 - level) / 2.0
    if cell.low == cell.high:
        return float("nan"), 0.0, float("inf")

    def solve(excess: Callable[[np.ndarray, np.ndarray], float]) -> float:
        return math.exp(_bisect(lambda log_odds: excess(*cell.around_mode(log_odds)), -50.0, 50.0,
                                60))

    at_low, at_high = a == cell.low, a == cell.high
    estimate = 0.0 if at_low else float("inf") if at_high else solve(
        lambda x, p: float((x * p).sum()) - a)
    lower = 0.0 if at_low else solve(lambda x, p: float(p[x >= a].sum()) - alpha)
    upper = float("inf") if at_high else solve(lambda x, p: alpha - float(p[x <= a].sum()))
    return estimate, lower, upper
