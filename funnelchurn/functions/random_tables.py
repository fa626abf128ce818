"""Random count tables with given margins, drawn many at a time with numpy.

Cells come from hypergeometric draws by the ratio-of-uniforms method, whose cost and memory don't
depend on the counts, so tables of any total are drawn alike.
"""

from __future__ import annotations

import math

import numpy as np

_SMALL = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 256)))])
#: Width of the region that encloses any hypergeometric distribution: slope by deviation, and offset.
_SLOPE, _OFFSET = 2 * math.sqrt(2 / math.e), 3 - 2 * math.sqrt(3 / math.e)


def log_factorial(n: np.ndarray) -> np.ndarray:
    """ln(n!) for an array of counts: summed logarithms up to 255, Stirling's series beyond."""
    n = np.asarray(n)
    x = np.maximum(n, 255).astype(float)
    series = ((x + 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * x ** 3))
    return np.where(n < 256, _SMALL[np.minimum(n, 255)], series)


def hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray,
                   draws: np.ndarray) -> np.ndarray:
    """How many of ``draws`` items, taken from ``good + bad`` without replacement, are good."""
    total = good + bad
    low, high = np.maximum(0, draws - bad), np.minimum(good, draws)
    share = good / np.maximum(total, 1)
    mean = draws * share
    variance = mean * (1 - share) * (total - draws) / np.maximum(total - 1, 1)
    width = _SLOPE * np.sqrt(variance + 0.5) + _OFFSET
    mode = np.clip(np.floor((draws + 1.0) * (good + 1) / (total + 2)).astype(np.int64), low, high)

    def weight(x: np.ndarray, at: np.ndarray) -> np.ndarray:
        return -(log_factorial(x) + log_factorial(good[at] - x) + log_factorial(draws[at] - x)
                 + log_factorial(bad[at] - draws[at] + x))

    out = mode.copy()
    left = np.flatnonzero(low < high)
    top = weight(mode, np.arange(len(mode)))
    while len(left):
        u, v = 1 - rng.random(len(left)), rng.random(len(left))
        x = np.floor(mean[left] + 0.5 + width[left] * (v - 0.5) / u)
        inside = (x >= low[left]) & (x <= high[left])
        x = np.where(inside, x, mode[left]).astype(np.int64)
        taken = inside & (2 * np.log(u) <= weight(x, left) - top[left])
        out[left[taken]] = x[taken]
        left = left[~taken]
    return out


def table_scores(rng: np.random.Generator, row_totals: np.ndarray, col_totals: np.ndarray,
                 size: int) -> np.ndarray:
    """Sum of ln(cell!) for each of ``size`` random tables with the given margins."""
    left = np.tile(np.asarray(col_totals, np.int64), (size, 1))
    score = np.zeros(size)
    for row_total in row_totals[:-1]:
        need = np.full(size, row_total, np.int64)
        rest = left.sum(axis=1)
        for c in range(left.shape[1] - 1):
            rest = rest - left[:, c]
            x = hypergeometric(rng, left[:, c].copy(), rest, need)
            left[:, c] -= x
            need = need - x
            score += log_factorial(x)
        left[:, -1] -= need
        score += log_factorial(need)
    return score + log_factorial(left).sum(axis=1)
