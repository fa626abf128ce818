"""Column expressions over arrays: sliding windows without a sort, a join or Python code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def sliding(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over each run of ``size`` elements; an empty array if there are fewer.

    Each pass doubles the width of the runs, the last one lets two runs overlap. ``combine`` must
    give equal results for equal runs.
    """
    def widened(found: Column, step: int) -> Column:
        return let(found, lambda v: F.transform(v, lambda x, i: combine(x, F.get(v, i + step))))

    width = 1
    while width < size:
        step = min(width, size - width)
        values = widened(values, step)
        width += step
    return let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (size - 1), F.lit(0))))
