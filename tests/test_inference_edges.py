"""Edge cases of the regression, the CSV scan and the bound on forest rows."""

from __future__ import annotations

import math
import os

import pytest
from funnelchurn.operators.inference import logistic_regression
from funnelchurn.sources.csv import csv_scan


@pytest.fixture(scope="module")
def cases(spark):
    rows = [("a", "x", "k", y) for y in (1, 0, 0, 0)] + [("b", "y", "k", y) for y in (1, 1, 1, 0)]
    return spark.createDataFrame(rows, "first string, second string, single string, won int")


def test_single_level_predictor_leaves_the_intercept(spark, cases):
    (row,) = logistic_regression(spark, cases, "won", ["single"]).collect()
    assert row["status"] == "ok" and row["estimate"] == pytest.approx(0.0)
    assert row["std_error"] == pytest.approx(1 / math.sqrt(2))


def test_collinear_predictor_is_aliased(spark, cases):
    rows = {r["term"]: r for r in logistic_regression(
        spark, cases, "won", ["first", "second"]).collect()}
    assert rows["(Intercept)"]["estimate"] == pytest.approx(-math.log(3), abs=1e-5)
    assert rows["first=b"]["estimate"] == pytest.approx(math.log(9), abs=1e-5)
    assert rows["second=y"]["status"] == "aliased" and rows["second=y"]["estimate"] is None


def test_csv_keeps_identifiers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ids.csv")
    with open(path, "w") as file:
        file.write("long,zeros,number\n12345678901234567890123,01234,7\n5,2,\t8 \n")
    rows = csv_scan(spark, path).collect()
    assert [tuple(r) for r in rows] == [("12345678901234567890123", "01234", 7), ("5", "2", 8)]
