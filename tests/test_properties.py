"""Properties on generated inputs: shares sum to one, splits partition the input exactly,
labels agree with exact decimal rounding."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelchurn.functions.expressions import percent_label
from funnelchurn.operators import profile as pr
from funnelchurn.operators import sampling as sa


def _exact_label(x: float) -> str:
    d = (Decimal(x) * 100).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)
    text = format(d, "f").rstrip("0").rstrip(".")
    return ("0" if text in ("-0", "") else text) + "%"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["Yes", "No"])),
                min_size=1, max_size=40))
def test_shares_sum_to_one(spark, rows):
    df = spark.createDataFrame(rows, "Partner string, Churn string")
    out = pr.share_by_attribute(df, ["Partner"])
    sums = out.groupBy("level").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=20),
       st.integers(min_value=1, max_value=4))
def test_split_partitions_input(spark, n_no, n_yes, parts):
    rows = [(f"n{i}", "No") for i in range(n_no)] + [(f"y{i}", "Yes") for i in range(n_yes)]
    df = spark.createDataFrame(rows, "customerID string, Churn string").repartition(parts)
    s = sa.stratified_split(df, "Churn", "customerID", 0.75, 123).collect()
    assert sorted(r.customerID for r in s) == sorted(r[0] for r in rows)
    for label, n in (("No", n_no), ("Yes", n_yes)):
        train = sum(1 for r in s if r.Churn == label and r.split == "train")
        assert train == sa.expected_train_size(n, 0.75)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=3, allow_nan=False), min_size=1, max_size=30))
def test_percent_label_rounds_half_even(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "r double")
    got = [r[0] for r in df.select(percent_label("r")).collect()]
    assert got == [_exact_label(x) for x in xs]
