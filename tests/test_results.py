"""Results of model jobs, encodings and approximate reports against plain computations."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from funnelchurn.operators.profile import glimpse
from funnelchurn.plans import churn, funnel, models
from funnelchurn.sources.tables import read_table


def test_best_candidate_is_the_smallest_of_equal_ones():
    assert models.best_candidate({4: [0.1, 0.2, 0.3], 2: [0.3, 0.2, 0.1], 6: [0.2, 0.2, 0.1]}) == 2
    assert models.best_candidate({2: [0.7, 0.8], 4: [0.8, 0.8]}) == 4


def test_indicators_of_every_level_but_the_first(spark, sf001):
    customers = {r.customerID: r for r in churn.cleaned_customers(spark, sf001).collect()}
    levels = defaultdict(list)
    for r in churn.category_levels(spark, sf001).orderBy("level_index").collect():
        levels[r.column_name].append(r.level)
    levels.pop("Churn")
    want = {(i, c, level, None if row[c] is None else float(row[c] == level))
            for i, row in customers.items() for c in levels for level in levels[c][1:]}
    assert {tuple(r) for r in churn.churn_dummy_encoding(spark, sf001).collect()} == want


def test_glimpse_shows_types_and_first_values(spark):
    table = spark.createDataFrame([("b", 2, None), ("a", 1, True), ("c", None, False)], "k string, n int, f boolean")
    assert [tuple(r) for r in glimpse(table, "k", 2).orderBy("position").collect()] == [
        (1, "k", "string", 3, ["a", "b"]), (2, "n", "int", 3, ["1", "2"]), (3, "f", "boolean", 3, ["true", None])]


def test_approximate_reports_are_close(spark, sf01):
    leads = read_table(spark, sf01, "mql_leads")
    exact = {r[0]: r[1] for r in leads.groupBy("landing_page_id").agg(F.count_distinct("mql_id")).collect()}
    found = {r[0]: r[1] for r in funnel.approx_distinct_leads_by_page(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[p] - n) <= 0.05 * n + 2 for p, n in exact.items())

    charges = sorted(r[0] for r in churn.cleaned_customers(spark, sf01).select("MonthlyCharges").collect())
    for r in churn.approx_charges_quantiles(spark, sf01).where("column_name = 'MonthlyCharges'").collect():
        below = sum(c < r.value for c in charges), sum(c <= r.value for c in charges)
        assert below[0] - 0.01 * len(charges) <= r.p * len(charges) <= below[1] + 0.01 * len(charges)

    revenue = defaultdict(list)
    for r in funnel.current_deals(spark, sf01).collect():
        segment = (r.business_segment or "").strip().lower()
        if segment and r.declared_monthly_revenue is not None:
            revenue[segment].append(r.declared_monthly_revenue)
    found = {r.business_segment: r for r in funnel.approx_revenue_quantiles_by_segment(spark, sf01).collect()}
    assert {s: r.n for s, r in found.items()} == {s: len(v) for s, v in revenue.items()}
    for segment, values in revenue.items():
        for p, value in ((.5, found[segment].p50), (.9, found[segment].p90), (.99, found[segment].p99)):
            assert sum(v < value for v in values) <= p * len(values) <= sum(v <= value for v in values) + 1
