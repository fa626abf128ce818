"""Histories, forecasts, scores and trees on small tables made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from funnelchurn.operators import history as hi
from funnelchurn.operators import scoring as sc
from funnelchurn.operators import segments as se

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_stays_of_a_deal(spark):
    rows = [("a", None, None, None, 1), ("a", None, None, None, 2), ("a", "s", "r", None, 3), ("a", "s", None, None, 3),
            ("a", "s", None, None, 5), ("a", "s", None, None, 5), ("a", None, None, DAY.replace(tzinfo=None), 9),
            ("b", "s", None, None, 4)]
    deals = spark.createDataFrame([(*r[:4], DAY + dt.timedelta(days=r[4])) for r in rows],
                                  "mql_id string, sdr_id string, sr_id string, won_date timestamp_ntz, "
                                  "updated_at timestamp")
    found = hi.deal_stage_history(deals).selectExpr(
        "mql_id", "stage", "datediff(entered_at, '2024-01-01')", "datediff(left_at, '2024-01-01')")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "MQL", 1, 3), ("a", "Presentation", 3, 5), ("a", "SQL", 5, 9), ("a", "Won", 9, None),
        ("b", "SQL", 4, None)]
    assert hi.deal_stage_history(deals.limit(0)).count() == 0


def test_survival_and_expected_charges(spark):
    rows = [(None, 1, "Yes", 9.0), (None, 2, "No", 9.0), (None, 3, "Yes", 9.0), (None, 3, None, 9.0),
            *[("x", 1, "No", 30.0)], *[("x", 1, "Yes", 1.0)] * 2, *[("x", 2, "Yes", 1.0)] * 4,
            *[("x", 5, "Yes", 1.0)] * 5]
    customers = spark.createDataFrame(rows, "Contract string, tenure int, Churn string, MonthlyCharges double")
    curve = hi.survival_curve(customers)
    found = {(r.contract, r.tenure): (r.at_risk, r.churned, round(r.survival, 9)) for r in curve.collect()}
    assert {k: v for k, v in found.items() if k[0] is None} == {
        (None, 1): (3, 1, round(2 / 3, 9)), (None, 2): (2, 0, round(2 / 3, 9)), (None, 3): (1, 1, 0.0)}
    ahead = {(r.contract, r.months_ahead): (r.customers, r.charges_now, round(r.expected_charges, 9))
             for r in hi.charges_forecast(customers, curve).collect()}
    left = round(30 * 5 / 9, 9)
    assert ahead == {("x", 1): (1, 30.0, left), ("x", 2): (1, 30.0, left), ("x", 3): (1, 30.0, left),
                     (None, 1): (1, 9.0, 0.0), (None, 2): (1, 9.0, 0.0), (None, 3): (1, 9.0, 0.0)}


def _deals(spark, wins: list[tuple[int, int, int]]):
    """``n`` deals won in month ``m`` of 2024, recorded ``late`` days after the 10th."""
    rows = [(f"{m}-{late}-{i}", dt.datetime(2024, m, 10), 100.0, dt.datetime(2024, m, 10, 9, tzinfo=dt.timezone.utc)
             + dt.timedelta(days=late)) for m, n, late in wins for i in range(n)]
    return spark.createDataFrame(rows, "mql_id string, won_date timestamp_ntz, declared_monthly_revenue double, "
                                       "updated_at timestamp")


def test_forecast_follows_the_trend_and_sees_nothing_after_the_cutoff(spark):
    past = [(m, 10 * m, 0) for m in range(1, 10)]
    cutoff = dt.datetime(2024, 10, 1)
    rows = hi.sales_forecast(_deals(spark, past + [(10, 7, 0), (12, 3, 2)]), cutoff).orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2024, m, 1) for m in (10, 11, 12)]
    assert [round(r.wins_forecast, 6) for r in rows] == [100, 110, 120]
    assert [round(r.revenue_forecast, 3) for r in rows] == [10_000, 11_000, 12_000]
    assert [(r.wins_actual, r.revenue_actual) for r in rows] == [(7, 700.0), (0, 0.0), (3, 300.0)]
    again = hi.sales_forecast(_deals(spark, past).unionAll(_deals(spark, past)), cutoff).orderBy("month").collect()
    assert [r.wins_forecast for r in again] == [r.wins_forecast for r in rows]
    nothing = hi.sales_forecast(_deals(spark, [(11, 2, 0)]), cutoff).collect()
    assert sorted((r.wins_forecast, r.wins_actual) for r in nothing) == [(0.0, 0), (0.0, 0), (0.0, 2)]


def test_forecast_allows_for_wins_recorded_late(spark):
    # Half of each month's 40 wins are recorded 30 days late, so September shows only 20 so far.
    wins = [(m, 20, late) for m in range(1, 10) for late in (0, 30)]
    (october, *_) = hi.sales_forecast(_deals(spark, wins), dt.datetime(2024, 10, 1)).orderBy("month").collect()
    assert 36 < october.wins_forecast < 44


def _customers(n: int) -> list[tuple]:
    pick = random.Random(5)
    rows = []
    for i in range(n):
        plan, size = pick.choice("abc") if pick.random() < .9 else None, pick.random()
        rows.append((f"c{i}", plan, size, pick.random() < {"a": .8, "b": .4, "c": .1, None: .3}[plan] * (.5 + size / 2)))
    return rows


def test_no_rows_own_outcome_reaches_its_score(spark, scratch_dir):
    schema, rows = "id string, plan string, size double, left boolean", _customers(1500)
    table = spark.createDataFrame(rows, schema)

    def scores(data) -> dict:
        models = sc.fit_folds(data, "id", F.col("left"), ["plan", "size"], scratch_dir)
        return {r.id: r.p for r in models.probability(table, "p").collect()}

    before = scores(table)
    assert len(before) == 1500 and all(0 <= p <= 1 for p in before.values())
    for plan in "abc":
        mine = [r for r in rows if r[1] == plan]
        assert abs(sum(before[r[0]] - r[3] for r in mine)) < 0.03 * len(mine)
    # All outcomes of one fold turned round: its own scores stay, the others change.
    number = {r.id: r.f for r in table.select("id", sc.fold("id", 5, 123).alias("f")).collect()}
    after = scores(spark.createDataFrame([(*r[:3], r[3] != (number[r[0]] == 2)) for r in rows], schema))
    assert max(abs(after[i] - before[i]) for i in before if number[i] == 2) < 1e-6
    assert sum(abs(after[i] - before[i]) for i in before if number[i] != 2) > 0.01 * len(before)


def test_scores_without_two_outcomes_or_rows(spark, scratch_dir):
    schema = "id string, plan string, size double, left boolean"
    for rows in ([(f"c{i}", None, None, False) for i in range(50)], []):
        table = spark.createDataFrame(rows, schema)
        models = sc.fit_folds(table, "id", F.col("left"), ["plan", "size"], scratch_dir)
        assert all(0 <= r.p < 0.5 for r in models.probability(table, "p").collect())


def test_positions_have_no_gaps(spark, scratch_dir):
    table = spark.createDataFrame([(i * 37 % 100 // 3, i) for i in range(100)], "value int, id int").repartition(7)
    found = sc.with_position(table, [F.desc("value"), F.asc("id")], scratch_dir).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 101))
    assert [(r.value, r.id) for r in found] == sorted(((r.value, r.id) for r in found), key=lambda r: (-r[0], r[1]))
    assert sc.with_position(table.limit(0), [F.asc("id")], scratch_dir).count() == 0


def test_tree_divides_every_case_once_and_at_least_as_well_as_one_division(spark, scratch_dir):
    pick = random.Random(2)
    rows = [(pick.choice("pqrst"), pick.choice("xyz"), None) for _ in range(600)]
    rows = [(a, b, int(pick.random() < (.9 if (a in "pq") == (b == "x") else .2))) for a, b, _ in rows]
    rows += [(None, "x", 1)]
    tree = se.conversion_tree(spark.createDataFrame(rows, "a string, b string, won int"), "won", ["a", "b"],
                              scratch_dir, depth=3).collect()
    leaves = {r.leaf: r for r in tree}
    admits = {(r.leaf, r.predictor): r.levels for r in tree}
    cases = rows[:-1]
    fits = [[n for n in leaves if a in admits[n, "a"] and b in admits[n, "b"]] for a, b, _ in cases]
    assert all(len(f) == 1 for f in fits) and 2 < len(leaves) <= 8
    for n, leaf in leaves.items():
        mine = [won for (_, _, won), f in zip(cases, fits) if f == [n]]
        assert (leaf.leads, leaf.conversions) == (len(mine), sum(mine)) and leaf.leads > 0

    def spread(groups) -> float:
        return sum(sum(g) * (len(g) - sum(g)) / len(g) for g in groups if g)

    divisions = [(i, set(low)) for i, levels in ((0, "pqrst"), (1, "xyz")) for k in range(len(levels))
                 for low in itertools.combinations(levels, k)]
    least = min(spread([[r[2] for r in cases if (r[i] in low) == side] for side in (True, False)])
                for i, low in divisions)
    assert sum(n.leads * n.rate * (1 - n.rate) for n in leaves.values()) <= least + 1e-9
    empty = spark.createDataFrame([], "a string, b string, won int")
    assert se.conversion_tree(empty, "won", ["a", "b"], scratch_dir).count() == 0
