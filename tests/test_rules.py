"""Edge cases of the semantic rules, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from funnelchurn.functions import distributions as dist
from funnelchurn.functions.expressions import parse_plain_number, percent_label, safe_ratio
from funnelchurn.operators import customers as cu
from funnelchurn.operators import funnel as fn
from funnelchurn.operators import inference as inf
from funnelchurn.operators import leads as ld
from funnelchurn.operators import profile as pr
from funnelchurn.operators import sampling as sa
from funnelchurn.operators.quantiles import exact_quantiles, median_value


def test_plain_numbers_only(spark):
    df = spark.createDataFrame([("1.5",), (" ",), ("NA",), ("",), ("1d",), (" 2 ",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(parse_plain_number("t")).collect()]
    assert got == [1.5, None, None, None, None, 2.0, None]


def test_levels_order_case_insensitively(spark):
    df = spark.createDataFrame([("social",), ("Missing",), ("email",), (None,)], "origin string")
    rows = cu.category_levels(df, ["origin"]).orderBy("level_index").collect()
    assert [r.level for r in rows] == ["email", "Missing", "social"]
    assert [r.level_index for r in rows] == [0, 1, 2]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert median_value(df, "x").first()[0] == 2.5
    empty = spark.createDataFrame([], "x double")
    assert median_value(empty, "x").first()[0] is None


def test_quartiles_match_linear_definition(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6]], "x double")
    q = exact_quantiles(df.withColumn("g", F.lit(1)), ["g"], "x", {"q1": 0.25, "q3": 0.75}).first()
    assert (q.q1, q.q3) == (2.25, 4.75)


def test_left_join_keeps_every_lead(spark):
    leads = spark.createDataFrame([("a", None), ("b", "email")], "mql_id string, origin string")
    leads = leads.select("mql_id", F.lit(None).cast("date").alias("first_contact_date"),
                         F.lit("p").alias("landing_page_id"), "origin")
    deals = spark.createDataFrame(
        [("a", "s1", None, None, None, None, None, None, None, None)],
        "mql_id string, sdr_id string, sr_id string, won_date timestamp_ntz, "
        "business_segment string, lead_type string, lead_behaviour_profile string, "
        "business_type string, has_company boolean, has_gtin boolean")
    rows = {r.mql_id: r for r in ld.lead_deal_join(leads, deals).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].origin == "Missing" and rows["a"].sdr_id == "s1"
    assert rows["b"].sdr_id is None and rows["b"].converted == 0


def test_earliest_capture_and_latest_version(spark):
    raw = spark.createDataFrame(
        [("k", "2024-01-02", "p", " Email ", None, "2024-01-05 00:00:00"),
         ("k", "2024-01-01", "p", "social", None, "2024-01-03 00:00:00"),
         ("k", "2024-01-01", "p", "social", None, "2024-01-03 00:00:00")],
        "mql_id string, first_contact_date string, landing_page_id string, origin string, "
        "referrer_url string, captured_at string")
    raw = raw.select("mql_id", F.to_date("first_contact_date").alias("first_contact_date"),
                     "landing_page_id", "origin", "referrer_url",
                     F.to_timestamp("captured_at").alias("captured_at"))
    r = ld.earliest_capture(raw).collect()
    assert len(r) == 1 and r[0].origin == "social"


def _stage_view(spark, rows):
    return spark.createDataFrame(rows, "sdr_id string, sr_id string, won_date timestamp_ntz")


def test_funnel_rates_guarded(spark):
    empty = _stage_view(spark, [])
    s = fn.funnel_summary(empty).orderBy("stage_order").collect()
    assert [r.leads for r in s] == [0, 0, 0, 0]
    assert [r.conversion_rate for r in s] == [None, None, 0.0, 0.0]
    only_mql = _stage_view(spark, [(None, None, None)] * 10)
    s = fn.funnel_summary(only_mql).orderBy("stage_order").collect()
    assert [r.conversion_rate for r in s] == [None, 0.0, 0.0, 0.0]
    assert s[1].dropoff_label == "100%" and s[0].conversion_label == "N/A"


def test_funnel_rates_not_nested(spark):
    import datetime as dt

    won = dt.datetime(2024, 1, 1)
    rows = ([("a", "b", won)] + [(None, "b", None)] * 3 + [("a", None, None)]
            + [(None, None, None)] * 5)
    r = fn.funnel_conversion_rates(_stage_view(spark, rows)).collect()
    assert [x.conversion for x in r] == [0.2, 2.0, 0.25]
    assert r[1].dropoff == -1.0


def test_percent_labels(spark):
    df = spark.createDataFrame([(1.0,), (0.0625,), (0.0,), (None,), (0.4567,)], "r double")
    assert [x[0] for x in df.select(percent_label("r")).collect()] == [
        "100%", "6.2%", "0%", "N/A", "45.7%"]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (None, 3)], "a int, b int")
    assert [x[0] for x in df.select(safe_ratio("a", "b")).collect()] == [0.5, 0.0, None]


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("x", "a", 5), ("x", "b", 4), ("x", "c", 4), ("x", "d", 1)],
                               "attribute string, level string, leads long")
    assert fn.top_levels_with_ties(df, n=2).count() == 3


def test_segment_shares_always_present(spark):
    df = spark.createDataFrame([("M", "F", "Yes"), ("M", "F", "Yes")],
                               "Contract string, InternetService string, Churn string")
    rows = {r.churn: r for r in pr.segment_proportions(
        df, {"Contract": "M", "InternetService": "F"}).collect()}
    assert rows["No"].share == 0.0 and rows["Yes"].share == 1.0
    none = {r.churn: r for r in pr.segment_proportions(
        df, {"Contract": "Z"}).collect()}
    assert none["No"].n == 0 and none["No"].share is None


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 1.0, None), (3.0, 1.0, 3.0)],
                               "x double, y double, z double")
    r = {(a.x, a.y): a.r for a in pr.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert r[("x", "y")] is None and r[("x", "z")] is None and r[("x", "x")] == 1.0


def test_tukey_hinges(spark):
    df = spark.createDataFrame([(float(v), "g") for v in [1, 2, 3, 4, 5, 100]],
                               "v double, Churn string")
    s = pr.boxplot_stats(df, "v", "Churn").first()
    assert (s.lower_hinge, s.median, s.upper_hinge) == (2.0, 3.5, 5.0)
    assert (s.lower_whisker, s.upper_whisker, s.outliers) == (1.0, 5.0, 1)
    out = pr.boxplot_outliers(df.withColumn("id", F.col("v").cast("string")), "v", "Churn", "id")
    assert [r.v for r in out.collect()] == [100.0]


def test_fisher_known_values(spark):
    assert dist.fisher_exact_2x2(3, 1, 1, 3) == pytest.approx(0.485714, abs=1e-6)
    cells = spark.createDataFrame(
        [("a", f"r{i}", f"c{j}", n) for i, row in enumerate([[3, 1, 0], [1, 2, 1], [0, 1, 3]])
         for j, n in enumerate(row)], "attribute string, origin string, level string, n long")
    r = inf.fisher_monte_carlo(spark, cells, replicates=2000, seed=123).first()
    assert r.status == "ok" and abs(r.p_value - 0.139740) <= 0.024
    single = spark.createDataFrame([("a", "r0", "c0", 5), ("a", "r1", "c0", 2)],
                                   "attribute string, origin string, level string, n long")
    assert inf.fisher_monte_carlo(spark, single).first().status == "degenerate"


def test_split_exact_counts_and_partition_independent(spark):
    rows = [(f"n{i}", "No") for i in range(10)] + [(f"y{i}", "Yes") for i in range(3)]
    df = spark.createDataFrame(rows, "customerID string, Churn string")
    s = sa.stratified_split(df, "Churn", "customerID", 0.75, 123)
    counts = {(r.Churn, r.split): r["count"] for r in s.groupBy("Churn", "split").count().collect()}
    assert counts[("No", "train")] == 8 and counts[("Yes", "train")] == 3
    s2 = sa.stratified_split(df.repartition(5), "Churn", "customerID", 0.75, 123)
    assert sorted(s.collect()) == sorted(s2.collect())
    f = sa.stratified_folds(df, "Churn", "customerID", 5, 123)
    sizes = [r["count"] for r in f.where(F.col("Churn") == "No").groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_regression_known_values(spark):
    rows = [("a", 1)] + [("a", 0)] * 3 + [("b", 1)] * 3 + [("b", 0)]
    df = spark.createDataFrame(rows, "x string, converted int")
    r = {t.term: t for t in inf.logistic_regression(spark, df, "converted", ["x"]).collect()}
    assert r["(Intercept)"].estimate == pytest.approx(-math.log(3), abs=1e-6)
    assert r["x=b"].estimate == pytest.approx(math.log(9), abs=1e-6)
    const = spark.createDataFrame([("a", 1), ("b", 1)], "x string, converted int")
    assert {t.status for t in inf.logistic_regression(spark, const, "converted", ["x"]).collect()} \
        == {"constant_response"}


def test_flag_recode_and_clean(spark):
    raw = spark.createDataFrame([(1,), (0,), (2,), (None,)], "SeniorCitizen int")
    got = [r[0] for r in cu.normalize_customers(raw).collect()]
    assert got == ["Yes", "No", "No", None]


def test_quarantine_law(spark, sf01):
    from funnelchurn.plans import churn

    raw = churn.raw_customers(spark, sf01)
    clean = churn.cleaned_customers(spark, sf01)
    q = churn.churn_quarantined_customers(spark, sf01)
    n_q = q.agg(F.sum("n_distinct")).first()[0] or 0
    assert clean.count() + n_q == raw.distinct().count()


def test_what_if_profile(spark):
    from funnelchurn.operators import scenarios as sc

    req = spark.createDataFrame([(1, 12, 50.0), (2, 80, 50.0), (3, None, 50.0), (4, 5, 9.0)],
                                "scenario_id long, tenure int, MonthlyCharges double")
    p = sc.what_if_profiles(req).collect()
    assert [r.scenario_id for r in p] == [1] and p[0].TotalCharges == 600.0
    assert p[0].Contract == "Month-to-month"
    rej = {r.scenario_id: r.reason for r in sc.rejected_scenarios(req).collect()}
    assert rej == {2: "tenure_out_of_range", 3: "tenure_missing",
                   4: "monthly_charges_out_of_range"}


def test_summary_categorical_pools_rare_levels(spark):
    rows = [(c,) for c, k in zip("abcdefghi", [9, 8, 7, 6, 5, 4, 3, 2, 1]) for _ in range(k)]
    df = spark.createDataFrame(rows + [(None,)], "x string")
    got = {r.level: r.n for r in pr.summary_categorical(df, ["x"]).collect()}
    assert got == {"a": 9, "b": 8, "c": 7, "d": 6, "e": 5, "f": 4, "(Other)": 6, None: 1}


def test_odds_ratio_example():
    est, lo, hi = dist.conditional_odds_ratio(3, 1, 1, 3)
    assert est == pytest.approx(6.408309, rel=1e-5)
    assert lo == pytest.approx(0.2117329, rel=1e-4)
    assert 600 < hi < 630
