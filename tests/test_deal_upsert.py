"""The persistent deal table, and jobs fed from CSV instead of Parquet."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from funnelchurn.plans import churn, funnel
from funnelchurn.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_repeated_late_and_reordered_batches_give_one_table(spark, sf001, scratch_dir):
    deals = read_table(spark, sf001, "closed_deals")
    cut = deals.agg(F.expr("percentile_approx(updated_at, 0.5)")).first()[0]
    old, new = deals.where(F.col("updated_at") < cut), deals.where(F.col("updated_at") >= cut)
    expected = _rows(funnel.current_deals(spark, sf001))
    for name, batches in (("in order", (old, new, new)), ("late", (new, old))):
        for batch in batches:
            table = funnel.upsert_deals(spark, batch, os.path.join(scratch_dir, name))
        assert _rows(table) == expected


def test_jobs_give_the_same_from_csv(spark, sf001, scratch_dir):
    for name in ("mql_leads", "closed_deals", "telco_customers"):
        read_table(spark, sf001, name).write.option("header", True).csv(
            os.path.join(scratch_dir, f"{name}.csv"))
    for job in (funnel.funnel_summary, funnel.conversion_by_attribute, churn.churn_label_counts,
                churn.churn_summary_numeric):
        assert _rows(job(spark, scratch_dir)) == _rows(job(spark, sf001))
