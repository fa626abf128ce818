"""Jobs that look ahead or back in time: histories, survival, forecasts, and lists of whom to call first."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from funnelchurn.operators import history as hi
from funnelchurn.operators import scoring as sc
from funnelchurn.operators import segments as se
from funnelchurn.operators.customers import numeric_columns, text_columns
from funnelchurn.plans.churn import CHURN_CLEAN_CUSTOMERS_SQL, cleaned_customers
from funnelchurn.plans.funnel import (CURRENT_DEALS_CTE, CURRENT_LEADS_CTE, LEAD_DEAL_VIEW_SQL,
                                      REGRESSION_PREDICTORS, current_deals, current_leads, lead_deal_view,
                                      regression_view)
from funnelchurn.session import table_fingerprint, work_path
from funnelchurn.sources import snapshot
from funnelchurn.sources.schemas import TELCO_CUSTOMERS
from funnelchurn.sources.tables import read_table

FORECAST_CUTOFF = datetime(2024, 10, 1)
#: What is known of a lead at first contact, as predictors of a win.
LEAD_PREDICTORS = ["origin", "month", "late_capture", "referred"]
#: Text columns of the cleaned customers that may form segments.
CUSTOMER_TEXT = [f.name for f in TELCO_CUSTOMERS.fields
                 if f.name == "SeniorCitizen" or isinstance(f.dataType, StringType)
                 and f.name not in ("customerID", "TotalCharges", "Churn")]


def deal_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.deal_stage_history(read_table(spark, tables_dir, "closed_deals"))


def team_sales_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.team_sales_performance(current_leads(spark, tables_dir), current_deals(spark, tables_dir),
                                     read_table(spark, tables_dir, "sales_reps"))


def churn_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hi.survival_curve(cleaned_customers(spark, tables_dir))


def churn_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that current customers will pay in the next three months."""
    customers = cleaned_customers(spark, tables_dir)
    return hi.charges_forecast(customers, hi.survival_curve(customers))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime = FORECAST_CUTOFF
                           ) -> DataFrame:
    return hi.sales_forecast(read_table(spark, tables_dir, "closed_deals"), cutoff)


def lead_win_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's probability of being won, from its own columns and other leads' outcomes."""
    root = work_path(spark, "lead_scores", table_fingerprint(tables_dir))
    known = current_leads(spark, tables_dir).select(
        "mql_id", F.coalesce("origin", F.lit("Missing")).alias("origin"),
        F.date_format("first_contact_date", "MM").alias("month"),
        (F.datediff("captured_at", "first_contact_date") > 7).cast("string").alias("late_capture"),
        F.col("referrer_url").isNotNull().cast("string").alias("referred"))
    outcomes = lead_deal_view(spark, tables_dir).select("mql_id", "converted")
    rows = snapshot.publish_and_reload(known.join(outcomes, "mql_id"), root, "lead_rows")
    models = sc.fit_folds(rows, "mql_id", F.col("converted") == 1, LEAD_PREDICTORS, root)
    return models.probability(rows, "p_win").select("mql_id", "p_win", "converted")


def _churn_models(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, sc.FoldModels]:
    customers = snapshot.publish_and_reload(cleaned_customers(spark, tables_dir), root, "customers")
    predictors = [c for c in text_columns(customers) + numeric_columns(customers) if c != "Churn"]
    return customers, sc.fit_folds(customers, "customerID", F.col("Churn") == "Yes", predictors, root)


def churn_retention_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who haven't churned, by the monthly charges that their leaving would cost on average."""
    root = work_path(spark, "retention", table_fingerprint(tables_dir))
    customers, models = _churn_models(spark, tables_dir, root)
    scored = models.probability(customers.where("Churn = 'No'"), "p_yes").select(
        "customerID", "p_yes", F.col("MonthlyCharges").alias("monthly_charges"),
        (F.col("p_yes") * F.col("MonthlyCharges")).alias("expected_loss"))
    return sc.with_position(scored, [F.desc("expected_loss"), F.asc("customerID")], root)


def churn_contract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month customers by the monthly charges that a one-year contract would keep on average."""
    root = work_path(spark, "offers", table_fingerprint(tables_dir))
    customers, models = _churn_models(spark, tables_dir, root)
    monthly = models.probability(
        customers.where("Churn = 'No' AND Contract = 'Month-to-month'"), "p_now")
    offered = models.probability(monthly.withColumn("Contract", F.lit("One year")), "p_offer").select(
        "customerID", "p_now", "p_offer", F.col("MonthlyCharges").alias("monthly_charges"),
        ((F.col("p_now") - F.col("p_offer")) * F.col("MonthlyCharges")).alias("monthly_saving"))
    return sc.with_position(offered, [F.desc("monthly_saving"), F.asc("customerID")], root)


def funnel_data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.data_gaps(lead_deal_view(spark, tables_dir))


def churn_high_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.high_risk_segments(cleaned_customers(spark, tables_dir), CUSTOMER_TEXT)


def conversion_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which leads convert: a tree over lead source and deal attributes, with each leaf's rate."""
    root = work_path(spark, "conversion_tree", table_fingerprint(tables_dir))
    return se.conversion_tree(regression_view(lead_deal_view(spark, tables_dir)), "converted",
                              REGRESSION_PREDICTORS, root)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.

DEAL_STAGE_HISTORY_SQL = """
WITH versions AS (
  SELECT mql_id, updated_at, max(CASE WHEN won_date IS NOT NULL THEN 3 WHEN sr_id IS NOT NULL THEN 2
                                      WHEN sdr_id IS NOT NULL THEN 1 ELSE 0 END) AS stage
  FROM closed_deals GROUP BY ALL),
entered AS (
  SELECT * FROM versions
  QUALIFY lag(stage) OVER (PARTITION BY mql_id ORDER BY updated_at) IS DISTINCT FROM stage)
SELECT mql_id, ['MQL', 'SQL', 'Presentation', 'Won'][stage + 1] AS stage, updated_at AS entered_at,
       lead(updated_at) OVER (PARTITION BY mql_id ORDER BY updated_at) AS left_at
FROM entered"""

TEAM_SALES_PERFORMANCE_SQL = f"""
WITH {CURRENT_LEADS_CTE}, {CURRENT_DEALS_CTE}
SELECT r.team, date_trunc('quarter', l.first_contact_date)::DATE AS quarter, count(*) AS presented,
       count(d.won_date) AS won, count(d.won_date) / count(*) AS win_rate,
       avg(d.declared_monthly_revenue) FILTER (d.won_date IS NOT NULL) AS avg_deal_size,
       avg(d.won_date::DATE - l.first_contact_date) AS avg_days_to_win
FROM leads l JOIN deals d USING (mql_id) LEFT JOIN sales_reps r ON r.rep_id = d.sr_id
WHERE d.sr_id IS NOT NULL GROUP BY ALL"""

CHURN_SURVIVAL_CURVE_SQL = f"""
WITH clean AS ({CHURN_CLEAN_CUSTOMERS_SQL}),
points AS (SELECT DISTINCT Contract, tenure FROM clean WHERE Churn IS NOT NULL),
rows_ AS (
  SELECT p.Contract AS contract, p.tenure, count(*) AS at_risk,
         count(*) FILTER (c.tenure = p.tenure AND c.Churn = 'Yes') AS churned
  FROM points p JOIN clean c ON c.Contract IS NOT DISTINCT FROM p.Contract AND c.tenure >= p.tenure
  WHERE c.Churn IS NOT NULL GROUP BY ALL)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM rows_"""

CHURN_REVENUE_FORECAST_SQL = f"""
WITH curve AS ({CHURN_SURVIVAL_CURVE_SQL}), clean AS ({CHURN_CLEAN_CUSTOMERS_SQL}),
stays AS (
  SELECT c.Contract AS contract, m AS months_ahead, MonthlyCharges,
         (SELECT arg_max(survival, s.tenure) FROM curve s
          WHERE s.contract IS NOT DISTINCT FROM c.Contract AND s.tenure <= c.tenure + m)
         / (SELECT survival FROM curve s
            WHERE s.contract IS NOT DISTINCT FROM c.Contract AND s.tenure = c.tenure) AS p
  FROM clean c, (SELECT unnest([1, 2, 3]) AS m) WHERE c.Churn = 'No')
SELECT contract, months_ahead, count(*) AS customers, sum(MonthlyCharges) AS charges_now,
       sum(p) AS expected_customers, sum(MonthlyCharges * p) AS expected_charges
FROM stays GROUP BY ALL"""

FUNNEL_DATA_GAPS_SQL = f"""
WITH view_ AS ({LEAD_DEAL_VIEW_SQL}),
leads_ AS (
  SELECT CASE WHEN won_date IS NOT NULL THEN 'Won' WHEN sr_id IS NOT NULL THEN 'Presentation'
              WHEN sdr_id IS NOT NULL THEN 'SQL' ELSE 'MQL' END AS stage, * FROM view_),
flags AS (
  {" UNION ALL ".join(f"SELECT '{a}' AS attribute, stage, {a}::VARCHAR AS v FROM leads_"
                      for a in se.RECORDED)}),
keys AS (SELECT a.attribute, s.stage FROM (SELECT unnest({se.RECORDED}) AS attribute) a,
                                          (SELECT unnest(['MQL', 'SQL', 'Presentation', 'Won']) AS stage) s)
SELECT k.attribute, k.stage, count(f.attribute) AS leads,
       count(*) FILTER (trim(f.v) != '' AND NOT (k.attribute = 'origin' AND f.v = 'Missing')) AS filled,
       filled / nullif(leads, 0) AS share
FROM keys k LEFT JOIN flags f USING (attribute, stage) GROUP BY ALL"""

CHURN_HIGH_RISK_SEGMENTS_SQL = f"""
WITH clean AS (SELECT * FROM ({CHURN_CLEAN_CUSTOMERS_SQL}) WHERE Churn IS NOT NULL),
total AS (SELECT count(*)::HUGEINT AS n, count(*) FILTER (Churn = 'Yes')::HUGEINT AS y FROM clean),
segments AS (
  {" UNION ALL ".join(
      f"""SELECT '{a}' AS attribute_1, {a} AS value_1, '{b}' AS attribute_2, {b} AS value_2,
          count(*) AS customers, count(*) FILTER (Churn = 'Yes') AS churned FROM clean GROUP BY ALL"""
      for a, b in combinations(CUSTOMER_TEXT, 2))})
SELECT segments.*, churned / customers AS rate, customers * (y / n) AS expected,
       rank() OVER (ORDER BY churned * n - customers * y DESC) AS rank
FROM segments, total"""
