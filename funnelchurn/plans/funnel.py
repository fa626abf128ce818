"""Sales-funnel jobs: lead and deal tables, the funnel view and its break-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelchurn.operators import funnel as fn
from funnelchurn.operators import leads as ld
from funnelchurn.session import table_fingerprint, work_path
from funnelchurn.sources import snapshot
from funnelchurn.sources.tables import read_table


def current_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lead: earliest capture, origin normalised."""
    return ld.earliest_capture(read_table(spark, tables_dir, "mql_leads"))


def current_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lead's deal: its latest version."""
    return ld.latest_version(read_table(spark, tables_dir, "closed_deals"))


def lead_deal_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead with its current deal and the lead source filled in."""
    return ld.lead_deal_join(current_leads(spark, tables_dir), current_deals(spark, tables_dir))


def funnel_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_stage_counts(lead_deal_view(spark, tables_dir))


def funnel_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_conversion_rates(lead_deal_view(spark, tables_dir))


def funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_summary(lead_deal_view(spark, tables_dir))


def funnel_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_transitions(funnel_summary(spark, tables_dir))


def conversion_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.conversion_by_origin(lead_deal_view(spark, tables_dir))


def lead_source_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.lead_source_ranking(lead_deal_view(spark, tables_dir))


def conversion_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.conversion_by_attribute(lead_deal_view(spark, tables_dir))


def top_segments_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.top_levels_with_ties(conversion_by_attribute(spark, tables_dir), n=10)


def segment_order_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.order_levels_by_volume(conversion_by_attribute(spark, tables_dir))


def monthly_cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.monthly_cohort_funnel(lead_deal_view(spark, tables_dir))


def funnel_by_landing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_by_landing_page(lead_deal_view(spark, tables_dir))


def funnel_by_sdr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_by_sdr(lead_deal_view(spark, tables_dir),
                            read_table(spark, tables_dir, "sales_reps"))


def sales_rep_win_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.sales_rep_win_rates(lead_deal_view(spark, tables_dir),
                                  read_table(spark, tables_dir, "sales_reps"))


def time_to_win_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.time_to_win_by_origin(lead_deal_view(spark, tables_dir))


def deal_integrity_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.deal_integrity_issues(current_deals(spark, tables_dir),
                                    current_leads(spark, tables_dir),
                                    read_table(spark, tables_dir, "sales_reps"))


def lead_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.lead_quality_report(read_table(spark, tables_dir, "mql_leads"))


def lead_deal_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lead_deal_view(spark, tables_dir)


def lead_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed lead table computed in one batch."""
    return current_leads(spark, tables_dir)


def upsert_deals(spark: SparkSession, versions: DataFrame, root: str) -> DataFrame:
    """Merge deal versions into the current deal table kept below ``root``; return that table.

    A deal's version replaces the kept one only if it is newer, so repeated, late or reordered
    batches leave the same table. Each merge is published as a new version of the whole table. One
    merge runs at a time.
    """
    if snapshot.latest_version_path(spark, root, "current_deals"):
        versions = snapshot.read_published(spark, root, "current_deals").unionByName(
            versions.select(*ld.DEAL_COLUMNS))
    return snapshot.publish_and_reload(ld.latest_version(versions), root, "current_deals")


def deal_versions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the folder's deal versions into the current deal table kept for that folder."""
    return upsert_deals(spark, read_table(spark, tables_dir, "closed_deals"),
                        work_path(spark, "deals", table_fingerprint(tables_dir)))


def approx_distinct_leads_by_page(spark: SparkSession, tables_dir: str, rsd: float = 0.01
                                  ) -> DataFrame:
    """HyperLogLog++ estimate of distinct leads per landing page over the raw table; sketches
    merge map-side, so a page holding a large share of rows costs one sketch per task."""
    raw = read_table(spark, tables_dir, "mql_leads")
    return (raw.groupBy("landing_page_id")
               .agg(F.approx_count_distinct("mql_id", rsd).cast("bigint").alias("distinct_leads")))


def approx_revenue_quantiles_by_segment(spark: SparkSession, tables_dir: str,
                                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of declared revenue per business segment,
    from mergeable quantile sketches (relative rank error about 1 / accuracy)."""
    from funnelchurn.functions.expressions import trim_lower_to_null

    d = current_deals(spark, tables_dir).select(
        trim_lower_to_null("business_segment").alias("business_segment"),
        "declared_monthly_revenue").dropna()
    q = F.percentile_approx("declared_monthly_revenue", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("business_segment")
             .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
             .select("business_segment", "n", F.col("q")[0].alias("p50"),
                     F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def lead_table_glimpse(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    from funnelchurn.operators.profile import glimpse

    return glimpse(lead_deal_view(spark, tables_dir), key="mql_id", n=n)



def attribute_contingency_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import contingency_tables

    return contingency_tables(lead_deal_view(spark, tables_dir))


def origin_attribute_independence_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import fisher_monte_carlo

    return fisher_monte_carlo(spark, attribute_contingency_tables(spark, tables_dir),
                              replicates=2000, seed=123, attributes=ld.DEAL_ATTRIBUTES)


def origin_attribute_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import chi_square_tests

    return chi_square_tests(spark, attribute_contingency_tables(spark, tables_dir),
                            attributes=ld.DEAL_ATTRIBUTES)


# Yes/no seller flags tested against conversion.
SELLER_FLAGS = ["has_company", "has_gtin"]


def flag_conversion_exact_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import flag_exact_tests, flag_tables

    return flag_exact_tests(spark, flag_tables(lead_deal_view(spark, tables_dir), SELLER_FLAGS))


def flag_conversion_odds_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import flag_odds_ratios, flag_tables

    return flag_odds_ratios(spark, flag_tables(lead_deal_view(spark, tables_dir), SELLER_FLAGS))


# Predictors of the conversion regression: lead source and the four deal attributes.
REGRESSION_PREDICTORS = ["origin"] + list(ld.DEAL_ATTRIBUTES)


def regression_view(view: DataFrame) -> DataFrame:
    """Attributes trimmed and lower-cased with empty as null, for the regression."""
    from funnelchurn.functions.expressions import trim_lower_to_null

    return view.select("converted", "origin",
                       *[trim_lower_to_null(a).alias(a) for a in ld.DEAL_ATTRIBUTES])


def conversion_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from funnelchurn.operators.inference import logistic_regression

    return logistic_regression(spark, regression_view(lead_deal_view(spark, tables_dir)),
                               "converted", REGRESSION_PREDICTORS)


def lead_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole funnel job. Publishes the keyed lead table, the current deal table, deals matching
    no lead (quarantine), the leads joined to their deals, the funnel summary, conversion by origin and by attribute, the
    independence tests and the regression table; each output is a new committed version, so a
    rerun replaces them atomically. Returns the published funnel summary."""
    from funnelchurn.operators.inference import (contingency_tables, fisher_monte_carlo,
                                                 logistic_regression)

    root = work_path(spark, "funnel_report", table_fingerprint(tables_dir))
    leads = snapshot.publish_and_reload(current_leads(spark, tables_dir), root, "leads")
    deals = snapshot.publish_and_reload(current_deals(spark, tables_dir), root, "deals")
    snapshot.publish_table(ld.orphan_deals(deals, leads), root, "orphan_deals")
    view = snapshot.publish_and_reload(ld.lead_deal_join(leads, deals), root, "lead_deals")
    summary = snapshot.publish_and_reload(fn.funnel_summary(view), root, "funnel_summary")
    snapshot.publish_table(fn.conversion_by_origin(view), root, "conversion_by_origin")
    snapshot.publish_table(fn.conversion_by_attribute(view), root, "conversion_by_attribute")
    cells = snapshot.publish_and_reload(contingency_tables(view), root, "contingency_tables")
    snapshot.publish_table(fisher_monte_carlo(spark, cells, attributes=ld.DEAL_ATTRIBUTES), root,
                           "independence_tests")
    snapshot.publish_table(
        logistic_regression(spark, regression_view(view), "converted", REGRESSION_PREDICTORS),
        root, "conversion_regression")
    return summary


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.
# Each constant states what the query of the same purpose above returns.

CURRENT_LEADS_CTE = """
leads AS (
  SELECT mql_id, first_contact_date, landing_page_id, origin, referrer_url, captured_at FROM (
    SELECT mql_id, first_contact_date, landing_page_id,
           lower(nullif(trim(origin), '')) AS origin, referrer_url, captured_at,
           row_number() OVER (PARTITION BY mql_id ORDER BY captured_at,
             first_contact_date NULLS FIRST, landing_page_id NULLS FIRST,
             lower(nullif(trim(origin), '')) NULLS FIRST, referrer_url NULLS FIRST) AS rn
    FROM mql_leads) t WHERE rn = 1)"""

CURRENT_DEALS_CTE = """
deals AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mql_id ORDER BY updated_at DESC,
      seller_id DESC NULLS LAST, sdr_id DESC NULLS LAST, sr_id DESC NULLS LAST,
      won_date DESC NULLS LAST, business_segment DESC NULLS LAST, lead_type DESC NULLS LAST,
      lead_behaviour_profile DESC NULLS LAST, has_company DESC NULLS LAST,
      has_gtin DESC NULLS LAST, average_stock DESC NULLS LAST, business_type DESC NULLS LAST,
      declared_product_catalog_size DESC NULLS LAST,
      declared_monthly_revenue DESC NULLS LAST) AS rn
    FROM closed_deals) t WHERE rn = 1)"""

LEAD_DEAL_VIEW_CTE = CURRENT_LEADS_CTE + "," + CURRENT_DEALS_CTE + """,
v AS (
  SELECT l.mql_id, l.first_contact_date, l.landing_page_id, coalesce(l.origin, 'Missing') AS origin,
         d.sdr_id, d.sr_id, d.won_date, d.business_segment, d.lead_type,
         d.lead_behaviour_profile, d.business_type, d.has_company, d.has_gtin,
         CAST(d.won_date IS NOT NULL AS INTEGER) AS converted
  FROM leads l LEFT JOIN deals d ON l.mql_id = d.mql_id)"""

STAGE_TOTALS_CTE = LEAD_DEAL_VIEW_CTE + """,
c AS (SELECT count(*)::DOUBLE AS n1, count(sdr_id)::DOUBLE AS n2, count(sr_id)::DOUBLE AS n3,
             count(won_date)::DOUBLE AS n4 FROM v),
r AS (SELECT n1, n2, n3, n4, CASE WHEN n1 > 0 THEN n2 / n1 END AS c2,
             CASE WHEN n2 > 0 THEN n3 / n2 ELSE 0 END AS c3,
             CASE WHEN n3 > 0 THEN n4 / n3 ELSE 0 END AS c4 FROM c)"""


def percent_label_sql(expr: str, digits: int = 1) -> str:
    """DuckDB form of the percent label: half-to-even rounding, no trailing zero or point."""
    return (f"CASE WHEN ({expr}) IS NULL THEN 'N/A' ELSE regexp_replace(printf('%.{digits}f', "
            f"({expr}) * 100), '\\.?0+$', '') || '%' END")


CURRENT_LEADS_SQL = "WITH " + CURRENT_LEADS_CTE + " SELECT * FROM leads"
CURRENT_DEALS_SQL = "WITH " + CURRENT_DEALS_CTE + " SELECT * FROM deals"
LEAD_DEAL_VIEW_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + " SELECT * FROM v"

FUNNEL_STAGE_COUNTS_SQL = "WITH " + STAGE_TOTALS_CTE + """
SELECT 1 AS stage_order, 'MQL' AS stage, n1::BIGINT AS leads FROM r
UNION ALL SELECT 2, 'SQL', n2::BIGINT FROM r
UNION ALL SELECT 3, 'Presentation', n3::BIGINT FROM r
UNION ALL SELECT 4, 'Won', n4::BIGINT FROM r"""

FUNNEL_CONVERSION_RATES_SQL = "WITH " + STAGE_TOTALS_CTE + """
SELECT 'MQL' AS from_stage, 'SQL' AS to_stage, c2 AS conversion, 1 - c2 AS dropoff FROM r
UNION ALL SELECT 'SQL', 'Presentation', c3, 1 - c3 FROM r
UNION ALL SELECT 'Presentation', 'Won', c4, 1 - c4 FROM r"""

FUNNEL_SUMMARY_SQL = "WITH " + STAGE_TOTALS_CTE + """,
s AS (SELECT 1 AS stage_order, 'MQL' AS stage, n1 AS leads, NULL::DOUBLE AS conversion_rate FROM r
      UNION ALL SELECT 2, 'SQL', n2, c2 FROM r
      UNION ALL SELECT 3, 'Presentation', n3, c3 FROM r
      UNION ALL SELECT 4, 'Won', n4, c4 FROM r)
SELECT stage_order, stage, leads::BIGINT AS leads, conversion_rate,
       1 - conversion_rate AS dropoff_rate,
       """ + percent_label_sql("conversion_rate") + """ AS conversion_label,
       """ + percent_label_sql("1 - conversion_rate") + """ AS dropoff_label
FROM s"""

FUNNEL_TRANSITIONS_SQL = "WITH " + STAGE_TOTALS_CTE + """
SELECT 'MQL' AS from_stage, 'SQL' AS to_stage, """ + percent_label_sql("c2") + """ AS label,
       (n1 + n2) / 2 AS midpoint FROM r
UNION ALL SELECT 'SQL', 'Presentation', """ + percent_label_sql("c3") + """, (n2 + n3) / 2 FROM r
UNION ALL SELECT 'Presentation', 'Won', """ + percent_label_sql("c4") + """, (n3 + n4) / 2 FROM r"""

CONVERSION_BY_ORIGIN_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """,
g AS (SELECT origin, count(*)::BIGINT AS leads, count(won_date)::BIGINT AS won,
             count(won_date)::DOUBLE / count(*) AS rate FROM v GROUP BY origin)
SELECT row_number() OVER (ORDER BY rate DESC NULLS LAST, origin)::INTEGER AS position, origin, leads,
       won, rate, """ + percent_label_sql("rate") + """ AS label FROM g"""

LEAD_SOURCE_RANKING_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """,
g AS (SELECT origin, count(*)::BIGINT AS leads FROM v GROUP BY origin)
SELECT row_number() OVER (ORDER BY leads DESC, origin)::INTEGER AS position, origin, leads FROM g"""

ATTRIBUTE_LEVELS_CTE = LEAD_DEAL_VIEW_CTE + """,
long AS (
  SELECT origin, converted, 'business_segment' AS attribute,
         lower(nullif(trim(business_segment), '')) AS level FROM v
  UNION ALL SELECT origin, converted, 'lead_type', lower(nullif(trim(lead_type), '')) FROM v
  UNION ALL SELECT origin, converted, 'lead_behaviour_profile',
                   lower(nullif(trim(lead_behaviour_profile), '')) FROM v
  UNION ALL SELECT origin, converted, 'business_type', lower(nullif(trim(business_type), ''))
            FROM v),
ca AS (SELECT attribute, level, count(*)::BIGINT AS leads, sum(converted)::BIGINT AS conversions,
              sum(converted)::DOUBLE / count(*) AS rate
       FROM long WHERE level IS NOT NULL GROUP BY attribute, level)"""

CONVERSION_BY_ATTRIBUTE_SQL = "WITH " + ATTRIBUTE_LEVELS_CTE + " SELECT * FROM ca"

TOP_SEGMENTS_WITH_TIES_SQL = "WITH " + ATTRIBUTE_LEVELS_CTE + """
SELECT attribute, level, rank, leads, conversions, rate FROM (
  SELECT *, rank() OVER (PARTITION BY attribute ORDER BY leads DESC)::INTEGER AS rank FROM ca) t
WHERE rank <= 10"""

SEGMENT_ORDER_BY_VOLUME_SQL = "WITH " + ATTRIBUTE_LEVELS_CTE + """
SELECT attribute, level,
       row_number() OVER (PARTITION BY attribute ORDER BY leads, level)::INTEGER AS position, leads
FROM ca"""

ATTRIBUTE_CONTINGENCY_TABLES_SQL = "WITH " + ATTRIBUTE_LEVELS_CTE + """,
cc AS (SELECT attribute, origin, level, count(*) AS n FROM long
       WHERE level IS NOT NULL AND origin IS NOT NULL GROUP BY attribute, origin, level),
o AS (SELECT DISTINCT attribute, origin FROM cc),
l AS (SELECT DISTINCT attribute, level FROM cc)
SELECT o.attribute, o.origin, l.level, coalesce(cc.n, 0)::BIGINT AS n
FROM o JOIN l ON o.attribute = l.attribute
LEFT JOIN cc ON cc.attribute = o.attribute AND cc.origin = o.origin AND cc.level = l.level"""

MONTHLY_COHORT_FUNNEL_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """
SELECT date_trunc('month', first_contact_date)::DATE AS cohort, count(*)::BIGINT AS leads,
       count(sdr_id)::BIGINT AS sql, count(sr_id)::BIGINT AS presented,
       count(won_date)::BIGINT AS won, count(won_date)::DOUBLE / count(*) AS win_rate
FROM v GROUP BY 1"""

FUNNEL_BY_LANDING_PAGE_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """
SELECT landing_page_id, count(*)::BIGINT AS leads, count(sdr_id)::BIGINT AS sql,
       count(won_date)::BIGINT AS won, count(won_date)::DOUBLE / count(*) AS win_rate
FROM v GROUP BY landing_page_id"""

FUNNEL_BY_SDR_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """,
g AS (SELECT sdr_id, count(*) AS qualified, count(sr_id) AS presented, count(won_date) AS won
      FROM v WHERE sdr_id IS NOT NULL GROUP BY sdr_id),
reps AS (SELECT rep_id, any_value(team) AS team FROM sales_reps GROUP BY rep_id)
SELECT g.sdr_id, reps.team, qualified::BIGINT AS qualified, presented::BIGINT AS presented,
       won::BIGINT AS won, presented::DOUBLE / qualified AS presentation_rate,
       CASE WHEN presented > 0 THEN won::DOUBLE / presented ELSE 0 END AS win_rate
FROM g LEFT JOIN reps ON g.sdr_id = reps.rep_id"""

SALES_REP_WIN_RATES_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """,
g AS (SELECT sr_id, count(*) AS presented, count(won_date) AS won,
             count(won_date)::DOUBLE / count(*) AS win_rate
      FROM v WHERE sr_id IS NOT NULL GROUP BY sr_id),
reps AS (SELECT rep_id, any_value(team) AS team FROM sales_reps GROUP BY rep_id)
SELECT row_number() OVER (ORDER BY win_rate DESC, presented DESC, sr_id)::INTEGER AS position,
       g.sr_id, reps.team, presented::BIGINT AS presented, won::BIGINT AS won, win_rate
FROM g LEFT JOIN reps ON g.sr_id = reps.rep_id"""

TIME_TO_WIN_BY_ORIGIN_SQL = "WITH " + LEAD_DEAL_VIEW_CTE + """,
w AS (SELECT origin, (CAST(won_date AS DATE) - first_contact_date)::INTEGER AS days
      FROM v WHERE won_date IS NOT NULL)
SELECT origin, count(*)::BIGINT AS n, min(days) AS min, quantile_cont(days, 0.25) AS q1,
       quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS q3, max(days) AS max,
       count(*) FILTER (WHERE days < 0)::BIGINT AS negative
FROM w GROUP BY origin"""

DEAL_INTEGRITY_VALIDATION_SQL = "WITH " + CURRENT_LEADS_CTE + "," + CURRENT_DEALS_CTE + """,
j AS (SELECT d.mql_id, d.sdr_id, d.sr_id, d.won_date, d.declared_monthly_revenue,
             l.mql_id AS lead_id, l.first_contact_date,
             EXISTS (SELECT 1 FROM sales_reps s WHERE s.rep_id = d.sdr_id AND s.role = 'sdr') AS sdr_ok,
             EXISTS (SELECT 1 FROM sales_reps s WHERE s.rep_id = d.sr_id AND s.role = 'sr') AS sr_ok
      FROM deals d LEFT JOIN leads l ON d.mql_id = l.mql_id)
SELECT mql_id, 'unknown_lead' AS issue FROM j WHERE lead_id IS NULL
UNION ALL SELECT mql_id, 'unknown_sdr' FROM j WHERE sdr_id IS NOT NULL AND NOT sdr_ok
UNION ALL SELECT mql_id, 'unknown_sr' FROM j WHERE sr_id IS NOT NULL AND NOT sr_ok
UNION ALL SELECT mql_id, 'missing_sdr' FROM j WHERE sdr_id IS NULL
UNION ALL SELECT mql_id, 'won_before_contact' FROM j
          WHERE CAST(won_date AS DATE) < first_contact_date
UNION ALL SELECT mql_id, 'negative_revenue' FROM j WHERE declared_monthly_revenue < 0"""

LEAD_QUALITY_REPORT_SQL = """
WITH d AS (SELECT mql_id, count(*) AS copies FROM mql_leads
           GROUP BY mql_id, first_contact_date, landing_page_id, origin, referrer_url, captured_at),
ids AS (SELECT mql_id, count(*) AS k FROM d GROUP BY mql_id)
SELECT 'rows' AS "check", (SELECT count(*) FROM mql_leads)::BIGINT AS value
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM d)::BIGINT
UNION ALL SELECT 'distinct_ids', (SELECT count(*) FROM ids)::BIGINT
UNION ALL SELECT 'reused_ids', (SELECT count(*) FROM ids WHERE k >= 2)::BIGINT
UNION ALL SELECT 'missing_origin',
  (SELECT count(*) FROM mql_leads WHERE origin IS NULL OR trim(origin) = '')::BIGINT
UNION ALL SELECT 'late_captures',
  (SELECT count(*) FROM mql_leads
   WHERE CAST(timezone('UTC', captured_at) AS DATE) - first_contact_date > 7)::BIGINT"""


def orphan_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current deals whose lead is unknown: the funnel report's quarantine table."""
    return ld.orphan_deals(current_deals(spark, tables_dir), current_leads(spark, tables_dir))


def roster_date_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reps whose leaving day precedes their start day, with the gap in days."""
    reps = read_table(spark, tables_dir, "sales_reps")
    return (reps.where(F.col("left_on") < F.col("hired_on"))
                .select("rep_id", "role", "team", "hired_on", "left_on",
                        F.datediff("hired_on", "left_on").alias("days_before_start")))


ORPHAN_DEALS_SQL = "WITH " + CURRENT_LEADS_CTE + "," + CURRENT_DEALS_CTE + """
SELECT d.* FROM deals d WHERE d.mql_id NOT IN (SELECT mql_id FROM leads)"""

ROSTER_DATE_ANOMALIES_SQL = """
SELECT rep_id, role, team, hired_on, left_on, (hired_on - left_on)::INTEGER AS days_before_start
FROM sales_reps WHERE left_on < hired_on"""
