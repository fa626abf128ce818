"""Churn jobs over the customer export: cleaning, profiles and dashboard aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelchurn.operators import customers as cu
from funnelchurn.operators import profile as pr
from funnelchurn.sources import snapshot
from funnelchurn.sources.tables import read_table
from funnelchurn.session import table_fingerprint, work_path

# Attributes whose churn shares the exploratory profile reports.
SHARE_ATTRIBUTES = ["Partner", "SeniorCitizen", "InternetService", "PhoneService", "Contract",
                    "PaymentMethod"]
# Dashboard filter choices: contract, internet service and senior status, each also "All".
CONTRACT_CHOICES = ["Month-to-month", "One year", "Two year"]
INTERNET_CHOICES = ["Fiber optic", "DSL", "No"]
SENIOR_CHOICES = ["Yes", "No"]
FILTERED_COLUMNS = ["customerID", "Contract", "InternetService", "SeniorCitizen", "tenure",
                    "MonthlyCharges", "TotalCharges", "Churn"]
CHARGE_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telco_customers")


def cleaned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customer table as a lazy plan over the raw export."""
    return cu.clean_customers(raw_customers(spark, tables_dir))


def churn_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load-and-clean job.

    Reads the export with its declared schema, writes conflicting IDs to a quarantine table,
    publishes the cleaned table as a snapshot (Parquet keeps the column types) and writes its
    numeric and categorical profiles. Returns the cleaned table read back from the snapshot.
    """
    root = work_path(spark, "churn", table_fingerprint(tables_dir))
    raw = raw_customers(spark, tables_dir)
    snapshot.publish_table(cu.quarantined_customers(raw), root, "quarantined_customers")
    clean = snapshot.publish_and_reload(cu.clean_customers(raw), root, "clean_customers")
    snapshot.publish_table(pr.summary_numeric(clean, cu.NUMERIC_COLUMNS), root, "profile_numeric")
    snapshot.publish_table(pr.summary_categorical(clean, cu.text_columns(clean)), root,
                           "profile_categorical")
    return clean


def churn_clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_clean_job(spark, tables_dir)


def churn_quarantined_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.quarantined_customers(raw_customers(spark, tables_dir))


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.category_levels(cleaned_customers(spark, tables_dir))


def churn_dummy_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned_customers(spark, tables_dir)
    predictors = [c for c in cu.text_columns(clean) if c != "Churn"]
    return cu.dummy_encoding(clean, cu.category_levels(clean, predictors))


def churn_summary_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.summary_numeric(cleaned_customers(spark, tables_dir), cu.NUMERIC_COLUMNS)


def churn_summary_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned_customers(spark, tables_dir)
    return pr.summary_categorical(clean, cu.text_columns(clean))


def churn_missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.missing_cells({"raw": (raw_customers(spark, tables_dir), True),
                             "clean": (cleaned_customers(spark, tables_dir), False)})


def churn_share_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.share_by_attribute(cleaned_customers(spark, tables_dir), SHARE_ATTRIBUTES)


def churn_segment_proportions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.segment_proportions(cleaned_customers(spark, tables_dir),
                                  {"Contract": "Month-to-month", "InternetService": "Fiber optic"})


def churn_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.correlation_matrix(cleaned_customers(spark, tables_dir), cu.NUMERIC_COLUMNS)


def churn_tenure_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.boxplot_stats(cleaned_customers(spark, tables_dir), "tenure", "Churn")


def churn_tenure_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.boxplot_outliers(cleaned_customers(spark, tables_dir), "tenure", "Churn",
                               "customerID")


def churn_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.label_counts(cleaned_customers(spark, tables_dir))


def churn_rate_by_tenure_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.rate_by_band(cleaned_customers(spark, tables_dir))


def churn_filtered_customers(spark: SparkSession, tables_dir: str,
                             contract: str = "Month-to-month", internet: str = "Fiber optic",
                             senior: str = pr.ALL) -> DataFrame:
    clean = cleaned_customers(spark, tables_dir)
    return pr.filter_optional(clean, {"Contract": contract, "InternetService": internet,
                                      "SeniorCitizen": senior}).select(*FILTERED_COLUMNS)


def churn_dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaned_customers(spark, tables_dir)
    return pr.filtered_overview(
        clean,
        {"contract_filter": ("Contract", CONTRACT_CHOICES),
         "internet_filter": ("InternetService", INTERNET_CHOICES),
         "senior_filter": ("SeniorCitizen", SENIOR_CHOICES)},
        {"churn": None, "contract": "Contract", "internet": "InternetService"})


def approx_charges_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.approx_quantiles(cleaned_customers(spark, tables_dir),
                               ["MonthlyCharges", "TotalCharges"], CHARGE_PERCENTILES)



# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.

_TEXT_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
                 "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                 "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling",
                 "PaymentMethod", "Churn"]
_CLEAN_TEXT = ["gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService",
               "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
               "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
               "PaperlessBilling", "PaymentMethod", "Churn"]


def _norm_sql(c: str) -> str:
    if c == "Contract":
        return ("CASE lower(nullif(trim(Contract), '')) WHEN 'month-to-month' THEN 'Month-to-month' "
                "WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' "
                "ELSE nullif(trim(Contract), '') END AS Contract")
    if c == "SeniorCitizen":
        return ("CASE WHEN SeniorCitizen = 1 THEN 'Yes' WHEN SeniorCitizen IS NOT NULL THEN 'No' "
                "END AS SeniorCitizen")
    if c == "TotalCharges":
        return ("CASE WHEN regexp_matches(trim(TotalCharges), "
                "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim(TotalCharges) AS DOUBLE) "
                "END AS TotalCharges")
    if c in _TEXT_COLUMNS or c == "customerID":
        return f"nullif(trim({c}), '') AS {c}"
    return c


_ALL_COLUMNS = ["customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
                "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
                "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
                "MonthlyCharges", "TotalCharges", "Churn"]

CLEAN_CUSTOMERS_CTE = """
dist AS (SELECT DISTINCT * FROM telco_customers),
per_id AS (SELECT customerID, count(*) AS k FROM dist GROUP BY customerID),
kept AS (SELECT d.* FROM dist d JOIN per_id p ON d.customerID = p.customerID WHERE p.k = 1),
norm AS (SELECT """ + ", ".join(_norm_sql(c) for c in _ALL_COLUMNS) + """ FROM kept),
clean AS (SELECT * REPLACE (coalesce(TotalCharges,
            (SELECT median(TotalCharges) FROM norm)) AS TotalCharges) FROM norm)"""

CHURN_CLEAN_CUSTOMERS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + " SELECT * FROM clean"

CHURN_QUARANTINED_CUSTOMERS_SQL = """
WITH dist AS (SELECT DISTINCT * FROM telco_customers),
d AS (SELECT customerID, count(*) AS n_distinct FROM dist GROUP BY customerID),
r AS (SELECT customerID, count(*) AS n_rows FROM telco_customers GROUP BY customerID)
SELECT r.customerID, n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct
FROM r JOIN d ON r.customerID = d.customerID WHERE n_distinct >= 2"""

_UNPIVOT_TEXT = ("UNPIVOT clean ON " + ", ".join(_CLEAN_TEXT)
                 + " INTO NAME column_name VALUE level")

CATEGORY_LEVELS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
l AS (SELECT DISTINCT column_name, level FROM (""" + _UNPIVOT_TEXT + """) u)
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY lower(level), level) - 1)::INTEGER
         AS level_index
FROM l"""

CHURN_SUMMARY_NUMERIC_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, quantile_cont({c}, 0.75) AS q3, "
    f"max({c})::DOUBLE AS max, (count(*) - count({c}))::BIGINT AS nulls FROM clean"
    for c in ["tenure", "MonthlyCharges", "TotalCharges"])

CHURN_SUMMARY_CATEGORICAL_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
u AS (SELECT column_name, level FROM clean UNPIVOT INCLUDE NULLS (level FOR column_name IN (""" + ", ".join(_CLEAN_TEXT) + """))),
c AS (SELECT column_name, level, count(*) AS n FROM u GROUP BY column_name, level),
p AS (SELECT *, count(*) OVER (PARTITION BY column_name) AS k,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rn
      FROM c WHERE level IS NOT NULL)
SELECT column_name, CASE WHEN k <= 7 OR rn <= 6 THEN level ELSE '(Other)' END AS level,
       sum(n)::BIGINT AS n FROM p GROUP BY 1, 2
UNION ALL SELECT column_name, level, n::BIGINT FROM c WHERE level IS NULL"""


def _raw_missing_term(c: str) -> str:
    if c in _TEXT_COLUMNS or c in ("customerID", "Contract", "TotalCharges"):
        return f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '' OR trim({c}) = 'NA')"
    return f"count(*) FILTER (WHERE {c} IS NULL)"


CHURN_MISSING_CELLS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """
SELECT 'raw' AS stage, count(*)::BIGINT AS rows, (""" + " + ".join(
    _raw_missing_term(c) for c in _ALL_COLUMNS) + """)::BIGINT AS missing FROM telco_customers
UNION ALL SELECT 'clean', count(*)::BIGINT, (""" + " + ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)" for c in _ALL_COLUMNS) + """)::BIGINT FROM clean"""

CHURN_SHARE_BY_ATTRIBUTE_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
u AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS level, Churn FROM clean"
    for a in SHARE_ATTRIBUTES) + """),
c AS (SELECT attribute, level, Churn AS churn, count(*) AS n FROM u GROUP BY 1, 2, 3)
SELECT attribute, level, churn, n::BIGINT AS n,
       n::DOUBLE / sum(n) OVER (PARTITION BY attribute, level) AS share FROM c"""

CHURN_SEGMENT_PROPORTIONS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
s AS (SELECT Churn FROM clean
      WHERE Contract = 'Month-to-month' AND InternetService = 'Fiber optic' AND Churn IS NOT NULL),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE Churn = 'No') AS n_no,
             count(*) FILTER (WHERE Churn = 'Yes') AS n_yes FROM s)
SELECT 'No' AS churn, n_no::BIGINT AS n, CASE WHEN total > 0 THEN n_no::DOUBLE / total END AS share
FROM t
UNION ALL SELECT 'Yes', n_yes::BIGINT, CASE WHEN total > 0 THEN n_yes::DOUBLE / total END FROM t"""

_NUM = ["tenure", "MonthlyCharges", "TotalCharges"]
CHURN_CORRELATION_MATRIX_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN count(*) > count({x}) OR count(*) > count({y}) "
    f"OR coalesce(stddev_samp({x}), 0) = 0 OR coalesce(stddev_samp({y}), 0) = 0 THEN NULL "
    f"ELSE {'1.0' if x == y else f'corr({x}, {y})'} END AS r FROM clean"
    for x in _NUM for y in _NUM)

TUKEY_STATS_CTE = CLEAN_CUSTOMERS_CTE + """,
s AS (SELECT Churn, tenure::DOUBLE AS t,
             row_number() OVER (PARTITION BY Churn ORDER BY tenure) AS pos,
             count(*) OVER (PARTITION BY Churn) AS n
      FROM clean WHERE Churn IS NOT NULL AND tenure IS NOT NULL),
p AS (SELECT DISTINCT Churn, n, floor((n + 3) / 2) / 2 AS d FROM s),
h AS (SELECT p.Churn, p.n,
        (SELECT avg(t) FROM s WHERE s.Churn = p.Churn
           AND s.pos IN (floor(p.d), ceil(p.d))) AS lower_hinge,
        (SELECT avg(t) FROM s WHERE s.Churn = p.Churn
           AND s.pos IN (floor(p.n + 1 - p.d), ceil(p.n + 1 - p.d))) AS upper_hinge,
        (SELECT median(t) FROM s WHERE s.Churn = p.Churn) AS median
      FROM p),
f AS (SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lf,
                upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS uf FROM h)"""

CHURN_TENURE_BOXPLOT_SQL = "WITH " + TUKEY_STATS_CTE + """
SELECT f.Churn AS churn, f.n::BIGINT AS n,
       (SELECT min(t) FROM s WHERE s.Churn = f.Churn AND t >= f.lf) AS lower_whisker,
       lower_hinge, median, upper_hinge,
       (SELECT max(t) FROM s WHERE s.Churn = f.Churn AND t <= f.uf) AS upper_whisker,
       (SELECT count(*) FROM s WHERE s.Churn = f.Churn AND (t < f.lf OR t > f.uf))::BIGINT
         AS outliers
FROM f"""

CHURN_TENURE_OUTLIERS_SQL = "WITH " + TUKEY_STATS_CTE + """
SELECT c.customerID, c.Churn AS churn, c.tenure FROM clean c JOIN f ON c.Churn = f.Churn
WHERE c.tenure < f.lf OR c.tenure > f.uf"""

CHURN_LABEL_COUNTS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """
SELECT Churn AS churn, count(*)::BIGINT AS n, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM clean GROUP BY Churn"""

CHURN_RATE_BY_TENURE_BAND_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
g AS (SELECT Contract AS contract, floor(tenure / 12)::INTEGER AS tenure_band, count(*) AS n,
             count(*) FILTER (WHERE Churn = 'Yes') AS churned FROM clean GROUP BY 1, 2)
SELECT contract, tenure_band, n::BIGINT AS n, churned::BIGINT AS churned,
       churned::DOUBLE / n AS rate,
       regexp_replace(printf('%.1f', churned::DOUBLE / n * 100), '\\.?0+$', '') || '%' AS label
FROM g"""

CHURN_FILTERED_CUSTOMERS_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """
SELECT customerID, Contract, InternetService, SeniorCitizen, tenure, MonthlyCharges,
       TotalCharges, Churn
FROM clean WHERE Contract = 'Month-to-month' AND InternetService = 'Fiber optic'"""

CHURN_DASHBOARD_OVERVIEW_SQL = "WITH " + CLEAN_CUSTOMERS_CTE + """,
cf AS (SELECT * FROM (VALUES ('All'), ('Month-to-month'), ('One year'), ('Two year')) t(v)),
inf AS (SELECT * FROM (VALUES ('All'), ('Fiber optic'), ('DSL'), ('No')) t(v)),
sf AS (SELECT * FROM (VALUES ('All'), ('Yes'), ('No')) t(v)),
states AS (SELECT cf.v AS contract_filter, inf.v AS internet_filter, sf.v AS senior_filter
           FROM cf, inf, sf),
passing AS (SELECT s.*, c.Contract, c.InternetService, c.Churn FROM states s JOIN clean c
            ON (s.contract_filter = 'All' OR c.Contract = s.contract_filter)
           AND (s.internet_filter = 'All' OR c.InternetService = s.internet_filter)
           AND (s.senior_filter = 'All' OR c.SeniorCitizen = s.senior_filter)),
u AS (SELECT contract_filter, internet_filter, senior_filter, 'churn' AS view,
             NULL::VARCHAR AS level, Churn AS churn FROM passing
      UNION ALL SELECT contract_filter, internet_filter, senior_filter, 'contract', Contract, Churn
      FROM passing
      UNION ALL SELECT contract_filter, internet_filter, senior_filter, 'internet',
                       InternetService, Churn FROM passing),
g AS (SELECT contract_filter, internet_filter, senior_filter, view, level, churn, count(*) AS n
      FROM u GROUP BY ALL)
SELECT contract_filter, internet_filter, senior_filter, view, level, churn, n::BIGINT AS n,
       n::DOUBLE / sum(n) OVER (PARTITION BY contract_filter, internet_filter, senior_filter,
                                view, level) AS share
FROM g"""
