"""Load jobs for exports: CSV folders of customers, leads and deals, and folders of workbook files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelchurn.functions.expressions import parse_plain_number, trim_to_null
from funnelchurn.sources import snapshot
from funnelchurn.sources.csv import csv_scan
from funnelchurn.sources.schemas import CLOSED_DEALS, MQL_LEADS, TELCO_CUSTOMERS
from funnelchurn.sources.workbook import workbook_scan

#: Columns of an exported workbook's first sheet.
WORKBOOK_COLUMNS = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("Status", T.StringType()),
    T.StructField("exported_on", T.DateType())])


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer export, one row per record, with total charges as a number where they are one."""
    return csv_scan(spark, folder, TELCO_CUSTOMERS).withColumn(
        "TotalCharges", parse_plain_number("TotalCharges"))


def load_funnel(spark: SparkSession, leads: str, deals: str, root: str) -> DataFrame:
    """Load the lead and the deal export into tables below ``root``; returns the deals, one row per
    record, older versions included."""
    snapshot.publish_table(csv_scan(spark, leads, MQL_LEADS), root, "mql_leads")
    return snapshot.publish_and_reload(csv_scan(spark, deals, CLOSED_DEALS), root, "closed_deals")


def load_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all workbooks below ``folder``, which holds one folder ``load=<name>`` for each load.

    ``workbook`` is the path below the load's folder, so each load of a workbook appears in full.
    """
    rows = workbook_scan(spark, folder, WORKBOOK_COLUMNS)
    return rows.select("row_id", F.regexp_extract("workbook", "/load=[^/]*/(.*)$", 1).alias("workbook"),
                       "sheet_row", trim_to_null("Status").alias("status"), "exported_on")
