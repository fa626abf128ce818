"""Workbook load jobs: current rows, the simple status funnel and the reload audit."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from funnelchurn.operators import workbooks as wb
from funnelchurn.session import table_fingerprint, work_path
from funnelchurn.sources import snapshot
from funnelchurn.sources.tables import read_table
from funnelchurn.sources.workbook import workbook_scan


def loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.current_workbook_rows(loaded_rows(spark, tables_dir))


def workbook_rows_load_job(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Resolve reloads and publish the current rows partitioned by export month; a new version
    replaces the previous one atomically. Returns the published rows."""
    current = wb.current_workbook_rows(rows).withColumn(
        "export_month", F.date_format("exported_on", "yyyy-MM"))
    out = snapshot.publish_and_reload(current, root, "workbook_rows", ["export_month"])
    return out.select("row_id", "workbook", "sheet_row", "status", "exported_on", "loaded_at")


def exported_workbook_rows(spark: SparkSession, folder: str, exported_on: date,
                           loaded_at: datetime) -> DataFrame:
    """Rows of the first sheets of a folder's ``.xlsx`` files, as one load for
    ``workbook_rows_load_job``. ``row_id`` is a hash of workbook, sheet row and load time."""
    cells = workbook_scan(spark, folder, StructType([StructField("Status", StringType())]))
    return cells.select(
        F.xxhash64("workbook", "sheet_row", F.lit(loaded_at)).alias("row_id"), "workbook",
        "sheet_row", "Status", F.lit(exported_on).alias("exported_on"),
        F.lit(loaded_at).alias("loaded_at"))


def workbook_rows_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_path(spark, "workbooks", table_fingerprint(tables_dir))
    return workbook_rows_load_job(spark, loaded_rows(spark, tables_dir), root)


def status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.status_funnel(current_rows(spark, tables_dir))


def workbook_reload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.reload_audit(loaded_rows(spark, tables_dir))


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wb.status_counts_by_day(current_rows(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.

CURRENT_WORKBOOK_ROWS_CTE = """
latest AS (SELECT workbook, max(loaded_at) AS loaded_at FROM sheet_rows GROUP BY workbook),
cur AS (
  SELECT r.row_id, r.workbook, r.sheet_row,
    CASE lower(nullif(trim(r.Status), '')) WHEN 'lead' THEN 'Lead' WHEN 'contacted' THEN 'Contacted'
      WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
      WHEN 'negotiation' THEN 'Negotiation' WHEN 'won' THEN 'Won' WHEN 'lost' THEN 'Lost'
      ELSE nullif(trim(r.Status), '') END AS status,
    r.exported_on, r.loaded_at
  FROM sheet_rows r JOIN latest l ON r.workbook = l.workbook AND r.loaded_at = l.loaded_at)"""

WORKBOOK_ROWS_LOAD_SQL = "WITH " + CURRENT_WORKBOOK_ROWS_CTE + " SELECT * FROM cur"

STATUS_FUNNEL_SQL = "WITH " + CURRENT_WORKBOOK_ROWS_CTE + """,
g AS (SELECT status AS stage, count(*)::BIGINT AS count FROM cur WHERE status IS NOT NULL
      GROUP BY status)
SELECT row_number() OVER (ORDER BY count DESC, stage)::INTEGER AS position, stage, count FROM g"""

WORKBOOK_RELOAD_AUDIT_SQL = """
WITH loads AS (SELECT workbook, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded,
                      max(loaded_at) AS last_loaded FROM sheet_rows GROUP BY workbook),
multi AS (SELECT * FROM loads WHERE loads >= 2),
per_load AS (SELECT workbook, loaded_at, list(struct_pack(sheet_row := sheet_row, s := Status,
                       e := exported_on) ORDER BY sheet_row, Status NULLS FIRST, exported_on)
                       AS rows_list, count(*) AS n
             FROM sheet_rows WHERE workbook IN (SELECT workbook FROM multi)
             GROUP BY workbook, loaded_at),
ch AS (SELECT workbook, count(DISTINCT rows_list) > 1 AS changed FROM per_load GROUP BY workbook)
SELECT m.workbook, m.loads::BIGINT AS loads, p.n::BIGINT AS rows_per_load, ch.changed,
       m.first_loaded, m.last_loaded
FROM multi m JOIN per_load p ON p.workbook = m.workbook AND p.loaded_at = m.last_loaded
JOIN ch ON ch.workbook = m.workbook"""

STATUS_COUNTS_BY_DAY_SQL = "WITH " + CURRENT_WORKBOOK_ROWS_CTE + """
SELECT exported_on, status, count(*)::BIGINT AS count FROM cur GROUP BY exported_on, status"""
