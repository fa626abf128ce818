"""Leads and deals: one current row per key, the funnel join, and data-quality checks.

Both key rules are deterministic reductions per ``mql_id`` (earliest capture, latest version), so
they run as hash-partitioned aggregates with map-side combining, give the same answer whatever the
arrival order, and leave their output partitioned by ``mql_id`` for the join that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchurn.functions.expressions import is_blank, presence_flag, trim_lower_to_null, utc_date

LEAD_COLUMNS = ["mql_id", "first_contact_date", "landing_page_id", "origin", "referrer_url",
                "captured_at"]
DEAL_COLUMNS = ["mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment",
                "lead_type", "lead_behaviour_profile", "has_company", "has_gtin", "average_stock",
                "business_type", "declared_product_catalog_size", "declared_monthly_revenue",
                "updated_at"]
DEAL_ATTRIBUTES = ["business_segment", "lead_type", "lead_behaviour_profile", "business_type"]


def normalize_lead_rows(raw: DataFrame) -> DataFrame:
    """Lead rows with ``origin`` trimmed and lower-cased, empty as null."""
    return raw.select(*[trim_lower_to_null("origin").alias("origin") if c == "origin" else F.col(c)
                        for c in LEAD_COLUMNS])


def earliest_capture(leads: DataFrame) -> DataFrame:
    """One row per ``mql_id``: the normalised row with the earliest ``captured_at``.

    Ties on ``captured_at`` are broken by the remaining columns, so reruns give identical rows.
    """
    order = ["captured_at", "first_contact_date", "landing_page_id", "origin", "referrer_url"]
    best = (normalize_lead_rows(leads)
            .groupBy("mql_id").agg(F.min(F.struct(*order)).alias("r")))
    return best.select("mql_id", *[F.col(f"r.{c}").alias(c) for c in LEAD_COLUMNS[1:]])


def latest_version(deals: DataFrame) -> DataFrame:
    """One row per ``mql_id``: the deal version with the greatest ``updated_at``.

    Exact repeats collapse; ties on ``updated_at`` are broken by the remaining columns.
    Deals that match no lead are kept.
    """
    order = ["updated_at"] + [c for c in DEAL_COLUMNS if c not in ("mql_id", "updated_at")]
    best = deals.groupBy("mql_id").agg(F.max(F.struct(*order)).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) if c != "mql_id" else F.col(c)
                         for c in DEAL_COLUMNS])


def lead_deal_join(leads: DataFrame, deals: DataFrame, missing_origin: str = "Missing") -> DataFrame:
    """Every lead with its current deal, if any.

    ``leads`` and ``deals`` must already hold one row per ``mql_id`` (``earliest_capture`` and
    ``latest_version``). Null ``origin`` becomes ``missing_origin``; ``converted`` is 1 when the
    deal is won.
    """
    d = deals.select("mql_id", "sdr_id", "sr_id", "won_date", *DEAL_ATTRIBUTES,
                     "has_company", "has_gtin")
    j = leads.join(d, "mql_id", "left")
    return j.select(
        "mql_id", "first_contact_date", "landing_page_id",
        F.coalesce(F.col("origin"), F.lit(missing_origin)).alias("origin"),
        "sdr_id", "sr_id", "won_date", "business_segment", "lead_type",
        "lead_behaviour_profile", "business_type", "has_company", "has_gtin",
        presence_flag("won_date").alias("converted"),
    )


def orphan_deals(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Current deals whose ``mql_id`` matches no lead."""
    return deals.join(leads.select("mql_id"), "mql_id", "left_anti")


def lead_quality_report(raw: DataFrame, late_days: int = 7) -> DataFrame:
    """Data-quality counts over the raw lead table, one ``(check, value)`` row each.

    Two aggregation passes: rows grouped by all columns (exact repeats), then by ``mql_id``
    (distinct and reused keys); the per-row checks ride along in the first one.
    """
    by_row = (raw.groupBy(*LEAD_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.max(is_blank("origin").cast("int")).alias("blank_origin"),
                      F.max((F.datediff(utc_date("captured_at"), F.col("first_contact_date"))
                             > late_days).cast("int")).alias("late")))
    by_id = (by_row.groupBy("mql_id")
                   .agg(F.count(F.lit(1)).alias("distinct_rows"),
                        F.sum("copies").alias("rows"),
                        F.sum(F.col("blank_origin") * F.col("copies")).alias("missing_origin"),
                        F.sum(F.col("late") * F.col("copies")).alias("late_captures")))
    totals = by_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("distinct_rows") >= 2).cast("bigint").alias("reused_ids"),
        F.coalesce(F.sum("missing_origin"), F.lit(0)).cast("bigint").alias("missing_origin"),
        F.coalesce(F.sum("late_captures"), F.lit(0)).cast("bigint").alias("late_captures"),
    )
    names = ["rows", "distinct_rows", "distinct_ids", "reused_ids", "missing_origin",
             "late_captures"]
    return totals.unpivot([], names, "check", "value")


def deal_integrity_issues(deals: DataFrame, leads: DataFrame, reps: DataFrame) -> DataFrame:
    """``(mql_id, issue)`` for every rule a current deal breaks.

    ``deals`` and ``leads`` hold one row per ``mql_id``. The roster is joined by role-tagged key,
    so the rep checks are two equi-joins against a small table.
    """
    sdrs = reps.where(F.col("role") == "sdr").select(F.col("rep_id").alias("sdr_id"),
                                                    F.lit(True).alias("_sdr_ok"))
    srs = reps.where(F.col("role") == "sr").select(F.col("rep_id").alias("sr_id"),
                                                  F.lit(True).alias("_sr_ok"))
    lead_side = leads.select("mql_id", "first_contact_date", F.lit(True).alias("_lead"))
    j = (deals.select("mql_id", "sdr_id", "sr_id", "won_date", "declared_monthly_revenue")
              .join(lead_side, "mql_id", "left")
              .join(sdrs.dropDuplicates(["sdr_id"]), "sdr_id", "left")
              .join(srs.dropDuplicates(["sr_id"]), "sr_id", "left"))
    checks = F.array(
        F.when(F.col("_lead").isNull(), F.lit("unknown_lead")),
        F.when(F.col("sdr_id").isNotNull() & F.col("_sdr_ok").isNull(), F.lit("unknown_sdr")),
        F.when(F.col("sr_id").isNotNull() & F.col("_sr_ok").isNull(), F.lit("unknown_sr")),
        F.when(F.col("sdr_id").isNull(), F.lit("missing_sdr")),
        F.when(F.to_date("won_date") < F.col("first_contact_date"), F.lit("won_before_contact")),
        F.when(F.col("declared_monthly_revenue") < 0, F.lit("negative_revenue")),
    )
    return (j.select("mql_id", F.explode(checks).alias("issue"))
             .where(F.col("issue").isNotNull()))
