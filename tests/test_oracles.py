"""Each query with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import os

import pytest

from funnelchurn.plans import churn, funnel, outlook, workbooks
from tests.oracle import assert_same

CASES = {
    "lead_deal_join": (funnel.lead_deal_join, funnel.LEAD_DEAL_VIEW_SQL),
    "deal_versions_upsert": (funnel.deal_versions_upsert, funnel.CURRENT_DEALS_SQL),
    "current_leads": (funnel.lead_ingest_batch, funnel.CURRENT_LEADS_SQL),
    "funnel_stage_counts": (funnel.funnel_stage_counts, funnel.FUNNEL_STAGE_COUNTS_SQL),
    "funnel_conversion_rates": (funnel.funnel_conversion_rates,
                                funnel.FUNNEL_CONVERSION_RATES_SQL),
    "funnel_summary": (funnel.funnel_summary, funnel.FUNNEL_SUMMARY_SQL),
    "funnel_transitions": (funnel.funnel_transitions, funnel.FUNNEL_TRANSITIONS_SQL),
    "conversion_by_origin": (funnel.conversion_by_origin, funnel.CONVERSION_BY_ORIGIN_SQL),
    "lead_source_ranking": (funnel.lead_source_ranking, funnel.LEAD_SOURCE_RANKING_SQL),
    "conversion_by_attribute": (funnel.conversion_by_attribute,
                                funnel.CONVERSION_BY_ATTRIBUTE_SQL),
    "top_segments_with_ties": (funnel.top_segments_with_ties, funnel.TOP_SEGMENTS_WITH_TIES_SQL),
    "segment_order_by_volume": (funnel.segment_order_by_volume,
                                funnel.SEGMENT_ORDER_BY_VOLUME_SQL),
    "attribute_contingency_tables": (funnel.attribute_contingency_tables,
                                     funnel.ATTRIBUTE_CONTINGENCY_TABLES_SQL),
    "monthly_cohort_funnel": (funnel.monthly_cohort_funnel, funnel.MONTHLY_COHORT_FUNNEL_SQL),
    "funnel_by_landing_page": (funnel.funnel_by_landing_page, funnel.FUNNEL_BY_LANDING_PAGE_SQL),
    "funnel_by_sdr": (funnel.funnel_by_sdr, funnel.FUNNEL_BY_SDR_SQL),
    "sales_rep_win_rates": (funnel.sales_rep_win_rates, funnel.SALES_REP_WIN_RATES_SQL),
    "time_to_win_by_origin": (funnel.time_to_win_by_origin, funnel.TIME_TO_WIN_BY_ORIGIN_SQL),
    "deal_integrity_validation": (funnel.deal_integrity_validation,
                                  funnel.DEAL_INTEGRITY_VALIDATION_SQL),
    "lead_quality_report": (funnel.lead_quality_report, funnel.LEAD_QUALITY_REPORT_SQL),
    "workbook_rows_load": (workbooks.workbook_rows_load, workbooks.WORKBOOK_ROWS_LOAD_SQL),
    "status_funnel": (workbooks.status_funnel, workbooks.STATUS_FUNNEL_SQL),
    "workbook_reload_audit": (workbooks.workbook_reload_audit,
                              workbooks.WORKBOOK_RELOAD_AUDIT_SQL),
    "status_counts_by_day": (workbooks.status_counts_by_day, workbooks.STATUS_COUNTS_BY_DAY_SQL),
    "orphan_deals": (funnel.orphan_deals, funnel.ORPHAN_DEALS_SQL),
    "roster_date_anomalies": (funnel.roster_date_anomalies, funnel.ROSTER_DATE_ANOMALIES_SQL),
    "churn_clean_customers": (churn.churn_clean_customers, churn.CHURN_CLEAN_CUSTOMERS_SQL),
    "churn_quarantined_customers": (churn.churn_quarantined_customers,
                                    churn.CHURN_QUARANTINED_CUSTOMERS_SQL),
    "category_levels": (churn.category_levels, churn.CATEGORY_LEVELS_SQL),
    "churn_summary_numeric": (churn.churn_summary_numeric, churn.CHURN_SUMMARY_NUMERIC_SQL),
    "churn_summary_categorical": (churn.churn_summary_categorical,
                                  churn.CHURN_SUMMARY_CATEGORICAL_SQL),
    "churn_missing_cells": (churn.churn_missing_cells, churn.CHURN_MISSING_CELLS_SQL),
    "churn_share_by_attribute": (churn.churn_share_by_attribute,
                                 churn.CHURN_SHARE_BY_ATTRIBUTE_SQL),
    "churn_segment_proportions": (churn.churn_segment_proportions,
                                  churn.CHURN_SEGMENT_PROPORTIONS_SQL),
    "churn_correlation_matrix": (churn.churn_correlation_matrix,
                                 churn.CHURN_CORRELATION_MATRIX_SQL),
    "churn_tenure_boxplot": (churn.churn_tenure_boxplot, churn.CHURN_TENURE_BOXPLOT_SQL),
    "churn_tenure_outliers": (churn.churn_tenure_outliers, churn.CHURN_TENURE_OUTLIERS_SQL),
    "churn_label_counts": (churn.churn_label_counts, churn.CHURN_LABEL_COUNTS_SQL),
    "churn_rate_by_tenure_band": (churn.churn_rate_by_tenure_band,
                                  churn.CHURN_RATE_BY_TENURE_BAND_SQL),
    "churn_filtered_customers": (churn.churn_filtered_customers,
                                 churn.CHURN_FILTERED_CUSTOMERS_SQL),
    "churn_dashboard_overview": (churn.churn_dashboard_overview,
                                 churn.CHURN_DASHBOARD_OVERVIEW_SQL),
    "deal_stage_history": (outlook.deal_stage_history, outlook.DEAL_STAGE_HISTORY_SQL),
    "team_sales_performance": (outlook.team_sales_performance, outlook.TEAM_SALES_PERFORMANCE_SQL),
    "churn_survival_curve": (outlook.churn_survival_curve, outlook.CHURN_SURVIVAL_CURVE_SQL),
    "churn_revenue_forecast": (outlook.churn_revenue_forecast, outlook.CHURN_REVENUE_FORECAST_SQL),
    "funnel_data_gaps": (outlook.funnel_data_gaps, outlook.FUNNEL_DATA_GAPS_SQL),
    "churn_high_risk_segments": (outlook.churn_high_risk_segments, outlook.CHURN_HIGH_RISK_SEGMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, name):
    query, sql = CASES[name]
    assert_same(query(spark, tables_dir), tables_dir, sql)
