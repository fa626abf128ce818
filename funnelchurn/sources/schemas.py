"""Explicit schemas of the raw input tables, so no reader relies on inference."""

from pyspark.sql import types as T

MQL_LEADS = T.StructType([
    T.StructField("mql_id", T.StringType(), False),
    T.StructField("first_contact_date", T.DateType(), False),
    T.StructField("landing_page_id", T.StringType(), False),
    T.StructField("origin", T.StringType(), True),
    T.StructField("referrer_url", T.StringType(), True),
    T.StructField("captured_at", T.TimestampType(), False),
])

CLOSED_DEALS = T.StructType([
    T.StructField("mql_id", T.StringType(), False),
    T.StructField("seller_id", T.StringType(), True),
    T.StructField("sdr_id", T.StringType(), True),
    T.StructField("sr_id", T.StringType(), True),
    T.StructField("won_date", T.TimestampNTZType(), True),
    T.StructField("business_segment", T.StringType(), True),
    T.StructField("lead_type", T.StringType(), True),
    T.StructField("lead_behaviour_profile", T.StringType(), True),
    T.StructField("has_company", T.BooleanType(), True),
    T.StructField("has_gtin", T.BooleanType(), True),
    T.StructField("average_stock", T.StringType(), True),
    T.StructField("business_type", T.StringType(), True),
    T.StructField("declared_product_catalog_size", T.DoubleType(), True),
    T.StructField("declared_monthly_revenue", T.DoubleType(), True),
    T.StructField("updated_at", T.TimestampType(), False),
])

TELCO_CUSTOMERS = T.StructType([
    T.StructField("customerID", T.StringType(), False),
    T.StructField("gender", T.StringType(), True),
    T.StructField("SeniorCitizen", T.IntegerType(), True),
    T.StructField("Partner", T.StringType(), True),
    T.StructField("Dependents", T.StringType(), True),
    T.StructField("tenure", T.IntegerType(), False),
    T.StructField("PhoneService", T.StringType(), True),
    T.StructField("MultipleLines", T.StringType(), True),
    T.StructField("InternetService", T.StringType(), False),
    T.StructField("OnlineSecurity", T.StringType(), True),
    T.StructField("OnlineBackup", T.StringType(), True),
    T.StructField("DeviceProtection", T.StringType(), True),
    T.StructField("TechSupport", T.StringType(), True),
    T.StructField("StreamingTV", T.StringType(), True),
    T.StructField("StreamingMovies", T.StringType(), True),
    T.StructField("Contract", T.StringType(), False),
    T.StructField("PaperlessBilling", T.StringType(), True),
    T.StructField("PaymentMethod", T.StringType(), True),
    T.StructField("MonthlyCharges", T.DoubleType(), False),
    T.StructField("TotalCharges", T.StringType(), False),
    T.StructField("Churn", T.StringType(), False),
])

SHEET_ROWS = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("workbook", T.StringType(), False),
    T.StructField("sheet_row", T.IntegerType(), False),
    T.StructField("Status", T.StringType(), True),
    T.StructField("exported_on", T.DateType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

CHURN_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType(), False),
    T.StructField("tenure", T.IntegerType(), True),
    T.StructField("MonthlyCharges", T.DoubleType(), True),
    T.StructField("submitted_at", T.TimestampType(), False),
])

SALES_REPS = T.StructType([
    T.StructField("rep_id", T.StringType(), False),
    T.StructField("role", T.StringType(), False),
    T.StructField("team", T.StringType(), False),
    T.StructField("hired_on", T.DateType(), False),
    T.StructField("left_on", T.DateType(), True),
])

SCHEMAS = {
    "mql_leads": MQL_LEADS,
    "closed_deals": CLOSED_DEALS,
    "telco_customers": TELCO_CUSTOMERS,
    "sheet_rows": SHEET_ROWS,
    "churn_scenarios": CHURN_SCENARIOS,
    "sales_reps": SALES_REPS,
}
