"""What-if requests: validate inputs, build full customer profiles, score them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchurn.functions.expressions import percent_text

# Fixed attributes of a what-if profile: the dashboard's default customer.
PROFILE_DEFAULTS = {
    "gender": "Male",
    "SeniorCitizen": "No",
    "Partner": "No",
    "Dependents": "No",
    "PhoneService": "Yes",
    "MultipleLines": "No",
    "InternetService": "Fiber optic",
    "OnlineSecurity": "No",
    "OnlineBackup": "No",
    "DeviceProtection": "No",
    "TechSupport": "No",
    "StreamingTV": "No",
    "StreamingMovies": "No",
    "Contract": "Month-to-month",
    "PaperlessBilling": "Yes",
    "PaymentMethod": "Electronic check",
}
# Accepted input ranges of the what-if form (inclusive).
TENURE_RANGE = (0, 72)
MONTHLY_CHARGES_RANGE = (10.0, 120.0)
PROFILE_COLUMNS = ["scenario_id", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
                   "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
                   "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                   "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
                   "MonthlyCharges", "TotalCharges"]


def rejection_reason(tenure: str = "tenure", charges: str = "MonthlyCharges") -> Column:
    t, m = F.col(tenure), F.col(charges)
    return (F.when(t.isNull(), F.lit("tenure_missing"))
             .when((t < TENURE_RANGE[0]) | (t > TENURE_RANGE[1]), F.lit("tenure_out_of_range"))
             .when(m.isNull() | F.isnan(m), F.lit("monthly_charges_missing"))
             .when((m < MONTHLY_CHARGES_RANGE[0]) | (m > MONTHLY_CHARGES_RANGE[1]),
                   F.lit("monthly_charges_out_of_range")))


def rejected_scenarios(scenarios: DataFrame) -> DataFrame:
    return (scenarios.withColumn("reason", rejection_reason())
                     .where(F.col("reason").isNotNull()))


def what_if_profiles(scenarios: DataFrame) -> DataFrame:
    """Valid scenarios as full profiles: fixed attributes, TotalCharges = tenure x monthly."""
    valid = scenarios.where(rejection_reason().isNull())
    out = valid.select(
        "scenario_id", *[F.lit(v).alias(k) for k, v in PROFILE_DEFAULTS.items()],
        F.col("tenure").cast("int").alias("tenure"),
        F.col("MonthlyCharges").cast("double").alias("MonthlyCharges"),
        (F.col("tenure") * F.col("MonthlyCharges")).cast("double").alias("TotalCharges"))
    return out.select(*PROFILE_COLUMNS)


def churn_label(p_yes: Column | str) -> Column:
    """'Probability of churn: x%' with x = p * 100 to two decimals, halves to even."""
    return F.concat(F.lit("Probability of churn: "), percent_text(p_yes, 2), F.lit("%"))
