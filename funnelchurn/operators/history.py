"""Time in the funnel: stages of each deal from version to version, team results by quarter, survival of
customers, and forecasts of sales and charges."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelchurn.functions.expressions import utc_date

#: Funnel stages, from the first to the furthest.
STAGES = ["MQL", "SQL", "Presentation", "Won"]


def stage_number() -> Column:
    """Position in ``STAGES`` of the furthest stage that a deal's columns show."""
    return F.when(F.col("won_date").isNotNull(), 3).when(F.col("sr_id").isNotNull(), 2).when(
        F.col("sdr_id").isNotNull(), 1).otherwise(0)


def stage_name(number: Column | str) -> Column:
    return F.element_at(F.array(*map(F.lit, STAGES)), (F.col(number) if isinstance(number, str)
                                                       else number) + 1)


def deal_stage_history(deals: DataFrame) -> DataFrame:
    """From when to when each deal was in which stage, by the versions of its record.

    Consecutive versions in one stage are one stay. It ends when the next one begins; the last stay of a
    deal is open (null). Of versions with the same time the furthest stage counts.
    """
    versions = deals.groupBy("mql_id", "updated_at").agg(F.max(stage_number()).alias("stage"))
    order = Window.partitionBy("mql_id").orderBy("updated_at")
    entered = versions.withColumn("before", F.lag("stage").over(order)).where(
        "before IS NULL OR before != stage")
    return entered.select("mql_id", stage_name("stage").alias("stage"),
                          F.col("updated_at").alias("entered_at"),
                          F.lead("updated_at").over(order).alias("left_at"))


def team_sales_performance(leads: DataFrame, deals: DataFrame, reps: DataFrame) -> DataFrame:
    """Results per sales team and quarter of first contact, over leads that a sales rep presented to.

    ``leads`` and ``deals`` hold one row per ``mql_id``. Reps that aren't in the roster are a team of
    their own (null). Means are over won deals.
    """
    presented = deals.where("sr_id IS NOT NULL").select(
        "mql_id", "sr_id", "won_date", "declared_monthly_revenue")
    team = reps.groupBy(F.col("rep_id").alias("sr_id")).agg(F.min("team").alias("team"))
    won = F.col("won_date").isNotNull()
    return (leads.select("mql_id", "first_contact_date").join(presented, "mql_id").join(team, "sr_id", "left")
            .groupBy("team", F.trunc("first_contact_date", "quarter").alias("quarter"))
            .agg(F.count("*").alias("presented"), F.count("won_date").alias("won"),
                 F.avg(F.when(won, F.col("declared_monthly_revenue"))).alias("avg_deal_size"),
                 F.avg(F.datediff(F.to_date("won_date"), "first_contact_date")).alias("avg_days_to_win"))
            .select("team", "quarter", "presented", "won", (F.col("won") / F.col("presented")).alias("win_rate"),
                    "avg_deal_size", "avg_days_to_win"))


def survival_curve(customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers who stay, per contract and month of tenure.

    Customers who haven't churned count as long as they have been seen. Windows run over one row per
    contract and tenure, never over customers.
    """
    months = customers.where("Churn IS NOT NULL").groupBy(F.col("Contract").alias("contract"), "tenure").agg(
        F.count("*").alias("n"), F.count_if(F.col("Churn") == "Yes").alias("churned"))
    later = Window.partitionBy("contract").orderBy(F.desc("tenure"))
    earlier = Window.partitionBy("contract").orderBy("tenure")
    return months.withColumn("at_risk", F.sum("n").over(later)).select(
        "contract", "tenure", "at_risk", "churned",
        F.product(1 - F.col("churned") / F.col("at_risk")).over(earlier).alias("survival"))


def charges_forecast(customers: DataFrame, survival: DataFrame, months: int = 3) -> DataFrame:
    """Customers and monthly charges that are left after each of the next months, per contract.

    A customer stays ``m`` more months with the probability ``S(tenure + m) / S(tenure)``, where ``S`` is
    the survival in the last row of the contract's curve up to that tenure.
    """
    groups = customers.where("Churn = 'No'").groupBy(F.col("Contract").alias("contract"), "tenure").agg(
        F.count("*").alias("customers"), F.sum("MonthlyCharges").alias("charges"))
    # Points to look up stand between the rows of the curve and take the survival of the last one.
    points = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("ahead")).select(
        "contract", (F.col("tenure") + F.col("ahead")).alias("at"), F.lit(None).cast("double").alias("survival"),
        "tenure", "ahead", "customers", "charges")
    curve = survival.select("contract", F.col("tenure").alias("at"), "survival")
    so_far = Window.partitionBy("contract").orderBy("at", F.col("ahead").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = points.unionByName(curve, allowMissingColumns=True).withColumn(
        "survival", F.last("survival", ignorenulls=True).over(so_far)).where("ahead IS NOT NULL")
    group = Window.partitionBy("contract", "tenure")
    stays = F.col("survival") / F.max(F.when(F.col("ahead") == 0, F.col("survival"))).over(group)
    return known.withColumn("stays", stays).where("ahead > 0").groupBy(
        "contract", F.col("ahead").alias("months_ahead")).agg(
        F.sum("customers").alias("customers"), F.sum("charges").alias("charges_now"),
        F.sum(F.col("customers") * F.col("stays")).alias("expected_customers"),
        F.sum(F.col("charges") * F.col("stays")).alias("expected_charges"))


def sales_forecast(deals: DataFrame, cutoff: datetime, months: int = 3, history: int = 12) -> DataFrame:
    """Won deals and their revenue in each month from ``cutoff`` (a time in UTC) on, forecast and actual.

    The forecast sees only versions written before the cutoff. It is the linear trend of the last
    ``history`` months' wins. Wins are often recorded days after they happen, so each known win counts
    for those of its age that aren't known yet: one divided by the share of wins recorded by that age.
    Revenue is the forecast wins times the mean revenue of the known ones.
    """
    start: date = cutoff.date()
    first_day = F.lit(start)
    version = F.struct("updated_at", "won_date", F.coalesce("declared_monthly_revenue", F.lit(0.0)).alias("revenue"))
    known = F.col("updated_at") < F.lit(f"{cutoff:%Y-%m-%dT%H:%M:%S.%f}Z").cast("timestamp")
    latest = deals.groupBy("mql_id").agg(F.max(version).alias("now"), F.max(F.when(known, version)).alias("then"))

    # Days of delay and of age share one row per day, so one running sum gives the share recorded by each age.
    wins = latest.where("then.won_date IS NOT NULL").select(
        F.to_date("then.won_date").alias("won"), utc_date("then.updated_at").alias("recorded"), "then.revenue")
    age = F.greatest(F.datediff(first_day, "won"), F.lit(0))
    by_day = wins.select("revenue", F.explode(F.array(
        F.struct(F.greatest(F.datediff("recorded", "won"), F.lit(0)).alias("day"), F.lit(1).alias("late"),
                 F.lit(None).cast("date").alias("month")),
        F.struct(age.alias("day"), F.lit(0).alias("late"), F.trunc("won", "month").alias("month")))).alias("e")) \
        .groupBy("e.day", "e.month").agg(
            F.sum("e.late").alias("late"), F.count("e.month").alias("wins"), F.sum("revenue").alias("revenue"))
    recorded = F.sum("late").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, 0)) \
        / F.sum("late").over(Window.partitionBy())
    ago = F.months_between(F.trunc(first_day, "month"), "month").cast("int")
    past = by_day.withColumn("expected", F.col("wins") / recorded).where("month IS NOT NULL").groupBy(
        ago.alias("ago")).agg(F.sum("expected").alias("expected"), F.sum("wins").alias("wins"),
                              F.sum("revenue").alias("revenue")).where(F.col("ago").between(1, history))
    # Months without wins count as well, from the first month with wins on.
    per_month = past.agg(F.map_from_entries(F.collect_list(F.struct("ago", "expected"))).alias("m"),
                         F.coalesce(F.max("ago"), F.lit(0)).alias("n"),
                         F.coalesce(F.sum("revenue") / F.sum("wins"), F.lit(0.0)).alias("each"))
    trend = per_month.select("each", F.explode_outer(F.when(F.col("n") > 0, F.sequence(F.lit(1), "n"))).alias("ago"),
                             F.col("m")).select("each", "ago", F.coalesce(F.try_element_at("m", "ago"), F.lit(0.0)).alias("y"))
    line = trend.agg(F.coalesce(F.regr_slope("y", -F.col("ago")), F.lit(0.0)).alias("slope"),
                     F.coalesce(F.regr_intercept("y", -F.col("ago")), F.avg("y"), F.lit(0.0)).alias("level"),
                     F.max("each").alias("each"))
    forecast = line.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")).select(
        F.add_months(F.trunc(first_day, "month"), F.col("ahead")).alias("month"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("ahead")).alias("wins_forecast"), "each")
    actual = latest.where("now.won_date IS NOT NULL").groupBy(
        F.trunc(F.to_date("now.won_date"), "month").alias("month")).agg(
        F.count("*").alias("wins_actual"), F.sum("now.revenue").alias("revenue_actual"))
    return forecast.join(actual, "month", "left").select(
        "month", "wins_forecast", F.coalesce("wins_actual", F.lit(0)).alias("wins_actual"),
        (F.col("wins_forecast") * F.col("each")).alias("revenue_forecast"),
        F.coalesce("revenue_actual", F.lit(0.0)).alias("revenue_actual"))
