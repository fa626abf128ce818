"""Segments of leads and customers: where data is missing, which pairs of values go with churn, and a tree of
conversion rates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelchurn.functions.expressions import is_blank
from funnelchurn.operators.history import STAGES, stage_number
from funnelchurn.sources import snapshot

#: Lead attributes whose records the data-collection report counts.
RECORDED = ["origin", "business_segment", "lead_type", "lead_behaviour_profile", "business_type", "has_company",
            "has_gtin"]


def data_gaps(view: DataFrame, attributes: Sequence[str] = RECORDED, missing: str = "Missing") -> DataFrame:
    """How often each attribute is recorded, by the furthest stage that a lead reached.

    Blank text and the source filled in for leads without one aren't recorded. One pass over the leads
    counts every attribute and stage, so stages without leads have rows too.
    """
    def recorded(name: str) -> Column:
        if not isinstance(view.schema[name].dataType, T.StringType):
            return F.col(name).isNotNull()
        return ~is_blank(name) & (F.col(name) != missing if name == "origin" else F.lit(True))

    stages = view.select(stage_number().alias("_stage"), *[recorded(a).alias(a) for a in attributes])
    counts = stages.agg(*[F.count_if(F.col("_stage") == i).alias(f"_leads{i}") for i in range(len(STAGES))], *[
        F.count_if((F.col("_stage") == i) & F.col(a)).alias(f"{a}{i}")
        for a in attributes for i in range(len(STAGES))])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.lit(stage).alias("stage"), F.col(f"_leads{i}").alias("leads"),
                 F.col(f"{a}{i}").alias("filled"))
        for a in attributes for i, stage in enumerate(STAGES)])))
    return rows.withColumn("share", F.try_divide("filled", "leads"))


def high_risk_segments(customers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Customers who share two attribute values, ranked by churned customers beyond the overall rate.

    Each customer counts once for each pair of attributes, summed up before the shuffle. The ranking runs
    over segments, whose number depends on the attributes' levels and not on the customers.
    """
    known = customers.where("Churn IS NOT NULL")
    value = F.col("Churn") == "Yes"
    pairs = [F.struct(F.lit(a).alias("attribute_1"), F.col(a).alias("value_1"),
                      F.lit(b).alias("attribute_2"), F.col(b).alias("value_2"))
             for a, b in combinations(attributes, 2)]
    # Customers with the same values in all attributes are counted together first.
    alike = known.groupBy(*attributes).agg(F.count("*").alias("n"), F.count_if(value).alias("y"))
    segments = alike.select("n", "y", F.inline(F.array(*pairs))).groupBy(
        "attribute_1", "value_1", "attribute_2", "value_2").agg(
        F.sum("n").alias("customers"), F.sum("y").alias("churned"))
    totals = known.agg(F.count("*").alias("n"), F.count_if(value).alias("y"))
    n, y = totals.select("n").scalar(), totals.select("y").scalar()
    # Churned minus expected, times all customers: a whole number, so equal segments share a rank.
    whole = [c.cast("decimal(18,0)") for c in (F.col("churned"), n, F.col("customers"), y)]
    excess = whole[0] * whole[1] - whole[2] * whole[3]
    return segments.withColumn("excess", excess).select(
        "attribute_1", "value_1", "attribute_2", "value_2", "customers", "churned",
        (F.col("churned") / F.col("customers")).alias("rate"),
        (F.col("customers") * (y / n)).alias("expected"),
        F.rank().over(Window.orderBy(F.desc("excess"))).alias("rank"))


def _impurity(positives: Column, rows: Column) -> Column:
    return positives * (rows - positives) / rows


def conversion_tree(cases: DataFrame, outcome: str, predictors: Sequence[str], root: str, depth: int = 4
                    ) -> DataFrame:
    """A decision tree that divides cases by the levels of text predictors, one row per leaf and predictor.

    Each of ``depth`` rounds divides every leaf once, so there are at most ``2 ** depth`` leaves. With the
    levels of a predictor in order of their rate, the best division in two is a cut in that order; the best
    cut over all predictors is taken if it lowers the sum of ``n * rate * (1 - rate)``. ``outcome`` is 1 or
    0; cases with a null predictor are left out. Rounds run over counts for each combination of levels,
    written below ``root``; only levels and leaves come to the driver.
    """
    cells = snapshot.publish_and_reload(
        cases.dropna(subset=list(predictors)).groupBy(*predictors).agg(
            F.count("*").alias("_n"), F.sum(outcome).alias("_y")), root, "tree_cells")
    levels = cells.select(*predictors).unpivot([], list(predictors), "predictor", "level").distinct().collect()
    admits = {1: {p: {r.level for r in levels if r.predictor == p} for p in predictors}}
    leaf = F.lit(1)
    for _ in range(depth):
        counts = cells.withColumn("_leaf", leaf).unpivot(
            ["_leaf", "_n", "_y"], list(predictors), "predictor", "level").groupBy(
            "_leaf", "predictor", "level").agg(F.sum("_n").alias("n"), F.sum("_y").alias("y"))
        of = Window.partitionBy("_leaf", "predictor")
        order = of.orderBy(F.col("y") / F.col("n"), "level").rowsBetween(Window.unboundedPreceding, 0)
        cuts = counts.select("*", F.row_number().over(of.orderBy(F.col("y") / F.col("n"), "level")).alias("at"),
                             F.sum("n").over(order).alias("n1"), F.sum("y").over(order).alias("y1"),
                             F.sum("n").over(of).alias("n0"), F.sum("y").over(of).alias("y0"))
        n1, y1, n0, y0 = map(F.col, ("n1", "y1", "n0", "y0"))
        gain = F.when(n1 < n0, _impurity(y0, n0) - _impurity(y1, n1) - _impurity(y0 - y1, n0 - n1))
        best = cuts.withColumn("gain", gain).where("gain > 1e-9").groupBy("_leaf").agg(
            F.max(F.struct("gain", "predictor", "at")).alias("best"))
        parts = cuts.join(F.broadcast(best), "_leaf").where(
            "predictor = best.predictor AND at <= best.at").groupBy("_leaf", "predictor").agg(
            F.collect_list("level").alias("levels")).collect()
        if not parts:
            break
        number = leaf
        for part in parts:
            old, low = admits.pop(part["_leaf"]), set(part.levels)
            p, at = part.predictor, part["_leaf"]
            admits[2 * at], admits[2 * at + 1] = old | {p: old[p] & low}, old | {p: old[p] - low}
            number = F.when(leaf == at, F.when(F.col(p).isin(sorted(low)), 2 * at).otherwise(2 * at + 1)) \
                .otherwise(number)
        # Reading the leaf numbers back keeps the next round's expression short.
        cells = snapshot.publish_and_reload(
            cells.select(*predictors, "_n", "_y", number.alias("_leaf")), root, "tree_cells")
        leaf = F.col("_leaf")
    totals = cells.groupBy(leaf.cast("int").alias("leaf")).agg(
        F.sum("_n").alias("leads"), F.sum("_y").alias("conversions"))
    rows = [(at, p, sorted(admitted[p])) for at, admitted in admits.items() for p in predictors]
    described = cells.sparkSession.createDataFrame(rows, "leaf int, predictor string, levels array<string>")
    return described.join(totals, "leaf").select(
        "leaf", "predictor", "levels", "leads", "conversions",
        (F.col("conversions") / F.col("leads")).alias("rate"))
