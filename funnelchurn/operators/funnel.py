"""Funnel and conversion aggregates over the lead-deal view.

Stage counts are a single global aggregate (one scan, partial aggregation on every executor);
the stage rows are expanded from that one row with ``inline``. Break-downs group by one key with
count/sum aggregates, which combine map-side, so a skewed key (a landing page or rep carrying a
large share of rows) costs one pre-aggregated row per task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelchurn.functions.expressions import percent_label, safe_ratio, trim_lower_to_null
from funnelchurn.operators.leads import DEAL_ATTRIBUTES
from funnelchurn.operators.quantiles import exact_quantiles


def default_stages() -> list[tuple[str, Column]]:
    """MQL (every lead), SQL (an SDR assigned), Presentation (a rep presented), Won."""
    return [
        ("MQL", F.lit(True)),
        ("SQL", F.col("sdr_id").isNotNull()),
        ("Presentation", F.col("sr_id").isNotNull()),
        ("Won", F.col("won_date").isNotNull()),
    ]


def _stage_totals(df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row ``n0..n{k-1}``: each stage's predicate counted on its own (not nested)."""
    return df.agg(*[F.count_if(pred).cast("bigint").alias(f"n{i}")
                    for i, (_, pred) in enumerate(stages)])


def _rates(k: int) -> list[Column]:
    """Conversion into stage i: unguarded for the first transition (null on an empty input),
    zero after an empty stage for the later ones."""
    out = [F.lit(None).cast("double")]
    for i in range(1, k):
        prev, cur = F.col(f"n{i - 1}"), F.col(f"n{i}")
        out.append(safe_ratio(cur, prev, None) if i == 1 else safe_ratio(cur, prev, 0.0))
    return out


def funnel_stage_counts(df: DataFrame, stages: Sequence[tuple[str, Column]] | None = None
                        ) -> DataFrame:
    stages = list(stages or default_stages())
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                              F.col(f"n{i}").alias("leads"))
                     for i, (name, _) in enumerate(stages)])
    return _stage_totals(df, stages).select(F.inline(rows))


def funnel_summary(df: DataFrame, stages: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """One row per stage: leads, conversion and drop-off into the stage, and percent labels."""
    stages = list(stages or default_stages())
    rates = _rates(len(stages))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                              F.col(f"n{i}").alias("leads"), rates[i].alias("conversion_rate"))
                     for i, (name, _) in enumerate(stages)])
    return (_stage_totals(df, stages).select(F.inline(rows))
            .withColumn("dropoff_rate", F.lit(1.0) - F.col("conversion_rate"))
            .withColumn("conversion_label", percent_label("conversion_rate"))
            .withColumn("dropoff_label", percent_label("dropoff_rate")))


def funnel_conversion_rates(df: DataFrame, stages: Sequence[tuple[str, Column]] | None = None
                            ) -> DataFrame:
    """One row per consecutive pair of stages with the conversion and drop-off between them."""
    stages = list(stages or default_stages())
    rates = _rates(len(stages))
    rows = F.array(*[F.struct(F.lit(stages[i - 1][0]).alias("from_stage"),
                              F.lit(stages[i][0]).alias("to_stage"),
                              rates[i].alias("conversion"))
                     for i in range(1, len(stages))])
    return (_stage_totals(df, stages).select(F.inline(rows))
            .withColumn("dropoff", F.lit(1.0) - F.col("conversion")))


def funnel_transitions(summary: DataFrame) -> DataFrame:
    """Between adjacent stages of a ``funnel_summary``: the to-stage's conversion label and the
    midpoint of the two stage counts. The summary has one row per stage, so the window is tiny."""
    w = Window.orderBy("stage_order")
    return (summary
            .withColumn("from_stage", F.lag("stage").over(w))
            .withColumn("prev_leads", F.lag("leads").over(w))
            .where(F.col("from_stage").isNotNull())
            .select("from_stage", F.col("stage").alias("to_stage"),
                    F.col("conversion_label").alias("label"),
                    ((F.col("prev_leads") + F.col("leads")) / F.lit(2.0)).alias("midpoint")))


def conversion_by_origin(view: DataFrame, by: str = "origin") -> DataFrame:
    """Leads, wins, rate and label per lead source, with a position (best rate first)."""
    g = (view.groupBy(by)
             .agg(F.count(F.lit(1)).alias("leads"), F.count("won_date").alias("won"))
             .withColumn("rate", F.col("won") / F.col("leads"))
             .withColumn("label", percent_label("rate")))
    w = Window.orderBy(F.desc_nulls_last("rate"), F.asc(by))
    return g.select(F.row_number().over(w).alias("position"), by, "leads", "won", "rate", "label")


def lead_source_ranking(view: DataFrame, by: str = "origin") -> DataFrame:
    """Lead sources by number of leads, largest first."""
    g = view.groupBy(by).agg(F.count(F.lit(1)).alias("leads"))
    w = Window.orderBy(F.desc("leads"), F.asc(by))
    return g.select(F.row_number().over(w).alias("position"), by, "leads")


def attribute_levels(view: DataFrame, attributes: Sequence[str] = DEAL_ATTRIBUTES,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot deal attributes to ``(keep..., attribute, level)`` with levels trimmed and
    lower-cased and null or empty levels dropped. One scan serves every attribute."""
    long = view.select(*keep, *[trim_lower_to_null(a).alias(a) for a in attributes]).unpivot(
        list(keep), list(attributes), "attribute", "level")
    return long.where(F.col("level").isNotNull())


def conversion_by_attribute(view: DataFrame, attributes: Sequence[str] = DEAL_ATTRIBUTES,
                            flag: str = "converted") -> DataFrame:
    """Leads, conversions and rate per (attribute, level); all levels are returned."""
    long = attribute_levels(view, attributes, keep=[flag])
    return (long.groupBy("attribute", "level")
                .agg(F.count(F.lit(1)).alias("leads"),
                     F.sum(flag).cast("bigint").alias("conversions"))
                .withColumn("rate", F.col("conversions") / F.col("leads")))


def top_levels_with_ties(by_attr: DataFrame, n: int = 10, weight: str = "leads",
                         group: str = "attribute") -> DataFrame:
    """Levels ranked within each group by ``weight``; rank = 1 + levels with strictly more, so
    ties at the cut are all kept."""
    w = Window.partitionBy(group).orderBy(F.desc(weight))
    ranked = by_attr.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= n).select(
        group, "level", "rank", *[c for c in by_attr.columns if c not in (group, "level")])


def order_levels_by_volume(by_attr: DataFrame, weight: str = "leads",
                           group: str = "attribute") -> DataFrame:
    """Display order within each group: fewest first, ties by level."""
    w = Window.partitionBy(group).orderBy(F.asc(weight), F.asc("level"))
    return by_attr.select(group, "level", F.row_number().over(w).alias("position"), weight)


def stage_breakdown(view: DataFrame, key: Column | str, name: str) -> DataFrame:
    """Independent stage counts per key: leads, sql, presented, won."""
    key = F.col(key) if isinstance(key, str) else key
    return (view.groupBy(key.alias(name))
                .agg(F.count(F.lit(1)).alias("leads"),
                     F.count("sdr_id").alias("sql"),
                     F.count("sr_id").alias("presented"),
                     F.count("won_date").alias("won")))


def monthly_cohort_funnel(view: DataFrame) -> DataFrame:
    g = stage_breakdown(view, F.trunc("first_contact_date", "month"), "cohort")
    return g.withColumn("win_rate", F.col("won") / F.col("leads"))


def funnel_by_landing_page(view: DataFrame) -> DataFrame:
    g = stage_breakdown(view, "landing_page_id", "landing_page_id")
    return g.select("landing_page_id", "leads", "sql", "won",
                    (F.col("won") / F.col("leads")).alias("win_rate"))


def funnel_by_sdr(view: DataFrame, reps: DataFrame) -> DataFrame:
    """Stage counts per SDR for qualified leads, with the rep's team from the roster."""
    g = (view.where(F.col("sdr_id").isNotNull())
             .groupBy("sdr_id")
             .agg(F.count(F.lit(1)).alias("qualified"), F.count("sr_id").alias("presented"),
                  F.count("won_date").alias("won")))
    roster = reps.select(F.col("rep_id").alias("sdr_id"), "team").dropDuplicates(["sdr_id"])
    return (g.join(roster, "sdr_id", "left")
             .select("sdr_id", "team", "qualified", "presented", "won",
                     (F.col("presented") / F.col("qualified")).alias("presentation_rate"),
                     safe_ratio("won", "presented", 0.0).alias("win_rate")))


def sales_rep_win_rates(view: DataFrame, reps: DataFrame) -> DataFrame:
    """Win rate per presenting rep with the roster team; best first, then busier reps."""
    g = (view.where(F.col("sr_id").isNotNull())
             .groupBy("sr_id")
             .agg(F.count(F.lit(1)).alias("presented"), F.count("won_date").alias("won"))
             .withColumn("win_rate", F.col("won") / F.col("presented")))
    roster = reps.select(F.col("rep_id").alias("sr_id"), "team").dropDuplicates(["sr_id"])
    j = g.join(roster, "sr_id", "left")
    w = Window.orderBy(F.desc("win_rate"), F.desc("presented"), F.asc("sr_id"))
    return j.select(F.row_number().over(w).alias("position"), "sr_id", "team", "presented", "won",
                    "win_rate")


def time_to_win_by_origin(view: DataFrame) -> DataFrame:
    """Days from first contact to win per lead source: n, min, quartiles, max, negatives."""
    won = (view.where(F.col("won_date").isNotNull())
               .select("origin", F.datediff(F.to_date("won_date"),
                                            F.col("first_contact_date")).alias("days")))
    q = exact_quantiles(won, ["origin"], "days", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    extremes = won.groupBy("origin").agg(F.min("days").alias("min"), F.max("days").alias("max"),
                                         F.count_if(F.col("days") < 0).alias("negative"))
    return (q.join(extremes, "origin")
             .select("origin", F.col("n").cast("bigint").alias("n"), "min", "q1", "median", "q3",
                     "max", F.col("negative").cast("bigint").alias("negative")))
