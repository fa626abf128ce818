"""Repeat or leave out documents so that sources reach target shares of a training mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.scratch import Scratch

#: Above this mean a draw is the sum of several, as exp(-mean) would become too small.
_LARGEST_MEAN = 100.0


def _uniform(*keys: Column) -> Column:
    """A number from 0 up to, not including, 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def _poisson(mean: Column, uniform: Column) -> Column:
    """The least k whose cumulative Poisson probability exceeds ``uniform``."""
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("k"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.when(s["below"] > uniform, s).otherwise(
            F.struct(p.alias("p"), (s["below"] + p).alias("below"), k.alias("k")))

    return F.aggregate(steps, start, step, lambda s: s["k"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7,
                passes: float = 1.0, seed: int = 0) -> DataFrame:
    """Draw each document a Poisson-distributed number of times and shuffle all copies.

    The mean is the repetition rate that brings the document's ``source`` to its share of
    ``passes`` times the corpus's characters. ``weights`` gives the shares (they needn't add up to
    1; sources not named get none); without it a source's share is in proportion to its characters
    to the given ``power``, which lifts small sources. The number drawn depends on ``doc_id``,
    ``text`` and ``seed`` alone, so a rerun or a lost executor changes nothing, and rows without an id
    are drawn one by one.

    Returns the columns of ``docs`` and ``copy``, from 1 on (which replaces a column of that name).
    Rows are in random order over all partitions. A null ``source`` is a source of its own, which
    ``weights`` can't name. Null and empty texts count no characters and are repeated like the rest
    of their source; a source without any characters is kept once. Repeated rows are drawn alike.
    An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("mix_size"))
    if weights is None:
        share = F.pow("mix_size", F.lit(power))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(share)
    sizes = scratch.table(sizes.withColumn("mix_share", share), "sizes")
    total = sizes.agg(F.sum("mix_size").alias("size"), F.sum("mix_share").alias("share")).first()
    rate = F.when(F.col("mix_size") > 0, F.lit(passes * (total["size"] or 0.0))
                  * F.col("mix_share") / F.lit(total["share"] or 1.0) / F.col("mix_size"))
    rates = scratch.table(sizes.select(F.col("source").alias("mix_source"),
                                       rate.alias("mix_rate")), "rates")

    draws = F.greatest(F.lit(1), F.ceil(F.col("mix_rate") / _LARGEST_MEAN).cast("int"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), draws), F.lit(0),
        lambda n, i: n + _poisson(F.col("mix_rate") / draws,
                                  _uniform(F.col("mix_key"), F.lit(seed), i)))
    columns = [c for c in docs.columns if c.lower() != "copy"]
    counted = docs.select(*columns, F.xxhash64("doc_id", "text").alias("mix_key")).join(
        rates, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        "mix_count", F.coalesce(drawn, F.lit(1)))
    copies = counted.where("mix_count > 0").select(
        *columns, "mix_key", F.explode(F.sequence(F.lit(1), F.col("mix_count"))).alias("copy"))
    return copies.repartition(F.xxhash64("mix_key", "copy", F.lit(seed + 1))).sortWithinPartitions(
        F.xxhash64("mix_key", "copy", F.lit(seed + 2))).drop("mix_key")
