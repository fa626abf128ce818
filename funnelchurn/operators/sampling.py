"""Deterministic stratified sampling by seeded hash rank.

A window partitioned only by a two-valued label would put every row in two tasks. Instead rows
are ordered by ``md5(seed:key)`` and bucketed by the first hex digits of that hash; buckets are
contiguous ranges of the order, so a running total over the (label, bucket) sizes plus a
``row_number`` inside each bucket gives the exact global rank within the label, with the work
spread over every bucket. The result depends only on the seed and the key, never on the
partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hex digits of the hash prefix used as the bucket: 16^4 = 65,536 buckets.
BUCKET_HEX_DIGITS = 4


def seeded_hash(key: str, seed: int | str, salt: str = "") -> Column:
    tag = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(tag), F.col(key).cast("string")))


def hash_rank(df: DataFrame, key: str, strata: list[str], seed: int | str, salt: str = "",
              rank_col: str = "rank", size_col: str = "stratum_size") -> DataFrame:
    """Add the 1-based rank of each row within its stratum in seeded-hash order (key breaks
    hash ties) and the stratum size."""
    h = seeded_hash(key, seed, salt)
    bucket = F.conv(F.substring(h, 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    keyed = df.withColumn("_h", h).withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = (sizes.withColumn("_offset", F.sum("_bn").over(running) - F.col("_bn"))
                    .withColumn(size_col, F.sum("_bn").over(Window.partitionBy(*strata)))
                    .drop("_bn"))
    within = Window.partitionBy(*strata, "_bucket").orderBy("_h", key)
    j = keyed.join(offsets, [*strata, "_bucket"])
    return (j.withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
             .drop("_h", "_bucket", "_offset"))


def stratified_split(df: DataFrame, label: str, key: str, p: float = 0.75, seed: int = 123,
                     train: str = "train", test: str = "test") -> DataFrame:
    """Add ``split``: exactly ``ceil(p * n)`` rows of each label value are ``train``. Rows with
    a null label are dropped."""
    ranked = hash_rank(df.where(F.col(label).isNotNull()), key, [label], seed, "split")
    # A tiny guard keeps ceil from rounding an exact product such as 0.7 * 10 up to 8.
    cut = F.ceil(F.lit(float(p)) * F.col("stratum_size") - F.lit(1e-9))
    return (ranked.withColumn("split", F.when(F.col("rank") <= cut, F.lit(train))
                              .otherwise(F.lit(test)))
                  .drop("rank", "stratum_size"))


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 123
                     ) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each label value, fold sizes differ by at most one."""
    ranked = hash_rank(df.where(F.col(label).isNotNull()), key, [label], seed, "fold")
    return (ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int"))
                  .drop("rank", "stratum_size"))


def expected_train_size(n: int, p: float) -> int:
    return math.ceil(p * n - 1e-12)
